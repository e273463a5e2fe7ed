"""Made-up raw report lines for the tests."""

from __future__ import annotations

from pyspark.sql import types as T

from roadrisk.sources.tables import RAW_TEXT_COLUMNS

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("ano_arquivo", T.IntegerType()), T.StructField("lote_id", T.LongType())]
)

BASE_LINE = {
    "id": "1",
    "data_inversa": "2024-03-10",
    "dia_semana": "domingo",
    "horario": "18:30:00",
    "uf": "MG",
    "br": "116",
    "km": "286,4",
    "municipio": "CARATINGA",
    "causa_acidente": "Velocidade Incompatível",
    "tipo_acidente": "Colisão frontal",
    "classificacao_acidente": "Com Vítimas Fatais",
    "fase_dia": "Pleno dia",
    "sentido_via": "Crescente",
    "condicao_metereologica": "Céu Claro",
    "tipo_pista": "Simples",
    "tracado_via": "Reta;Curva",
    "uso_solo": "Não",
    "pessoas": "3",
    "mortos": "1",
    "feridos_leves": "1",
    "feridos_graves": "0",
    "ilesos": "1",
    "ignorados": "0",
    "feridos": "1",
    "veiculos": "2",
    "latitude": "-19,78",
    "longitude": "-42,13",
    "regional": "SR-MG",
    "delegacia": "DEL01-MG",
    "uop": "UOP01-DEL01-MG",
}


def raw_line(ano_arquivo: int = 2024, lote_id: int = 2024001, **changes) -> tuple:
    """A made-up raw report line (all text, as published) with some fields changed."""
    line = {**BASE_LINE, **changes}
    return tuple(line.get(c) for c in RAW_TEXT_COLUMNS) + (ano_arquivo, lote_id)
