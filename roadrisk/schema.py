"""Column roles and layer layouts of the accident data.

The raw reports carry every field as text.  The trusted layer types them into a
fixed 31-column layout; the analytics layer adds the engineered features; the
segment layer holds one row per road segment.  These lists are the single place
where the layouts are spelled out; operators take them as default arguments.
"""

from __future__ import annotations

# Semantic renames applied to the raw header (raw name -> trusted name).
RENAMES: dict[str, str] = {
    "data_inversa": "data",
    "condicao_metereologica": "condicao_meteorologica",
}

# Raw columns that are never text in the source tables.
RAW_NON_TEXT = ("ano_arquivo", "lote_id")

# Integer victim and vehicle counts.
COUNT_COLUMNS: list[str] = [
    "pessoas",
    "mortos",
    "feridos_leves",
    "feridos_graves",
    "ilesos",
    "ignorados",
    "feridos",
    "veiculos",
]

# Decimal columns written with a decimal comma (sometimes a point).
DECIMAL_COLUMNS: list[str] = ["km", "latitude", "longitude"]

# Category columns whose missing values become the placeholder below.
CATEGORY_COLUMNS: list[str] = [
    "dia_semana",
    "uf",
    "br",
    "municipio",
    "causa_acidente",
    "tipo_acidente",
    "classificacao_acidente",
    "fase_dia",
    "sentido_via",
    "condicao_meteorologica",
    "tipo_pista",
    "tracado_via",
    "uso_solo",
    "regional",
    "delegacia",
    "uop",
]

NOT_INFORMED = "Não informado"

# Canonical order of the 31 trusted columns.
TRUSTED_COLUMNS: list[str] = [
    "id",
    "data",
    "dia_semana",
    "horario",
    "uf",
    "br",
    "km",
    "municipio",
    "causa_acidente",
    "tipo_acidente",
    "classificacao_acidente",
    "fase_dia",
    "sentido_via",
    "condicao_meteorologica",
    "tipo_pista",
    "tracado_via",
    "uso_solo",
    "pessoas",
    "mortos",
    "feridos_leves",
    "feridos_graves",
    "ilesos",
    "ignorados",
    "feridos",
    "veiculos",
    "latitude",
    "longitude",
    "regional",
    "delegacia",
    "uop",
    "ano_arquivo",
]

# Spark type of each trusted column.
TRUSTED_TYPES: dict[str, str] = {
    **{c: "string" for c in TRUSTED_COLUMNS},
    "id": "bigint",
    "data": "date",
    "km": "double",
    "latitude": "double",
    "longitude": "double",
    "ano_arquivo": "int",
    **{c: "int" for c in COUNT_COLUMNS},
}

# Parts whose sum should reproduce `pessoas`.
PEOPLE_PARTS: list[str] = ["mortos", "feridos_leves", "feridos_graves", "ilesos", "ignorados"]

# Plausible coordinate ranges of the country (inclusive ends).
LAT_RANGE = (-34.0, 6.0)
LON_RANGE = (-74.0, -32.0)

# Place-time key used to count repeated reports of the same event.
PLACE_TIME_KEY: list[str] = ["data", "horario", "uf", "br", "km", "municipio"]

# Numeric columns profiled in the trusted layer.
TRUSTED_NUMERIC: list[str] = [
    "km",
    "pessoas",
    "mortos",
    "feridos_leves",
    "feridos_graves",
    "ilesos",
    "ignorados",
    "feridos",
    "veiculos",
]

# Numeric columns profiled in the analytics layer.
ANALYTICS_NUMERIC: list[str] = [
    "indice_gravidade",
    "mortos",
    "feridos_graves",
    "feridos_leves",
    "feridos",
    "veiculos",
    "pessoas",
    "km",
]

# Layout flags every analytics layer is expected to carry.
EXPECTED_LAYOUT_FLAGS: list[str] = [
    "tem_reta",
    "tem_curva",
    "tem_declive",
    "tem_aclive",
    "tem_intersecao_de_vias",
    "tem_rotatoria",
    "tem_retorno_regulamentado",
    "tem_em_obras",
    "tem_viaduto",
    "tem_ponte",
    "tem_desvio_temporario",
    "tem_tunel",
]

# Engineered accident features, in the order they are added.
FEATURE_COLUMNS: list[str] = [
    "hora",
    "mes",
    "trimestre",
    "dia_da_semana",
    "fim_de_semana",
    "turno",
    "indice_gravidade",
    "fatal",
    "periodo_noturno",
    "classe_gravidade",
    "km_faixa",
    "trecho",
]

# Columns of the segment layer.
SEGMENT_COLUMNS: list[str] = [
    "trecho",
    "uf",
    "br",
    "km_faixa",
    "qtd_acidentes",
    "mortos",
    "feridos_graves",
    "feridos_leves",
    "indice_gravidade_medio",
    "indice_gravidade_maximo",
    "indice_gravidade_total",
    "qtd_acidentes_fatais",
    "pct_acidentes_fatais",
]

# Ordinal severity classes, mildest first.
SEVERITY_CLASSES: list[str] = ["Baixa", "Média", "Alta", "Crítica"]

# Shifts of the day in day order.
SHIFTS: list[str] = ["Madrugada", "Manhã", "Tarde", "Noite"]

# Weekday names as the source writes them, Monday first.
WEEKDAY_NAMES: list[str] = [
    "segunda-feira",
    "terça-feira",
    "quarta-feira",
    "quinta-feira",
    "sexta-feira",
    "sábado",
    "domingo",
]
