"""Accidents against traffic, compared with plain pandas over whole small tables and a few invented rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from roadrisk.operators import exposure
from roadrisk.plans import traffic
from roadrisk.plans.data import accident_data
from roadrisk.sources.tables import table_path

DAYS = pd.Series(pd.date_range("2024-01-01", "2025-12-31"))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    columns = ["uf", "br", "km", "mortos", "indice_gravidade", "fim_de_semana", "hora", "turno", "delegacia", "data", "ano_arquivo"]
    accidents = accident_data(spark, folder).analytics.select(*columns).toPandas()
    sections = pd.read_parquet(table_path(folder, "road_sections"))
    counts = pd.read_parquet(table_path(folder, "traffic_counts"))
    whole = counts["veiculos_hora"].map(lambda v: v is not None and len(v) == 24 and all(x is not None and x >= 0 for x in v))
    placed = accidents.merge(sections, on=["uf", "br"])
    placed = placed[(placed["km_inicio"] <= placed["km"]) & (placed["km"] < placed["km_fim"])]
    assert set(accidents["ano_arquivo"]) == {2024, 2025}
    return folder, placed, sections, counts[whole]


def test_rates_and_excess(spark, tables):
    folder, placed, sections, counts = tables
    got = traffic.exposure_rates(spark, folder).toPandas().set_index("secao_id").sort_index()
    assert len(got) == len(sections)
    vmd = counts.assign(n=counts["veiculos_hora"].map(lambda v: float(sum(v)))).groupby("secao_id")["n"].mean()
    want = sections.set_index("secao_id").sort_index()
    groups = placed.groupby("secao_id")
    want = want.assign(vmd=vmd, acidentes=groups.size(), mortos=groups["mortos"].sum(), ig_total=groups["indice_gravidade"].sum())
    want = want.fillna({"acidentes": 0, "mortos": 0, "ig_total": 0})
    want["veiculo_km"] = want["vmd"] * (want["km_fim"] - want["km_inicio"]) * len(DAYS)
    for name in ("vmd", "veiculo_km", "acidentes", "mortos", "ig_total"):
        assert np.allclose(got[name].astype(float), want[name].astype(float), equal_nan=True), name
    rate = (1e6 * want["ig_total"] / want["veiculo_km"]).where(want["veiculo_km"] > 0)
    assert np.allclose(got["taxa_ig"].astype(float), rate.astype(float), equal_nan=True)

    ranked = traffic.excess_accidents(spark, folder).toPandas()
    assert len(ranked) == (want["veiculo_km"] > 0).sum() and list(ranked.sort_values("posicao")["posicao"]) == list(range(1, len(ranked) + 1))
    rest = ranked["acidentes"] - ranked["esperado"]
    speed = ranked["secao_id"].map(sections.set_index("secao_id")["velocidade_maxima"])
    # At the likeliest numbers the residuals are balanced against every input.
    for weight in (1.0, np.log(ranked["vmd"]), speed):
        assert abs((rest * weight).sum()) < 1e-4 * max(1, ranked["acidentes"].sum())
    k = max(0.0, (rest**2 - ranked["esperado"]).sum() / (ranked["esperado"] ** 2).sum())
    assert np.allclose(ranked["excesso"], rest * (1 - 1 / (1 + k * ranked["esperado"])))
    assert ranked.sort_values("posicao")["excesso"].is_monotonic_decreasing


def test_hours(spark, tables):
    folder, placed, sections, counts = tables
    got = {(r.fim_de_semana, r.hora): r for r in traffic.exposure_by_hour(spark, folder).collect()}
    assert len(got) == 48
    length = (sections["km_fim"] - sections["km_inicio"]).set_axis(sections["secao_id"])
    for weekend in (False, True):
        days = (DAYS.dt.dayofweek >= 5).eq(weekend).sum()
        part = counts[(pd.to_datetime(counts["data"]).dt.dayofweek >= 5) == weekend]
        for hour in range(24):
            mean = part.assign(n=part["veiculos_hora"].map(lambda v: float(v[hour]))).groupby("secao_id")["n"].mean()
            row = got[weekend, hour]
            assert np.isclose(row.veiculo_km, (mean * length.reindex(mean.index)).sum() * days)
            met = placed[(placed["fim_de_semana"] == weekend) & (placed["hora"] == hour) & placed["secao_id"].isin(mean.index)]
            assert (row.acidentes, row.mortos) == (len(met), met["mortos"].sum())


def test_patrols(spark, tables):
    folder, placed, _, _ = tables
    got = traffic.patrol_plan(spark, folder).toPandas().sort_values(["delegacia", "posicao"])
    known = placed[placed["data"].notna() & placed["hora"].notna() & (placed["delegacia"] != "Não informado")]
    slots = known.groupby(["delegacia", "secao_id", "turno", "fim_de_semana"]).agg(n=("km", "size"), ig=("indice_gravidade", "sum")).reset_index()
    slots["carga"] = slots["ig"] / np.where(slots["fim_de_semana"].astype(bool), 2, 5)
    slots["shift"] = slots["turno"].map(["Madrugada", "Manhã", "Tarde", "Noite"].index)
    order = ["delegacia", "carga", "n", "secao_id", "shift", "fim_de_semana"]
    want = slots.sort_values(order, ascending=[True, False, False, True, True, True]).groupby("delegacia").head(10)
    columns = ["delegacia", "secao_id", "turno", "fim_de_semana", "carga"]
    assert got[columns].values.tolist() == want[columns].values.tolist()


def test_sections_without_accidents_expect_none(spark):
    sections = spark.createDataFrame([(1, "MG", "116", 0, 9, 80), (2, "MG", "116", 5, 5, 80)], "secao_id bigint, uf string, br string, km_inicio int, km_fim int, velocidade_maxima int")
    accidents = spark.createDataFrame([("MG", "116", float("nan"), 1, 2, 2024)], "uf string, br string, km double, mortos int, indice_gravidade int, ano_arquivo int")
    day = dt.date(2024, 1, 1)
    counts = spark.createDataFrame([(1, day, [1] * 24), (1, day, [9] * 23), (1, day, [None] * 24), (2, day, [5] * 24)], "secao_id bigint, data date, veiculos_hora array<int>")
    rates = exposure.exposure_rates(accidents, sections, counts)
    assert [(r.vmd, r.veiculo_km, r.acidentes, r.taxa_ig) for r in rates.orderBy("secao_id").collect()] == [(24.0, 24.0 * 9 * 366, 0, 0.0), (120.0, 0.0, 0, None)]
    ranked, _ = exposure.excess_accidents(rates, sections)
    assert [(r.secao_id, r.esperado, r.ajustado, r.excesso) for r in ranked.collect()] == [(1, 0.0, 0.0, 0.0)]
