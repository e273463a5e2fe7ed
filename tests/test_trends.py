"""Yearly trends, critical stretches, cause mix, fatal combinations and cluster box plots against pandas."""

from __future__ import annotations

from itertools import combinations

import pandas as pd
import pytest

from roadrisk.operators.profiles import ANALYTICS_CONDITIONS, fatal_combinations, road_cause_mix
from roadrisk.operators.segments import critical_stretches, segment_trend
from roadrisk.plans import analysis, etl
from roadrisk.plans.data import accident_data


@pytest.fixture(scope="module")
def analytics(spark, small_dir):
    return accident_data(spark, small_dir).analytics


def test_trend_adds_up_to_the_segment_table(spark, small_dir, analytics):
    trend = segment_trend(analytics).toPandas()
    rows = analytics.select("trecho", "ano_arquivo", "mortos", "indice_gravidade").toPandas().dropna(subset=["trecho"])
    assert set(trend["ano"]) == {2025}
    for column, source in (("mortos", "mortos"), ("ig_total", "indice_gravidade")):
        expected = rows[rows["ano_arquivo"] == 2025].groupby("trecho")[source].sum()
        got = trend.set_index("trecho")[column]
        assert (got == expected.reindex(got.index).fillna(0)).all()
    volume = etl.segment_rollup(spark, small_dir).toPandas().dropna(subset=["trecho"]).set_index("trecho")["qtd_acidentes"]
    both = trend.set_index("trecho")[["acidentes", "acidentes_anterior"]].sum(axis=1)
    assert (both.sort_index() == volume.sort_index()).all()


def test_stretches_join_neighbours_only(spark, small_dir):
    # made-up segments: three neighbours, one apart, one on an unknown road
    rows = [("MG", "116", km, 100 - km) for km in (1, 2, 3, 7)] + [("MG", "Não informado", 4, 99)]
    frame = spark.createDataFrame(
        [(f"{u}_{b}_{k}", u, b, k, 1, 0, ig) for u, b, k, ig in rows],
        "trecho string, uf string, br string, km_faixa int, qtd_acidentes bigint, mortos bigint, indice_gravidade_total bigint",
    )
    got = [(r["km_inicio"], r["km_fim"], r["trechos"], r["posicao"]) for r in critical_stretches(frame, 1.0).orderBy("posicao").collect()]
    assert got == [(1, 3, 3, 1), (7, 7, 1, 2)]
    whole = critical_stretches(etl.segment_rollup(spark, small_dir)).toPandas()
    cut = analysis.worst_decile_share(spark, small_dir).first()["posicao_corte"]
    assert (whole["trechos"] == whole["km_fim"] - whole["km_inicio"] + 1).all() and 0 < whole["trechos"].sum() <= cut


def test_cause_mix(analytics):
    mix = road_cause_mix(analytics).toPandas()
    rows = analytics.select("br", "causa_acidente_agrupada").toPandas()
    expected = rows.groupby(["br", "causa_acidente_agrupada"]).size()
    got = mix.set_index(["br", "causa_acidente_agrupada"])["acidentes"]
    assert (got.sort_index() == expected.sort_index()).all()
    assert (mix.groupby("br")["pct_acidentes"].sum() - 100).abs().max() < 1e-9
    assert (mix[mix["posicao"] == 1].set_index("br")["acidentes"].sort_index() == mix.groupby("br")["acidentes"].max()).all()


def test_fatal_combinations(analytics):
    got = fatal_combinations(analytics).toPandas()
    rows = analytics.select(*ANALYTICS_CONDITIONS, "fatal").toPandas()
    overall = rows["fatal"].dropna().astype(float).mean()
    expected = {}
    for size in (2, 3):
        for some in combinations(ANALYTICS_CONDITIONS, size):
            for values, group in rows.groupby(list(some)):
                if len(group) >= 200:
                    share = group["fatal"].dropna().astype(float).mean()
                    expected[tuple(dict(zip(some, values)).get(c) for c in ANALYTICS_CONDITIONS)] = (size, len(group), share / overall)
    assert len(got) == len(expected) > 0
    for row in got.itertuples():
        key = tuple(None if pd.isna(v) else v for v in (getattr(row, c) for c in ANALYTICS_CONDITIONS))
        assert expected[key] == (row.condicoes, row.acidentes, pytest.approx(row.razao))
