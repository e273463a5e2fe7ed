"""Segment roll-up and top segments against a brute-force pandas computation."""

from __future__ import annotations

import pandas as pd
from roadrisk.operators.segments import segment_rollup
from roadrisk.plans import analysis, etl


def test_top_segments_on_whole_table(spark, small_dir):
    segments = etl.segment_rollup(spark, small_dir).toPandas()
    top = analysis.top_severe_segments(spark, small_dir).toPandas()
    expected = (
        segments.dropna(subset=["trecho"])
        .sort_values(["indice_gravidade_total", "trecho"], ascending=[False, True])
        .head(20)
    )
    assert list(top["trecho"]) == list(expected["trecho"])
    assert list(top["posicao"]) == list(range(1, len(top) + 1))
    assert segments["qtd_acidentes"].sum() == etl.raw_to_trusted(spark, small_dir).count()
    assert isinstance(top, pd.DataFrame)
