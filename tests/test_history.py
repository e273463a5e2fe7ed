"""States of accidents over versions, on made-up lines and against the current-state table."""

from __future__ import annotations
from roadrisk.plans import streams
from roadrisk.streaming.history import accident_history, version_changes


def _batches(spark, n):
    return spark.sql(
        f"SELECT 2024000 + id AS lote_id, 2024 AS ano_arquivo, CAST(id AS INT) AS versao, "
        f"timestamp'2025-01-01 00:00:00' + make_interval(0, CAST(id AS INT)) AS publicado_em FROM range(1, {n + 1})"
    )


def test_last_version_stands_for_the_current_state(spark, odd_dir):
    current = streams.latest_version_upsert(spark, odd_dir).count()
    assert streams.accident_history(spark, odd_dir).where("valido_ate is null").count() == current
    assert streams.current_state_changes(spark, odd_dir).agg({"vigentes": "max"}).first()[0] == current
