"""Current-state upsert and the streaming jobs against their batch equivalents."""

from __future__ import annotations

import os
import tempfile

from raw_lines import raw_line
from roadrisk.operators.segments import segment_rollup
from roadrisk.streaming import upsert


def _batches(spark):
    rows = [(2024001, 2024, 1), (2024002, 2024, 2), (2024003, 2024, 3)]
    return spark.sql(
        "SELECT col1 AS lote_id, col2 AS ano_arquivo, col3 AS versao, "
        "timestamp'2025-01-01 00:00:00' + make_interval(0, col3) AS publicado_em FROM VALUES "
        + ", ".join(str(r) for r in rows)
    )


def _lines():
    return [
        raw_line(id="1", lote_id=2024001, mortos="0"),
        raw_line(id="1", lote_id=2024002, mortos="1"),
        raw_line(id="1", lote_id=2024002, mortos="0"),  # same version, fewer victims: loses the tie
        raw_line(id="2", lote_id=2024001),
        raw_line(id="2", lote_id=2024003, km="300,0"),
        raw_line(id=None, lote_id=2024003),  # made-up line without an id: left out
    ]


def test_upsert_one_by_one_equals_all_at_once(spark, raw_frame):
    raw = raw_frame(_lines())
    batches = _batches(spark)
    at_once = upsert.current_state(raw, batches)
    root = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "table")
    for lote in (2024001, 2024002, 2024002, 2024003):
        upsert.apply_pending_batches(spark, raw.where(f"lote_id <= {lote}"), batches, root)
    assert upsert.last_applied(spark, root) == 2024003
    stored = upsert.read_current(spark, root)
    assert stored.exceptAll(at_once).count() == 0 and at_once.exceptAll(stored).count() == 0
    rows = {r["id"]: r for r in at_once.collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["mortos"] == 1 and rows[1]["lote_id"] == 2024002 and rows[1]["versao"] == 2
    assert rows[2]["km"] == 300.0
    # nothing pending: a second run changes nothing
    assert upsert.apply_pending_batches(spark, raw, batches, root) == 2024003
