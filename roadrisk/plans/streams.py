"""Incremental queries: the current-state table and the two streaming jobs.

Each query runs its incremental job over the whole source table into a new
folder under the shared checkpoint folder and returns what the job wrote, so
the result is the state after every published version has arrived.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadrisk.operators.clean import typed_reports
from roadrisk.sources.layers import read_layer, write_layer
from roadrisk.sources.tables import REPORTS, read_batches, read_reports
from roadrisk.streaming import history, upsert
from roadrisk.streaming import trusted as stream


def latest_version_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state per (year file, accident id) after applying every published version."""
    root = stream.run_folder(spark, "current-state")
    upsert.apply_pending_batches(spark, read_reports(spark, data_dir), read_batches(spark, data_dir), root)
    return upsert.read_current(spark, root)


def accident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each accident record has had, with the time it was valid, as a written table."""
    rows = typed_reports(read_reports(spark, data_dir), extra=["lote_id"])
    output = stream.run_folder(spark, "accident-history")
    write_layer(history.accident_history(rows, read_batches(spark, data_dir)), output)
    return read_layer(spark, output)


def current_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published version: accidents added, restated and left unchanged in the current-state table."""
    rows = typed_reports(read_reports(spark, data_dir), extra=["lote_id"])
    return history.version_changes(rows, read_batches(spark, data_dir))


def report_landing(data_dir: str) -> str:
    """Where published versions of the report table land: ``accident_reports*.parquet`` files.

    A glob rather than a folder, so the source table itself and every later
    version written next to it as another matching file are all picked up.
    """
    return os.path.join(data_dir, f"{REPORTS}*.parquet")


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def trusted_from_batch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trusted layer written by the streaming job once the whole report table has arrived."""
    root = stream.run_folder(spark, "trusted-stream")
    output = os.path.join(root, "trusted")
    _await(stream.start_trusted_stream(spark, report_landing(data_dir), output, os.path.join(root, "_checkpoints")))
    return spark.read.parquet(output)


def segment_rollup_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment table kept by the streaming job once the whole report table has arrived."""
    root = stream.run_folder(spark, "segment-stream")
    output = os.path.join(root, "segmentos")
    _await([stream.start_segment_stream(spark, report_landing(data_dir), output, os.path.join(root, "_checkpoints"))])
    return read_layer(spark, output)
