"""Current-state accident table kept up to date as new versions are published.

Each published version (``lote_id``) of a yearly file may restate accidents that
earlier versions already carried.  The current state holds, per
``(ano_arquivo, id)``, the row of the latest version that carries the key; when
that version holds several different rows for the key, the one with the most
victims wins (ordered by deaths, serious injuries, light injuries, people, km;
nulls lowest).

The choice is a ``max`` over a struct that leads with ``lote_id``: an
associative, idempotent reduction.  It runs as a partial (map-side) aggregation,
so a key repeated in many rows is reduced inside each input partition before
the shuffle, and applying the same version twice, or all versions at once,
gives the same table as applying them one at a time.

``apply_pending_batches`` keeps the table on storage: every run merges the
versions newer than the last applied one into the stored table and writes the
result as a new folder named after the last applied ``lote_id``.  A folder only
counts once Spark has written its ``_SUCCESS`` marker, so a run stopped halfway
is simply redone on restart, and nothing is applied twice.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators.clean import typed_reports
from roadrisk.schema import TRUSTED_COLUMNS
from roadrisk.sources.layers import complete_folders

KEY = ["ano_arquivo", "id"]
# Tie-break inside one version: the row with the most victims wins.
VICTIM_ORDER = ["mortos", "feridos_graves", "feridos_leves", "pessoas", "km"]
OUTPUT_COLUMNS = KEY + [c for c in TRUSTED_COLUMNS if c not in KEY] + ["lote_id", "versao", "publicado_em"]
VERSION_PREFIX = "applied_lote_id="


def latest_rows(typed_with_batch: DataFrame) -> DataFrame:
    """One row per ``(ano_arquivo, id)``: the latest version's row, most victims first."""
    rest = [c for c in TRUSTED_COLUMNS if c not in KEY and c not in VICTIM_ORDER]
    ranked = F.struct(
        F.col("lote_id").cast("bigint").alias("lote_id"),
        *[F.col(c) for c in VICTIM_ORDER],
        *[F.col(c) for c in rest],
    )
    best = (
        typed_with_batch.where(F.col("id").isNotNull())
        .groupBy(*KEY)
        .agg(F.max(ranked).alias("_best"))
    )
    return best.select(*KEY, "_best.*")


def with_batch_details(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Attach the version number and publication time of each kept row's batch.

    The batch table has one row per published version, so it grows with the
    publication calendar, not with the data; the join is left to the adaptive
    planner, which broadcasts it when its measured size is small.
    """
    dim = batches.select(F.col("lote_id").cast("bigint").alias("lote_id"), "versao", "publicado_em")
    return rows.join(dim, "lote_id", "left").select(*OUTPUT_COLUMNS)


def merge(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge new typed rows (with ``lote_id``) into a stored current-state table."""
    cols = TRUSTED_COLUMNS + ["lote_id"]
    rows = incoming.select(*cols)
    if current is not None:
        rows = current.select(*cols).unionByName(rows)
    return latest_rows(rows)


def current_state(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """All versions applied at once: the current-state table from raw report lines."""
    typed = typed_reports(raw, extra=["lote_id"])
    return with_batch_details(latest_rows(typed), batches)


def _applied_versions(spark: SparkSession, table_root: str) -> list[tuple[int, str]]:
    """Completed versions of the stored table, as ``(last lote_id, folder)``."""
    folders = complete_folders(spark, table_root, VERSION_PREFIX)
    return sorted((int(f.rsplit(VERSION_PREFIX, 1)[1].split("-")[0]), f) for f in folders)


def last_applied(spark: SparkSession, table_root: str) -> int | None:
    """The last ``lote_id`` merged into the stored table, or None for a new table."""
    versions = _applied_versions(spark, table_root)
    return versions[-1][0] if versions else None


def read_current(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The latest completed version of the stored table."""
    versions = _applied_versions(spark, table_root)
    return spark.read.parquet(versions[-1][1]) if versions else None


def apply_pending_batches(
    spark: SparkSession, raw: DataFrame, batches: DataFrame, table_root: str
) -> int | None:
    """Merge every version newer than the last applied one; returns the new last ``lote_id``.

    Versions are applied in increasing ``lote_id`` by construction of the
    reduction (the latest version of a key always wins), so merging all pending
    versions in one pass equals merging them one by one.
    """
    done = last_applied(spark, table_root)
    pending = raw if done is None else raw.where(F.col("lote_id").cast("bigint") > F.lit(done))
    top = pending.agg(F.max(F.col("lote_id").cast("bigint"))).first()[0]
    if top is None:
        return done
    current = read_current(spark, table_root)
    merged = merge(current, typed_reports(pending, extra=["lote_id"]))
    out = with_batch_details(merged, batches)
    folder = f"{VERSION_PREFIX}{int(top)}-{uuid.uuid4().hex[:8]}"
    out.write.option("compression", "zstd").parquet(os.path.join(table_root, folder))
    return int(top)
