"""States of accident records over published versions.

In each version that carries an accident, the row that the current-state table
would keep counts.  A state begins where that row differs from the one before.
An accident has at most one row per version, so its window stays small however
often its lines are repeated.

A history holds all that is needed to extend it: its rows stand for the versions
where they begin.  Applying a version again therefore changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadrisk.schema import TRUSTED_COLUMNS
from roadrisk.streaming.upsert import KEY, VICTIM_ORDER


def _by_version() -> WindowSpec:
    return Window.partitionBy(*KEY).orderBy("lote_id")


def _version_rows(rows: DataFrame) -> DataFrame:
    """``(ano_arquivo, id, lote_id, row, before)``: the counting row of each version and the one before it."""
    ranked = F.struct(*VICTIM_ORDER, *[c for c in TRUSTED_COLUMNS if c not in KEY and c not in VICTIM_ORDER])
    counting = rows.where(F.col("id").isNotNull()).groupBy(*KEY, F.col("lote_id").cast("bigint").alias("lote_id")).agg(F.max(ranked).alias("row"))
    return counting.withColumn("before", F.lag("row").over(_by_version()))


def accident_history(rows: DataFrame, batches: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One row per state of an accident, with its number and the time it was valid.

    ``rows`` are typed lines with ``lote_id``.  With an earlier ``history``, they are
    the lines of newer versions, and the result is the extended history.
    """
    columns = [*TRUSTED_COLUMNS, "lote_id"]
    lines = rows.select(*columns)
    if history is not None:
        lines = lines.unionByName(history.select(*columns))
    begun = _version_rows(lines).where(F.col("before").isNull() | ~F.col("row").eqNullSafe(F.col("before")))
    published = batches.select(F.col("lote_id").cast("bigint").alias("lote_id"), F.col("publicado_em").alias("valido_de"))
    return (
        begun.join(published, "lote_id", "left")
        .select(*KEY, "row.*", "lote_id", "valido_de")
        .withColumns({"estado": F.row_number().over(_by_version()), "valido_ate": F.lead("valido_de").over(_by_version())})
        .select(*columns, "estado", "valido_de", "valido_ate")
    )


def version_changes(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """What each published version did to the current-state table, one row per version."""
    same = F.col("row").eqNullSafe(F.col("before"))
    counts = _version_rows(rows).groupBy("lote_id").agg(
        F.count_if(F.col("before").isNull()).alias("adicionados"),
        F.count_if(F.col("before").isNotNull() & ~same).alias("alterados"),
        F.count_if(F.col("before").isNotNull() & same).alias("reenviados_iguais"),
    )
    versions = batches.withColumn("lote_id", F.col("lote_id").cast("bigint")).join(counts, "lote_id", "left").fillna(0)
    # One row per published version.
    standing = F.sum("adicionados").over(Window.orderBy("lote_id"))
    return versions.withColumn("vigentes", standing).select(
        "lote_id",
        "ano_arquivo",
        "versao",
        "publicado_em",
        "adicionados",
        "alterados",
        (F.col("vigentes") - F.col("adicionados") - F.col("alterados")).alias("inalterados"),
        "reenviados_iguais",
        "vigentes",
    )
