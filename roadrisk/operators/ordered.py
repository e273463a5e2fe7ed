"""Order statistics that stay distributed: running totals, ranks and quantiles.

A window with an ``ORDER BY`` but no ``PARTITION BY`` moves every row into one
task.  Here the ordered data is range-partitioned instead (Spark samples the
sort keys, so a hot key cannot pile a third of the rows into one task unless
they are truly tied on the whole key), each partition's totals are summed into
a table with one row per partition, and a running offset from that small table
is added to the partition-local running totals.  Exact results, no single-task
bottleneck, and the only broadcast is bounded by the partition count.

Quantiles are computed on ``(value, count)`` pairs: repeated values collapse
map-side, so an integer index with a few hundred distinct values costs almost
nothing to order, and a continuous column still scales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    sums: dict[str, Column],
    group_cols: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``<name>_upto`` (inclusive running sum), ``<name>_before`` and ``<name>_total`` per group.

    ``order`` must be a total order within each group (add a unique tie-break),
    otherwise positions among tied rows are arbitrary.
    """
    n = num_partitions or _partitions(df)
    names = list(sums)
    base = df.withColumns({f"_s_{k}": v for k, v in sums.items()})
    keys = [F.col(g) for g in group_cols] + list(order)
    # Materialise the range-partitioned rows once, so the partition tag is the
    # same for the totals and for the rows even if a task is recomputed.
    tagged = base.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id()).checkpoint()
    part_keys = [*group_cols, "_part"]
    per_part = tagged.groupBy(*part_keys).agg(*[F.sum(f"_s_{k}").alias(f"_p_{k}") for k in names])
    w_before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*group_cols)
    offsets = per_part.select(
        *part_keys,
        *[F.coalesce(F.sum(f"_p_{k}").over(w_before), F.lit(0)).alias(f"_o_{k}") for k in names],
        *[F.sum(f"_p_{k}").over(w_all).alias(f"{k}_total") for k in names],
    )
    w_local = Window.partitionBy(*part_keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = tagged.join(F.broadcast(offsets), part_keys)
    out = out.withColumns({f"{k}_upto": F.col(f"_o_{k}") + F.sum(f"_s_{k}").over(w_local) for k in names})
    out = out.withColumns({f"{k}_before": F.col(f"{k}_upto") - F.col(f"_s_{k}") for k in names})
    return out.drop("_part", *[f"_o_{k}" for k in names], *[f"_s_{k}" for k in names])


def positions(df: DataFrame, order: Sequence[Column], name: str = "posicao", group_cols: Sequence[str] = ()) -> DataFrame:
    """1-based row position along ``order`` (within groups), computed without a single-task window."""
    out = running_totals(df, order, {"_one": F.lit(1)}, group_cols)
    return out.withColumnRenamed("_one_upto", name).drop("_one_before", "_one_total")


def _value_counts(df: DataFrame, value: str, group_cols: Sequence[str]) -> DataFrame:
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*group_cols, F.col(value).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_w"))
    )


def _select_ranks(counted: DataFrame, group_cols: Sequence[str], targets) -> DataFrame:
    """Rows ``(group.., q, kind, r, _v)`` where rank ``r`` falls on value ``_v``.

    ``targets(n)`` returns an array column of ``struct(q, kind, r)`` for a group of ``n`` values.
    """
    rt = running_totals(counted, [F.col("_v")], {"_w": F.col("_w")}, group_cols)
    hits = F.filter(targets(F.col("_w_total")), lambda t: (t["r"] >= F.col("_w_before")) & (t["r"] < F.col("_w_upto")))
    return rt.select(*group_cols, "_w_total", "_v", F.explode(hits).alias("_t")).select(
        *group_cols,
        F.col("_w_total").alias("n"),
        F.col("_t.q").alias("q"),
        F.col("_t.kind").alias("kind"),
        F.col("_t.frac").alias("frac"),
        F.col("_v").alias("valor"),
    )


def nearest_rank_quantiles(
    df: DataFrame, value: str, qs: Sequence[float], group_cols: Sequence[str] = ()
) -> DataFrame:
    """``(group.., q, n, valor)``: the value at 0-based position ``round((n-1) q)`` of the sorted non-null values."""

    def targets(n: Column) -> Column:
        return F.array(
            *[
                F.struct(
                    F.lit(float(q)).alias("q"),
                    F.lit("x").alias("kind"),
                    F.round((n - 1) * F.lit(float(q))).cast("bigint").alias("r"),
                    F.lit(0.0).alias("frac"),
                )
                for q in qs
            ]
        )

    return _select_ranks(_value_counts(df, value, group_cols), group_cols, targets).select(*group_cols, "q", "n", "valor")


def linear_quantiles(df: DataFrame, value: str, qs: Sequence[float], group_cols: Sequence[str] = ()) -> DataFrame:
    """``(group.., q, n, valor)``: linear interpolation at position ``(n-1) q`` between neighbours."""

    def targets(n: Column) -> Column:
        items = []
        for q in qs:
            pos = (n - 1) * F.lit(float(q))
            frac = pos - F.floor(pos)
            items.append(F.struct(F.lit(float(q)).alias("q"), F.lit("lo").alias("kind"), F.floor(pos).cast("bigint").alias("r"), frac.alias("frac")))
            items.append(F.struct(F.lit(float(q)).alias("q"), F.lit("hi").alias("kind"), F.ceil(pos).cast("bigint").alias("r"), frac.alias("frac")))
        return F.array(*items)

    picked = _select_ranks(_value_counts(df, value, group_cols), group_cols, targets)
    agg = picked.groupBy(*group_cols, "q", "n").agg(
        F.max(F.when(F.col("kind") == "lo", F.col("valor").cast("double"))).alias("_lo"),
        F.max(F.when(F.col("kind") == "hi", F.col("valor").cast("double"))).alias("_hi"),
        F.max("frac").alias("_frac"),
    )
    return agg.select(
        *group_cols, "q", "n", (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))).alias("valor")
    )


def quantile_columns(quantiles: DataFrame, group_cols: Sequence[str], names: dict[float, str]) -> DataFrame:
    """Pivot ``(group.., q, valor)`` rows into one column per named quantile."""
    return quantiles.groupBy(*group_cols).agg(
        *[F.max(F.when(F.col("q") == F.lit(q), F.col("valor"))).alias(name) for q, name in names.items()]
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "posicao") -> DataFrame:
    """The first ``k`` rows along a total order, numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition; the numbering window then sees ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
