"""Source tables: raw accident report lines, published versions and states.

Raw report lines come either as Parquet (``accident_reports``: every field text,
plus ``ano_arquivo`` and ``lote_id``) or as the agency's yearly semicolon CSV
files in ISO-8859-1.  CSV is always read with an explicit all-text schema: no
type inference (one pass less over the data, and no silent re-typing), and
malformed lines are kept aside rather than silently dropped.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators.ordered import running_totals
from roadrisk.schema import RENAMES, TRUSTED_COLUMNS

REPORTS = "accident_reports"
BATCHES = "report_batches"
REGIONS = "uf_regions"
CORRUPT_LINE = "_corrupt_record"

# Raw header of the yearly files: trusted names before the semantic renames.
_INVERSE_RENAMES = {v: k for k, v in RENAMES.items()}
RAW_TEXT_COLUMNS: list[str] = [_INVERSE_RENAMES.get(c, c) for c in TRUSTED_COLUMNS if c != "ano_arquivo"]


def require_columns(df: DataFrame, required: Sequence[str], source: str = "input") -> None:
    """Fail with a message that names the columns missing from a source."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{source} is missing required columns: {', '.join(missing)}")


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a narrow input over the cluster's task slots.

    Cleaning is CPU-bound; a source that arrives as fewer splits than there are
    task slots (one small file, one row group) would otherwise be cleaned by
    one task.  Inputs that already have enough splits are left alone, so large
    tables pay no extra shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw report lines as published (all text, plus ``ano_arquivo`` and ``lote_id``)."""
    return spread(spark.read.parquet(table_path(data_dir, REPORTS)))


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per published version of a yearly file."""
    return spark.read.parquet(table_path(data_dir, BATCHES))


def read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """State code to state name and macro-region."""
    return spark.read.parquet(table_path(data_dir, REGIONS))


def read_records(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """``text`` of every CSV record of a file, which Spark splits over many tasks.

    A line with an odd number of quotes opens or closes a value that holds line breaks.  With
    these lines numbered along the file, everything from an odd one to the next belongs to one
    record.  Other lines are records of their own.  A quote that is never closed counts for its
    own line only.
    """
    raw = F.decode(F.col("value").cast("binary"), encoding)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        raw.alias("text"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line")
    )
    turns = (F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))) % 2
    if lines.where(turns == 1).isEmpty():
        records = lines.select("text")
    else:
        placed = running_totals(lines.withColumn("turn", turns), [F.col("file"), F.col("block"), F.col("line")], {"turn": F.col("turn")})
        before = F.col("turn_upto") - F.col("turn")
        broken = ((before % 2 == 1) | (F.col("turn") == 1)) & (before < F.col("turn_total") - F.col("turn_total") % 2)
        pieces = F.sort_array(F.collect_list(F.struct("file", "block", "line", "text")))
        joined = placed.where(broken).groupBy(F.floor(before / 2).alias("record")).agg(F.array_join(pieces["text"], "\n").alias("text"))
        records = placed.where(~broken).select("text").union(joined.select("text"))
    return records.select(F.regexp_replace("text", r"\r$", "").alias("text")).where("text <> ''")


def read_raw_csv(
    spark: SparkSession, files_by_year: Mapping[int, str | Sequence[str]], encoding: str = "ISO-8859-1", sep: str = ";"
) -> DataFrame:
    """Read yearly CSV files as text and tag each line with the year of its file.

    Columns are matched by the header of each file, in any order.  A line with more or
    fewer fields than its header keeps its text in ``_corrupt_record``, which is null
    for all others.  Quoted values may hold line breaks; large files are read by many tasks.
    """
    frames = []
    for year, paths in files_by_year.items():
        for path in [paths] if isinstance(paths, str) else paths:
            options = {"sep": sep, "escape": '"'}
            header = spark.read.options(header=True, encoding=encoding, **options).csv(path).columns
            schema = ", ".join(f"`{name}` string" for name in [*header, CORRUPT_LINE])
            records = read_records(spark, path, encoding).where(F.translate("text", '"\ufeff', "") != sep.join(header))
            parsed = F.from_csv("text", schema, {"columnNameOfCorruptRecord": CORRUPT_LINE, **options})
            lines = records.select(parsed.alias("_r")).select("_r.*")
            require_columns(lines, RAW_TEXT_COLUMNS, path)
            frames.append(lines.select(*RAW_TEXT_COLUMNS, CORRUPT_LINE, F.lit(int(year)).alias("ano_arquivo")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
