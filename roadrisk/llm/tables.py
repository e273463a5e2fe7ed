"""Reading the corpus tables of a data folder and staging intermediate tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.session import ensure_checkpoint_dir
from roadrisk.sources.layers import stage
from roadrisk.sources.tables import table_path

# Documents whose remainder of crc32(doc_id) equals HELD_OUT are never learnt from.
LABEL_FOLDS = 4
LABEL_HELD_OUT = 2


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A table of the data folder, optionally cut to some columns at the scan."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Later jobs start from these files, so a lost executor costs no more than the
    tasks it was running.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return stage(df, label)


def id_remainder(doc_id: Column | str, modulus: int) -> Column:
    """``crc32`` of the id written as text, modulo ``modulus``: a stable split of the documents."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % modulus
