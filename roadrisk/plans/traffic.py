"""Reports that set accidents against counted traffic and against the sections of each road."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrisk.operators import exposure
from roadrisk.plans.data import accident_data, written
from roadrisk.sources.layers import stage
from roadrisk.sources.tables import table_path


def _sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "road_sections"))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "traffic_counts"))


def exposure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents, deaths and severity of each road section per million vehicle-kilometres."""
    return exposure.exposure_rates(accident_data(spark, data_dir).analytics, _sections(spark, data_dir), _counts(spark, data_dir))


def exposure_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hours, on working days and weekends, in which driving is most dangerous rather than busiest."""
    return exposure.exposure_by_hour(accident_data(spark, data_dir).analytics, _sections(spark, data_dir), _counts(spark, data_dir))


def excess_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sections with more accidents than their traffic, length and speed limit explain; the fitted numbers are written too."""
    rates = stage(exposure_rates(spark, data_dir), "exposure")
    ranked, numbers = exposure.excess_accidents(rates, _sections(spark, data_dir))
    written(spark.createDataFrame([tuple(numbers.values())], ", ".join(f"{name} double" for name in numbers)), "excesso_coeficientes")
    return written(ranked, "excesso")


def patrol_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when patrols of each police district would meet the most severe accidents."""
    return written(exposure.patrol_plan(accident_data(spark, data_dir).analytics, _sections(spark, data_dir)), "patrulhas")
