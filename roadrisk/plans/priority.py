"""Road and segment profiles, rankings and the priority list with interventions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrisk.operators import segments
from roadrisk.plans.data import accident_data, written


def road_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each federal road, ranked by total severity."""
    return accident_data(spark, data_dir).roads


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each road segment for prioritisation."""
    return accident_data(spark, data_dir).segment_profile


def hotspot_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 segments with the highest total severity."""
    return segments.hotspot_segments(accident_data(spark, data_dir).segment_profile)


def most_lethal_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most lethal segments with at least 5 accidents."""
    return segments.most_lethal_segments(accident_data(spark, data_dir).segment_profile)


def top_roads_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 roads with the highest total severity."""
    return segments.top_roads_by_load(accident_data(spark, data_dir).roads)


def top_roads_by_lethality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 8 most lethal roads with at least 1000 accidents."""
    return segments.top_roads_by_lethality(accident_data(spark, data_dir).roads)


def road_volume_lethality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each road on the volume-versus-lethality plane against the median road."""
    return segments.road_volume_lethality(accident_data(spark, data_dir).roads)


def segment_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of accidents, deaths and total severity per segment."""
    return segments.segment_trend(accident_data(spark, data_dir).analytics)


def critical_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous stretches of the worst tenth of the segments, the unit in which roadworks are planned."""
    return segments.critical_stretches(accident_data(spark, data_dir).segments)


def segment_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested interventions for every profiled segment."""
    return segments.segment_interventions(accident_data(spark, data_dir).segment_profile)


def priority_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotspots and most lethal segments, each with interventions."""
    return written(segments.priority_list(accident_data(spark, data_dir).segment_profile), "priority")


def priority_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether segments chosen on one year's accidents would have held next year's deaths and severity."""
    return segments.priority_backtest(accident_data(spark, data_dir).analytics)


def priority_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the hotspot list depends on the severity weights and on single accidents with many victims."""
    return segments.priority_robustness(accident_data(spark, data_dir).analytics)
