"""Reports of the cleaning step and the layer-building queries.

Each function takes a Spark session and the folder holding the source tables
and returns a DataFrame; the layer-building ones write their layer first and return
what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrisk.operators import clean, profiles
from roadrisk.operators.features import layout_tokens, rare_causes
from roadrisk.plans.data import accident_data, written
from roadrisk.schema import EXPECTED_LAYOUT_FLAGS, FEATURE_COLUMNS, SEGMENT_COLUMNS, TRUSTED_COLUMNS

# Columns the analytics query shows next to the features.
ANALYTICS_VIEW_BASE = [
    "id",
    "data",
    "uf",
    "br",
    "km",
    "mortos",
    "feridos_graves",
    "feridos_leves",
    "tracado_via",
    "causa_acidente",
]


def raw_to_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trusted accident layer: every raw line cleaned and typed, identical lines once."""
    return accident_data(spark, data_dir).trusted


def rule_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain-rule violation counts per yearly file, before identical lines are removed."""
    return clean.rule_validation_report(accident_data(spark, data_dir, stage=False).typed)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical lines removed and repeated ids / place-time keys kept, per yearly file."""
    return clean.duplicate_report(accident_data(spark, data_dir, stage=False).typed)


def cross_year_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident ids found on more than one trusted row."""
    return clean.cross_year_duplicate_ids(accident_data(spark, data_dir, stage=False).trusted)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analytics accident rows: identifying columns plus every engineered feature."""
    data = accident_data(spark, data_dir)
    cols = ANALYTICS_VIEW_BASE + FEATURE_COLUMNS + data.layout_flags + ["causa_acidente_agrupada"]
    return written(data.analytics.select(*cols), "analytics")


def segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per road segment with volume, victims and severity statistics."""
    return written(accident_data(spark, data_dir).segments, "segments")


def layout_token_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct layout tokens and the flag column each becomes."""
    return layout_tokens(accident_data(spark, data_dir, stage=False).trusted)


def rare_cause_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Causes below 0.5 % of rows, merged into ``Outros`` by the features."""
    data = accident_data(spark, data_dir, stage=False)
    return rare_causes(data.trusted, data.spec)


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, placeholders and cardinality of every trusted column."""
    return profiles.data_quality_profile(accident_data(spark, data_dir).trusted)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct counts per trusted column, for very large layers."""
    return profiles.approx_distinct_profile(accident_data(spark, data_dir, stage=False).trusted)


def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value frequencies of the categorical trusted columns."""
    return profiles.frequency_table(accident_data(spark, data_dir).trusted)


def place_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident counts by state, road and municipality."""
    return profiles.place_counts(accident_data(spark, data_dir, stage=False).trusted)


def calendar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident counts by year, month, hour and weekday."""
    return profiles.calendar_counts(accident_data(spark, data_dir, stage=False).trusted)


def publication_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per published version by months between accident and publication."""
    data = accident_data(spark, data_dir, stage=False)
    return profiles.publication_lag_profile(data.typed_with_batch, data.batches)


def monthly_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per month, published so far and expected once late reports are in."""
    data = accident_data(spark, data_dir, stage=False)
    return profiles.monthly_nowcast(data.typed_with_batch, data.batches)


def layer_structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of the trusted, analytics and segment layers against their expected columns."""
    data = accident_data(spark, data_dir)
    expected_analytics = TRUSTED_COLUMNS + FEATURE_COLUMNS + ["causa_acidente_agrupada"] + EXPECTED_LAYOUT_FLAGS
    return profiles.layer_structure(
        [
            ("trusted", data.trusted, TRUSTED_COLUMNS),
            ("analytics", data.analytics, expected_analytics),
            ("segments", data.segments, SEGMENT_COLUMNS),
        ]
    )
