"""Severity, distribution and concentration reports over the analytics and segment layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators import profiles, segments, stats
from roadrisk.operators.ordered import top_k
from roadrisk.plans.data import AccidentData, accident_data
from roadrisk.schema import ANALYTICS_NUMERIC, TRUSTED_NUMERIC

SEGMENT_METRICS = ["qtd_acidentes", "indice_gravidade_total", "indice_gravidade_medio", "pct_acidentes_fatais"]


def severity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents, mean index and fatal share for each hour of the day."""
    return profiles.severity_by(accident_data(spark, data_dir).analytics, "hora")


def severity_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents, mean index and fatal share per shift, in day order."""
    return profiles.severity_by_shift(accident_data(spark, data_dir).analytics)


def severity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents, mean index and fatal share per calendar month."""
    return profiles.severity_by(accident_data(spark, data_dir).analytics, "mes")


def severity_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents, mean index and fatal share per ISO weekday."""
    return profiles.severity_by(accident_data(spark, data_dir).analytics, "dia_da_semana")


def severity_weekday_vs_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working days against weekends."""
    return profiles.severity_weekday_vs_weekend(accident_data(spark, data_dir).analytics)


def severity_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per severity class: count, fatal share and mean index."""
    return profiles.severity_class_profile(accident_data(spark, data_dir).analytics)


def target_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rarest severity class and overall fatal share."""
    return profiles.target_imbalance(accident_data(spark, data_dir).analytics)


def road_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of roads with at least 500 accidents, with two rankings."""
    return profiles.road_severity(accident_data(spark, data_dir).analytics)


def cause_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 grouped causes by mean severity among causes with at least 200 accidents."""
    return profiles.cause_severity(accident_data(spark, data_dir).analytics)


def cause_top_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 grouped causes by frequency."""
    return profiles.cause_top_by_frequency(accident_data(spark, data_dir).analytics)


def road_cause_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each grouped cause within each road."""
    return profiles.road_cause_mix(accident_data(spark, data_dir).analytics)


def fatal_factor_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of conditions with their fatal share against the average accident."""
    return profiles.fatal_combinations(accident_data(spark, data_dir).analytics)


def layout_token_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per layout flag: frequency, share, mean index and fatal share."""
    data = accident_data(spark, data_dir)
    return profiles.layout_token_severity(data.analytics, data.layout_flags)


def severity_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents, deaths, mean index and fatal share per macro-region."""
    data = accident_data(spark, data_dir)
    return profiles.severity_by_region(data.analytics, data.regions)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of the numeric trusted columns."""
    return stats.describe_numeric(accident_data(spark, data_dir).trusted, TRUSTED_NUMERIC)


def severity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank quantiles of the severity index."""
    return stats.severity_quantiles(accident_data(spark, data_dir).analytics)


def approx_severity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the severity index for very large layers."""
    return stats.approx_severity_quantiles(accident_data(spark, data_dir).analytics)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the numeric columns of both layers."""
    layers = {"trusted": TRUSTED_NUMERIC, "analytics": ANALYTICS_NUMERIC}
    # The analytics layer has the trusted layer's rows and columns, and more columns.
    return stats.correlation_matrix(accident_data(spark, data_dir).analytics, layers)


def redundant_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analytics column pairs with |r| >= 0.6."""
    corr = stats.correlation_matrix(accident_data(spark, data_dir).analytics, {"analytics": ANALYTICS_NUMERIC})
    return stats.redundant_pairs(corr)


def histogram_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of the raw numerics, the index and the segment metrics."""
    data = accident_data(spark, data_dir)
    return stats.histogram(
        [
            (data.trusted, TRUSTED_NUMERIC, 50),
            (data.analytics, ["indice_gravidade"], 60),
            (data.segments, SEGMENT_METRICS, 60),
        ]
    )


def boxplot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of the raw numerics, the index and the segment metrics."""
    data = accident_data(spark, data_dir)
    return stats.boxplot(
        [
            (data.trusted, TRUSTED_NUMERIC),
            (data.analytics, ["indice_gravidade"]),
            (data.segments.where(F.col("qtd_acidentes") > 1), SEGMENT_METRICS),
        ]
    )


def _crosstab(data: AccidentData, layers: tuple[str, ...] = ("trusted", "analytics")) -> DataFrame:
    specs = []
    if "trusted" in layers:
        specs.append(("trusted", data.trusted, profiles.TRUSTED_OUTCOME, profiles.TRUSTED_CONDITIONS))
    if "analytics" in layers:
        specs.append(("analytics", data.analytics, profiles.ANALYTICS_OUTCOME, profiles.ANALYTICS_CONDITIONS))
    return profiles.crosstab_share(specs)


def crosstab_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome share within each condition value, on both layers."""
    return _crosstab(accident_data(spark, data_dir))


def crosstab_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity-class shares per condition value as one wide row."""
    shares = _crosstab(accident_data(spark, data_dir), ("analytics",)).drop("camada")
    return profiles.crosstab_pivot(shares)


def worst_class_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition values ranked by their share of the worst severity class."""
    shares = _crosstab(accident_data(spark, data_dir), ("analytics",)).drop("camada")
    return profiles.worst_class_order(profiles.crosstab_pivot(shares))


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative share of severity held by the worst segments."""
    return stats.pareto_curve(accident_data(spark, data_dir).segments).drop("_s")


def worst_decile_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of severity held by the worst 10 % of segments."""
    return stats.worst_share(accident_data(spark, data_dir).segments, 0.10)


def top_severe_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 segments with the highest total severity."""
    seg = accident_data(spark, data_dir).segments.where(F.col("trecho").isNotNull())
    order = [F.col("indice_gravidade_total").desc_nulls_last(), F.col("trecho").asc()]
    return top_k(seg, order, 20).select(
        "posicao",
        "trecho",
        "uf",
        "br",
        "km_faixa",
        "qtd_acidentes",
        "mortos",
        "indice_gravidade_medio",
        "indice_gravidade_total",
        "pct_acidentes_fatais",
    )


def segment_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of segments with one accident and without deaths."""
    return stats.segment_sparsity(accident_data(spark, data_dir).segments)


def accidents_per_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct segments and accidents per segment."""
    return stats.accidents_per_segment(accident_data(spark, data_dir).analytics)


def secondary_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents that followed another one closely on the same road: candidates that faster clearing could prevent."""
    return segments.secondary_accidents(accident_data(spark, data_dir).trusted)
