"""Jobs that write a whole family of reports or a trained model in one run.

Every report of a job shares one staged trusted layer (see
:func:`roadrisk.plans.data.shared_layers`), so the raw lines are cleaned and
de-duplicated once per job.  Reports are written as Parquet under the output
folder, one sub-folder per report; the job returns an index with one row per
report: its name, its row count and where it was written.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.plans import analysis, etl, priority
from roadrisk.plans import risk as risk_plan
from roadrisk.plans.data import shared_layers
from roadrisk.sources.layers import write_layer
from roadrisk.streaming.trusted import run_folder

Report = Callable[[SparkSession, str], DataFrame]

TRUSTED_REPORTS: dict[str, Report] = {
    "estrutura": etl.layer_structure_check,
    "validacao": etl.rule_validation_report,
    "duplicados": etl.duplicate_report,
    "qualidade": etl.data_quality_profile,
    "frequencias": etl.frequency_table,
    "estatisticas": analysis.describe_numeric,
    "histogramas": analysis.histogram_numeric,
    "boxplots": analysis.boxplot_summary,
    "contagens_local": etl.place_counts,
    "contagens_calendario": etl.calendar_counts,
    "crosstab": analysis.crosstab_share,
    "correlacoes": analysis.correlation_matrix,
}

ANALYTICS_REPORTS: dict[str, Report] = {
    "gravidade_hora": analysis.severity_by_hour,
    "gravidade_turno": analysis.severity_by_shift,
    "gravidade_mes": analysis.severity_by_month,
    "gravidade_dia_semana": analysis.severity_by_weekday,
    "fim_de_semana": analysis.severity_weekday_vs_weekend,
    "classes": analysis.severity_class_profile,
    "desbalanceamento": analysis.target_imbalance,
    "quantis": analysis.severity_quantiles,
    "rodovias": analysis.road_severity,
    "regioes": analysis.severity_by_region,
    "causas_gravidade": analysis.cause_severity,
    "causas_frequencia": analysis.cause_top_by_frequency,
    "tracado": analysis.layout_token_severity,
    "crosstab_classes": analysis.crosstab_pivot,
    "pior_classe": analysis.worst_class_order,
    "pareto": analysis.pareto_curve,
    "pior_decil": analysis.worst_decile_share,
    "top_trechos": analysis.top_severe_segments,
    "esparsidade": analysis.segment_sparsity,
    "acidentes_por_trecho": analysis.accidents_per_segment_summary,
    "redundancia": analysis.redundant_feature_pairs,
    "perfil_rodovias": priority.road_profile,
}


def write_reports(spark: SparkSession, data_dir: str, reports: dict[str, Report], output: str) -> DataFrame:
    """Compute and write every report on one shared set of layers; return the report index."""
    index = []
    with shared_layers(spark, data_dir):
        for name, build in reports.items():
            path = write_layer(build(spark, data_dir), os.path.join(output, name))
            index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "relatorio string, linhas bigint, caminho string")


def profile_trusted(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Structure, quality, frequencies, statistics, distributions, counts, cross-tabs and correlations."""
    return write_reports(spark, data_dir, TRUSTED_REPORTS, output or run_folder(spark, "profile-trusted"))


def profile_analytics(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Severity by time, place, cause and layout, concentration curves and redundancy checks."""
    return write_reports(spark, data_dir, ANALYTICS_REPORTS, output or run_folder(spark, "profile-analytics"))


def segment_risk_model(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Compare the learners on unseen roads, refit the chosen one, write predictions and model.

    Returns the comparison table with the folder of the saved model and
    predictions on the chosen row.
    """
    output = output or run_folder(spark, "segment-risk-model")
    with shared_layers(spark, data_dir):
        run = risk_plan.segment_risk(spark, data_dir)
        best = next(r for r in run.comparison if r["melhor"])
        run.chosen = best
        risk_plan.write_risk_model(run, output)
        table = risk_plan.risk_model_comparison(spark, data_dir, output)
    chosen = (F.col("variante") == best["variante"]) & (F.col("algoritmo") == best["algoritmo"])
    return table.withColumn("escolhido", chosen).withColumn("caminho", F.when(chosen, F.lit(output)))
