"""Rebuilding the stored layers, from raw lines to the priority list.

Each stage reads the layer that an earlier one wrote and writes its own, so a
stopped run resumes at any stage, and a stage that lacks its input says which one to
run first.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators import segments
from roadrisk.operators.clean import trusted_layer
from roadrisk.operators.features import DEFAULT_SPEC, FeatureSpec, build_features, rare_causes
from roadrisk.plans.clusters import SegmentClustering
from roadrisk.sources.layers import read_layer, stage, write_layer
from roadrisk.sources.tables import CORRUPT_LINE, read_raw_csv, read_reports
from roadrisk.streaming.trusted import run_folder

TRUSTED, ANALYTICS, SEGMENTS, CLUSTERS, PRIORITY = "trusted", "analytics", "trechos", "clusters", "prioridade"
FEATURE_SETTINGS, RARE_CAUSES = "atributos", "causas_raras"
MALFORMED = "linhas_malformadas"

# What each layer holds in place of accidents, deaths and total severity; None where it has no such column.
CONTROL_COLUMNS: dict[str, tuple[str | None, str | None, str | None]] = {
    TRUSTED: (None, "mortos", None),
    ANALYTICS: (None, "mortos", "indice_gravidade"),
    SEGMENTS: ("qtd_acidentes", "mortos", "indice_gravidade_total"),
    CLUSTERS: ("qtd_acidentes", None, "indice_gravidade_total"),
    PRIORITY: ("acidentes", "mortos", "ig_total"),
}


def _layer(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_layer(spark, os.path.join(root, name), produced_by=name)


def refresh_trusted(raw: DataFrame, root: str) -> None:
    """Clean and type raw lines into the trusted layer."""
    write_layer(trusted_layer(raw), os.path.join(root, TRUSTED))


def refresh_analytics(spark: SparkSession, root: str, spec: FeatureSpec = DEFAULT_SPEC) -> None:
    """The analytics layer, with its settings as JSON and the causes that it merges."""
    trusted = _layer(spark, root, TRUSTED)
    analytics, settings = build_features(trusted, spec)
    write_layer(rare_causes(trusted, spec), os.path.join(root, RARE_CAUSES))
    described = spark.createDataFrame([(json.dumps(settings, ensure_ascii=False),)], "configuracao string")
    write_layer(described, os.path.join(root, FEATURE_SETTINGS))
    write_layer(analytics, os.path.join(root, ANALYTICS))


def refresh_segments(spark: SparkSession, root: str) -> None:
    """One row per road segment."""
    write_layer(segments.segment_rollup(_layer(spark, root, ANALYTICS)), os.path.join(root, SEGMENTS))


def refresh_clusters(spark: SparkSession, root: str) -> None:
    """Segments labelled with their risk profile."""
    write_layer(SegmentClustering(_layer(spark, root, SEGMENTS)).clusters, os.path.join(root, CLUSTERS))


def refresh_priorities(spark: SparkSession, root: str) -> None:
    """Segments to act on first, taken from one computation of the segment profile."""
    profile = stage(segments.segment_profile(_layer(spark, root, ANALYTICS)), "segment-profile")
    write_layer(segments.priority_list(profile), os.path.join(root, PRIORITY))


def control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows, accidents, deaths and total severity of every written layer."""

    def total(name: str | None) -> Column:
        return (F.sum(name) if name else F.lit(None)).cast("bigint")

    rows = []
    for place, (name, (accidents, deaths, severity)) in enumerate(CONTROL_COLUMNS.items(), start=1):
        count = F.count(F.lit(1))
        rows.append(
            _layer(spark, root, name)
            .agg(
                count.alias("linhas"),
                (total(accidents) if accidents else count).alias("acidentes"),
                total(deaths).alias("mortos"),
                total(severity).alias("ig_total"),
            )
            .select(F.lit(place).alias("ordem"), F.lit(name).alias("camada"), "*")
        )
    out = rows[0]
    for row in rows[1:]:
        out = out.unionByName(row)
    return out


def refresh_all_layers(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Rebuild every stored layer under ``output`` in order and report its control totals."""
    root = output or run_folder(spark, "layers")
    refresh_trusted(read_reports(spark, data_dir), root)
    refresh_analytics(spark, root)
    refresh_segments(spark, root)
    refresh_clusters(spark, root)
    refresh_priorities(spark, root)
    return control_totals(spark, root)


def trusted_from_yearly_files(spark: SparkSession, files_by_year: Mapping[int, str | Sequence[str]], output: str) -> DataFrame:
    """The trusted layer from yearly CSV files; malformed lines are written aside with their year and text."""
    lines = stage(read_raw_csv(spark, files_by_year), "yearly-lines")
    malformed = lines.where(F.col(CORRUPT_LINE).isNotNull()).select("ano_arquivo", F.col(CORRUPT_LINE).alias("linha"))
    write_layer(malformed, os.path.join(output, MALFORMED))
    refresh_trusted(lines.where(F.col(CORRUPT_LINE).isNull()).drop(CORRUPT_LINE), output)
    return _layer(spark, output, TRUSTED)
