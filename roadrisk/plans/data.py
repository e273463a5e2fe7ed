"""Lazy access to the accident layers derived from the source tables.

``AccidentData`` builds each layer from the raw reports on first use and keeps
the DataFrame (not the rows) so that one report reuses one plan.  With
``stage=True`` the trusted layer is written once to the shared checkpoint folder
and every later layer starts from those files: later actions do not replay the
clean-and-deduplicate shuffle, and a lost executor only loses work since then.
Later reports in the same process reuse the staged files for as long as the
source table is unchanged (same size, file count and modification time).
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roadrisk.operators.clean import trusted_layer, typed_reports
from roadrisk.operators.features import DEFAULT_SPEC, FeatureSpec, build_features, discover_layout_flags
from roadrisk.operators.segments import road_profile, segment_profile, segment_rollup
from roadrisk.sources.layers import checkpoint_root, exists, fingerprint, stage_path, write_layer
from roadrisk.sources.tables import REPORTS, read_batches, read_regions, read_reports, table_path

# Trusted layers already staged in this process, by session, source folder and
# source fingerprint; a changed or missing input or staged folder means a rebuild.
_STAGED_TRUSTED: dict[tuple, str] = {}


def layer_root(spark: SparkSession, name: str) -> str:
    """Where the reports keep the versions of a layer, under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "roadrisk-layers", name)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the newest version of a layer and return what was written."""
    return df.sparkSession.read.parquet(write_layer(df, layer_root(df.sparkSession, name)))


class AccidentData:
    """The raw tables of one data folder and the layers derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str, spec: FeatureSpec = DEFAULT_SPEC, stage: bool = True, many: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.spec = spec
        self.stage = stage
        self.many = many

    def _kept(self, df: DataFrame, label: str) -> DataFrame:
        """A derived layer, written once if many reports are to read it."""
        return self.spark.read.parquet(stage_path(df, label)) if self.many else df

    @cached_property
    def raw(self) -> DataFrame:
        return read_reports(self.spark, self.data_dir)

    @cached_property
    def batches(self) -> DataFrame:
        return read_batches(self.spark, self.data_dir)

    @cached_property
    def regions(self) -> DataFrame:
        return read_regions(self.spark, self.data_dir)

    @cached_property
    def typed(self) -> DataFrame:
        """Cleaned and typed lines, before identical lines are removed."""
        return typed_reports(self.raw)

    @cached_property
    def typed_with_batch(self) -> DataFrame:
        return typed_reports(self.raw, extra=["lote_id"])

    @cached_property
    def trusted(self) -> DataFrame:
        """The trusted layer; staged once per unchanged source and reused by later reports."""
        if not self.stage:
            return trusted_layer(self.raw)
        key = (id(self.spark), self.data_dir, fingerprint(self.spark, table_path(self.data_dir, REPORTS)))
        path = _STAGED_TRUSTED.get(key)
        if path is None or not exists(self.spark, path):
            path = write_layer(trusted_layer(self.raw), layer_root(self.spark, "trusted"))
            _STAGED_TRUSTED[key] = path
        return self.spark.read.parquet(path)

    @cached_property
    def layout_flags(self) -> list[str]:
        return discover_layout_flags(self.trusted, self.spec)

    @cached_property
    def analytics_and_meta(self) -> tuple[DataFrame, dict]:
        analytics, meta = build_features(self.trusted, self.spec, self.layout_flags)
        return self._kept(analytics, "analytics"), meta

    @property
    def analytics(self) -> DataFrame:
        return self.analytics_and_meta[0]

    @property
    def feature_meta(self) -> dict:
        return self.analytics_and_meta[1]

    @cached_property
    def segments(self) -> DataFrame:
        return self._kept(segment_rollup(self.analytics), "segments")

    @cached_property
    def segment_profile(self) -> DataFrame:
        return segment_profile(self.analytics)

    @cached_property
    def roads(self) -> DataFrame:
        return road_profile(self.analytics)


_SHARED: dict[tuple[int, str], AccidentData] = {}


def accident_data(spark: SparkSession, data_dir: str, stage: bool = True) -> AccidentData:
    """The layers of a data folder; inside :func:`shared_layers` every report reuses one set."""
    found = _SHARED.get((id(spark), data_dir))
    return found if found is not None else AccidentData(spark, data_dir, stage=stage)


@contextmanager
def shared_layers(spark: SparkSession, data_dir: str) -> Iterator[AccidentData]:
    """Let every report built inside the block share one staged trusted layer and its derived layers.

    A job that writes many reports cleans and de-duplicates the raw lines once
    instead of once per report, and derives the analytics and segment layers once.
    """
    key = (id(spark), data_dir)
    data = AccidentData(spark, data_dir, many=True)
    _SHARED[key] = data
    try:
        yield data
    finally:
        _SHARED.pop(key, None)
