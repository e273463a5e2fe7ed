"""Readers and writers of the accident tables and the derived layers."""

from roadrisk.sources.tables import (
    read_batches,
    read_raw_csv,
    read_regions,
    read_reports,
    table_path,
)
from roadrisk.sources.layers import read_layer, stage, write_layer

__all__ = [
    "read_batches",
    "read_raw_csv",
    "read_regions",
    "read_reports",
    "table_path",
    "read_layer",
    "stage",
    "write_layer",
]
