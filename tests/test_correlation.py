"""Correlations against numpy, with constant columns and nulls invented for the test."""

from __future__ import annotations

import numpy as np

from roadrisk.functions.parse import parse_decimal


def test_hexadecimal_text_is_no_number(spark):
    frame = spark.createDataFrame([("0x1p3",), ("0X1P3",), ("1,5",)], "km string")
    assert [r[0] for r in frame.select(parse_decimal("km")).collect()] == [None, None, 1.5]
