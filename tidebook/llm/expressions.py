"""Helpers for operators that are built from Spark's array functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside array functions Spark re-evaluates every reference."""
    return F.transform(F.array(value), lambda x: body(x))[0]
