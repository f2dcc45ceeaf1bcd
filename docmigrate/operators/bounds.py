"""Comparison of two figures within a stated bound."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Bound(NamedTuple):
    """How far two figures may lie apart: a fixed amount plus a share of the expected one."""

    absolute: float = 0.0
    relative: float = 0.0


def within(expected: Column, actual: Column, absolute: Column, relative: Column | None = None) -> Column:
    """True where the figures differ by no more than the bound; two nulls agree, one doesn't."""
    allowed = absolute if relative is None else absolute + relative * F.abs(expected)
    return F.coalesce(F.abs(expected - actual) <= allowed, expected.isNull() & actual.isNull())
