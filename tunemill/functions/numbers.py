"""Numeric predicates, null defaults and ratios whose results don't depend on row order."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

BASIS_POINTS = 10_000


def all_positive(*col_names: str) -> Column:
    return reduce(and_, (F.col(name) > 0 for name in col_names))


def fill_null(value: Column | str, default: object) -> Column:
    return F.coalesce(value, F.lit(default))


def count_or_zero(value: Column | str) -> Column:
    return fill_null(value, 0).cast("long")


def round_to_four_decimals(value: Column) -> Column:
    """Round half-even after scaling in doubles; `round` and `bround` break some ties differently."""
    return F.rint(value * BASIS_POINTS) / BASIS_POINTS


def mean_rate(rate_col: str, rounded: bool = False) -> Column:
    """Average four-decimal rates, summing them as integers so the result is deterministic."""
    mean_bps = F.sum(F.rint(F.col(rate_col) * BASIS_POINTS).cast("long")) / F.count(
        rate_col
    )
    return (F.rint(mean_bps) if rounded else mean_bps) / BASIS_POINTS


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null if `denominator` is null or zero."""
    return F.try_divide(numerator.cast("double") * 100, denominator.cast("double"))


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded half-even to two decimals.

    Dividing only once before rounding keeps ties exact.
    """
    return F.rint(numerator * BASIS_POINTS / denominator) / 100


def assign_tier(rank: Column, tiers: Mapping[int, object], default: object) -> Column:
    """Return the value of the first tier whose maximum rank is at least `rank`, or `default`."""
    matches = (
        F.when(rank <= max_rank, value) for max_rank, value in sorted(tiers.items())
    )
    return F.coalesce(*matches, F.lit(default))
