"""Validation rules that split raw rows into accepted and rejected rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.functions.text import has_text
from tunemill.operators.frames import unchanged
from tunemill.operators.joins import Key
from tunemill.operators.ranking import top_per_group

REJECT_REASON = "reject_reason"


class UniqueConstraint(NamedTuple):
    """A unique key for events, and the ordering columns that decide which duplicate to keep."""

    key: Key
    order: Sequence[str]


@dataclass(frozen=True)
class CleaningResult:
    """The result of cleaning one table.

    `checked` contains every raw row, unchanged, plus a reject_reason that is null if accepted.
    The cleaned table, `rows`, is built by deduplicating `candidates` on each of `uniques` in turn,
    then applying `finish` and the row-wise `derive`. The steps are separate so that a load can
    include stored events and avoid shuffling the derived columns.
    """

    checked: DataFrame
    candidates: DataFrame
    uniques: Sequence[UniqueConstraint] = ()
    finish: Callable[[DataFrame], DataFrame] = unchanged
    derive: Callable[[DataFrame], DataFrame] = unchanged

    @property
    def rows(self) -> DataFrame:
        return self.derive(self.finish(self.first_rows(self.candidates)))

    @property
    def accepted(self) -> DataFrame:
        return self.checked.filter(F.col(REJECT_REASON).isNull())

    @property
    def rejected(self) -> DataFrame:
        return self.checked.filter(F.col(REJECT_REASON).isNotNull())

    def first_rows(self, candidates: DataFrame) -> DataFrame:
        for key, order_by in self.uniques:
            candidates = top_per_group(candidates, key, order_by, 1, "_first").drop(
                "_first"
            )
        return candidates


def validate(
    raw: DataFrame, rules: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Return a pair of DataFrames: all rows with their reject_reason, and the accepted rows.

    `rules` maps each column name to a condition; a null result counts as a failure. The reason
    names the first column that failed, e.g. `invalid_user_id`.
    """
    reason = F.coalesce(
        *(
            reject_reason_unless(condition, f"invalid_{name}")
            for name, condition in rules.items()
        )
    )
    return raw.withColumn(REJECT_REASON, reason), raw.filter(
        reduce(and_, rules.values())
    )


def positive_rules(*columns: str) -> dict[str, Column]:
    return {name: F.col(name) > 0 for name in columns}


def non_negative_rules(*columns: str) -> dict[str, Column]:
    return {name: F.col(name) >= 0 for name in columns}


def not_blank_rules(*columns: str) -> dict[str, Column]:
    return {name: has_text(name) for name in columns}


def not_null_rules(*columns: str) -> dict[str, Column]:
    return {name: F.col(name).isNotNull() for name in columns}


def reject_reason_unless(condition: Column, reason: str) -> Column:
    return F.when(condition, None).otherwise(reason)
