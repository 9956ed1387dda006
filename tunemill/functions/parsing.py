"""Strict parsing of raw text from landed files. Malformed values become null instead of raising."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    StructType,
    TimestampType,
)

from tunemill.functions.times import day_of

_END_SENTINEL = uuid.uuid4().hex
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[ T]\d{2}:\d{2}:\d{2}(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"
_NO_SECONDS_PATTERN = rf"({_DATE_PATTERN}[ T]\d{{2}}:\d{{2}})(?!:)"


def parse_time(text: Column) -> Column:
    """Parse an ISO timestamp with a space or T separator, assuming UTC if it has no offset.

    A plain cast would also accept "2025" or "12:30", and would use the session time zone.
    """
    text = F.regexp_replace(text, _NO_SECONDS_PATTERN, "$1:00")
    with_offset = (
        F.when(
            text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
        )
        .when(
            text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"), F.concat(text, F.lit("Z"))
        )
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_offset.try_cast(TimestampType())


def parse_as(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, BooleanType):
        return F.when(text.isin("true", "false"), text == "true")
    if isinstance(data_type, TimestampType):
        return parse_time(text)
    if isinstance(data_type, DateType):
        return day_of(parse_time(text))
    return text.try_cast(data_type)


def parse_json_strict(text: Column, data_type: StructType | ArrayType) -> Column:
    """Parse `text` if it is exactly one JSON object (or array of objects), otherwise return null.

    `from_json` ignores trailing content after the first value. Parsing `[text,sentinel]` forces it
    to read the whole input: the random sentinel is the second element only if there is no trailing
    content. The struct's first field must be able to hold a string.
    """
    is_array = isinstance(data_type, ArrayType)
    sentinel = {
        (data_type.elementType if is_array else data_type).names[0]: _END_SENTINEL
    }
    wrapped = F.from_json(
        F.concat(
            F.lit("["),
            text,
            F.lit(f",{json.dumps([sentinel] if is_array else sentinel)}]"),
        ),
        ArrayType(data_type),
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )

    def ends_with_sentinel(elements: Column) -> Column:
        return (F.size(elements) == 2) & F.to_json(F.get(elements, 1)).contains(
            _END_SENTINEL
        )

    return F.get(null_unless(wrapped, ends_with_sentinel), 0)


def null_unless(value: Column, condition: Callable[[Column], Column]) -> Column:
    """Return `value` if `condition(value)` is true, otherwise null, evaluating `value` only once."""
    return F.get(F.filter(F.array(value), condition), 0)
