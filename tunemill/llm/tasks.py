"""Helpers for running NumPy and Arrow code on bounded-size batches inside Spark tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from tunemill.llm.columns import sanitize_text

SLICE_BYTES = 2 << 20
_ROWS_PER_BATCH = 4096


def map_texts(
    text: Column | str,
    make_map_fn: Callable[[], Callable[[pa.Array], Iterable]],
    return_type: str,
) -> Column:
    """Map each text to a value of `return_type`, treating null as empty.

    Each task calls `make_map_fn` once and applies the returned function to slices of about
    `SLICE_BYTES`. Texts are never split: one that exceeds that size starts a new slice.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        map_fn = make_map_fn()
        for batch in batches:
            for texts in _iter_slices(batch):
                yield pa.array(map_fn(texts), arrow_type)
            _release_freed_memory()

    return F.arrow_udf(process_batches, data_type)(sanitize_text(text))


def _release_freed_memory() -> None:
    """Return freed memory to the OS, so that reused workers don't stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    for start, stop in pairwise(find_run_boundaries(end_offsets // SLICE_BYTES)):
        yield texts[start:stop]


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array's length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def map_tiles(
    df: DataFrame,
    map_fn: Callable[[SimpleNamespace], Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    """Apply `map_fn` to each `tile` group, passed as one NumPy array per column, to produce rows.

    Unlike `applyInArrow`, this passes many tiles in one Arrow batch, which matters when most have
    two or three rows. Each tile is sorted by `id`, so the output is deterministic when a task is
    retried after executor loss. The caller must bound the tile size.
    """
    schema = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches):
        results = (
            row for tile in _iter_groups(batches, "tile") for row in map_fn(tile)
        )
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)
        _release_freed_memory()

    return (
        df.repartition("tile")
        .sortWithinPartitions("tile", "id")
        .mapInArrow(process_batches, schema)
    )


def _iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[SimpleNamespace]:
    group: dict[str, np.ndarray] = {}
    for batch in batches:
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        columns |= {
            name: np.concatenate([values, columns[name]])
            for name, values in group.items()
        }
        for start, stop in pairwise(find_run_boundaries(columns[key]).tolist()):
            group = {name: values[start:stop] for name, values in columns.items()}
            # Buffer the last group, since it may continue in the next batch.
            if stop < len(columns[key]):
                yield SimpleNamespace(**group)
    if group:
        yield SimpleNamespace(**group)
