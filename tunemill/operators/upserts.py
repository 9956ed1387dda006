"""Idempotent append, upsert and refresh operations on stored tables."""

from __future__ import annotations

from collections.abc import Callable, Container, Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.frames import cached, conform_to_schema, unchanged, union_all
from tunemill.operators.joins import Key, semi_join, anti_join
from tunemill.operators.ranking import keep_first, top_per_group
from tunemill.operators.sieves import find_duplicate_keys, split_by_bloom_filter
from tunemill.storage.scratch import materialize
from tunemill.storage.table import SOURCE_VERSION, Partition, Table

_ID_BLOCK_BITS = 10
MAX_BROADCAST_BLOCKS = 2_000_000


def find_candidate_matches(
    table: Table,
    batch: DataFrame,
    id_column: str,
    partitions: Container[Partition] | None = None,
    hold: Callable[[DataFrame], DataFrame] = unchanged,
) -> DataFrame:
    """Return the stored rows that may share a key with the batch, without shuffling the table.

    Ids increase over time, so filtering on the batch's id range skips most files. A few old ids can
    widen that range, so stored rows are also joined to the batch's blocks of 1024 ids, provided
    there are few enough blocks to broadcast. The key of a row with a null id includes its
    timestamp, so null ids are only searched for in partitions where the batch also has them.

    Each partition is read at most once. So is the batch, if `hold` materializes the small
    per-block summary.
    """
    row_id = F.col(id_column)
    block = F.shiftright(id_column, _ID_BLOCK_BITS)
    null_id_partition = F.when(row_id.isNull(), F.col(table.partition_by))
    block_summary = hold(
        batch.groupBy(
            block.alias("_block"), null_id_partition.alias("_with_nulls")
        ).agg(F.min(row_id).alias("_low"), F.max(row_id).alias("_high"))
    )
    min_id, max_id, block_count, batch_null_partitions = block_summary.agg(
        F.min("_low"), F.max("_high"), F.count("_block"), F.collect_set("_with_nulls")
    ).first()
    to_scan = {
        part for part in table.partitions() if partitions is None or part in partitions
    }
    null_partitions = to_scan.intersection(batch_null_partitions)
    in_range = row_id.between(min_id, max_id)
    candidates = table.read(to_scan - null_partitions).filter(in_range)
    candidates = candidates.unionByName(
        table.read(null_partitions).filter(in_range | row_id.isNull())
    )
    if block_count > MAX_BROADCAST_BLOCKS:
        return candidates
    joined = candidates.join(
        F.broadcast(block_summary.select("_block")), block == F.col("_block"), "left"
    )
    return joined.filter(F.col("_block").isNotNull() | row_id.isNull()).drop("_block")


def filter_new_rows(
    table: Table,
    batch: DataFrame,
    key: Key,
    hold: Callable[[DataFrame], DataFrame] = unchanged,
) -> DataFrame:
    """Return batch rows whose key is not in the partitioned table. `key[0]` names the id column."""
    if not table.has_rows():
        return batch
    return anti_join(
        batch, find_candidate_matches(table, batch, key[0], hold=hold), key
    )


def deduplicate_against_table(
    table: Table,
    batch: DataFrame,
    key: Key,
    order_by: Sequence[str],
    partitions_to_replace: Container[Partition],
) -> DataFrame:
    """Deduplicate a batch that will replace some partitions, against itself and the table.

    An existing row takes precedence in any partition; `order_by` ranks the others. A stored event
    is therefore never superseded, and reloading the same batch is idempotent. For rows with a
    unique key, only the key is shuffled.
    """
    target_partitions = {
        partition
        for partition in table.partitions()
        if partition in partitions_to_replace
    }
    if other_partitions := table.partitions() - target_partitions:
        stored = find_candidate_matches(table, batch, key[0], other_partitions)
        combined = batch.union(conform_to_schema(stored, batch.schema))
    else:
        combined = batch
    possible_duplicates, unique_rows = split_by_bloom_filter(
        batch, key, find_duplicate_keys(combined, key)
    )
    if other_partitions:
        possible_duplicates = anti_join(possible_duplicates, stored, key)
    return unique_rows.union(
        materialize(
            _deduplicate_prefer_stored(
                table, possible_duplicates, key, order_by, target_partitions
            )
        )
    )


def _deduplicate_prefer_stored(
    table: Table,
    batch: DataFrame,
    key: Key,
    order_by: Sequence[str],
    partitions: set[Partition],
) -> DataFrame:
    """Keep one row per key: the one stored in `partitions`, otherwise the first by `order_by`."""
    if not partitions:
        return top_per_group(batch, key, order_by, 1, "_first").select(batch.columns)
    match_columns = {term for term in (*key, *order_by) if isinstance(term, str)}
    fields = [field for field in batch.schema if field.name in match_columns]
    join_key = F.struct(*(F.col(field.name).cast(field.dataType) for field in fields))
    stored = table.read(partitions).select(join_key.alias("_stored"))
    joined = batch.join(stored, join_key == F.col("_stored"), "left")
    deduplicated = top_per_group(
        joined, key, [F.isnull("_stored"), *order_by], 1, "_first"
    )
    return deduplicated.select(batch.columns)


def append_distinct(table: Table, batch: DataFrame) -> int:
    """Append distinct new rows to a partitioned table, reading only the batch's partitions."""
    if not table.exists():
        return table.append(batch.distinct())
    stored = table.read(table.partitions_of(batch))
    return table.append(anti_join(batch.distinct(), stored, batch.columns))


def upsert_first(
    table: Table, batch: DataFrame, key: Key, order_by: Sequence[str]
) -> None:
    """Upsert the first row per key by `order_by` into a partitioned table, in any arrival order.

    New keys are appended. A partition is rewritten only if one of its rows is superseded. `key[0]`
    must name the id column, and the rest of the key may only use columns in `order_by`.
    """
    incoming = keep_first(batch, key, order_by)
    if not table.has_rows():
        table.append(incoming)
        return
    with cached(incoming):
        stored = materialize(_find_stored_matches(table, incoming, key, order_by))
        # Only rows whose key may be stored already are shuffled and ranked a second time.
        possible_matches, unmatched = split_by_bloom_filter(
            incoming, key, conform_to_schema(stored, batch.schema).select(*key)
        )
        with cached(
            _compute_upsert_changes(stored, possible_matches, key, order_by)
        ) as changes:
            superseded = changes.filter(~F.col("_is_new"))
            affected_partitions = table.partitions_of(superseded)
            retained = anti_join(table.read(affected_partitions), superseded, key)
            upserts = changes.filter("_is_new").select(batch.columns)
            table.replace(
                retained.unionByName(upserts).unionByName(unmatched),
                affected_partitions,
            )


def _find_stored_matches(
    table: Table, incoming: DataFrame, key: Key, order_by: Sequence[str]
) -> DataFrame:
    """Return the id, ordering and partition columns of stored rows that match an incoming key."""
    stored = find_candidate_matches(table, incoming, key[0]).select(
        key[0], *order_by, table.partition_by
    )
    return semi_join(stored, incoming, key, unique=True)


def _compute_upsert_changes(
    stored: DataFrame, incoming: DataFrame, key: Key, order_by: Sequence[str]
) -> DataFrame:
    """Return incoming rows that rank first for their key, and the stored rows they supersede."""
    candidates = union_all(
        [
            incoming.withColumn("_is_new", F.lit(True)),
            stored.withColumn("_is_new", F.lit(False)),
        ]
    )
    ranked = top_per_group(candidates, key, [*order_by, "_is_new"], 2, "_place")
    return ranked.filter(F.col("_is_new") == (F.col("_place") == 1))


def refresh_changed_days(
    target: Table,
    source: Table,
    compute: Callable[[DataFrame], DataFrame],
    reads_days: Iterable[int] = (0,),
) -> set[date]:
    """Recompute the daily partitions of `target` whose `source` input changed; return their dates.

    A target day depends on the source days at the offsets in `reads_days`. The source version is
    saved with the result, so if the job is interrupted between the source and target writes, the
    next call catches up.
    """
    offsets = [timedelta(days=offset) for offset in reads_days]
    version = source.version()
    changed_days = source.changed_since(target.notes().get(SOURCE_VERSION, 0))
    stale_days = {day - offset for day in changed_days for offset in offsets}
    if stale_days or not target.exists():
        recomputed = compute(
            source.read({day + offset for day in stale_days for offset in offsets})
        )
        recomputed = recomputed.filter(
            F.col(target.partition_by).cast("string").isin(*map(str, stale_days))
        )
        target.replace(recomputed, stale_days, {SOURCE_VERSION: version})
    return stale_days
