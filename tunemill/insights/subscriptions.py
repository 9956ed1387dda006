"""Reconcile subscriptions with payments and merge them into continuous periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.times import SECONDS_PER_DAY, add_seconds
from tunemill.operators.joins import lookup_join
from tunemill.operators.ordered import sliced, with_earlier_max, with_running_sum

_OPEN_END_SENTINEL = 2**63 - 1


def reconcile_payments(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Check whether each successful payment started a subscription of the purchased duration."""
    duration_seconds = F.col("duration_days") * SECONDS_PER_DAY
    successful_payments = payments.filter(F.col("status") == "success").select(
        "payment_id",
        "user_id",
        "plan",
        F.col("paid_at").alias("start_date"),
        add_seconds("paid_at", duration_seconds).alias("end_date"),
    )
    start_keys = ["user_id", "plan", "start_date"]
    for match_col, join_keys in {
        "started": start_keys,
        "exact": [*start_keys, "end_date"],
    }.items():
        first_match = subscriptions.groupBy(join_keys).agg(
            F.min("subscription_id").alias(match_col)
        )
        successful_payments = lookup_join(successful_payments, first_match, join_keys)
    outcome = (
        F.when(F.col("exact").isNotNull(), "ok")
        .when(F.col("started").isNotNull(), "wrong_end")
        .otherwise("missing")
    )
    return successful_payments.select(
        "payment_id",
        "user_id",
        F.col("end_date").alias("expected_end"),
        F.coalesce("exact", "started").alias("subscription_id"),
        outcome.alias("outcome"),
    )


def merge_subscription_periods(subscriptions: DataFrame) -> DataFrame:
    """Merge each user's overlapping or adjacent subscriptions. A null end date means open-ended.

    Uses gaps and islands: in start order, a subscription begins a new period if it starts after
    all earlier ones have ended.
    """
    start, end = F.col("start"), F.col("end")
    intervals = subscriptions.filter(F.col("status") != "cancelled").select(
        "user_id",
        F.unix_micros("start_date").alias("start"),
        F.coalesce(F.unix_micros("end_date"), F.lit(_OPEN_END_SENTINEL)).alias("end"),
    )
    intervals_by_start = (
        intervals.filter(end > start)
        .groupBy("user_id", "start")
        .agg(F.max("end").alias("end"), F.count("*").alias("subscriptions"))
    )
    group_keys = ["user_id"]
    with_coverage = with_earlier_max(
        sliced(intervals_by_start, group_keys, ["start"]),
        group_keys,
        end,
        "covered_until",
    )
    new_period_flag = F.when(start <= F.col("covered_until"), 0).otherwise(1)
    return (
        with_running_sum(with_coverage, group_keys, new_period_flag, "period_no")
        .groupBy("user_id", F.col("period_no").cast("int").alias("period_no"))
        .agg(
            F.timestamp_micros(F.min(start)).alias("period_start"),
            F.timestamp_micros(
                F.when(F.max(end) != _OPEN_END_SENTINEL, F.max(end))
            ).alias("period_end"),
            F.sum("subscriptions").alias("subscription_count"),
        )
    )
