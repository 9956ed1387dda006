"""Clean payments, likes, follows and ad impressions. Deduplication keeps the first event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.days import PROCESS_DATE
from tunemill.functions.numbers import fill_null
from tunemill.functions.text import lower_or_default, trimmed, upper_or_default
from tunemill.functions.times import day_of
from tunemill.silver.checks import (
    CleaningResult,
    UniqueConstraint,
    positive_rules,
    not_blank_rules,
    non_negative_rules,
    not_null_rules,
    validate,
)
from tunemill.sources.schemas import SOURCE_TABLES

IMPRESSION_KEY = ("impression_id",)
IMPRESSION_ORDER = ("shown_at", "ad_id", "user_id", "is_clicked")


def clean_payments(raw: DataFrame) -> CleaningResult:
    """Clean payments to one row per ID. Currency defaults to VND and status to success."""
    checked_df, valid_df = validate(
        raw,
        positive_rules("payment_id", "user_id", "duration_days")
        | non_negative_rules("amount")
        | not_blank_rules("plan")
        | not_null_rules("paid_at"),
    )
    payments = valid_df.select(
        "payment_id",
        "user_id",
        F.col("amount").cast("double"),
        upper_or_default("currency", "VND").alias("currency"),
        F.lower(trimmed("plan")).alias("plan"),
        F.col("duration_days").cast("long"),
        lower_or_default("status", "success").alias("status"),
        "paid_at",
        trimmed("note").alias("note"),
        day_of("paid_at").alias(PROCESS_DATE),
    )
    tiebreakers = [
        name for name in payments.columns if name not in ("payment_id", "paid_at")
    ]
    return CleaningResult(
        checked_df,
        payments,
        [UniqueConstraint(["payment_id"], ["paid_at", *tiebreakers])],
    )


def clean_ad_impressions(raw: DataFrame) -> CleaningResult:
    """Clean ad impressions to one row per ID, preferring the unclicked row if otherwise equal."""
    checked_df, valid_df = validate(
        raw,
        positive_rules("impression_id", "ad_id", "user_id")
        | not_null_rules("shown_at"),
    )
    impressions = valid_df.select(
        "impression_id",
        "ad_id",
        "user_id",
        "shown_at",
        fill_null("is_clicked", False).alias("is_clicked"),
        day_of("shown_at").alias(PROCESS_DATE),
    )
    return CleaningResult(
        checked_df, impressions, [UniqueConstraint(IMPRESSION_KEY, IMPRESSION_ORDER)]
    )


def clean_likes(raw: DataFrame) -> CleaningResult:
    """Keep the first like per user and song, even if duplicates have different IDs."""
    has_event_time = F.col("liked_at").isNotNull()
    return _deduplicate_reactions(raw, "likes", "like_id", "song_id", has_event_time)


def clean_follows(raw: DataFrame) -> CleaningResult:
    """Keep the first follow per user and artist, even if duplicates have different IDs."""
    return _deduplicate_reactions(
        raw, "follows", "follow_id", "artist_id", _has_follow_time(raw)
    )


def check_follows(raw: DataFrame) -> CleaningResult:
    """Validate follows but keep duplicates."""
    id_rules = positive_rules("follow_id", "user_id", "artist_id")
    return CleaningResult(
        *validate(raw, id_rules | {"followed_at": _has_follow_time(raw)})
    )


def _has_follow_time(raw: DataFrame) -> Column:
    """Check that `followed_at` is present. Landed follows pass even if it cannot be parsed."""
    is_landed = "landed_text" in raw.columns
    return F.col("landed_text.followed_at" if is_landed else "followed_at").isNotNull()


def _deduplicate_reactions(
    raw: DataFrame,
    table_name: str,
    id_col: str,
    target_col: str,
    has_event_time: Column,
) -> CleaningResult:
    """Deduplicate by event ID, then keep each user's first reaction to a song or artist."""
    table = SOURCE_TABLES[table_name]
    natural_key = ["user_id", target_col]
    checked_df, valid_df = validate(
        raw, positive_rules(id_col, *natural_key) | {table.event_time: has_event_time}
    )
    reactions = valid_df.select(
        id_col,
        *natural_key,
        table.event_time,
        day_of(table.filing_time(raw)).alias(PROCESS_DATE),
    )
    id_constraint = UniqueConstraint(
        [id_col], [*natural_key, table.event_time, PROCESS_DATE]
    )
    return CleaningResult(
        checked_df,
        reactions,
        [id_constraint, UniqueConstraint(natural_key, [table.event_time, id_col])],
    )
