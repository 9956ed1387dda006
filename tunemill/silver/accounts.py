"""Cleaning rules for users, profiles and subscriptions.

Users and profiles arrive as dated snapshots. Each snapshot is cleaned independently, so the same
code handles either the latest snapshot or the full history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.numbers import fill_null
from tunemill.functions.text import lower_or_default, title_case, trimmed
from tunemill.operators.ranking import keep_first, keep_latest
from tunemill.silver.checks import (
    CleaningResult,
    positive_rules,
    not_blank_rules,
    not_null_rules,
    validate,
)
from tunemill.sources.schemas import SNAPSHOT_DATE


def clean_users(raw: DataFrame, run_time: datetime) -> CleaningResult:
    """Keep the latest valid record per user, then the lowest user_id per email address."""
    checked, accepted = validate(
        raw, positive_rules("user_id") | not_blank_rules("email", "display_name")
    )
    users = accepted.select(
        "user_id",
        F.lower(trimmed("email")).alias("email"),
        trimmed("display_name").alias("display_name"),
        lower_or_default("role", "user").alias("role"),
        lower_or_default("plan", "free").alias("plan"),
        fill_null("is_active", True).alias("is_active"),
        fill_null("created_at", run_time).alias("created_at"),
        "updated_at",
        "last_login_at",
        SNAPSHOT_DATE,
    )
    latest_per_id = keep_latest(users, ["user_id", SNAPSHOT_DATE], "updated_at")
    return CleaningResult(
        checked, keep_first(latest_per_id, ["email", SNAPSHOT_DATE], ["user_id"])
    )


def clean_user_profiles(raw: DataFrame, run_time: datetime) -> CleaningResult:
    """Keep the latest valid record per profile, then the lowest profile_id per user."""
    checked, accepted = validate(raw, positive_rules("profile_id", "user_id"))
    profiles = accepted.select(
        "profile_id",
        "user_id",
        trimmed("avatar_url").alias("avatar_url"),
        trimmed("bio").alias("bio"),
        title_case("country").alias("country"),
        "date_of_birth",
        title_case("gender").alias("gender"),
        fill_null("created_at", run_time).alias("created_at"),
        "updated_at",
        SNAPSHOT_DATE,
    )
    latest_per_id = keep_latest(profiles, ["profile_id", SNAPSHOT_DATE], "updated_at")
    return CleaningResult(
        checked, keep_first(latest_per_id, ["user_id", SNAPSHOT_DATE], ["profile_id"])
    )


def clean_subscriptions(raw: DataFrame, run_time: datetime) -> CleaningResult:
    """Keep the last created record per subscription. start_date is required, end_date optional."""
    checked, accepted = validate(
        raw,
        positive_rules("subscription_id", "user_id")
        | not_blank_rules("plan")
        | not_null_rules("start_date"),
    )
    subscriptions = accepted.select(
        "subscription_id",
        "user_id",
        F.lower(trimmed("plan")).alias("plan"),
        "start_date",
        "end_date",
        lower_or_default("status", "active").alias("status"),
        fill_null("created_at", run_time).alias("created_at"),
    )
    return CleaningResult(
        checked, keep_latest(subscriptions, ["subscription_id"], "created_at")
    )


def with_profiles(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add country and gender to each user from their profile in the same snapshot."""
    join_key = ["user_id", SNAPSHOT_DATE]
    return users.join(profiles.select(*join_key, "country", "gender"), join_key, "left")
