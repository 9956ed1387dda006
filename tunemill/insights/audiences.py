"""Listening, retention and advertising reports based on user dimension history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.functions.numbers import count_or_zero, percent
from tunemill.functions.times import day_of, to_month_index, month_of
from tunemill.operators.history import join_as_of
from tunemill.operators.joins import lookup_join

UNKNOWN = "unknown"
PAID_PLAN = "premium"


def aggregate_plays_by_plan(plays: DataFrame, user_history: DataFrame) -> DataFrame:
    """Aggregate plays by month and by the user's plan and country as of the play date."""
    user_days = plays.groupBy("user_id", day_of("played_at").alias("day")).agg(
        F.count("*").alias("plays"),
        F.sum("duration_played").alias("seconds"),
        F.count_if("is_skipped").alias("skips"),
    )
    return (
        join_as_of(user_days, user_history, "user_id", "day", ["plan", "country"])
        .fillna(UNKNOWN, ["plan", "country"])
        .groupBy(F.trunc("day", "month").alias("month_start"), "plan", "country")
        .agg(
            F.sum("plays").alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
            F.sum("seconds").alias("total_duration"),
            (F.sum("skips") / F.sum("plays")).alias("skip_rate"),
        )
    )


def compute_cohort_retention(plays: DataFrame, user_history: DataFrame) -> DataFrame:
    """Compute the share of each cohort with plays in its sign-up month and each later month."""
    user_cohorts = user_history.groupBy("user_id").agg(
        month_of(F.min_by("registration_date", "effective_date")).alias("cohort_month")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    active_counts = (
        plays.select("user_id", month_of("played_at").alias("month"))
        .distinct()
        .join(user_cohorts, "user_id")
        .withColumn(
            "months_since", to_month_index("month") - to_month_index("cohort_month")
        )
        .filter(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_users"))
    )
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def build_campaign_report(
    ads: DataFrame, impressions: DataFrame, user_history: DataFrame
) -> DataFrame:
    """Report each ad's reach, clicks, and impressions outside its dates or to premium users."""

    def sum_impressions_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("shown")))

    day = F.col("day")
    daily_impressions = impressions.groupBy(
        "ad_id", "user_id", day_of("shown_at").alias("day")
    ).agg(F.count("*").alias("shown"), F.count_if("is_clicked").alias("clicks"))
    with_ad_dates = lookup_join(
        daily_impressions, ads.select("ad_id", "start_date", "end_date"), "ad_id"
    )
    viewer_totals = (
        join_as_of(with_ad_dates, user_history, "user_id", "day", ["plan"])
        .groupBy("ad_id", "user_id")
        .agg(
            F.sum("shown").alias("shown"),
            F.sum("clicks").alias("clicks"),
            sum_impressions_if(
                (day < F.col("start_date")) | (day > F.col("end_date"))
            ).alias("outside"),
            sum_impressions_if(F.col("plan") == PAID_PLAN).alias("premium"),
        )
    )
    metrics = {
        "impressions": F.sum("shown"),
        "click_count": F.sum("clicks"),
        "reach": F.count("*"),
        "max_frequency": F.max("shown"),
        "outside_dates": F.sum("outside"),
        "to_premium": F.sum("premium"),
    }
    ad_totals = viewer_totals.groupBy("ad_id").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    return ads.join(ad_totals, "ad_id", "left").select(
        "ad_id",
        "sponsor",
        *(count_or_zero(name).alias(name) for name in metrics),
        percent(F.col("click_count"), F.col("impressions")).alias("ctr"),
    )
