"""Streaming jobs for likes and follows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemill.days import PROCESS_DATE
from tunemill.functions.numbers import all_positive
from tunemill.functions.text import trim_to_null
from tunemill.functions.times import (
    MICROS_PER_SECOND,
    day_of,
    micros_between,
    to_time_bucket,
)
from tunemill.operators.frames import cached, union_all
from tunemill.operators.upserts import append_distinct, refresh_changed_days
from tunemill.silver.events import check_follows
from tunemill.silver.store import as_rejected
from tunemill.sources import landed
from tunemill.sources.parquet import LANDED_FILES
from tunemill.sources.schemas import SOURCE_TABLES
from tunemill.storage.lake import Lake
from tunemill.storage.table import SOURCE_VERSION
from tunemill.streaming.job import StreamJob

# Attribution window: the maximum delay between a play and a like attributed to it.
ATTRIBUTION_SECONDS = 30 * 60

_USER_AND_SONG = ["user_id", "song_id"]
_ARTIST_AND_USER = ["artist_id", "user_id"]
_BUCKET = "bucket"


class LikeAttribution(StreamJob):
    """Attributes each like to the play that led to it, regardless of arrival order."""

    name = "like_attribution"
    inputs = ("likes", "play_history")

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.events = self.table("events")
        self.matches = self.table("matches")

    def prepare(self, likes: DataFrame, plays: DataFrame) -> DataFrame:
        """Union likes and plays into one stream where each row has either liked_at or played_at."""
        source = F.lower(trim_to_null("source")).alias("source")
        events = union_all(
            [
                likes.select(*_USER_AND_SONG, "liked_at"),
                plays.select(*_USER_AND_SONG, "played_at", source),
            ]
        ).withColumn(PROCESS_DATE, day_of(F.coalesce("liked_at", "played_at")))
        return events.filter(
            all_positive(*_USER_AND_SONG) & F.col(PROCESS_DATE).isNotNull()
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        append_distinct(self.events, batch_df)
        # A like just after midnight may be attributed to a play from the previous day.
        refresh_changed_days(
            self.matches, self.events, attribute_likes, reads_days=(-1, 0)
        )

    def result(self) -> DataFrame:
        return self.matches.read().drop(PROCESS_DATE)


class ArtistFollowers(StreamJob):
    """Counts distinct followers per artist from follow files as they land.

    Known (artist, user) pairs and counts are both partitioned by hash bucket. Each micro-batch
    reads only the buckets containing its pairs, appends the new pairs, and rewrites only the count
    buckets containing its artists. The number of `buckets` is fixed by the first write to a lake.
    """

    name = "artist_followers"
    inputs = (LANDED_FILES,)

    def __init__(self, lake: Lake, buckets: int = 64):
        super().__init__(lake)
        self.known_pairs = self.table("known_pairs", partition_by=_BUCKET)
        self.counts = self.table("counts", partition_by=_BUCKET)
        self.buckets = self.counts.notes().get("buckets", buckets)

    def prepare(self, files: DataFrame) -> DataFrame:
        return landed.parse_files(
            landed.filter_data_files(files, "follows"), SOURCE_TABLES["follows"]
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        records, unreadable = landed.unpack_files(batch_df, SOURCE_TABLES["follows"])
        follows = check_follows(records)
        batch_label = f"batch_{batch_id}"
        self.lake.quarantine(f"{self.name}_files").set_aside(
            as_rejected(unreadable), batch_label
        )
        self.lake.quarantine(self.name).set_aside(follows.rejected, batch_label)

        pairs = follows.rows.groupBy(_ARTIST_AND_USER).agg(
            F.min("followed_at").alias("first_followed_at"),
            F.max("followed_at").alias("last_followed_at"),
        )
        pairs = self._bucketed(pairs, *_ARTIST_AND_USER)
        version = self.known_pairs.version()
        with cached(pairs), cached(self._with_gains(pairs)) as deltas:
            # Commit the counts first, tagged with the known_pairs version they are based on. If the
            # job stops before the pairs are committed, the replayed batch is not double-counted.
            if self.counts.notes().get(SOURCE_VERSION) != version:
                self._add_to_counts(self._bucketed(deltas, "artist_id"), version)
            new_pairs = deltas.filter(F.col("followers") == 1)
            self.known_pairs.append(new_pairs.select(*_ARTIST_AND_USER, _BUCKET))

    def result(self) -> DataFrame:
        return self.counts.read().drop(_BUCKET)

    def _bucketed(self, df: DataFrame, *key_cols: str) -> DataFrame:
        return df.withColumn(_BUCKET, F.pmod(F.hash(*key_cols), F.lit(self.buckets)))

    def _with_gains(self, pairs: DataFrame) -> DataFrame:
        """Add a `followers` delta column: 1 for a new pair and 0 for a known one.

        The semi join lets a small batch filter the known pairs without shuffling them.
        """
        stored = self.known_pairs.read_or_empty(
            pairs.schema, self.known_pairs.partitions_of(pairs)
        )
        known = stored.select(_ARTIST_AND_USER).join(
            pairs, _ARTIST_AND_USER, "left_semi"
        )
        known = known.withColumn("followers", F.lit(0))
        return pairs.join(known, _ARTIST_AND_USER, "left").fillna(1, ["followers"])

    def _add_to_counts(self, deltas: DataFrame, version: int) -> None:
        partitions = self.counts.partitions_of(deltas)
        df = (
            union_all([deltas, self.counts.read(partitions)])
            if self.counts.exists()
            else deltas
        )
        counts = df.groupBy("artist_id", _BUCKET).agg(
            F.sum("followers").alias("followers"),
            F.min("first_followed_at").alias("first_followed_at"),
            F.max("last_followed_at").alias("last_followed_at"),
        )
        self.counts.replace(
            counts, partitions, {SOURCE_VERSION: version, "buckets": self.buckets}
        )


def attribute_likes(events: DataFrame) -> DataFrame:
    """As-of join each like to the user's latest play of the song, at most 30 minutes earlier.

    A range join would pair every like with every play. Instead, likes and plays are unioned and
    sorted within 30-minute time buckets, with each play also replicated into the next bucket.
    """
    likes = events.filter(F.col("liked_at").isNotNull()).select(
        *_USER_AND_SONG,
        "liked_at",
        to_time_bucket("liked_at", ATTRIBUTION_SECONDS).alias("slot"),
    )
    bucket = to_time_bucket("played_at", ATTRIBUTION_SECONDS)
    key_cols = [*_USER_AND_SONG, "slot"]
    plays = (
        events.filter(F.col("played_at").isNotNull())
        .withColumn("slot", F.explode(F.array(bucket, bucket + 1)))
        .join(likes, key_cols, "left_semi")
        .groupBy(*key_cols, "played_at")
        .agg(F.struct("played_at", F.min("source").alias("source")).alias("play"))
    )
    plays_first_window = Window.partitionBy(key_cols).orderBy(
        F.coalesce("liked_at", "played_at"), F.col("liked_at").isNotNull()
    )
    running_window = plays_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        union_all([likes, plays])
        .withColumn("play", F.last("play", ignorenulls=True).over(running_window))
        .filter(
            micros_between("play.played_at", "liked_at")
            <= ATTRIBUTION_SECONDS * MICROS_PER_SECOND
        )
        .select(
            *_USER_AND_SONG,
            "liked_at",
            "play.*",
            day_of("liked_at").alias(PROCESS_DATE),
        )
    )
