"""Factories for valid raw rows with per-test field overrides. All people and values are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tunemill.days import utc


def make_play(play_id: int | None, event_time: str, **overrides) -> dict:
    defaults = {
        "user_id": 1,
        "song_id": 1,
        "duration_played": 100,
        "arrived_at": utc(event_time),
    }
    return {"play_id": play_id, "played_at": utc(event_time), **defaults, **overrides}


def make_song(song_id: int, **overrides) -> dict:
    defaults = {
        "title": "Song",
        "artist_id": 1,
        "genre_id": 1,
        "duration": 200,
        "file_url": "s.mp3",
    }
    return {"song_id": song_id, **defaults, **overrides}


def make_user(user_id: int, snapshot: str | None = "2025-01-01", **overrides) -> dict:
    defaults = {
        "email": f"u{user_id}@example.test",
        "display_name": "User",
        "plan": "free",
    }
    snapshot_date = snapshot and date.fromisoformat(snapshot)
    return {"user_id": user_id, "snapshot_date": snapshot_date, **defaults, **overrides}


def make_payment(payment_id: int, event_time: str, **overrides) -> dict:
    defaults = {
        "user_id": 1,
        "amount": Decimal("9.90"),
        "plan": "solo",
        "duration_days": 30,
    }
    return {
        "payment_id": payment_id,
        "paid_at": utc(event_time),
        **defaults,
        **overrides,
    }


def make_like(like_id: int, event_time: str, **overrides) -> dict:
    return {
        "like_id": like_id,
        "liked_at": utc(event_time),
        "user_id": 1,
        "song_id": 1,
        **overrides,
    }


def make_impression(impression_id: int, event_time: str, **overrides) -> dict:
    defaults = {"ad_id": 1, "user_id": 1}
    return {
        "impression_id": impression_id,
        "shown_at": utc(event_time),
        **defaults,
        **overrides,
    }


def make_small_catalog() -> dict[str, list[dict]]:
    return {
        "songs": [make_song(1), make_song(2)],
        "artists": [{"artist_id": 1, "name": "Artist"}],
        "genres": [{"id": 1, "name": "pop"}],
        "ads": [{"ad_id": 1, "title": "Ad"}],
        "users": [make_user(1), make_user(2)],
    }
