"""Generate a small dataset of edge cases.

All names, addresses, password hashes and corrupt files are synthetic test data. Values are sampled
from short lists, so duplicate keys and sort ties occur far more often than in real data.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StructField,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tunemill.days import utc
from tunemill.sources.schemas import SOURCE_TABLES

TYPED_ROW_COUNTS = {
    "play_history": 4000,
    "ad_impressions": 600,
    "likes": 600,
    "payments": 500,
    "songs": 200,
    "artists": 40,
    "albums": 40,
    "genres": 25,
    "ads": 25,
    "users": 300,
    "user_profiles": 300,
}
LANDING_ROW_COUNTS = {
    "follows": 200,
    "subscriptions": 700,
    "playlists": 150,
    "playlist_songs": 900,
    "song_genres": 200,
}
MAX_IDS = {
    "user_id": 30,
    "profile_id": 40,
    "song_id": 45,
    "artist_id": 14,
    "album_id": 12,
    "genre_id": 8,
    "ad_id": 8,
    "playlist_id": 20,
}
# Midnight timestamps on run, load or cutoff boundaries, plus a few ordinary dates.
BOUNDARY_TIMESTAMPS = [
    utc(day)
    for day in (
        "2024-12-01 2025-03-09 2025-07-01 2025-11-01 2025-12-01 2025-12-17 2025-12-28 2026-01-01"
    ).split()
]
OFFSET_SECONDS = (
    -3600,
    -1800,
    -1e-6,
    0,
    0,
    1e-6,
    20,
    45,
    1800,
    1800.000001,
    3600,
    5401,
    40000,
)
SNAPSHOT_DATES = [
    date(2025, 1, 31),
    date(2025, 2, 1),
    date(2025, 7, 1),
    date(2026, 1, 1),
]
STRING_VALUES = {
    "plan": ["free", " Premium", "PREMIUM\t", "trial", "　"],
    "role": ["user", "USER ", "user", "admin", ""],
    "status": ["success", " SUCCESS", "failed", "cancelled", "Active", "\xa0"],
    "currency": ["vnd", "USD ", "", "eur"],
    "source": ["home", " Home", "RADIO\n", "", "é", "z"],
    "country": ["côte d'or", 'a, "b"', "TWO\nLINES", "back\\slash", "", "日本"],
}
DEFAULT_STRING_VALUES = [
    "kite-hop",
    " KITE-HOP ",
    "3step",
    "r&b",
    "Ünï\xa0",
    "ｚ",
    "🎵",
    "",
    " \t",
]
NUMERIC_VALUES = {
    "duration": [0, -1, 40, 100, 100, 160, 200, 200, 20000, 20000],
    "duration_played": [-1, 0, 1, 20, 21, 30, 60, 80, 160, 2000, 6001, 15999],
    "duration_days": [0, 1, 16, 30, 31],
}
TIMESTAMP_FORMATTERS = (
    str,
    lambda ts: ts.replace(tzinfo=None).isoformat(),
    lambda ts: ts.replace(tzinfo=None).isoformat() + "Z",
    lambda ts: str(ts.replace(tzinfo=None) + timedelta(hours=7)) + "+07:00",
)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    generator = _TableGenerator(seed)
    for name, row_count in TYPED_ROW_COUNTS.items():
        table = pa.Table.from_pylist(
            generator.rows(name, row_count), to_arrow_schema(SOURCE_TABLES[name].schema)
        )
        if name == "genres":
            table = table.drop_columns("id").rename_columns({"genre_id": "id"})
        if name == "users":
            table = table.append_column(
                "password_hash", pa.repeat("made-up-hash", len(table))
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    files = [
        file
        for name, row_count in LANDING_ROW_COUNTS.items()
        for file in generator.files(name, row_count)
    ]
    pq.write_table(pa.Table.from_pylist(files), output_dir / "bronze_files.parquet")


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def rows(self, table: str, row_count: int) -> list[dict]:
        schema = SOURCE_TABLES[table].schema
        rows = [
            {field.name: self._value(field, row_count) for field in schema}
            for _ in range(row_count)
        ]
        rows += self.random.choices(rows, k=row_count // 10)
        self.random.shuffle(rows)
        return rows

    def files(self, table: str, row_count: int) -> list[dict]:
        records = [self._record(row) for row in self.rows(table, row_count)]
        files = []
        for file_index in range(12):
            batch = records[file_index::12]
            path = f"{SOURCE_TABLES[table].category}/{table}/{file_index}"
            metadata = {"row_count": len(batch) + (file_index % 5 == 0)}
            contents = {f"{path}.json": self._content(batch, file_index)}
            if file_index % 7:
                contents[f"{path}_metadata.json"] = json.dumps(metadata)
            extracted_at = (
                BOUNDARY_TIMESTAMPS[-1]
                if file_index % 4
                else BOUNDARY_TIMESTAMPS[file_index // 4]
            )
            files += [
                {
                    "file_path": file_path,
                    "source_table": table,
                    "extracted_at": extracted_at,
                }
                | {"content": content}
                for file_path, content in contents.items()
            ]
        return files

    def _value(self, field: StructField, row_count: int) -> object:
        name = field.name
        data_type = field.dataType
        choice = self.random.choice
        if name == "snapshot_date":
            return choice(SNAPSHOT_DATES)
        if name != "arrived_at" and self.random.random() < 0.06:
            return None
        if name.endswith("id"):
            return self.random.randint(-1, MAX_IDS.get(name, row_count))
        if name == "email":
            return f"{choice('aA')}{self.random.randint(1, 60)}@example.test{choice(['', ' '])}"
        if isinstance(data_type, (TimestampType, DateType)):
            ts = choice(BOUNDARY_TIMESTAMPS) + timedelta(seconds=choice(OFFSET_SECONDS))
            return ts.date() if isinstance(data_type, DateType) else ts
        if isinstance(data_type, DecimalType):
            return Decimal(choice(["0.00", "-1.00", "0.10", "0.20", "99999999.99"]))
        if isinstance(data_type, IntegralType):
            return choice(NUMERIC_VALUES.get(name, [-1, 0, 1, 7]))
        if isinstance(data_type, BooleanType):
            return choice([True, False])
        return choice(STRING_VALUES.get(name, DEFAULT_STRING_VALUES))

    def _record(self, row: dict) -> dict:
        record = {"unknown": {"nested": [1, {"user_id": 1}]}}
        for name, value in row.items():
            corruption_draw = self.random.random()
            if isinstance(value, datetime):
                value = self.random.choice(TIMESTAMP_FORMATTERS)(value)
                invalid_timestamps = ["", "2025", "2025-02-30 10:00:00", "now"]
                value = (
                    self.random.choice(invalid_timestamps)
                    if corruption_draw < 0.08
                    else value
                )
            elif isinstance(value, int) and corruption_draw < 0.12:
                value = self.random.choice(
                    [json.dumps(value), json.dumps(value), "12x", "", 1.5]
                )
            if corruption_draw < 0.98:
                record[name] = value
        return record

    @staticmethod
    def _content(records: list[dict], file_index: int) -> str:
        json_array = json.dumps(records, indent=2, ensure_ascii=False)
        json_lines = "\n\n".join(map(json.dumps, records)) + "\n"
        edge_cases = {
            1: json_array[:-9],
            2: json_lines[:-9],
            3: "[]",
            5: json.dumps(records[0], indent=2),
        }
        return edge_cases.get(file_index, json_lines if file_index % 2 else json_array)
