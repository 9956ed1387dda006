from __future__ import annotations

from tests.support import list_data_files, create_df, collect_sorted_rows
from tunemill.insights import exports


def test_segment_export_preserves_special_characters_and_partitions_by_segment(
    spark, tmp_path
):
    countries = [
        None,
        "",
        "Côte, d'Or",
        '"',
        'a ""b',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "a\\",
        " #🎵 ",
    ]
    members = [
        (n, "heavy" if n % 2 else "casual", country)
        for n, country in enumerate(countries)
    ]
    members_df = create_df(
        spark, "user_id long, segment string, country string", members
    )
    output_dir = tmp_path / "segments"
    exports.export_segments(
        members_df.drop("country"), members_df.drop("segment"), str(output_dir)
    )

    assert collect_sorted_rows(exports.read_segments(spark, str(output_dir))) == members
    partition_files = list_data_files(str(output_dir / "segment=heavy"))
    assert partition_files and all(
        file.read_bytes().startswith(b"user_id,country\n") for file in partition_files
    )


def test_song_weights_are_tiered_by_rank_and_boost_new_releases(spark, tmp_path):
    songs_df = spark.range(1, 901).selectExpr(
        "id as song_id",
        "case id when 2 then date'2025-01-01' when 3 then date'2024-12-31' end",
    )
    plays_df = create_df(spark, "song_id long", [(900,), (9999,)])
    exports.export_song_weights(
        songs_df.toDF("song_id", "release_date"), plays_df, str(tmp_path / "x")
    )

    weights = dict(
        collect_sorted_rows(exports.read_song_weights(spark, str(tmp_path / "x")))
    )
    expected = {
        900: 100,
        2: 120,
        3: 100,
        49: 100,
        50: 30,
        200: 8,
        500: 2,
        799: 2,
        800: 0.5,
    }
    assert (
        len(weights) == 900
        and {song_id: weights[song_id] for song_id in expected} == expected
    )
