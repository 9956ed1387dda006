WITH accepted AS (
    SELECT
        * REPLACE (
            lower({{trimmed source}}) AS source,
            coalesce(lower({{non_blank device_type}}), 'web') AS device_type
        ),
        round_even(least(duration_played::DOUBLE / duration, 1) * 10000, 0) / 10000 AS completion_rate,
        played_at > lag(played_at) OVER (PARTITION BY user_id, played_at::DATE ORDER BY played_at)
            + INTERVAL 30 MINUTE AS after_gap
    FROM {{accepted_play_history}}
)
SELECT
    play_id, user_id, song_id, played_at, duration_played::BIGINT AS duration_played,
    completion_rate >= 0.8 AS is_completed, completion_rate <= 0.3 AS is_skipped,
    source, device_type, artist_id, genre_id, duration::BIGINT AS duration, completion_rate,
    hour(played_at)::INT AS hour_of_day, (isodow(played_at) - 1)::INT AS day_of_week,
    concat(
        'u', user_id, '_', strftime(played_at, '%Y%m%d'), '_s',
        1 + count(*) FILTER (after_gap) OVER (PARTITION BY user_id, played_at::DATE ORDER BY played_at)
    ) AS session_id
FROM accepted
QUALIFY row_number() OVER (
    PARTITION BY coalesce(play_id::VARCHAR, concat_ws('/', user_id, song_id, played_at))
    ORDER BY user_id, played_at, song_id, duration_played, source, device_type
) = 1
