-- All songs of each day, week or month, ranked.
SELECT *, row_number() OVER (PARTITION BY period ORDER BY plays DESC, song_id) AS song_rank
FROM (
    SELECT
        date_trunc(':value', played_at)::DATE AS period, song_id, count(*) AS plays,
        count(DISTINCT user_id) AS listeners, sum(duration_played)::BIGINT AS total_duration
    FROM {{silver_play_history}}
    GROUP BY ALL
)
