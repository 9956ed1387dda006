-- The times of all raw rows of the four typed event tables.
SELECT source_table, {{utc happened}} AS event_time, {{utc arrived_at}} AS arrival
FROM (
    SELECT 'play_history' AS source_table, played_at AS happened, arrived_at FROM play_history
    UNION ALL SELECT 'ad_impressions', shown_at, arrived_at FROM ad_impressions
    UNION ALL SELECT 'likes', liked_at, arrived_at FROM likes
    UNION ALL SELECT 'payments', paid_at, arrived_at FROM payments
)
