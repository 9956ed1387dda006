SELECT
    {{json_integer follow_id}} AS follow_id, {{json_integer user_id}} AS user_id,
    {{json_integer artist_id}} AS artist_id, {{json_time followed_at}} AS followed_at
FROM {{landed_records}}
WHERE source_table = 'follows' AND follow_id > 0 AND user_id > 0 AND artist_id > 0
    AND (record ->> 'followed_at') IS NOT NULL
