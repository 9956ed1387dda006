SELECT
    {{json_integer subscription_id}} AS subscription_id, {{json_integer user_id}} AS user_id,
    lower({{trimmed raw_plan}}) AS plan,
    {{json_time start_date}} AS start_date, {{json_time end_date}} AS end_date,
    coalesce(lower({{non_blank raw_status}}), 'active') AS status,
    coalesce({{json_time created_at}}, {{run_time}}) AS created_at
FROM (
    SELECT *, {{json_text plan}} AS raw_plan, {{json_text status}} AS raw_status
    FROM {{landed_records}}
)
WHERE source_table = 'subscriptions' AND subscription_id > 0 AND user_id > 0
    AND plan <> '' AND start_date IS NOT NULL
