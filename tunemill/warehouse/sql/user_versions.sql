-- The user dimension, without its surrogate key.
WITH changes AS (
    SELECT
        user_id, email, display_name, role, plan, country, gender,
        account.created_at AS registration_date, snapshot_date AS effective_date
    FROM {{clean_user_snapshots}} AS account
    LEFT JOIN {{clean_profile_snapshots}} USING (user_id, snapshot_date)
    QUALIFY [plan, role, country, gender] IS DISTINCT FROM
        lag([plan, role, country, gender]) OVER (PARTITION BY user_id ORDER BY snapshot_date)
)
SELECT
    *,
    lead(effective_date) OVER (PARTITION BY user_id ORDER BY effective_date) - 1 AS expiry_date,
    expiry_date IS NULL AS is_current
FROM changes
