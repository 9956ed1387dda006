SELECT * EXCLUDE (snapshot_date) FROM {{clean_user_snapshots}}
WHERE snapshot_date = (SELECT max(snapshot_date) FROM users)
