SELECT * EXCLUDE (snapshot_date) FROM {{clean_profile_snapshots}}
WHERE snapshot_date = (SELECT max(snapshot_date) FROM user_profiles)
