SELECT * FROM {{checked_plays}} WHERE reject_reason IS NULL
