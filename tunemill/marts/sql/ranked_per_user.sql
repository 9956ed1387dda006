-- Each user's values of one column of `history`, from most to least played.
SELECT
    user_id, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, :value)::INT AS place,
    :value, count(*) AS plays
FROM history
WHERE :value::VARCHAR <> ''
GROUP BY user_id, :value
