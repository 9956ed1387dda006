-- How many rows of one table are accepted, and how many remain without duplicates.
SELECT
    ':value' AS table_name,
    (SELECT count(*) FROM {{accepted_:value}}) AS accepted,
    (SELECT count(*) FROM {{silver_:value}}) AS rows_out
