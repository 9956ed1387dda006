SELECT
    source_table, run_date, count(*) AS rows_due,
    count(*) FILTER (arrival > run_date) AS rows_missed,
    count(*) FILTER (arrival > run_date AND arrival <= run_date + INTERVAL 72 HOUR) AS rows_recoverable,
    max(arrival) FILTER (arrival > run_date) AS last_arrival
FROM (SELECT *, (event_time - INTERVAL 1 MICROSECOND)::DATE + 1 AS run_date FROM {{raw_events}})
WHERE event_time IS NOT NULL
GROUP BY source_table, run_date
