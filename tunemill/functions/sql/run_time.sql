-- The start of the run, which fills missing creation times.
TIMESTAMP '2026-01-01'
