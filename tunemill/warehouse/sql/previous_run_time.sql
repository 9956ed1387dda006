-- The start of the first of two runs.
TIMESTAMPTZ '2025-07-01 00:00:00+00'
