-- A field of `record` that is an integer or a string spelling one.
TRY_CAST(regexp_extract(record ->> ':value', '^[+-]?\d+$') AS BIGINT)
