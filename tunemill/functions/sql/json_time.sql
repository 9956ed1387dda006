-- A field of `record` that is an ISO time, UTC unless it has an offset.
make_timestamp(epoch_us(TRY_CAST(
    CASE
        WHEN regexp_full_match(record ->> ':value', '\d{4}-\d\d-\d\d[ T][\d:.]+(Z|[+-][\d:]+)')
            THEN (record ->> ':value')
        WHEN regexp_full_match(record ->> ':value', '\d{4}-\d\d-\d\d[ T][\d:.]+')
            THEN (record ->> ':value') || 'Z'
        WHEN regexp_full_match(record ->> ':value', '\d{4}-\d\d-\d\d')
            THEN (record ->> ':value') || ' 00:00:00Z'
    END AS TIMESTAMPTZ
)))
