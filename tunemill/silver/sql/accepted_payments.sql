SELECT
    payment_id, user_id, amount::DOUBLE AS amount,
    coalesce(upper({{non_blank currency}}), 'VND') AS currency,
    lower({{trimmed plan}}) AS plan, duration_days::BIGINT AS duration_days,
    coalesce(lower({{non_blank status}}), 'success') AS status,
    {{utc paid_at}} AS paid_at, {{trimmed note}} AS note
FROM payments
WHERE payment_id > 0 AND user_id > 0 AND duration_days > 0 AND amount >= 0
    AND {{trimmed plan}} <> '' AND paid_at IS NOT NULL
