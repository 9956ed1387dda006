SELECT * FROM {{accepted_payments}} AS whole_row
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY paid_at, whole_row) = 1
