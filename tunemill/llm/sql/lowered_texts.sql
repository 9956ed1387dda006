-- A table with A to Z lowered in its text, and null as empty.
SELECT * REPLACE (
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
)
FROM :value
