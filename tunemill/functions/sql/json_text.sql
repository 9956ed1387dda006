-- A text field of a landed record. Objects and arrays are unfit.
CASE WHEN json_type(record -> ':value') NOT IN ('OBJECT', 'ARRAY') THEN record ->> ':value' END
