-- Each run of letters capitalised; null for blank text.
array_to_string(
    [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all({{non_blank :value}}, '\pL+|\PL+')],
    ''
)
