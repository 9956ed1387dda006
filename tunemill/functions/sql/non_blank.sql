-- Trimmed text, or null if nothing is left.
nullif({{trimmed :value}}, '')
