"""The silver layer: validated, normalised, deduplicated tables, with rejected rows quarantined."""
