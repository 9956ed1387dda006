"""Star schema with six dimensions and four fact tables, all loaded idempotently."""
