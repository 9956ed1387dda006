"""Storage for tables, job state, the audit log and intermediate results."""
