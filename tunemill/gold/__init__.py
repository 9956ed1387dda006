"""The gold layer: daily listening and ad aggregates."""
