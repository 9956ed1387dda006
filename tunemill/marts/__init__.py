"""The 22 reporting marts. Unlike the gold layer, they include short plays."""
