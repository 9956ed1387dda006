"""The audited jobs that move data from the source through the lake to the marts."""
