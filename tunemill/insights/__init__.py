"""On-demand reports, catalog maintenance and exports built from the silver layer."""
