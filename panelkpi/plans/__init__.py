"""End-to-end KPI plans."""
