"""Gold: aggregate tables for reports and dashboards."""
