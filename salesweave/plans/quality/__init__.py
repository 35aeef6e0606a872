"""Data quality checks for dropped rows, anomalies that pass cleaning, and missing records."""
