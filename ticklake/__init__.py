"""Prediction-market feed engine on Spark: typed current and history tables from
landed JSON pages and message logs, data-quality suites, masking, metrics and reports."""
