"""Forecasting, clustering and anomaly detection models, fitted and applied as Spark jobs."""
