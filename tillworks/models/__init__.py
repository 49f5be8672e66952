"""Forecasting and prediction models built on DataFrame aggregations and Spark MLlib."""
