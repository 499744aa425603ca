"""Spark MLlib models for fraud, late payment, churn, spend forecasting and usage segmentation."""
