"""Evaluation metrics for churn scores and recommendations, and feature drift detection."""
