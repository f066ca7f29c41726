"""Fraud model persistence, inference, training and explainability."""
