"""Fraud classifiers, graph-based features and model evaluation."""
