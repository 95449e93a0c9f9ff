"""Anomaly detection for orders and events."""
