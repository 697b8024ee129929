"""Condition monitoring: rules and statistics for detecting sensor and machine anomalies."""
