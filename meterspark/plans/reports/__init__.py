"""Usage reports and anomaly detection on the hourly statistics."""
