"""Models trained on recorded usage. Each is fitted from aggregates computed in Spark."""
