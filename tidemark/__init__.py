"""Event-time analytics for late, out-of-order sensor readings on Apache Spark."""
