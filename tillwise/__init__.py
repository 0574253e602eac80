"""Customer analytics for retail order data, built on Apache Spark."""
