"""Brand sentiment and topic analytics for social posts, on Apache Spark."""
