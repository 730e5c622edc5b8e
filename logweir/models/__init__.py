"""Models trained on the logs. Features are aggregated in Spark; training uses Spark ML or plain aggregations."""
