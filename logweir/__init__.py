"""Access-log processing and analytics on Apache Spark.

Raw web-server logs are partitioned by day, parsed, enriched with hostnames, cleaned and aggregated. The same
DataFrame transforms are used by the batch jobs, the streaming jobs and the downstream analytics.
"""

__version__ = "0.1.0"
