"""Structured Streaming jobs over newly arrived files.

Log lines can arrive days late and some clocks are skewed by years, so the streams use no watermarks
and never drop late data. State that grows with traffic is stored in partitioned tables, where each
batch reads only the partitions it needs, rather than in a state store that could never evict it.
"""
