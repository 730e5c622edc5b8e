"""Explicit schemas for every input and stage, so jobs avoid the cost and variability of schema inference.

A partitioned table lists its partition column last.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Request fields stored in the stages. All remain strings, exactly as the server logged them.
REQUEST_FIELDS = (
    "ip",
    "timestamp",
    "method",
    "url",
    "status_code",
    "size",
    "user_agent",
)
_REQUEST_FIELD_TYPES = dict.fromkeys(REQUEST_FIELDS, STRING)

PARSED_SCHEMA = record(**_REQUEST_FIELD_TYPES, log_date=DATE)
TIMED_SCHEMA = record(**_REQUEST_FIELD_TYPES, response_ms=LONG, log_date=DATE)
ENRICHED_SCHEMA = record(**_REQUEST_FIELD_TYPES, hostname=STRING, log_date=DATE)
CLEANED_SCHEMA = ENRICHED_SCHEMA
MERGED_SCHEMA = record(
    **_REQUEST_FIELD_TYPES, hostname=STRING, load_no=INT, log_date=DATE
)

SUMMARY_SCHEMA = record(
    date=STRING,
    total_records=LONG,
    top_ips=ArrayType(record(ip=STRING, visits=LONG)),
    top_urls=ArrayType(record(url=STRING, hits=LONG)),
    status_codes=ArrayType(record(code=STRING, count=LONG, percentage=DOUBLE)),
)
TOP_HOSTNAMES_SCHEMA = record(rank=INT, hostname=STRING, visits=LONG, log_date=DATE)
PATH_TOTALS_SCHEMA = record(
    path=STRING, status_code=STRING, requests=LONG, bytes=LONG, log_date=DATE
)
LEDGER_SCHEMA = record(
    stage=STRING,
    log_date=DATE,
    outcome=STRING,
    recorded_at=TIMESTAMP,
    row_count=LONG,
    made_from=STRING,
)

RAW_LOG_SCHEMA = record(line_id=LONG, server=STRING, value=BinaryType())
LANDING_LINES_SCHEMA = record(file_name=STRING, load_no=INT, value=STRING)
TIMED_LINES = record(log_date=DATE, server=STRING, value=STRING)
HOSTNAME_LOOKUP = record(
    client=STRING, aliases=STRING, hostname=STRING, ttl_seconds=STRING
)
HOSTNAME_UPDATES = record(
    update_id=LONG, client=STRING, hostname=STRING, resolved_at=TIMESTAMP
)
BOT_LABELS = record(ip=STRING, is_bot=BOOLEAN, labeled_at=TIMESTAMP)
IP_BLOCKS = record(block_id=LONG, cidr=STRING, network_name=STRING)
ERASURE_REQUESTS = record(ip=STRING, requested_at=TIMESTAMP)
