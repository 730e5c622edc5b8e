"""The split stage: sanitize raw lines and extract the log date from each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.text import strip_invalid_utf8
from logweir.functions.times import written_day
from logweir.operators.reuse import with_column_no_pushdown


def scrub_invalid_utf8(lines: DataFrame) -> DataFrame:
    """Remove invalid UTF-8 bytes from `value`, keeping the rest of each line."""
    return lines.withColumn("value", strip_invalid_utf8(F.col("value")))


def extract_log_date(lines: DataFrame) -> DataFrame:
    """Add `log_date`: the server's local date, not the UTC date. Null if the line has no valid date."""
    return with_column_no_pushdown(lines, "log_date", written_day("value"))


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Drop the lines for which `extract_log_date` found no valid date."""
    return lines.filter(F.col("log_date").isNotNull())


def split_lines(lines: DataFrame) -> DataFrame:
    """Sanitize lines, add `log_date` and drop those without a valid date."""
    return (
        lines.transform(scrub_invalid_utf8)
        .transform(extract_log_date)
        .transform(filter_dated_lines)
    )
