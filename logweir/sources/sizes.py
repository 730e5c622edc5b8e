"""File counts and storage sizes per day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.sources.days import ISO_DATE_PATTERN

_PATH_DATE_PATTERN = rf"/(?:access_log_({ISO_DATE_PATTERN})\.log|log_date=({ISO_DATE_PATTERN})(?:/source=[^/]*)?)(?:/[^/]*)?\z"


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List the `log_date`, `name`, `bytes` and `modified_at` of every data file in a stage or landing zone.

    Uses only Spark's parallel file listing; no files are opened.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    log_date = F.concat(
        *[F.regexp_extract("path", _PATH_DATE_PATTERN, group) for group in (1, 2)]
    ).try_cast("date")
    columns = [
        log_date,
        F.substring_index("path", "/", -1),
        "length",
        "modificationTime",
    ]
    return (
        files_df.select(columns)
        .toDF("log_date", "name", "bytes", "modified_at")
        .dropna()
    )


def get_daily_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Return the number of `files` and total `bytes` for each day."""
    return (
        list_data_files(spark, path)
        .groupBy("log_date")
        .agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
    )
