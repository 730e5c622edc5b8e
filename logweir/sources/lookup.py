"""CSV I/O for the address-to-hostname lookup and other tables exchanged as CSV."""

import csv
import logging
from functools import reduce
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from logweir.functions.text import empty_as_null
from logweir.operators.joins import TableSize
from logweir.schemas import STRING, record
from logweir.sources import files

log = logging.getLogger(__name__)

LOOKUP_COLUMNS = ("client", "hostname")

# RFC 4180: quotes are escaped by doubling, there is no other escape character, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Lookup(NamedTuple):
    """The lookup's `client` and `hostname` rows, with their measured size."""

    rows: DataFrame
    size: TableSize


def load_lookup(spark: SparkSession, path: str) -> Lookup:
    """Load `client` and `hostname` from a CSV file or directory, with the size used to choose a join strategy.

    Empty values become null. Columns are resolved from each file's own header, so files may reorder them
    or include extra columns; by default Spark would apply one file's header to all files.
    """
    files.require_exists(spark, path, "lookup")
    file_stats = sorted(_collect_file_stats(spark, path))
    if not file_stats:
        raise ValueError(f"lookup has no header: {path}")
    dfs = [
        _read_files_with_header(spark, header, [unquote(file.path) for file in group])
        for header, group in groupby(file_stats, key=lambda file: file.header)
    ]
    size = TableSize(
        sum(file.rows for file in file_stats), sum(file.bytes for file in file_stats)
    )
    log.info("lookup: loaded %d rows from %s", size.rows, path)
    return Lookup(reduce(DataFrame.unionByName, dfs), size)


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a directory of UTF-8 CSV files, each with a header."""
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(
        path, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )


def _collect_file_stats(spark: SparkSession, path: str) -> list[Row]:
    """Collect each file's `header`, `path`, and number of `rows` and `bytes` in a single pass."""
    lines = spark.read.text(path, recursiveFileLookup=True).filter(
        F.trim("value") != ""
    )
    first_block_position = F.when(
        F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()
    )
    return (
        lines.select(
            "value",
            F.col("_metadata.file_path").alias("path"),
            first_block_position.alias("position"),
        )
        .groupBy("path")
        .agg(
            F.min_by("value", "position").alias("header"),
            (F.count("*") - 1).alias("rows"),
            F.sum(F.octet_length("value")).alias("bytes"),
        )
        .select("header", "path", "rows", "bytes")
        .collect()
    )


def _read_files_with_header(
    spark: SparkSession, header: str, paths: list[str]
) -> DataFrame:
    header_columns = next(csv.reader([header.lower()]))
    if missing := [name for name in LOOKUP_COLUMNS if name not in header_columns]:
        raise ValueError(f"the header of {paths[0]} lacks {' and '.join(missing)}")
    fields = [f"unused{position}" for position in range(len(header_columns))]
    for name in LOOKUP_COLUMNS:
        fields[header_columns.index(name)] = name
    df = (
        spark.read.schema(record(**dict.fromkeys(fields, STRING)))
        .options(**_CSV_OPTIONS)
        .csv(paths)
    )
    return df.select(*[empty_as_null(name).alias(name) for name in LOOKUP_COLUMNS])
