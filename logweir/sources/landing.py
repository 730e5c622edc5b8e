"""Text log I/O: raw server logs, and the landing zone that stores them by day.

A day in the landing zone can be stored as
  - a file `access_log_<yyyy-MM-dd>.log`,
  - a directory of that name with `part-*` files, for logs too large for a single writer,
  - a partition `log_date=<yyyy-MM-dd>` written by the split job, with one subdirectory per source.
The date comes from the path, regardless of the timestamps in the lines.
"""

import hashlib
import re
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from fnmatch import fnmatchcase
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from logweir.functions.text import empty_as_null, escape_bom, unescape_bom
from logweir.operators.reuse import with_column_no_pushdown
from logweir.schemas import RAW_LOG_SCHEMA
from logweir.sources import files, watchers
from logweir.sources.days import ISO_DATE_PATTERN, parse_date_from_name
from logweir.sources.scratch import temporary_folder
from logweir.sources.sizes import list_data_files

# Name templates for daily logs.
DAILY_FILE_TEMPLATE = "access_log_{}.log"
DAILY_FOLDER_TEMPLATE = "log_date={}"

# Maximum lines per chunk when rewriting a file, even if its compression codec is not splittable.
LINES_PER_PIECE = 500_000

_DAILY_FILE_PATTERN = rf"access_log_({ISO_DATE_PATTERN})\.log"
_DAILY_NAME_PATTERN = f"{_DAILY_FILE_PATTERN}|log_date=({ISO_DATE_PATTERN})"

# Compression codec by file extension.
_CODECS = {
    ".gz": "gzip",
    ".bz2": "bzip2",
    ".deflate": "deflate",
    ".lz4": "lz4",
    ".snappy": "snappy",
    ".zst": "zstd",
}


def scan_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, glob or directory tree as one `value` row per line, decompressing files as needed."""
    files.require_exists(spark, path, "log")
    return spark.read.text(path, recursiveFileLookup=True)


def scan_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as binary `value`, with the file path as `server` and a `line_id` that increases within each file."""
    row_in_task = F.monotonically_increasing_id() % 2**32
    line_id = (
        F.shiftleft(F.floor(F.col("_metadata.file_block_start") / 1024), 32)
        + row_in_task
    )
    lines = scan_log_text(spark, path).select(
        line_id, "_metadata.file_path", F.col("value").cast("binary")
    )
    return lines.toDF(*RAW_LOG_SCHEMA.names)


def filter_daily_file_lines(lines: DataFrame) -> DataFrame:
    """Keep rows whose `file_name` is a daily log file, and replace that column with `log_date`."""
    date_str = empty_as_null(
        F.regexp_extract("file_name", rf"\A{_DAILY_FILE_PATTERN}\z", 1)
    )
    return _with_valid_log_date(lines, date_str).drop("file_name")


def source_label(name: str) -> str:
    """Return a source's partition value: a sanitized suffix of its name, plus a hash to avoid collisions."""
    return f"{re.sub('[^A-Za-z0-9.]+', '_', name)[-40:]}-{hashlib.sha256(name.encode()).hexdigest()[:16]}"


@dataclass(frozen=True)
class LandingZone:
    """A directory of daily logs."""

    spark: SparkSession
    path: str

    def days(self, ignoring: Collection[date] = ()) -> list[date]:
        """Return the days whose logs have landed. Zero-byte files are treated as not yet landed."""
        files.require_exists(self.spark, self.path, "landing zone")
        logs = (
            (path, day)
            for path, day in self._daily_logs().items()
            if day not in ignoring
        )
        return sorted(
            {day for path, day in logs if not files.is_empty_file(self.spark, path)}
        )

    def versions(self) -> dict[date, str]:
        """Return a version string per day that changes when any of its files is added, appended to or replaced."""
        digest = F.hex(F.bit_xor(F.xxhash64("name", "bytes", "modified_at")))
        version = F.format_string(
            "%d files, %d bytes, %s", F.count("*"), F.sum("bytes"), digest
        )
        files_df = list_data_files(self.spark, self.path).filter(
            F.col("log_date") >= date.min.isoformat()
        )
        return dict(files_df.groupBy("log_date").agg(version).collect())

    def misnamed_files(self) -> list[str]:
        """List files that look like daily logs but are skipped because the date in their name is invalid."""
        logs = (
            name
            for name in files.list_names(self.spark, self.path)
            if fnmatchcase(name, DAILY_FILE_TEMPLATE.format("*"))
        )
        return [
            name for name in logs if not parse_date_from_name(name, _DAILY_NAME_PATTERN)
        ]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the `value` and `log_date` of each line, optionally limited to `days`."""
        return _with_valid_log_date(self._lines(days), _extract_source_file_date())

    def read_with_source(self) -> DataFrame:
        """Like `read`, with each line's `source_label` as `source` (empty for logs not written by the split job)."""
        source = F.regexp_extract("_metadata.file_path", r"/source=([^/]*)/[^/]*\z", 1)
        return _with_valid_log_date(
            self._lines().withColumn("source", source), _extract_source_file_date()
        )

    def read_every_file(self, file_paths: Collection[str] | None = None) -> DataFrame:
        """Read all files, or only `file_paths`, with each line's `file` and a `position` that increases within it.

        Files that are not daily logs are included, with a null `log_date`.
        """
        files.require_exists(self.spark, self.path, "landing zone")
        paths = (
            [self.path]
            if file_paths is None
            else [
                re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(file))
                for file in file_paths
            ]
        )
        file = F.col("_metadata.file_path")
        date_matches = [
            F.regexp_extract(file, rf"/(?:{_DAILY_NAME_PATTERN})(?:/|\z)", group)
            for group in (1, 2)
        ]
        log_date = F.concat(*date_matches).try_cast("date")
        return self.spark.read.text(paths, recursiveFileLookup=True).select(
            unescape_bom(F.col("value")).alias("value"),
            F.when(log_date >= date.min.isoformat(), log_date).alias("log_date"),
            file.alias("file"),
            F.struct(
                "_metadata.file_block_start",
                F.monotonically_increasing_id().alias("row"),
            ).alias("position"),
        )

    def filter_files(
        self, file_paths: Collection[str], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite files from `read_every_file` in place with only the lines `filter_fn` returns, preserving order.

        Each file's chunks are sorted, compressed and written in parallel, then concatenated.
        Each file is replaced atomically, so an interruption leaves it either unchanged or fully rewritten.
        """
        chunk_in_block = F.expr(f"position.row div {LINES_PER_PIECE}")
        chunk_id = F.concat(
            *[
                F.lpad(F.hex(column), 16, "0")
                for column in ("position.file_block_start", chunk_in_block)
            ]
        )
        files_by_codec: dict[str, list[str]] = {}
        for file in file_paths:
            files_by_codec.setdefault(
                _CODECS.get(PurePosixPath(file).suffix, "none"), []
            ).append(file)
        for codec, codec_files in files_by_codec.items():
            watchers.require_unwatched(self.spark, self.path)
            lines = filter_fn(self.read_every_file(codec_files)).withColumns(
                {"file": F.sha2("file", 256), "piece": chunk_id}
            )
            sorted_df = lines.repartition("file", "piece").sortWithinPartitions(
                "file", "piece", "position"
            )
            with temporary_folder(
                self.spark, files.get_metadata_path(self.path, "pending")
            ) as temp_dir:
                writer = sorted_df.select(
                    escape_bom(F.col("value")), "file", "piece"
                ).write.partitionBy("file", "piece")
                writer.option("maxRecordsPerFile", 0).text(
                    f"{temp_dir}/lines", compression=codec
                )
                self._no_lines().write.text(f"{temp_dir}/none", compression=codec)
                empty_content = files.read_bytes(
                    self.spark,
                    f"{temp_dir}/none/{files.find_any_name(self.spark, f'{temp_dir}/none')}",
                )
                for file in codec_files:
                    output_dir = f"{temp_dir}/lines/file={hashlib.sha256(file.encode()).hexdigest()}"
                    if chunk_dirs := [
                        f"{output_dir}/{name}"
                        for name in files.list_names(self.spark, output_dir)
                    ]:
                        parts = [
                            f"{path}/{files.find_any_name(self.spark, path)}"
                            for path in chunk_dirs
                        ]
                        files.concatenate(self.spark, parts, f"{output_dir}/whole")
                        files.move(
                            self.spark,
                            f"{output_dir}/whole",
                            unquote(file),
                            replacing=True,
                        )
                    else:
                        files.write_note(
                            self.spark, unquote(file), empty_content, replacing=True
                        )

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Streaming version of `read`. Each file is processed once, so it must be complete when it lands."""
        files.require_exists(self.spark, self.path, "landing zone")
        globs = ",".join(
            template.format(ISO_DATE_PATTERN)
            for template in (DAILY_FILE_TEMPLATE, DAILY_FOLDER_TEMPLATE)
        )
        lines = files.create_stream_reader(self.spark, files_per_batch).text(
            f"{self.path}/{{{globs}}}", recursiveFileLookup=True
        )
        return _with_valid_log_date(
            lines.withColumn("value", unescape_bom(F.col("value"))),
            _extract_source_file_date(),
        )

    def note_watcher(self, checkpoint: str) -> None:
        """Register a stream by its checkpoint, blocking future rewrites of lines it may have consumed."""
        files.require_exists(self.spark, self.path, "landing zone")
        watchers.register(self.spark, self.path, checkpoint)

    def write(self, lines: DataFrame, overwrite: bool = False) -> None:
        """Append lines to their date partitions, or with `overwrite` replace all earlier split output for those days.

        If present, the `source` column (a `source_label`) is used as a subpartition. Logs are in time order, so
        each task covers few days and no shuffle is needed.
        """
        if not overwrite:
            files.configure_append(self._writer(lines)).text(self.path)
            return
        previous_files = self._split_files()
        self._replace(lines)
        written_days = {day for day, _ in (self._split_files() - previous_files)}
        self._empty_unchanged(
            {path for day, path in previous_files if day in written_days}
        )

    def replace_sources(self, lines: DataFrame, source_labels: Collection[str]) -> None:
        """Replace all data for the given sources with `lines`, leaving other sources' files untouched."""
        suffixes = tuple(f"/source={label}" for label in source_labels)
        previous_files = {
            path
            for _, path in self._split_files()
            if path.rpartition("/")[0].endswith(suffixes)
        }
        self._replace(lines)
        self._empty_unchanged(previous_files)

    def _lines(self, days: Collection[date] | None = None) -> DataFrame:
        files.require_exists(self.spark, self.path, "landing zone")
        paths = [
            path
            for path, day in self._daily_logs().items()
            if days is None or day in days
        ]
        return self.spark.read.text(paths, recursiveFileLookup=True).withColumn(
            "value", unescape_bom(F.col("value"))
        )

    def _writer(self, lines: DataFrame) -> DataFrameWriter:
        source = F.col("source") if "source" in lines.columns else F.lit("unnamed")
        output_df = lines.select(
            escape_bom(F.col("value")).alias("value"),
            "log_date",
            source.alias("source"),
        )
        return output_df.write.partitionBy("log_date", "source")

    def _replace(self, lines: DataFrame) -> None:
        watchers.require_unwatched(self.spark, self.path)
        files.configure_partition_overwrite(self._writer(lines)).text(self.path)

    def _split_files(self) -> set[tuple[date, str]]:
        """Return the day and first file of each source partition written by the split job."""
        split_days = {
            path: day
            for path, day in self._daily_logs().items()
            if path.endswith(DAILY_FOLDER_TEMPLATE.format(day))
        }
        return {
            (day, f"{path}/{source}/{name}")
            for path, day in split_days.items()
            for source in files.list_names(self.spark, path)
            if source.startswith("source=")
            for name in files.list_names(self.spark, f"{path}/{source}")[:1]
        }

    def _empty_unchanged(self, previous_files: Collection[str]) -> None:
        """Truncate partitions that still hold a previous file. Dynamic overwrite skips those that receive no rows."""
        for path in previous_files:
            if files.exists(self.spark, path):
                self._no_lines().write.mode("overwrite").text(path.rpartition("/")[0])

    def _no_lines(self) -> DataFrame:
        return self.spark.range(0).select(F.lit("").alias("value"))

    def _daily_logs(self) -> dict[str, date]:
        names = files.list_names(self.spark, self.path)
        return {
            f"{self.path}/{name}": day
            for name in names
            if (day := parse_date_from_name(name, _DAILY_NAME_PATTERN))
        }


def _extract_source_file_date() -> Column:
    """Extract the date from the innermost daily log name in the file path. Avoids regexes because it runs per row."""
    path_suffix = F.col("_metadata.file_path")
    for template in (DAILY_FILE_TEMPLATE, DAILY_FOLDER_TEMPLATE):
        path_suffix = F.substring_index(
            path_suffix, f"/{template.partition('{}')[0]}", -1
        )
    return F.substring(path_suffix, 1, len("yyyy-MM-dd"))


def _with_valid_log_date(lines: DataFrame, date_str: Column) -> DataFrame:
    dated_df = with_column_no_pushdown(lines, "log_date", date_str.try_cast("date"))
    return dated_df.filter(F.col("log_date") >= date.min.isoformat())
