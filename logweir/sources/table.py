"""A Hive-partitioned Parquet table, with one `<column>=<value>` directory per partition (usually a date)."""

import json
import re
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.schemas import DATE
from logweir.sources import files, watchers
from logweir.sources.days import is_in_dates
from logweir.sources.files import get_metadata_path
from logweir.sources.scratch import stored, temporary_folder

Partition = date | int

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_APPENDED_FILE_PATTERN = re.compile(r"part-(.+)-part-.*")


class _StagedChange(NamedTuple):
    """A change whose rows are staged under `folder`, ready to be published.

    An append stages one directory per partition. A rewrite lists the files to preserve in each partition (`spared`)
    and records its `schema`, since the job that recovers it may use a schema with fewer columns.
    """

    change: str
    partitions: list[Partition]
    folder: str
    is_append: bool = False
    spared: Mapping[str, list[str]] = {}
    schema: dict | None = None


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by the last column of `schema`. Concurrent writers are not supported.

    Unpartitioned Parquet and streaming file sink output are read-only through this class.

    The `regroup` write option rebalances rows into a few evenly sized files per partition and splits
    large partitions across tasks. Disable it if each task already holds only a few partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType

    @property
    def partition_column(self) -> str:
        return self.schema.names[-1]

    @property
    def is_stream_output(self) -> bool:
        """Whether a streaming file sink owns the directory. If so, its metadata log lists the committed files."""
        return files.exists(self.spark, f"{self.path}/_spark_metadata")

    @property
    def is_flat(self) -> bool:
        """Whether this is unpartitioned Parquet that stores the partition column in its data files, as exports do."""
        entry = files.find_any_name(self.spark, self.path)
        return (
            entry is not None
            and not entry.startswith(f"{self.partition_column}=")
            and not self._folder_labels()
        )

    def partitions(self) -> list[Partition]:
        """List partition values from directory names or, for an unpartitioned table, from the data."""
        if not self.is_flat:
            return sorted(
                self._partition_named(value)
                for value in self._folder_labels()
                if value != _NULL_PARTITION
            )
        return list(self.row_counts())

    def folders(self, partitions: Collection[Partition]) -> list[str]:
        """Return the directories of the given partitions, skipping any that do not exist."""
        return [self._folder(partition) for partition in self._present(partitions)]

    def unsettled_partitions(self) -> set[Partition]:
        """Return partitions with a pending `rewrite` or idempotent `append`. They may be temporarily missing rows."""
        return {
            partition
            for staged in self._unapplied_changes()
            for partition in staged.partitions
        }

    def appends_in(self, partition: Partition) -> set[str]:
        """Return the change IDs of the appends that still have files in a partition."""
        matches = map(
            _APPENDED_FILE_PATTERN.fullmatch,
            files.list_names(self.spark, self._folder(partition)),
        )
        return {match[1] for match in matches if match}

    def with_stored_columns(
        self, partitions: Collection[Partition]
    ) -> "PartitionedTable":
        """Return this table with the partitions' extra columns merged into its schema, so a rewrite preserves them."""
        stored_schema = (
            self.spark.read.options(basePath=self.path, mergeSchema=True)
            .parquet(*self.folders(partitions))
            .schema
        )
        extra_fields = [
            field for field in stored_schema if field.name not in self.schema.names
        ]
        return self._with_schema(
            StructType([*self.schema[:-1], *extra_fields, self.schema[-1]])
        )

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        with_file_name: bool = False,
    ) -> DataFrame:
        """Read the table, or only `partitions` without listing other directories. Missing partitions are skipped."""
        is_flat = self.is_flat
        file_name = F.col("_metadata.file_name")
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", is_flat
        )
        if partitions is None:
            df = reader.parquet(self.path)
        elif is_flat or self.is_stream_output:
            df = reader.parquet(self.path).filter(
                is_in_dates(self.partition_column, partitions)
            )
        elif partition_dirs := self.folders(partitions):
            df = reader.option("basePath", self.path).parquet(*partition_dirs)
        else:
            df, file_name = self._no_rows(), F.lit("")
        return df.withColumn("file_name", file_name) if with_file_name else df

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read new files as a streaming DataFrame."""
        reader = files.create_stream_reader(self.spark, files_per_batch).schema(
            self.schema
        )
        return reader.parquet(self.path, recursiveFileLookup=self.is_flat)

    def note_watcher(self, checkpoint: str) -> None:
        """Register a streaming consumer by checkpoint, blocking rewrites of rows it may already have read."""
        files.require_exists(self.spark, self.path, "watched folder")
        if not self.is_flat and not self.is_stream_output:
            watchers.register(self.spark, self.path, checkpoint)

    def require_replaceable(self, partitions: Collection[Partition]) -> None:
        if self._present(partitions):
            watchers.require_unwatched(self.spark, self.path)

    def row_counts(
        self, partitions: Collection[Partition] | None = None
    ) -> dict[Partition, int]:
        """Count rows in each given partition (default: all non-empty ones), reading only the partition column."""
        if partitions is not None and not partitions:
            return {}
        counts = dict(
            self.read(partitions).groupBy(self.partition_column).count().collect()
        )
        if None in counts:
            raise ValueError(f"{self.path} has rows without a {self.partition_column}")
        return {
            partition: counts.get(partition, 0)
            for partition in sorted(partitions or counts)
        }

    def create(self) -> None:
        """Create the table directory if it is missing, so that an empty table can be read."""
        files.make_folder(self.spark, self.path)

    def append(
        self,
        df: DataFrame,
        regroup: bool = True,
        change: str | None = None,
        ordered_by: str | None = None,
    ) -> None:
        """Append rows as new files, optionally sorting each by the `ordered_by` column for data skipping.

        Passing a `change` ID makes the append idempotent across retries and crashes. Its files are written
        to a staging directory and then moved into the table.
        """
        self.recover()
        if change is None:
            files.configure_append(self._writer(df, regroup, ordered_by)).parquet(
                self.path
            )
        elif not self.has_applied(change):
            with temporary_folder(
                self.spark, get_metadata_path(self.path, "pending")
            ) as staging_dir:
                self._writer(df, regroup, ordered_by).parquet(f"{staging_dir}/rows")
                partitions = PartitionedTable(
                    self.spark, f"{staging_dir}/rows", self.schema
                ).partitions()
                self._commit(
                    _StagedChange(change, partitions, staging_dir, is_append=True)
                )

    def leftovers(self) -> list[str]:
        """List the staging directories of interrupted changes. They are safe to delete after recovery."""
        pending_dir = get_metadata_path(self.path, "pending")
        return [
            f"{pending_dir}/{name}"
            for name in files.list_names(self.spark, pending_dir)
        ]

    def has_applied(self, change: str) -> bool:
        return files.exists(self.spark, self._receipt(change))

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Partition] = (),
        regroup: bool = True,
    ) -> None:
        """Overwrite the partitions present in `df`, which must not read from this table.

        Any of `partitions` that receive no rows are truncated, which Spark's dynamic overwrite does not do.
        All other partitions are unchanged.
        """
        self.recover()
        self.require_replaceable(partitions or self.partitions())
        self._overwrite(df, partitions, regroup)

    def rewrite(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
        change: str | None = None,
        layout: Callable[[DataFrame], DataFrame] | None = None,
        only_files: Mapping[Partition, Collection[str]] | None = None,
    ) -> None:
        """Apply `transform` to `partitions` in place, without losing or duplicating rows if interrupted.

        Spark overwrites a partition by deleting its directory and moving a new one in. A crash between
        the two steps loses data if the rows were read from that directory, so they are first written to
        a staging directory, from which `recover` can republish them.

        Passing a `change` ID makes the rewrite idempotent.
        `layout` distributes rows across files instead of the default rebalance. With `only_files`, only the
        listed files in each partition are read and replaced; the rest are preserved.
        """
        self.recover()
        change = change or uuid.uuid4().hex
        if not partitions or self.has_applied(change):
            return
        self.require_replaceable(partitions)
        df, preserved_files = (
            self._part_of(only_files) if only_files else (self.read(partitions), {})
        )
        with temporary_folder(
            self.spark, get_metadata_path(self.path, "pending")
        ) as staging_dir:
            stored(transform(df).select(*self.schema.names), f"{staging_dir}/rows")
            staged = _StagedChange(
                change,
                list(partitions),
                staging_dir,
                spared=preserved_files,
                schema=self.schema.jsonValue(),
            )
            self._commit(staged, layout)

    def recover(self) -> None:
        """Publish any change that was interrupted after staging. Called before every write."""
        if self.is_stream_output:
            raise ValueError(
                f"{self.path} belongs to a stream; its readers would not see a batch write"
            )
        if self.is_flat:
            raise ValueError(
                f"{self.path} holds files that are not partitioned by {self.partition_column}"
            )
        for staged in self._unapplied_changes():
            table = (
                self._with_schema(StructType.fromJson(staged.schema))
                if staged.schema
                else self
            )
            table._publish(staged)

    def _with_schema(self, schema: StructType) -> "PartitionedTable":
        return PartitionedTable(self.spark, self.path, schema)

    def _part_of(
        self, selected_files: Mapping[Partition, Collection[str]]
    ) -> tuple[DataFrame, dict[str, list[str]]]:
        """Return the rows of the selected files and the names of the remaining files in each partition."""
        paths = [
            f"{self._folder(partition)}/{name}"
            for partition, names in selected_files.items()
            for name in names
        ]
        preserved_files = {
            str(partition): sorted(
                set(files.list_names(self.spark, self._folder(partition))).difference(
                    names
                )
            )
            for partition, names in selected_files.items()
        }
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths),
            preserved_files,
        )

    def _commit(
        self,
        staged: _StagedChange,
        layout: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        files.write_note(
            self.spark,
            f"{staged.folder}/ready",
            json.dumps(staged._asdict(), default=str).encode(),
        )
        self._publish(staged, layout)

    def _publish(
        self,
        staged: _StagedChange,
        layout: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Publish staged rows to the table. Safe to retry after a failure at any point."""
        if staged.is_append:
            for partition in staged.partitions:
                self._move_files(
                    f"{staged.folder}/rows",
                    self.path,
                    partition,
                    prefix=f"part-{staged.change}-",
                )
        else:
            # Spark overwrites whole directories, so move the preserved files out and restore them afterwards.
            backup_dir = get_metadata_path(self.path, "spared")
            for partition, names in staged.spared.items():
                self._move_files(self.path, backup_dir, partition, only=set(names))
            df = self.spark.read.schema(self.schema).parquet(f"{staged.folder}/rows")
            self._overwrite(
                layout(df) if layout else df, staged.partitions, regroup=layout is None
            )
            for partition in staged.spared:
                self._move_files(backup_dir, self.path, partition)
        files.write_note(self.spark, self._receipt(staged.change))

    def _move_files(
        self,
        source: str,
        target: str,
        partition: Partition | str,
        only: set[str] | None = None,
        prefix: str = "",
    ) -> None:
        source, target = (
            f"{root}/{self.partition_column}={partition}" for root in (source, target)
        )
        names = [
            name
            for name in files.list_names(self.spark, source)
            if only is None or name in only
        ]
        if names:
            files.make_folder(self.spark, target)
        for name in names:
            files.move(self.spark, f"{source}/{name}", f"{target}/{prefix}{name}")

    def _overwrite(
        self, df: DataFrame, partitions: Collection[Partition], regroup: bool
    ) -> None:
        old_file_by_dir = {
            partition_dir: files.find_any_name(self.spark, partition_dir)
            for partition_dir in self.folders(partitions)
        }
        files.configure_partition_overwrite(self._writer(df, regroup)).parquet(
            self.path
        )
        # A partition that still contains an old file received no rows, so truncate it.
        for partition_dir, name in old_file_by_dir.items():
            if name and files.exists(self.spark, f"{partition_dir}/{name}"):
                self._no_rows().drop(self.partition_column).write.mode(
                    "overwrite"
                ).parquet(partition_dir)

    def _writer(
        self, df: DataFrame, regroup: bool, ordered_by: str | None = None
    ) -> DataFrameWriter:
        df = df.select(*self.schema.names)
        if regroup:
            df = df.hint("rebalance", self.partition_column)
        if ordered_by:
            df = df.sortWithinPartitions(self.partition_column, ordered_by)
        return df.write.partitionBy(self.partition_column)

    def _unapplied_changes(self) -> list[_StagedChange]:
        changes = []
        for staging_dir in self.leftovers():
            if files.exists(self.spark, f"{staging_dir}/ready"):
                manifest = json.loads(
                    files.read_bytes(self.spark, f"{staging_dir}/ready")
                )
                partitions = [
                    self._partition_named(value) for value in manifest["partitions"]
                ]
                changes.append(
                    _StagedChange(
                        **manifest | {"partitions": partitions, "folder": staging_dir}
                    )
                )
        return [staged for staged in changes if not self.has_applied(staged.change)]

    def _receipt(self, change: str) -> str:
        return get_metadata_path(self.path, f"applied/{change}")

    def _folder_labels(self) -> list[str]:
        prefix = f"{self.partition_column}="
        names = files.list_names(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _present(self, partitions: Collection[Partition]) -> list[Partition]:
        return (
            sorted(set(partitions).intersection(self.partitions()))
            if partitions
            else []
        )

    def _partition_named(self, value: str) -> Partition:
        return (
            date.fromisoformat(value)
            if self.schema[-1].dataType == DATE
            else int(value)
        )

    def _folder(self, partition: Partition) -> str:
        return f"{self.path}/{self.partition_column}={partition}"

    def _no_rows(self) -> DataFrame:
        """Return an empty DataFrame. Unlike `createDataFrame([])`, it needs no Python worker and can be optimized away."""
        return (
            self.spark.range(1)
            .select(F.lit(None).cast(self.schema).alias("row"))
            .select("row.*")
            .limit(0)
        )
