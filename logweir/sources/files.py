"""File operations for any file system that Spark is configured to use.

This is the only module that accesses the JVM directly, because PySpark has no public file system API.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_metadata_path(folder: str, name: str) -> str:
    """Return a path for job metadata under `folder`. The leading underscore hides it from Spark's readers."""
    return f"{folder}/_meta/{name}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in every application."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise if the path or glob matches nothing, so a typo is not mistaken for empty input."""
    fs, hadoop_path = locate(spark, path)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"{what} not found: {path}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, excluding hidden ones (`_*`, `.*`). Empty if it does not exist."""
    return sorted(_iter_visible_names(spark, path))


def find_any_name(spark: SparkSession, path: str) -> str | None:
    """Return any one of `list_names`, or None, without fetching the rest from the JVM."""
    return next(_iter_visible_names(spark, path), None)


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default Spark skips files over a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def configure_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Set append mode with a unique attempt ID, so files left by a killed write are not also committed."""
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
    )


def configure_partition_overwrite(writer: DataFrameWriter) -> DataFrameWriter:
    """Enable dynamic partition overwrite, which replaces only the partitions that receive rows."""
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def is_empty_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen() == 0 and status.isFile()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def move(
    spark: SparkSession, source: str, target: str, replacing: bool = False
) -> None:
    """Rename a file or directory. The target must not exist, unless it is a file and `replacing` is set."""
    fs, source_path = locate(spark, source)
    target_path = _get_hadoop_class(spark, "fs.Path")(target)
    if not fs.exists(target_path):
        if not fs.rename(source_path, target_path):
            raise OSError(f"could not move {source} to {target}")
    elif replacing:
        rename_enum = _get_hadoop_class(spark, "fs.Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = _get_hadoop_class(spark, "fs.FileContext").getFileContext(
            fs.getUri(), spark._jsc.hadoopConfiguration()
        )
        context.rename(
            fs.makeQualified(source_path), fs.makeQualified(target_path), options
        )
    else:
        raise FileExistsError(target)


def concatenate(spark: SparkSession, parts: list[str], target: str) -> None:
    """Concatenate temporary part files, in order, into a new file. The parts may be removed.

    HDFS concatenates blocks without reading them. On file systems without concat support, the bytes are copied.
    """
    fs, target_path = locate(spark, target)
    path_class = _get_hadoop_class(spark, "fs.Path")
    if len(parts) == 1:
        move(spark, parts[0], target)
    elif fs.hasPathCapability(target_path, "fs.capability.paths.concat"):
        # concat requires all files to be in the same directory.
        staged_paths = spark.sparkContext._gateway.new_array(path_class, len(parts))
        for index, part in enumerate(parts):
            move(spark, part, f"{target}-{index}")
            staged_paths[index] = path_class(f"{target}-{index}")
        fs.create(target_path, False).close()
        fs.concat(target_path, staged_paths)
    else:
        with closing(fs.create(target_path, False)) as output_stream:
            for part in parts:
                with closing(fs.open(path_class(part))) as input_stream:
                    _get_hadoop_class(spark, "io.IOUtils").copyBytes(
                        input_stream, output_stream, 1 << 20
                    )


def write_note(
    spark: SparkSession, path: str, content: bytes = b"", replacing: bool = False
) -> None:
    """Write a small file atomically. See `move` for `replacing`."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = locate(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    move(spark, temp_path, path, replacing)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _iter_visible_names(spark: SparkSession, path: str) -> Iterator[str]:
    fs, hadoop_path = locate(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return (name for name in names if not name.startswith(("_", ".")))


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")
