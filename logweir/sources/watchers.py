"""Track the streaming consumers of a directory.

A file stream ingests every new file, so it would process rewritten rows twice. Each stream therefore writes a marker
file to its source directory, and jobs refuse to overwrite files there.
"""

import hashlib
import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from logweir.sources import files

log = logging.getLogger(__name__)


def register(spark: SparkSession, source_dir: str, checkpoint: str) -> None:
    """Register a stream as a consumer of `source_dir`. The registration is active while its checkpoint exists."""
    checkpoint = files.qualify_path(spark, checkpoint).encode()
    marker_path = files.get_metadata_path(
        source_dir, f"watchers/{hashlib.sha256(checkpoint).hexdigest()}"
    )
    try:
        if not files.exists(spark, marker_path):
            files.write_note(spark, marker_path, checkpoint)
    except Py4JJavaError:
        log.warning(
            "%s cannot be written to, so nothing keeps jobs from replacing its files under this stream",
            source_dir,
        )


def require_unwatched(spark: SparkSession, source_dir: str) -> None:
    markers_dir = files.get_metadata_path(source_dir, "watchers")
    for name in files.list_names(spark, markers_dir):
        checkpoint = files.read_bytes(spark, f"{markers_dir}/{name}").decode()
        if files.exists(spark, checkpoint):
            raise ValueError(
                f"{source_dir} is watched by the stream of {checkpoint}, which would take its rows twice"
            )
