"""Builders for small, synthetic test inputs."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweir.schemas import ENRICHED_SCHEMA, PARSED_SCHEMA

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (4, 5, 6))
MIDNIGHT = datetime(2024, 3, 4, tzinfo=timezone.utc)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def make_instant(second: int) -> datetime:
    """Return the time `second` seconds after the start of `MONDAY`, as naive UTC to match `to_normalized_rows`."""
    return MIDNIGHT.replace(tzinfo=None) + timedelta(seconds=second)


def timestamp(second: int) -> str:
    return make_instant(second).strftime("%d/%b/%Y:%H:%M:%S +0000")


def make_request(
    ip="10.0.0.1",
    second=0,
    url="/",
    status="200",
    method="GET",
    size="1",
    agent="UA",
    day=MONDAY,
) -> tuple:
    return (ip, timestamp(second), method, url, status, size, agent, day)


def make_enriched_request(hostname: str | None = "host", **fields) -> tuple:
    """Build a `make_request` row with a hostname added."""
    *values, day = make_request(**fields)
    return (*values, hostname, day)


def make_log_line(referrer: str = "-", **fields) -> str:
    ip, time, method, url, status, size, agent, _ = make_request(**fields)
    return f'{ip} - - [{time}] "{method} {url} HTTP/1.1" {status} {size} "{referrer}" "{agent}"'


def parsed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, PARSED_SCHEMA, rows)


def enriched(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, ENRICHED_SCHEMA, rows)


def text(spark: SparkSession, values: list[str | None]) -> DataFrame:
    return make_df(spark, "value string", [(value,) for value in values])


def append_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("a", encoding="utf-8") as file:
        file.writelines(f"{line}\n" for line in lines)
    return str(path)


def append_daily_log(landing_dir: str | Path, day: date, *lines: str) -> str:
    return append_lines(Path(landing_dir, f"access_log_{day}.log"), *lines)


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, to detect whether a job changed any."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


class SimulatedCrash(Exception):
    pass


@contextmanager
def crashing_in(target: str, after: bool = False) -> Iterator[None]:
    """Patch `target` to simulate a crash and assert that the block raises. With `after`, run the real call first."""
    patcher = patch(target, autospec=True)
    original, _ = patcher.get_original()

    def crash(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("planned crash")

    with patcher as mock_target, pytest.raises(Exception, match="planned crash"):
        mock_target.side_effect = crash
        yield
