"""Helpers for lists of days, every job's unit of work. Their size scales with the date range, not data volume."""

import re
from collections.abc import Iterable, Mapping
from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions import ColumnOrName

# Matches `yyyy-MM-dd`. Written to be valid as both a regex and a glob.
ISO_DATE_PATTERN = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"


def parse_date_from_name(name: str, pattern: str) -> date | None:
    """Parse the date in a file or directory name. Return None unless it fully matches and the date is valid."""
    match = re.fullmatch(pattern, name)
    try:
        return date.fromisoformat(match[match.lastindex]) if match else None
    except ValueError:
        return None


def collect_distinct_dates(
    rows: DataFrame, date_col: ColumnOrName = "log_date"
) -> list[date]:
    """Collect the distinct dates in a column as a sorted list."""
    return sorted(row[0] for row in rows.select(date_col).distinct().collect())


def is_in_dates(date_col: str, days: Iterable[date]) -> Column:
    """Test whether a date column is in `days`. Uses SQL literals to avoid calendar and time zone conversions."""
    return F.col(date_col).isin([F.expr(f"DATE'{day}'") for day in days])


def create_dates_df(
    spark: SparkSession, days: Iterable[date], **int_columns: Mapping[date, int]
) -> DataFrame:
    """Create one row per `log_date`, with a BIGINT column for each of `int_columns` (null for missing days)."""
    days = sorted(days)
    columns = {
        name: pa.array([values.get(day) for day in days], pa.int64())
        for name, values in int_columns.items()
    }
    return spark.createDataFrame(
        pa.table({"log_date": pa.array(days, pa.date32()), **columns})
    )


def dealt_by_day(rows: DataFrame, tasks: Mapping[date, int], by: Column) -> DataFrame:
    """Repartition each day into `tasks[day]` dedicated partitions on the numeric key `by`. Adds the ID as `task`."""
    task_offsets = dict(zip(tasks, accumulate(tasks.values(), initial=0)))
    task_ranges_df = create_dates_df(
        rows.sparkSession, tasks, _first_task=task_offsets, _tasks=tasks
    )
    partition_id = (F.col("_first_task") + F.pmod(by, F.col("_tasks"))).cast("int")
    assigned_df = rows.join(F.broadcast(task_ranges_df), "log_date").select(
        *rows.columns, partition_id.alias("task")
    )
    return assigned_df.repartitionById(sum(tasks.values()), "task")
