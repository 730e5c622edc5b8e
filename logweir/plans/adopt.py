"""Migration of a stage that was stored as one Parquet dataset per day."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.sources import files
from logweir.sources.days import ISO_DATE_PATTERN, parse_date_from_name
from logweir.sources.stage import Stage

# Name pattern of a daily dataset. The date appears only in the name, not in the rows.
DAILY_DATASET_PATTERN = rf"logs_({ISO_DATE_PATTERN})\.parquet"


def run_import(source_dir: str, stage: Stage) -> dict[date, int]:
    """Copy the `logs_<yyyy-MM-dd>.parquet` datasets in `source_dir` into a stage and mark their days finished.

    Days that the stage has already finished are skipped, and the source is not modified. Returns the row count per day.
    """
    spark = stage.table.spark
    files.require_exists(spark, source_dir, "folder of daily datasets")
    paths_by_day = {
        parse_date_from_name(name, DAILY_DATASET_PATTERN): f"{source_dir}/{name}"
        for name in files.list_names(spark, source_dir)
    }
    pending_days = stage.ledger.pending(paths_by_day.keys() - {None})
    df = spark.read.schema(StructType(stage.table.schema.fields[:-1])).parquet(
        *[paths_by_day[day] for day in pending_days]
    )
    log_date = F.regexp_extract(
        "_metadata.file_path", rf"/{DAILY_DATASET_PATTERN}(?:/[^/]*)?\z", 1
    ).cast("date")
    return stage.write_days(
        df.withColumn("log_date", log_date), pending_days, regroup=False
    )
