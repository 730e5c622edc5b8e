"""Report storage: one JSON document per day under `summaries`, and the `top_hostnames` table."""

import json
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.schemas import SUMMARY_SCHEMA, TOP_HOSTNAMES_SCHEMA
from logweir.sources import files
from logweir.sources.scratch import stored, temporary_folder
from logweir.sources.table import PartitionedTable

# Downstream consumers fetch each daily summary by this file name.
SUMMARY_FILE_TEMPLATE = "daily_summary_{}.json"


@dataclass(frozen=True)
class ReportFolder:
    spark: SparkSession
    path: str

    @property
    def summaries_path(self) -> str:
        return f"{self.path}/summaries"

    @property
    def top_hostnames(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.path}/top_hostnames", TOP_HOSTNAMES_SCHEMA
        )

    def write(self, reports: DataFrame) -> dict[date, int]:
        """Write daily reports, overwriting existing ones for the same days, and return their record totals."""
        with temporary_folder(self.spark) as temp_dir:
            reports = stored(reports, f"{temp_dir}/reports")
            totals = self.write_summaries(reports)
            self.write_top_hostnames(reports, totals)
        return totals

    def read(self) -> DataFrame:
        """Read each daily summary joined with its `top_hostnames`."""
        ranked_df = self.top_hostnames.read(self.top_hostnames.partitions())
        entries = F.sort_array(
            F.collect_list(
                F.struct("rank", F.struct("hostname", "visits").alias("host"))
            )
        ).host
        top_hostnames_df = ranked_df.groupBy(
            F.col("log_date").cast("string").alias("date")
        ).agg(entries.alias("top_hostnames"))
        reports = self.read_summaries().join(top_hostnames_df, "date", "left")
        return reports.withColumn(
            "top_hostnames", F.coalesce("top_hostnames", F.array())
        )

    def write_summaries(self, summaries: DataFrame) -> dict[date, int]:
        """Write each row as an indented UTF-8 JSON file named for its day, and return the record totals.

        Spark cannot set output file names. There is only one small row per day, so the driver writes each
        file and renames it into place once it is complete.
        """
        totals = {}
        for summary in (
            summaries.select(*SUMMARY_SCHEMA.names)
            .toArrow()
            .sort_by("date")
            .to_pylist()
        ):
            document = json.dumps(summary, indent=2, ensure_ascii=False).encode()
            path = (
                f"{self.summaries_path}/{SUMMARY_FILE_TEMPLATE.format(summary['date'])}"
            )
            files.write_note(self.spark, path, document, replacing=True)
            totals[date.fromisoformat(summary["date"])] = summary["total_records"]
        return totals

    def read_summaries(self) -> DataFrame:
        """Read the daily summaries, one row per JSON document."""
        paths = (
            [self.summaries_path]
            if files.exists(self.spark, self.summaries_path)
            else []
        )
        return self.spark.read.schema(SUMMARY_SCHEMA).json(
            paths, multiLine=True, encoding="UTF-8"
        )

    def totals(self) -> dict[date, int]:
        """Return the `total_records` of each daily summary."""
        return dict(
            sorted(
                self.read_summaries()
                .select(F.to_date("date"), "total_records")
                .collect()
            )
        )

    def write_top_hostnames(self, reports: DataFrame, days: Collection[date]) -> None:
        """Explode the `top_hostnames` arrays of daily reports and write them as ranked rows."""
        exploded_df = reports.select(
            F.to_date("date").alias("log_date"), F.posexplode("top_hostnames")
        )
        ranked_df = exploded_df.select(
            (F.col("pos") + 1).alias("rank"), "col.*", "log_date"
        )
        self.top_hostnames.replace(ranked_df, days, regroup=False)
