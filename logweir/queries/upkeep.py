"""Stage maintenance queries: reruns, late-arriving data, lookup updates, compaction, erasure and retention."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.numbers import total
from logweir.operators import progress
from logweir.operators.joins import measure
from logweir.operators.report import count_by_key
from logweir.plans.compact import run_compaction
from logweir.plans.erase import run_erasure
from logweir.plans.lookup_store import LookupStore
from logweir.plans.merge import merge_load, get_merged_table
from logweir.plans.refresh import run_refresh
from logweir.plans.retention import run_expiry, get_traffic_history
from logweir.plans.stages import run_enrich, run_parse
from logweir.plans.warehouse import run_backfill, run_pending, run_stages
from logweir.queries import sql
from logweir.queries.replay import Replay, replay
from logweir.schemas import CLEANED_SCHEMA
from logweir.sources.archive import read_table, get_table_path
from logweir.sources.days import create_dates_df, collect_distinct_dates, is_in_dates
from logweir.sources.landing import LandingZone, filter_daily_file_lines
from logweir.sources.layout import Warehouse
from logweir.sources.ledger import DaySelection
from logweir.sources.lookup import Lookup
from logweir.sources.reports import ReportFolder
from logweir.sources.scratch import new_scratch_path, stored
from logweir.sources.stage import cleaned_stage, enriched_stage, parsed_stage

_EARLY, _LATE = 0, 1
_LOOKUP_CHANGE_DAY = date(2024, 2, 26)
_REENRICHED_DAY = date(2024, 3, 13)
_EXPIRY_RUNS = (date(2024, 3, 4), date(2024, 3, 11))
_RETENTION_DAYS = 14


def pending_days(spark: SparkSession, archive: str) -> DataFrame:
    """Return the days still pending for the parse, enrich and clean jobs, according to the archive's run ledger."""
    inputs = {
        "parse": filter_daily_file_lines(
            read_table(spark, archive, "landing_lines").select("file_name").distinct()
        ),
        "enrich": read_table(spark, archive, "parsed_requests"),
        "clean": read_table(spark, archive, "enriched_requests"),
    }
    date_dfs = [
        df.select(F.lit(stage).alias("stage"), "log_date")
        for stage, df in inputs.items()
    ]
    return progress.pending_days(
        reduce(DataFrame.unionByName, date_dfs),
        read_table(spark, archive, "run_ledger"),
    )


PENDING_DAYS_SQL = f"""
WITH inputs AS (
    SELECT 'parse' AS stage, log_date FROM {sql.DAILY_LINES}
    UNION SELECT 'enrich', log_date FROM parsed_requests
    UNION SELECT 'clean', log_date FROM enriched_requests),
attempts AS (
    SELECT stage, log_date, max(timezone('UTC', recorded_at)) AS last_attempt_at
    FROM inputs LEFT JOIN run_ledger USING (stage, log_date) GROUP BY ALL)
SELECT * FROM attempts a WHERE NOT EXISTS (
    FROM run_ledger e WHERE e.stage = a.stage AND e.log_date = a.log_date
    AND outcome = 'done' AND timezone('UTC', recorded_at) = last_attempt_at)
"""


def parse_new_days_only(spark: SparkSession, archive: str) -> DataFrame:
    """Incrementally parse the first load, then the rest.

    Return each day's run number, parsed row count and number of ignored late lines.
    """
    with replay(spark, archive) as inputs:
        batches, parsed_path, run_numbers = (
            inputs.landing_deliveries(_arrival_batch()),
            f"{inputs.folder}/parsed",
            {},
        )
        for run_no, batch_id in enumerate((_EARLY, _LATE), start=1):
            batches.deliver(batch_id)
            run_numbers |= dict.fromkeys(
                run_parse(spark, batches.inbox, parsed_path).rows, run_no
            )
        row_counts = parsed_stage(spark, parsed_path).table.row_counts(run_numbers)
        late_counts = dict(
            _get_late_lines(inputs).groupBy("log_date").count().collect()
        )
    ignored_counts = {
        day: late_counts.get(day, 0) if run_no == 1 else 0
        for day, run_no in run_numbers.items()
    }
    dates_df = create_dates_df(
        spark,
        run_numbers,
        run_no=run_numbers,
        parsed_rows=row_counts,
        ignored_lines=ignored_counts,
    )
    return dates_df.withColumn("run_no", F.col("run_no").cast("int"))


PARSE_RUNS_SQL = f"""
SELECT log_date, run_no,
       count(*) FILTER (seen_from <= run_no AND regexp_matches(value, {sql.LINE_PATTERN})) AS parsed_rows,
       count(*) FILTER (seen_from > run_no) AS ignored_lines
FROM (SELECT *, if(load_no <= 1, 1, 2) AS seen_from, min(seen_from) OVER (PARTITION BY log_date) AS run_no
      FROM {sql.DAILY_LINES})
GROUP BY ALL
"""


def backfill_late_days(spark: SparkSession, archive: str) -> DataFrame:
    """Process the first load, backfill days with late-arriving data, and return daily totals before and after."""
    with replay(spark, archive) as inputs:
        batches = inputs.landing_deliveries(_arrival_batch())
        paths = Warehouse.under(
            new_scratch_path(spark, "warehouse"), inputs.lookup()
        )._replace(landing=batches.inbox)
        batches.deliver(_EARLY)
        run_pending(spark, paths)
        totals_before = ReportFolder(spark, paths.reports).totals()

        batches.deliver(_LATE)
        backfill_counts = run_backfill(
            spark, paths, collect_distinct_dates(_get_late_lines(inputs))
        ).rows
        totals_after = ReportFolder(spark, paths.reports).totals()
    action = (
        F.when(F.col("redone").isNull(), "kept")
        .when(F.col("total_before").isNull(), "new")
        .otherwise("redone")
    )
    dates_df = create_dates_df(
        spark,
        totals_after,
        redone=backfill_counts,
        total_before=totals_before,
        total_after=totals_after,
    )
    return dates_df.select(
        "log_date", action.alias("action"), "total_before", "total_after"
    )


BACKFILLED_TOTALS_SQL = f"""
SELECT log_date,
       CASE WHEN max(load_no) <= 1 THEN 'kept' WHEN min(load_no) > 1 THEN 'new' ELSE 'redone' END AS action,
       if(min(load_no) <= 1, count(DISTINCT (ip, timestamp, url)) FILTER ({sql.IS_VALID} AND load_no <= 1), NULL)
           AS total_before,
       count(DISTINCT (ip, timestamp, url)) FILTER ({sql.IS_VALID}) AS total_after
FROM {sql.line_fields(sql.DAILY_LINES)} GROUP BY log_date
"""


def merge_late_requests(spark: SparkSession, archive: str) -> DataFrame:
    """Merge each landing load into a cleaned table in order. Duplicate requests keep the earliest load's values."""
    lines_df = read_table(spark, archive, "landing_lines")
    lookup_df = read_table(spark, archive, "host_lookup")
    lookup = Lookup(lookup_df, measure(lookup_df))
    table = get_merged_table(spark, new_scratch_path(spark, "merged"))
    table.create()
    for (load_no,) in sorted(lines_df.select("load_no").distinct().collect()):
        merge_load(
            table,
            filter_daily_file_lines(lines_df.filter(F.col("load_no") == load_no)),
            lookup,
            load_no,
        )
    return table.read().select(*CLEANED_SCHEMA.names, "load_no")


MERGED_REQUESTS_SQL = f"""
SELECT {sql.REQUEST_COLUMNS}, hostname, log_date, load_no
FROM {sql.cleaned(sql.enriched(sql.parsed(sql.DAILY_LINES)), first_by="load_no")}
"""


def lookup_upsert(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert the resolver's updates into the lookup and publish it, keeping one current hostname per client."""
    return _build_updated_lookup(
        spark, archive, new_scratch_path(spark, "lookup")
    ).current()


UPDATED_LOOKUP_SQL = f"""
WITH deciding AS (
    SELECT DISTINCT ON (client) * FROM host_updates WHERE client <> '' ORDER BY resolved_at DESC, update_id DESC)
SELECT client, hostname, timezone('UTC', resolved_at) AS resolved_at FROM deciding WHERE hostname <> ''
UNION ALL SELECT client, name, NULL FROM {sql.CURRENT_HOSTNAMES} ANTI JOIN deciding USING (client)
"""


def enrich_after_lookup_change(
    spark: SparkSession, archive: str, change_day: date = _LOOKUP_CHANGE_DAY
) -> DataFrame:
    """Enrich days before `change_day`, update the lookup, enrich the rest, and count rows per day and hostname."""
    parsed_path = get_table_path(spark, archive, "parsed_requests")
    enriched_path = new_scratch_path(spark, "enriched")
    with replay(spark, archive) as inputs:
        run_enrich(
            spark,
            parsed_path,
            inputs.lookup(),
            enriched_path,
            DaySelection(before=change_day),
        )
        new_lookup_path = f"{inputs.folder}/new_lookup"
        _build_updated_lookup(spark, archive, new_lookup_path)
        run_enrich(spark, parsed_path, new_lookup_path, enriched_path)
    return count_by_key(
        enriched_stage(spark, enriched_path).table.read(), "hostname", "enriched_rows"
    )


HOSTNAMES_ACROSS_LOOKUP_CHANGE_SQL = f"""
SELECT log_date, hostname, count(*) AS enriched_rows FROM (
    FROM {sql.enriched("parsed_requests")} WHERE log_date < '{_LOOKUP_CHANGE_DAY}'
    UNION ALL
    FROM {sql.enriched("parsed_requests", f"({UPDATED_LOOKUP_SQL})")} WHERE log_date >= '{_LOOKUP_CHANGE_DAY}')
GROUP BY ALL
"""


def redo_stale_days(
    spark: SparkSession, archive: str, reenriched: date = _REENRICHED_DAY
) -> DataFrame:
    """Process two loads, re-enrich one day and deliver the remaining loads, then reprocess stale days in one run."""
    with replay(spark, archive) as inputs:
        batches = inputs.landing_deliveries(_arrival_batch(last_early_load=2))
        paths = Warehouse.under(
            new_scratch_path(spark, "warehouse"), inputs.lookup()
        )._replace(landing=batches.inbox)
        batches.deliver(_EARLY)
        run_pending(spark, paths)

        paths = paths._replace(lookup=f"{inputs.folder}/new_lookup")
        _build_updated_lookup(spark, archive, paths.lookup)
        run_enrich(
            spark,
            paths.parsed,
            paths.lookup,
            paths.enriched,
            DaySelection(force=[reenriched]),
        )
        batches.deliver(_LATE)
        days_by_job = run_stages(spark, paths, DaySelection(late_lines=True))
    first_rerun_job = F.coalesce(
        *[F.when(is_in_dates("date", days), job) for job, days in days_by_job.items()],
        F.lit("none"),
    )
    reports_df = ReportFolder(spark, paths.reports).read()
    log_date = F.to_date("date").alias("log_date")
    return reports_df.select(
        log_date, first_rerun_job.alias("redone_from"), "total_records", "top_hostnames"
    )


REDONE_REPORTS_SQL = f"""
WITH days AS (
    SELECT log_date, CASE WHEN max(load_no) > 2 THEN 'parse' WHEN log_date = '{_REENRICHED_DAY}' THEN 'clean'
                          ELSE 'none' END AS redone_from
    FROM {sql.DAILY_LINES} GROUP BY log_date),
landed AS (FROM {sql.parsed(sql.DAILY_LINES)} JOIN days USING (log_date)),
named AS (
    FROM {sql.enriched("landed")} WHERE redone_from = 'none'
    UNION ALL FROM {sql.enriched("landed", f"({UPDATED_LOOKUP_SQL})")} WHERE redone_from <> 'none')
SELECT log_date, redone_from, total_records, top_hostnames
FROM days JOIN {sql.daily_reports(sql.cleaned("named"), "days")} ON date = log_date::VARCHAR
"""


def refresh_stale_hostnames(spark: SparkSession, archive: str) -> DataFrame:
    """Update the enriched stage's hostnames in place from the current lookup and return its rows."""
    enriched_path = Replay(spark, archive, new_scratch_path(spark, "refreshed")).stage(
        "enriched"
    )
    with replay(spark, archive) as inputs:
        run_refresh(spark, enriched_path, inputs.lookup())
    return enriched_stage(spark, enriched_path).table.read()


REFRESHED_REQUESTS_SQL = f"""
SELECT r.* REPLACE (coalesce(name, hostname) AS hostname)
FROM enriched_requests r LEFT JOIN {sql.CURRENT_HOSTNAMES} ON ip = client
"""


def compact_stage_files(spark: SparkSession, archive: str) -> DataFrame:
    """Compact a parsed stage built by several appends. Return daily row counts, and file counts before and after."""
    with replay(spark, archive) as inputs:
        return run_compaction(inputs.appended_stage("parsed"))


def erase_clients(spark: SparkSession, archive: str) -> DataFrame:
    """Run the pipeline, apply client erasure requests, and return row counts per stage and day before and after."""
    with replay(spark, archive) as inputs:
        paths = Warehouse.under(inputs.folder, inputs.lookup())._replace(
            landing=inputs.landing()
        )
        run_pending(spark, paths)
        before_df = _count_stored_rows(spark, paths, "rows_before")
        run_erasure(spark, paths, inputs.table("erasure_requests"))
        after_df = _count_stored_rows(spark, paths, "rows_after")
    grouped_counts = before_df.unionByName(after_df, allowMissingColumns=True).groupBy(
        "stage", "log_date"
    )
    return grouped_counts.agg(
        total("rows_before").alias("rows_before"),
        total("rows_after").alias("rows_after"),
    )


ERASED_ROWS_SQL = rf"""
WITH lines AS MATERIALIZED (
    SELECT *, NOT EXISTS (
        FROM erasure_requests e WHERE e.ip <> '' AND e.ip = split_part(ltrim(value, ' '), ' ', 1)
        AND (log_date IS NULL OR log_date <= timezone('UTC', requested_at)::DATE)) AS stays
    FROM (SELECT value,
                 try_cast(regexp_extract(file_name, '^access_log_(\d{{4}}-\d\d-\d\d)\.log$', 1) AS DATE) AS day,
                 if(day >= DATE '0001-01-01', day, NULL) AS log_date FROM landing_lines)),
daily AS (FROM lines WHERE log_date IS NOT NULL),
stored AS (
    SELECT 'landing' AS stage, log_date, stays FROM lines
    UNION ALL SELECT 'parsed', log_date, stays FROM {sql.parsed("daily")}
    UNION ALL SELECT 'enriched', log_date, stays FROM {sql.enriched(sql.parsed("daily"))}
    UNION ALL SELECT unnest(['cleaned', 'report']), log_date, stays
              FROM {sql.cleaned(sql.enriched(sql.parsed("daily")))}
    UNION ALL SELECT DISTINCT unnest(['parsed', 'enriched', 'cleaned', 'report']), log_date, NULL FROM daily)
SELECT stage, log_date, count(stays) AS rows_before, count(*) FILTER (stays) AS rows_after FROM stored GROUP BY ALL
"""


def expire_old_days(
    spark: SparkSession,
    archive: str,
    runs: Sequence[date] = _EXPIRY_RUNS,
    keep_days: int = _RETENTION_DAYS,
) -> DataFrame:
    """Expire the parsed stage's old partitions as of each run date (weekly by default).

    Return the traffic history per path and status, combining rollups with retained requests.
    """
    with replay(spark, archive) as inputs:
        parsed_path = inputs.stage("parsed")
        for as_of in runs:
            run_expiry(parsed_stage(spark, parsed_path), as_of, keep_days)
        return stored(get_traffic_history(parsed_stage(spark, parsed_path)))


TRAFFIC_HISTORY_SQL = f"""
SELECT log_date, {sql.PATH} AS path, status_code,
       if(DATE '{max(_EXPIRY_RUNS)}' - log_date > {_RETENTION_DAYS}, 'rollup', 'detail') AS tier,
       count(*) AS requests, {sql.TOTAL_BYTES} AS bytes
FROM parsed_requests GROUP BY ALL
"""


def _count_stored_rows(
    spark: SparkSession, paths: Warehouse, count_name: str
) -> DataFrame:
    """Count the lines or rows in the stored files per `stage` and day."""
    counts_by_stage = {
        "landing": LandingZone(spark, paths.landing)
        .read_every_file()
        .groupBy("log_date")
        .count()
    }
    for name, stage_factory in {
        "parsed": parsed_stage,
        "enriched": enriched_stage,
        "cleaned": cleaned_stage,
    }.items():
        stage = stage_factory(spark, getattr(paths, name))
        row_counts = stage.table.row_counts(stage.complete_days())
        counts_by_stage[name] = create_dates_df(spark, row_counts, count=row_counts)
    counts_by_stage["report"] = (
        ReportFolder(spark, paths.reports)
        .read_summaries()
        .select(F.to_date("date"), "total_records")
    )
    labeled_dfs = [df.select(F.lit(name), "*") for name, df in counts_by_stage.items()]
    return stored(
        reduce(DataFrame.union, labeled_dfs).toDF("stage", "log_date", count_name)
    )


def _arrival_batch(last_early_load: int = 1) -> Column:
    return F.when(F.col("load_no") <= last_early_load, _EARLY).otherwise(_LATE)


def _get_late_lines(inputs: Replay) -> DataFrame:
    return filter_daily_file_lines(
        inputs.table("landing_lines").filter(_arrival_batch() == _LATE)
    )


def _build_updated_lookup(
    spark: SparkSession, archive: str, csv_path: str
) -> LookupStore:
    """Load the lookup, merge the hostname updates in two consecutive batches, and publish the result."""
    store = LookupStore(spark, new_scratch_path(spark, "lookup-store"))
    updates_df = read_table(spark, archive, "host_updates")
    store.load(read_table(spark, archive, "host_lookup"))
    is_first_batch = F.col("update_id") <= (
        updates_df.agg(F.avg("update_id")).first()[0] or 0
    )
    store.merge(updates_df.filter(is_first_batch))
    store.merge(updates_df.filter(~is_first_batch))
    store.publish(csv_path)
    return store
