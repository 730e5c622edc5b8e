"""Tests for streaming queries, covering restarts, late-arriving data and replayed micro-batches."""

import os
from collections import Counter

import pytest

from logweir.functions.times import DAY
from logweir.operators import joins
from logweir.operators.clean import REQUEST_KEY, fill_unknown_hostname, is_valid_request
from logweir.plans.compact import run_compaction
from logweir.plans.merge import find_duplicate_candidates
from logweir.plans.stages import run_clean, run_report, run_split
from logweir.queries import streams
from logweir.sources.archive import read_table
from logweir.sources.reports import ReportFolder
from logweir.sources.stage import cleaned_stage, enriched_stage, parsed_stage
from logweir.streaming import errors, reports, stages, summaries, visitors
from logweir.streaming.running import DRAIN, StreamOptions
from tests.builders import (
    MONDAY,
    TUESDAY,
    append_lines,
    crashing_in,
    enriched,
    get_file_mtimes,
    make_instant,
    append_daily_log,
    make_log_line,
    make_enriched_request,
    parsed,
    make_request,
)
from tests.comparing import assert_same_rows, to_normalized_rows

TABLE_PATCH_TARGET = "logweir.sources.table.PartitionedTable"


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def feed(spark, tmp_path, output):
    """Return a helper that appends requests to a parsed stage and runs a stream until they are processed."""
    source_table = parsed_stage(spark, str(tmp_path / "parsed")).table

    def append_and_process(start_stream, *requests: tuple) -> None:
        source_table.append(parsed(spark, list(requests)))
        start_stream(spark, source_table.path, output, DRAIN).awaitTermination()

    return append_and_process


def test_chained_streams_process_each_file_once_with_current_lookup(
    spark, tmp_path, output
):
    landing_path = str(tmp_path / "landing")
    parsed_path = str(tmp_path / "parsed")

    def run_streams(hostname: str) -> None:
        lookup_path = append_lines(
            tmp_path / f"{hostname}.csv", "client,hostname", f"10.0.0.1,{hostname}"
        )
        stages.stream_parse(spark, landing_path, parsed_path, DRAIN).awaitTermination()
        stages.stream_enrich(
            spark, parsed_path, lookup_path, output, DRAIN
        ).awaitTermination()

    append_daily_log(landing_path, TUESDAY, make_log_line(), make_log_line(), "junk")
    append_lines(tmp_path / "landing" / "access_log_2024-02-30.log", make_log_line())
    run_streams("first")
    tuesday_mtimes = get_file_mtimes(f"{output}/log_date={TUESDAY}")
    # A log restored from a backup keeps its old modification time.
    os.utime(append_daily_log(landing_path, MONDAY, make_log_line()), (DAY, DAY))
    run_streams("second")

    assert_same_rows(
        enriched_stage(spark, output).table.read(),
        [make_enriched_request("first", day=TUESDAY)] * 2
        + [make_enriched_request("second")],
    )
    assert get_file_mtimes(f"{output}/log_date={TUESDAY}") == tuesday_mtimes
    assert run_clean(spark, output, str(tmp_path / "cleaned")).rows == {
        MONDAY: 1,
        TUESDAY: 1,
    }
    with pytest.raises(ValueError, match="belongs to a stream"):
        parsed_stage(spark, parsed_path).table.append(parsed(spark, [make_request()]))


def test_streams_can_start_with_empty_landing_zone(spark, tmp_path, output):
    landing_path = tmp_path / "landing"
    parsed_path = str(tmp_path / "parsed")
    lookup_path = append_lines(tmp_path / "lookup.csv", "client,hostname")
    options = StreamOptions(interval="1 second")
    landing_path.mkdir()
    queries = [
        stages.stream_parse(spark, str(landing_path), parsed_path, options),
        stages.stream_enrich(spark, parsed_path, lookup_path, output, options),
    ]
    try:
        os.rename(
            append_daily_log(tmp_path, MONDAY, make_log_line()),
            landing_path / f"access_log_{MONDAY}.log",
        )
        for query in queries:
            # The first call can return after a file listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_same_rows(
        enriched_stage(spark, output).table.read(), [make_enriched_request(None)]
    )


def test_cleaning_stream_keeps_one_valid_row_per_key(spark, odd_archive):
    valid_df = fill_unknown_hostname(
        read_table(spark, odd_archive, "enriched_requests").filter(is_valid_request())
    )
    cleaned_df = streams.stream_clean(spark, odd_archive)
    assert Counter(to_normalized_rows(cleaned_df.select(*REQUEST_KEY))) == Counter(
        set(to_normalized_rows(valid_df.select(*REQUEST_KEY)))
    )
    assert set(to_normalized_rows(cleaned_df)) <= set(to_normalized_rows(valid_df))


def test_cleaning_stream_ignores_late_duplicates_and_replayed_batch(
    spark, tmp_path, output
):
    source_table = enriched_stage(spark, str(tmp_path / "enriched")).table
    source_table.append(
        enriched(spark, [make_enriched_request(status="500", url=None)])
    )
    with crashing_in(f"{TABLE_PATCH_TARGET}.append", after=True):
        stages.stream_clean(spark, source_table.path, output, DRAIN).awaitTermination()
    source_table.append(
        enriched(
            spark,
            [
                make_enriched_request(status="200", url=None),
                make_enriched_request(None),
            ],
        )
    )
    stages.stream_clean(spark, source_table.path, output, DRAIN).awaitTermination()
    assert_same_rows(
        cleaned_stage(spark, output).table.read(),
        [
            make_enriched_request(status="500", url=None),
            make_enriched_request("Unknown"),
        ],
    )


@pytest.mark.parametrize("stop", ["_move_files", "_overwrite", "rewrite"])
@pytest.mark.parametrize("after", [False, True])
def test_registry_counts_replayed_batch_once(
    spark, feed, output, monkeypatch, stop, after
):
    monkeypatch.setattr("logweir.streaming.layers.BATCHES_PER_FOLD", 2)
    feed(visitors.stream_client_registry, make_request(second=9, agent="latest"))
    with crashing_in(f"{TABLE_PATCH_TARGET}.{stop}", after):
        feed(
            visitors.stream_client_registry,
            make_request(second=1, agent="old but late"),
        )
    feed(visitors.stream_client_registry)
    registry_df = visitors.open_registry_table(spark, output).read()
    assert to_normalized_rows(registry_df) == [
        ("10.0.0.1", 2, make_instant(1), make_instant(9), "latest")
    ]


@pytest.mark.parametrize("stop", ["append", "_overwrite", "rewrite"])
def test_daily_lists_count_replayed_batch_once(spark, feed, output, stop):
    feed(
        summaries.stream_daily_summary,
        make_request(url="/a"),
        make_request(day=TUESDAY),
    )
    tuesday_mtimes = get_file_mtimes(f"{output}/log_date={TUESDAY}")
    with crashing_in(f"{TABLE_PATCH_TARGET}.{stop}", after=True):
        feed(
            summaries.stream_daily_summary,
            make_request(url="/b"),
            make_request(url="/b"),
        )
    feed(summaries.stream_daily_summary)
    urls_df = (
        summaries.open_daily_lists_table(spark, output)
        .read([MONDAY])
        .filter("list_name = 'url'")
    )
    assert_same_rows(
        urls_df, [("url", 1, "/b", 2, 3, MONDAY), ("url", 2, "/a", 1, 3, MONDAY)]
    )
    assert get_file_mtimes(f"{output}/log_date={TUESDAY}") == tuesday_mtimes


def test_error_windows_include_late_rows_and_count_replayed_batch_once(
    spark, feed, output
):
    feed(
        errors.stream_error_windows,
        *[make_request()] * 12,
        *[make_request(status="500")] * 2,
        make_request(second=30 * DAY),
    )
    with crashing_in(f"{TABLE_PATCH_TARGET}.rewrite", after=True):
        feed(errors.stream_error_windows, make_request(second=300, status="503"))
    feed(errors.stream_error_windows)
    windows_df = (
        errors.open_error_windows_table(spark, output)
        .read([MONDAY.replace(day=1)])
        .drop("error_rate", "month")
    )
    expected = [
        (make_instant(-300), 14, 2, False),
        (make_instant(0), 15, 3, True),
        (make_instant(300), 1, 1, False),
    ]
    assert_same_rows(windows_df, expected)


def test_late_request_merges_sessions_that_ended_days_apart(spark, feed, output):
    crawler_requests = [
        make_request(second=second) for second in range(3600, 3 * DAY + 1, 1800)
    ]
    feed(
        visitors.stream_sessions,
        make_request(second=0),
        *crawler_requests,
        make_request(second=0, agent="other"),
    )
    feed(
        visitors.stream_sessions,
        make_request(second=1800),
        make_request(second=1801, agent="other"),
    )
    sessions_df = visitors.open_sessions_table(spark, output).read().drop("ip")
    unmerged_sessions = [
        ("other", make_instant(second), make_instant(second), 1) for second in (0, 1801)
    ]
    assert_same_rows(
        sessions_df,
        [
            ("UA", make_instant(0), make_instant(3 * DAY), len(crawler_requests) + 2),
            *unmerged_sessions,
        ],
    )


@pytest.mark.parametrize("order", [1, -1])
def test_retry_after_midnight_is_matched_regardless_of_arrival_order(
    spark, feed, output, order
):
    failures = [
        make_request(second=DAY - offset_seconds, status="500")
        for offset_seconds in (1, 2)
    ]
    for batch in [failures, [make_request(second=DAY + 59)]][::order]:
        feed(errors.stream_failure_recovery, *batch)
    matched_df = (
        errors.open_failures_table(spark, output)
        .read()
        .select("failed_at", "recovered_at")
    )
    assert_same_rows(
        matched_df,
        [
            (make_instant(DAY - 1), make_instant(DAY + 59)),
            (make_instant(DAY - 2), None),
        ],
    )


@pytest.mark.parametrize(
    "stream",
    [
        visitors.stream_client_registry,
        visitors.stream_sessions,
        errors.stream_failure_recovery,
    ],
)
def test_small_batch_does_not_rewrite_existing_files(feed, output, stream):
    feed(
        stream,
        *[make_request(f"client {n}", 17 * n, status="500") for n in range(5000)],
    )
    initial_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(output).items()
        if path.suffix == ".parquet"
    }
    feed(stream, *[make_request(f"client {n}", 17 * n + 1) for n in range(20)])
    new_files = [
        path
        for path in get_file_mtimes(output).keys() - initial_mtimes
        if path.suffix == ".parquet"
    ]
    assert initial_mtimes.items() <= get_file_mtimes(output).items()
    assert (
        sum(path.stat().st_size for path in new_files)
        < sum(path.stat().st_size for path in initial_mtimes) / 10
    )


def test_duplicate_search_skips_files_by_timestamp(spark, tmp_path):
    table = cleaned_stage(spark, str(tmp_path)).table
    for hour in range(5):
        table.append(
            enriched(
                spark,
                [
                    make_enriched_request(second=3600 * hour + second)
                    for second in range(100)
                ],
            )
        )
    candidates_df = find_duplicate_candidates(
        table.read(),
        enriched(
            spark,
            [
                make_enriched_request(second=7),
                make_enriched_request(second=4 * 3600 + 500),
            ],
        ),
    )
    assert candidates_df.collect() == [make_enriched_request(second=7)]
    plan = candidates_df._jdf.queryExecution().executedPlan().executedPlan().plan()
    assert plan.collectLeaves().head().metrics().apply("numOutputRows").value() == 100


def test_key_that_becomes_hot_after_stream_start_is_salted(
    spark, tmp_path, output, large_scale_plans, monkeypatch
):
    source_table = parsed_stage(spark, str(tmp_path / "parsed")).table
    original_hot_keys = joins._hot_keys
    salt_counts = []

    def hot_keys_spy(*args):
        salt_counts.extend(row["_pieces"] for row in original_hot_keys(*args).collect())
        return original_hot_keys(*args)

    monkeypatch.setattr(joins, "_hot_keys", hot_keys_spy)
    source_table.append(parsed(spark, [make_request("quiet")]))
    lookup_path = append_lines(
        tmp_path / "lookup.csv", "client,hostname", "10.0.0.1,host"
    )
    query = stages.stream_enrich(
        spark,
        source_table.path,
        lookup_path,
        output,
        StreamOptions(interval="1 second"),
    )
    try:
        query.processAllAvailable()
        source_table.append(parsed(spark, [make_request()] * 30))
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert salt_counts == [10]
    assert_same_rows(
        enriched_stage(spark, output).read(),
        [make_enriched_request(None, ip="quiet"), *[make_enriched_request()] * 30],
    )


def test_compaction_rejects_stream_source_but_allows_sink(spark, tmp_path, output):
    source_table = parsed_stage(spark, str(tmp_path / "parsed")).table
    lookup_path = append_lines(tmp_path / "lookup.csv", "client,hostname")
    for _ in range(3):
        source_table.append(parsed(spark, [make_request()]))
        with crashing_in(f"{TABLE_PATCH_TARGET}._move_files", after=True):
            stages.stream_enrich(
                spark, source_table.path, lookup_path, output, DRAIN
            ).awaitTermination()
        stages.stream_enrich(
            spark, source_table.path, lookup_path, output, DRAIN
        ).awaitTermination()
    with pytest.raises(ValueError, match="watched by the stream"):
        run_compaction(source_table)
    assert to_normalized_rows(run_compaction(enriched_stage(spark, output).table)) == [
        (MONDAY, 3, 3, 1)
    ]
    stages.stream_enrich(
        spark, source_table.path, lookup_path, output, DRAIN
    ).awaitTermination()
    assert_same_rows(
        enriched_stage(spark, output).read(), [make_enriched_request(None)] * 3
    )


def test_landing_zone_used_as_stream_source_allows_append_but_rejects_retry(
    spark, tmp_path, output
):
    source_path = append_lines(
        tmp_path / "a.log", make_log_line(), f"\ufeff{make_log_line(second=DAY)}"
    )
    landing_path = str(tmp_path / "landing")
    for _ in range(2):
        run_split(spark, source_path, landing_path)
        stages.stream_parse(spark, landing_path, output, DRAIN).awaitTermination()
    with pytest.raises(ValueError, match="watched by the stream"):
        run_split(spark, source_path, landing_path, retry=True)
    assert_same_rows(
        parsed_stage(spark, output).read(),
        [make_request(), make_request("\ufeff10.0.0.1", DAY, day=TUESDAY)] * 2,
    )


@pytest.mark.parametrize("begun_by_job", [False, True])
def test_report_is_regenerated_after_stream_appends_to_partition(
    spark, tmp_path, output, begun_by_job
):
    source_table = enriched_stage(spark, str(tmp_path / "enriched")).table
    for count in (1, 2):
        source_table.append(enriched(spark, [make_enriched_request(second=count)]))
        if begun_by_job and count == 1:
            run_clean(spark, source_table.path, output)
        stages.stream_clean(spark, source_table.path, output, DRAIN).awaitTermination()
        assert run_report(spark, output, str(tmp_path / "reports")).rows == {
            MONDAY: count
        }
    assert run_report(spark, output, str(tmp_path / "reports")).rows == {}


@pytest.mark.parametrize(
    "stop",
    ["logweir.streaming.reports.add_to_lists", "logweir.streaming.reports._apply"],
)
def test_reports_use_late_preferred_duplicate_and_count_replayed_batch_once(
    spark, tmp_path, output, stop
):
    lookup_path = append_lines(
        tmp_path / "lookup.csv", "client,hostname", "10.0.0.1,host"
    )

    def run_stream() -> None:
        reports.stream_reports(
            spark, str(tmp_path / "landing"), lookup_path, output, DRAIN
        ).awaitTermination()

    append_daily_log(
        tmp_path / "landing",
        MONDAY,
        make_log_line(status="500"),
        make_log_line(url="/a"),
    )
    append_daily_log(tmp_path / "landing", TUESDAY, "junk")
    run_stream()
    tuesday_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(f"{output}/reports").items()
        if str(TUESDAY) in str(path)
    }
    late_lines = [
        make_log_line(),
        make_log_line(url="/a", status="404"),
        make_log_line(second=1),
    ]
    append_lines(tmp_path / "landing" / f"log_date={MONDAY}" / "late", *late_lines)
    with crashing_in(stop, after=True):
        run_stream()
    run_stream()

    monday_report = (
        str(MONDAY),
        3,
        (("10.0.0.1", 3),),
        (("/", 2), ("/a", 1)),
        (("200", 3, 100),),
        (("host", 3),),
    )
    assert_same_rows(
        ReportFolder(spark, f"{output}/reports").read(),
        [monday_report, (str(TUESDAY), 0, (), (), (), ())],
    )
    assert_same_rows(
        cleaned_stage(spark, f"{output}/cleaned").read(),
        [
            make_enriched_request(),
            make_enriched_request(url="/a"),
            make_enriched_request(second=1),
        ],
    )
    assert tuesday_mtimes and tuesday_mtimes.items() <= get_file_mtimes(output).items()
