"""Test batch jobs on real files: reruns, new days, late data and crash recovery. Corrupt lines are synthetic."""

import gzip
import json
import os
from datetime import date
from pathlib import Path

import pytest

from logweir.plans.compact import run_compaction
from logweir.plans.end_to_end import run_end_to_end
from logweir.plans.erase import run_erasure
from logweir.plans.footprint import compute_storage_footprint
from logweir.plans.refresh import run_refresh
from logweir.plans.stages import (
    report_days,
    run_clean,
    run_enrich,
    run_parse,
    run_parse_timed,
    run_report,
    run_split,
)
from logweir.plans.warehouse import (
    get_day_status,
    run_backfill,
    run_pending,
    stale_days,
)
from logweir.queries.catalog import QUERIES
from logweir.queries.replay import Replay
from logweir.schemas import ERASURE_REQUESTS
from logweir.sources.landing import LandingZone
from logweir.sources.layout import Warehouse
from logweir.sources.ledger import DaySelection
from logweir.sources.reports import ReportFolder
from logweir.sources.stage import cleaned_stage, enriched_stage, open_timed_stage
from tests.builders import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    append_lines,
    crashing_in,
    get_file_mtimes,
    make_df,
    make_instant,
    append_daily_log,
    make_log_line,
)
from tests.comparing import assert_same_rows, to_normalized_rows

REPLACE_PATCH_TARGET = "logweir.sources.table.PartitionedTable.replace"


@pytest.fixture
def paths(tmp_path) -> Warehouse:
    """Create a warehouse with two requests plus a duplicate on Monday, and only a malformed line on Tuesday."""
    paths = Warehouse.under(str(tmp_path))
    append_lines(Path(paths.lookup), "client,hostname", "10.0.0.1,one.example")
    append_daily_log(
        paths.landing,
        MONDAY,
        make_log_line(url="/é"),
        make_log_line(url="/é"),
        make_log_line(ip="10.0.0.2", status="404"),
    )
    append_daily_log(paths.landing, TUESDAY, "junk")
    return paths


def read_daily_summary(reports_dir: str, day: date) -> str:
    return Path(reports_dir, "summaries", f"daily_summary_{day}.json").read_text(
        encoding="utf-8"
    )


def test_split_appends_unless_overwrite_is_set(spark, tmp_path):
    source = tmp_path / "access.log"
    zone = LandingZone(spark, str(tmp_path / "landing"))
    source.write_bytes(b"a\xff [04/Mar/2024\nno date\n[31/Feb/2024\nb [05/Mar/2024\n")
    single_run_rows = [("a [04/Mar/2024", MONDAY), ("b [05/Mar/2024", TUESDAY)]

    assert run_split(spark, str(source), zone.path) == (4, 2)
    run_split(spark, str(source), zone.path)
    assert_same_rows(zone.read(), single_run_rows * 2)
    run_split(
        spark,
        append_lines(tmp_path / "fixed.log", "c [05/Mar/2024"),
        zone.path,
        overwrite=True,
    )
    assert_same_rows(
        zone.read(),
        [single_run_rows[0], single_run_rows[0], ("c [05/Mar/2024", TUESDAY)],
    )


def test_split_retry_replaces_only_lines_from_same_source(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "landing"))
    monday_line = "[04/Mar/2024"
    tuesday_line = "[05/Mar/2024"
    run_split(
        spark,
        {
            "web/1": append_lines(
                tmp_path / "1.log", monday_line, monday_line, tuesday_line
            )
        },
        zone.path,
    )
    other_source_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(zone.path).items()
        if path.name.startswith("part")
    }
    run_split(
        spark,
        {"Web/1": append_lines(tmp_path / "damaged.log", monday_line, tuesday_line)},
        zone.path,
    )
    repaired_log = append_lines(tmp_path / "whole.log", f"whole {monday_line}")
    for _ in range(2):
        run_split(spark, {"Web/1": repaired_log}, zone.path, retry=True)
        assert_same_rows(
            zone.read().select("value"),
            [
                (monday_line,),
                (monday_line,),
                (tuesday_line,),
                (f"whole {monday_line}",),
            ],
        )
    assert other_source_mtimes.items() <= get_file_mtimes(zone.path).items()


def test_split_preserves_bom_on_first_line_of_part_file(spark, tmp_path):
    lines = ["\ufeff[04/Mar/2024"] * 4 + ["\ufeff\ufeff[05/Mar/2024"]
    run_split(
        spark,
        append_lines(tmp_path / "access.log", "no date", *lines),
        str(tmp_path / "landing"),
    )
    assert_same_rows(
        LandingZone(spark, str(tmp_path / "landing")).read().select("value"),
        [(line,) for line in lines],
    )


def test_missing_input_raises_file_not_found(spark, paths, tmp_path):
    missing_path = str(tmp_path / "missing")
    output_path = str(tmp_path / "output")
    for job in (run_split, run_parse, run_clean, run_report):
        with pytest.raises(FileNotFoundError):
            job(spark, missing_path, output_path)
    for inputs in ((missing_path, paths.lookup), (paths.landing, missing_path)):
        with pytest.raises(FileNotFoundError):
            run_end_to_end(spark, *inputs, output_path)
    assert not Path(output_path).exists()


def test_writes_one_pretty_printed_json_summary_per_day(spark, paths):
    assert run_pending(spark, paths).rows == {MONDAY: 2, TUESDAY: 0}
    monday_json = read_daily_summary(paths.reports, MONDAY)
    assert "/é" in monday_json and '\n  "total_records"' in monday_json
    assert json.loads(monday_json) == {
        "date": "2024-03-04",
        "total_records": 2,
        "top_ips": [{"ip": "10.0.0.1", "visits": 1}, {"ip": "10.0.0.2", "visits": 1}],
        "top_urls": [{"url": "/", "hits": 1}, {"url": "/é", "hits": 1}],
        "status_codes": [
            {"code": code, "count": 1, "percentage": 50.0} for code in ("200", "404")
        ],
    }
    empty_summary = {
        "date": "2024-03-05",
        "total_records": 0,
        "top_ips": [],
        "top_urls": [],
        "status_codes": [],
    }
    assert json.loads(read_daily_summary(paths.reports, TUESDAY)) == empty_summary
    hostnames_df = ReportFolder(spark, paths.reports).top_hostnames.read()
    assert_same_rows(
        hostnames_df, [(1, "Unknown", 1, MONDAY), (2, "one.example", 1, MONDAY)]
    )


def test_reruns_process_only_new_days(spark, paths, tmp_path):
    append_daily_log(paths.landing, WEDNESDAY, make_log_line(ip="10.0.0.2"))
    run_pending(spark, paths, before=WEDNESDAY)
    initial_mtimes = get_file_mtimes(tmp_path)
    assert run_pending(spark, paths, before=WEDNESDAY).rows == {}
    assert get_file_mtimes(tmp_path) == initial_mtimes

    new_lookup = append_lines(
        tmp_path / "new.csv", "client,hostname", "10.0.0.2,two.example"
    )
    assert run_pending(spark, paths._replace(lookup=new_lookup)).rows == {WEDNESDAY: 1}
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()
    hostnames_df = (
        enriched_stage(spark, paths.enriched)
        .table.read()
        .filter("ip = '10.0.0.2'")
        .select("log_date", "hostname")
    )
    assert_same_rows(hostnames_df, [(MONDAY, None), (WEDNESDAY, "two.example")])


def test_uncommitted_day_is_skipped_downstream_and_retried(spark, paths):
    with crashing_in(REPLACE_PATCH_TARGET, after=True):
        run_parse(spark, paths.landing, paths.parsed)
    assert {row.outcome for row in get_day_status(spark, paths).collect()} == {"failed"}
    assert run_enrich(spark, paths.parsed, paths.lookup, paths.enriched) == ({}, 1)

    assert run_parse(spark, paths.landing, paths.parsed).rows == {MONDAY: 3, TUESDAY: 0}
    assert run_enrich(spark, paths.parsed, paths.lookup, paths.enriched).rows == {
        MONDAY: 3,
        TUESDAY: 0,
    }
    with crashing_in(REPLACE_PATCH_TARGET):
        run_clean(spark, paths.enriched, paths.cleaned, DaySelection(before=TUESDAY))
    retry_result = run_clean(spark, paths.enriched, paths.cleaned)
    assert retry_result.retried_days == {MONDAY}
    assert to_normalized_rows(retry_result.audit) == [
        (MONDAY, 3, 2, 1, 33),
        (TUESDAY, 0, 0, 0, None),
    ]


def test_incremental_run_completes_interrupted_backfill(spark, paths):
    run_pending(spark, paths)
    assert stale_days(spark, paths)["parse"] == []
    append_daily_log(paths.landing, TUESDAY, make_log_line(), make_log_line())
    assert stale_days(spark, paths)["parse"] == [TUESDAY]
    monday_mtimes = get_file_mtimes(f"{paths.cleaned}/log_date={MONDAY}")

    with crashing_in("logweir.plans.warehouse.run_clean"):
        run_backfill(spark, paths, [TUESDAY])
    assert run_pending(spark, paths).rows == {TUESDAY: 1}
    assert ReportFolder(spark, paths.reports).totals() == {MONDAY: 2, TUESDAY: 1}
    assert cleaned_stage(spark, paths.cleaned).table.row_counts([TUESDAY]) == {
        TUESDAY: 1
    }
    assert get_file_mtimes(f"{paths.cleaned}/log_date={MONDAY}") == monday_mtimes
    assert stale_days(spark, paths)["parse"] == []


def test_reprocessing_or_refresh_marks_downstream_stages_stale(spark, paths, tmp_path):
    run_pending(spark, paths)
    append_daily_log(paths.landing, TUESDAY, make_log_line(ip="10.0.0.3"))
    run_parse(spark, paths.landing, paths.parsed, DaySelection(force=[TUESDAY]))
    run_refresh(
        spark,
        paths.enriched,
        append_lines(tmp_path / "new.csv", "client,hostname", "10.0.0.2,two.example"),
    )
    stale_df = get_day_status(spark, paths).filter("stale").select("log_date", "stage")
    assert_same_rows(stale_df, [(TUESDAY, "enrich"), (MONDAY, "clean")])

    assert run_pending(spark, paths).rows == {MONDAY: 2, TUESDAY: 1}
    hostnames_df = (
        ReportFolder(spark, paths.reports)
        .top_hostnames.read([MONDAY])
        .select("hostname")
    )
    assert_same_rows(hostnames_df, [("one.example",), ("two.example",)])
    assert sorted(
        path.name for path in Path(paths.reports, "summaries").glob("[!.]*")
    ) == [f"daily_summary_{day}.json" for day in (MONDAY, TUESDAY)]


def test_late_file_with_old_mtime_triggers_reprocessing_but_compaction_does_not(
    spark, paths
):
    run_pending(spark, paths)
    os.utime(
        append_lines(
            Path(paths.landing, f"log_date={MONDAY}", "moved-in"),
            make_log_line(url="/late"),
        ),
        (1, 1),
    )
    assert run_pending(spark, paths).rows == {MONDAY: 3}
    assert to_normalized_rows(
        run_compaction(enriched_stage(spark, paths.enriched).table)
    ) == [(MONDAY, 4, 2, 1)]
    assert run_pending(spark, paths).rows == {}


def test_reports_read_only_selected_cleaned_partitions(spark, paths, tmp_path, capsys):
    append_daily_log(paths.landing, WEDNESDAY, make_log_line())
    run_pending(spark, paths)
    for name in (
        "top_hostnames",
        "status_distribution",
        "daily_summary",
        "report_chosen_days",
    ):
        result_df = QUERIES[name](
            spark, str(tmp_path), days=[MONDAY, TUESDAY, MONDAY, date.max]
        )
        result_df.explain()
        assert "timestamp" not in capsys.readouterr().out
        assert {
            path.split("/")[-3:-1] == ["cleaned", f"log_date={MONDAY}"]
            for path in result_df.inputFiles()
        } == {True}

    with crashing_in(REPLACE_PATCH_TARGET, after=True):
        run_clean(spark, paths.enriched, paths.cleaned, DaySelection(force=[MONDAY]))
    with crashing_in(REPLACE_PATCH_TARGET, after=True):
        run_parse(spark, paths.landing, paths.parsed, DaySelection(force=[MONDAY]))
    assert to_normalized_rows(report_days(spark, paths.cleaned, [MONDAY, TUESDAY])) == [
        (str(TUESDAY), 0, (), (), (), ())
    ]
    assert to_normalized_rows(QUERIES["count_records"](spark, str(tmp_path))) == [
        (WEDNESDAY, 1)
    ]


def test_timed_logs_are_appended_once_without_rewriting_existing_files(
    spark, paths, tmp_path
):
    run_pending(spark, paths)
    initial_mtimes = get_file_mtimes(f"{paths.parsed}/log_date={MONDAY}")
    timed_logs_dir = str(tmp_path / "timed")
    append_daily_log(timed_logs_dir, MONDAY, make_log_line(url="/new") + " rt=1.005")
    with crashing_in("logweir.sources.table.PartitionedTable._move_files", after=True):
        run_parse_timed(spark, timed_logs_dir, paths.parsed)
    append_daily_log(timed_logs_dir, WEDNESDAY, make_log_line() + " rt=1.5")
    assert [run_parse_timed(spark, timed_logs_dir, paths.parsed) for _ in range(2)] == [
        [WEDNESDAY],
        [],
    ]
    assert initial_mtimes.items() <= get_file_mtimes(paths.parsed).items()
    assert run_pending(spark, paths).rows == {MONDAY: 3, WEDNESDAY: 1}

    run_parse(spark, paths.landing, paths.parsed, DaySelection(force=[MONDAY]))
    assert run_parse_timed(spark, timed_logs_dir, paths.parsed) == [MONDAY]
    assert_same_rows(
        open_timed_stage(spark, paths.parsed).read().select("response_ms"),
        [(1005,), *[(None,)] * 4],
    )


@pytest.mark.parametrize(
    "stop", ["sources.table.PartitionedTable._overwrite", "plans.erase.run_report"]
)
def test_interrupted_erasure_completes_on_retry_without_modifying_other_days(
    spark, paths, tmp_path, stop
):
    append_daily_log(paths.landing, WEDNESDAY, make_log_line())
    undated_files = [Path(paths.landing, name) for name in ("old [1].gz", "older.gz")]
    for path, content in zip(
        undated_files, (b"z\n  10.0.0.1 junk\na \xff\n", b"10.0.0.1")
    ):
        path.write_bytes(gzip.compress(content))
    run_pending(spark, paths)
    wednesday_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if str(WEDNESDAY) in str(path)
    }
    erasure_requests_df = make_df(
        spark, ERASURE_REQUESTS, [("10.0.0.1", make_instant(0))] * 2
    )
    with crashing_in(f"logweir.{stop}"):
        run_erasure(spark, paths, erasure_requests_df)
    run_erasure(spark, paths, erasure_requests_df)

    assert [gzip.decompress(path.read_bytes()) for path in undated_files] == [
        b"z\na \xff\n",
        b"",
    ]
    assert (
        Path(paths.landing, f"access_log_{MONDAY}.log").read_text()
        == make_log_line(ip="10.0.0.2", status="404") + "\n"
    )
    for stage_path in (paths.parsed, paths.enriched, paths.cleaned):
        stage_df = spark.read.parquet(stage_path).select("ip", "log_date")
        assert_same_rows(stage_df, [("10.0.0.2", MONDAY), ("10.0.0.1", WEDNESDAY)])
    assert ReportFolder(spark, paths.reports).totals() == {
        MONDAY: 1,
        TUESDAY: 0,
        WEDNESDAY: 1,
    }
    post_erasure_mtimes = get_file_mtimes(tmp_path)
    run_erasure(spark, paths, erasure_requests_df)
    assert (
        wednesday_mtimes.items() <= post_erasure_mtimes.items()
        and get_file_mtimes(tmp_path) == post_erasure_mtimes
    )


@pytest.fixture(scope="module")
def odd_warehouse(spark, odd_archive, tmp_path_factory) -> tuple[str, Warehouse]:
    """Run all five jobs on the edge-case raw log and return the log path and resulting warehouse."""
    replay = Replay(spark, odd_archive, str(tmp_path_factory.mktemp("warehouse")))
    source = replay.raw_log()
    paths = Warehouse.under(replay.folder, replay.lookup())
    run_split(spark, source, paths.landing)
    run_pending(spark, paths)
    return source, paths


def test_end_to_end_job_matches_staged_pipeline_after_rerun(
    spark, odd_warehouse, tmp_path
):
    source, paths = odd_warehouse
    for _ in range(2):
        run_end_to_end(spark, source, paths.lookup, str(tmp_path))
    end_to_end_reports = ReportFolder(spark, str(tmp_path))
    staged_reports = ReportFolder(spark, paths.reports)
    assert_same_rows(
        end_to_end_reports.read_summaries(), staged_reports.read_summaries()
    )


def test_storage_footprint_matches_file_sizes(spark, odd_warehouse):
    _, paths = odd_warehouse
    file_sizes = {
        (date.fromisoformat(partition_dir.name[-10:]), stage): [
            file.stat().st_size for file in partition_dir.rglob("part-*")
        ]
        for stage in ("landing", "parsed", "enriched", "cleaned")
        for partition_dir in Path(getattr(paths, stage)).glob("log_date=*")
    }
    footprint = to_normalized_rows(compute_storage_footprint(spark, paths))
    assert {row[:4] for row in footprint} == {
        (*key, len(sizes), sum(sizes)) for key, sizes in file_sizes.items()
    }
    for day, _, _, stored_bytes, raw_bytes, saving_pct in footprint:
        assert raw_bytes == sum(file_sizes[day, "landing"])
        assert saving_pct == pytest.approx(
            100 - stored_bytes / raw_bytes * 100, abs=0.01
        )
