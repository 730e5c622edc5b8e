"""End-to-end CLI tests, from raw logs to reports and queries."""

from pathlib import Path

import pytest

from logweir.cli import main
from logweir.functions.times import DAY
from logweir.queries.catalog import QUERIES
from logweir.sources.reports import ReportFolder
from tests.builders import (
    MONDAY,
    TUESDAY,
    append_lines,
    append_daily_log,
    make_log_line,
    make_enriched_request,
)
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(*args) -> None:
    assert main([str(arg) for arg in args]) == 0


@pytest.fixture
def root(tmp_path) -> Path:
    """Create a hostname lookup and a landing zone with one request on each of two days."""
    append_lines(
        tmp_path / "raw" / "access.log",
        make_log_line("https://find.example/"),
        make_log_line(second=DAY),
    )
    append_lines(
        tmp_path / "lookup" / "names.csv", "client,hostname", "10.0.0.1,one.example"
    )
    run_cli("split", tmp_path / "raw", tmp_path / "landing")
    return tmp_path


def test_daily_run_and_backfill(spark, root, capsys):
    reports = ReportFolder(spark, str(root / "reports"))
    run_cli("run", root, "--before", TUESDAY)
    assert reports.totals() == {MONDAY: 1}
    assert_same_rows(
        QUERIES["pending_days"](spark, str(root)), [("parse", TUESDAY, None)]
    )
    append_daily_log(root / "landing", MONDAY, make_log_line(url="/late"))
    run_cli("backfill", root)
    assert reports.totals() == {MONDAY: 2, TUESDAY: 1}
    run_cli("status", root)
    assert capsys.readouterr().out.count("done") == 8


def test_individual_jobs_and_maintenance_commands(spark, root):
    landing_dir, parsed_dir, enriched_dir, cleaned_dir = (
        root / name for name in ("landing", "parsed", "enriched", "cleaned")
    )
    run_cli("parse", landing_dir, parsed_dir)
    run_cli("enrich", parsed_dir, root / "lookup", enriched_dir)
    updated_lookup_path = append_lines(
        root / "renamed.csv", "client,hostname", "10.0.0.1,two.example"
    )
    run_cli(
        "update-lookup",
        root / "store",
        root / "published",
        "--lookup",
        updated_lookup_path,
    )
    run_cli("refresh", enriched_dir, root / "published")
    run_cli("compact", "enriched", enriched_dir)
    run_cli("clean", enriched_dir, cleaned_dir, "--force", MONDAY, TUESDAY)
    run_cli("merge", landing_dir, root / "published", root / "merged", 1)
    expected = [
        make_enriched_request("two.example"),
        make_enriched_request("two.example", second=DAY, day=TUESDAY),
    ]
    for table_dir in (cleaned_dir, root / "merged"):
        assert_same_rows(spark.read.parquet(str(table_dir)).drop("load_no"), expected)


def test_queries_run_on_job_output(spark, root):
    run_cli("stream", "parse", root / "landing", root / "parsed", "--drain")
    expected = {
        "lookup_coverage": [(day, 1, 1, 0, 0, 0) for day in (MONDAY, TUESDAY)],
        "stage_record_counts": [(day, 1, 1, 1, 1) for day in (MONDAY, TUESDAY)],
        "referrer_sources": [("find.example", 1, 1, "/"), ("(direct)", 1, 1, "/")],
    }
    for name, rows in expected.items():
        run_cli("query", name, root, "--output", root / name)
        assert_same_rows(spark.read.parquet(str(root / name)), rows)


def test_missing_input_logs_error_and_returns_exit_code_one(tmp_path, caplog):
    assert main(["parse", str(tmp_path / "missing"), str(tmp_path / "parsed")]) == 1
    assert "landing zone not found" in caplog.text


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in QUERIES.items()
    )
