"""Test that partition expiry preserves totals and reports, even when interrupted or rerun."""

import shutil
from pathlib import Path

import pytest

from logweir.cli import main
from logweir.plans.retention import run_expiry, get_traffic_history
from logweir.plans.warehouse import run_stages, stale_days
from logweir.queries.catalog import QUERIES
from logweir.sources.layout import Warehouse
from logweir.sources.ledger import DaySelection
from logweir.sources.reports import ReportFolder
from logweir.sources.stage import Stage, cleaned_stage, parsed_stage
from tests.builders import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    append_lines,
    crashing_in,
    get_file_mtimes,
    append_daily_log,
    make_log_line,
    parsed,
    make_request,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def stage(spark, tmp_path) -> Stage:
    stage = parsed_stage(spark, str(tmp_path))
    monday_rows = [make_request(url="/a?q=1", size="5")] * 2 + [
        make_request(url="/a", size="-"),
        make_request(url="/a", status="404"),
    ]
    stage.table.append(
        parsed(spark, [*monday_rows, make_request(size="1" * 13, day=TUESDAY)])
    )
    return stage


def make_history_rows(monday_tier: str) -> list[tuple]:
    monday_rows = [
        (MONDAY, "/a", "200", monday_tier, 3, 10),
        (MONDAY, "/a", "404", monday_tier, 1, 1),
    ]
    return [*monday_rows, (TUESDAY, "/", "200", "detail", 1, 0)]


def test_expiry_respects_retention_period_and_is_idempotent(stage, tmp_path):
    monday_partition = str(tmp_path / f"log_date={MONDAY}")
    initial_mtimes = get_file_mtimes(tmp_path)
    assert run_expiry(stage, WEDNESDAY, keep_days=2) == ([], [])
    assert run_expiry(stage, WEDNESDAY, keep_days=1) == ([MONDAY], [monday_partition])
    assert stage.complete_days() == [TUESDAY]
    assert_same_rows(get_traffic_history(stage), make_history_rows("rollup"))

    post_expiry_mtimes = get_file_mtimes(tmp_path)
    assert run_expiry(stage, WEDNESDAY, keep_days=1) == ([], [monday_partition])
    assert (
        get_file_mtimes(tmp_path)
        == post_expiry_mtimes
        == post_expiry_mtimes | initial_mtimes
    )

    shutil.rmtree(monday_partition)
    assert run_expiry(stage, WEDNESDAY, keep_days=1) == ([], [])
    assert_same_rows(get_traffic_history(stage), make_history_rows("rollup"))


@pytest.mark.parametrize("is_closed", [False, True])
def test_interrupted_expiry_does_not_lose_or_double_count_requests(stage, is_closed):
    with crashing_in("logweir.sources.ledger.Ledger.expire", after=is_closed):
        run_expiry(stage, WEDNESDAY, keep_days=1)
    assert_same_rows(
        get_traffic_history(stage),
        make_history_rows("rollup" if is_closed else "detail"),
    )
    run_expiry(stage, WEDNESDAY, keep_days=1)
    assert_same_rows(get_traffic_history(stage), make_history_rows("rollup"))


def test_later_runs_skip_expired_day_and_preserve_its_report(spark, tmp_path):
    paths = Warehouse.under(str(tmp_path))
    append_lines(Path(paths.lookup), "client,hostname")
    append_daily_log(paths.landing, MONDAY, make_log_line())
    run_stages(spark, paths, DaySelection())
    for stage in (
        parsed_stage(spark, paths.parsed),
        cleaned_stage(spark, paths.cleaned),
    ):
        shutil.rmtree(*run_expiry(stage, TUESDAY, keep_days=0).folders_to_delete)

    append_daily_log(paths.landing, MONDAY, make_log_line(url="/late"))
    assert not any(stale_days(spark, paths).values())
    assert not any(
        run_stages(spark, paths, DaySelection(force=[MONDAY], late_lines=True)).values()
    )
    assert ReportFolder(spark, paths.reports).totals() == {MONDAY: 1}
    assert QUERIES["count_records"](spark, str(tmp_path)).isEmpty()


def test_expire_command_prints_folders_to_delete(stage, tmp_path, capsys):
    assert main(["expire", "parsed", str(tmp_path), str(WEDNESDAY), "-1"]) == 1
    assert main(["expire", "parsed", str(tmp_path), str(WEDNESDAY), "1"]) == 0
    assert capsys.readouterr().out == f"{tmp_path}/log_date={MONDAY}\n"
    assert main(["history", "parsed", str(tmp_path)]) == 0
    assert capsys.readouterr().out.count("rollup") == 2
