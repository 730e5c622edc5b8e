"""Tests for the landing zone, lookup, partitioned tables, ledger and scratch storage, using real files."""

import bz2
import gzip
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from logweir.operators.report import daily_summary
from logweir.sources import files
from logweir.sources.landing import LandingZone, scan_log_text, scan_numbered_lines
from logweir.sources.ledger import DaySelection, Ledger
from logweir.sources.lookup import load_lookup, write_csv
from logweir.sources.reports import ReportFolder
from logweir.sources.scratch import get_scratch_root, stored, temporary_folder
from logweir.sources.stage import parsed_stage
from tests.builders import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    append_lines,
    crashing_in,
    get_file_mtimes,
    make_df,
    append_daily_log,
    parsed,
    make_request,
)
from tests.comparing import assert_same_rows

OVERWRITE_PATCH_TARGET = "logweir.sources.table.PartitionedTable._overwrite"


@pytest.fixture
def table(spark, tmp_path):
    table = parsed_stage(spark, str(tmp_path / "a stage")).table
    table.append(parsed(spark, [make_request(), make_request(day=TUESDAY)]))
    return table


def doubled(rows):
    return rows.unionByName(rows)


def test_reads_compressed_logs(spark, tmp_path):
    (tmp_path / "old.log.gz").write_bytes(gzip.compress(b"a\nb\n"))
    append_lines(tmp_path / "server" / "new.log", "c")
    assert_same_rows(scan_log_text(spark, str(tmp_path)), [("a",), ("b",), ("c",)])


def test_line_ids_increase_across_file_splits(spark, tmp_path):
    input_lines = [f"{number:0100}" for number in range(20_000)]
    lines_df = scan_numbered_lines(
        spark, append_lines(tmp_path / "web1.log", *input_lines)
    )
    assert lines_df.select(F.spark_partition_id()).distinct().count() > 1
    assert [
        value.decode() for _, _, value in lines_df.orderBy("line_id").collect()
    ] == input_lines


def test_landing_zone_discovers_logs_by_path_name(spark, tmp_path):
    append_daily_log(tmp_path, MONDAY, "in a file")
    append_daily_log(tmp_path, WEDNESDAY)
    append_lines(tmp_path / f"log_date={MONDAY}" / "part-0.txt", "split")
    append_lines(tmp_path / f"access_log_{TUESDAY}.log" / "part-0", "in parts")
    for ignored_name in (
        "access_log_2024-02-30.log",
        f"access_log_{MONDAY}.log.tmp",
        "error.log",
    ):
        append_lines(tmp_path / ignored_name, "stray")

    zone = LandingZone(spark, str(tmp_path))
    assert zone.days() == [MONDAY, TUESDAY]
    assert zone.misnamed_files() == ["access_log_2024-02-30.log"]
    assert_same_rows(
        zone.read(), [("in a file", MONDAY), ("split", MONDAY), ("in parts", TUESDAY)]
    )
    assert_same_rows(zone.read([TUESDAY]), [("in parts", TUESDAY)])


def test_lookup_resolves_columns_from_each_file_header(spark, tmp_path):
    append_lines(
        tmp_path / "a.csv",
        "\ufeffclient,ttl,hostname",
        '1,60," rack 4, ""left"" "',
        "",
        ",,",
    )
    append_lines(tmp_path / "b 2.csv", "Hostname,Client", "büro,2", '"",3')
    lookup = load_lookup(spark, str(tmp_path))
    assert_same_rows(
        lookup.rows,
        [("1", ' rack 4, "left" '), (None, None), ("2", "büro"), ("3", None)],
    )
    assert lookup.size.rows == 4


def test_single_line_text_round_trips_through_csv_and_json(spark, tmp_path):
    characters = [
        '"',
        ",",
        " ",
        "\t",
        "\\",
        "#",
        "\0",
        "\x85",
        "\u2028",
        "\ufeff",
        "😀",
        "a",
    ]
    values = [
        "".join(combination)
        for length in (1, 2, 3)
        for combination in product(characters, repeat=length)
    ]
    lookup_df = make_df(
        spark, "client string, hostname string", list(zip(values, reversed(values)))
    )
    write_csv(lookup_df, str(tmp_path / "lookup"))
    assert_same_rows(load_lookup(spark, str(tmp_path / "lookup")).rows, lookup_df)

    summary_df = daily_summary(
        parsed(spark, [make_request(url=value) for value in values]), k=len(values)
    )
    reports = ReportFolder(spark, str(tmp_path))
    reports.write_summaries(summary_df)
    assert_same_rows(reports.read_summaries(), summary_df)


def test_lookup_rejects_missing_required_column(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks hostname"):
        load_lookup(spark, append_lines(tmp_path / "lookup.csv", "client,name", "1,a"))


def test_read_prunes_unselected_partitions(table):
    rows = table.read([TUESDAY, WEDNESDAY])
    assert_same_rows(rows, [make_request(day=TUESDAY)])
    assert all(f"log_date={TUESDAY}" in path for path in rows.inputFiles())


def test_replace_with_empty_df_clears_only_target_partition(spark, table):
    tuesday_mtimes = get_file_mtimes(f"{table.path}/log_date={TUESDAY}")
    table.replace(parsed(spark, []), [MONDAY])
    assert table.row_counts([MONDAY, TUESDAY]) == {MONDAY: 0, TUESDAY: 1}
    assert get_file_mtimes(f"{table.path}/log_date={TUESDAY}") == tuesday_mtimes


def test_rewrite_recovers_from_crash_with_missing_partition_directory(table, tmp_path):
    with crashing_in(OVERWRITE_PATCH_TARGET):
        table.rewrite([MONDAY], doubled)
    Path(table.path, f"log_date={MONDAY}").rename(tmp_path / "lost")
    assert parsed_stage(table.spark, table.path).complete_days() == [TUESDAY]

    table.recover()
    assert table.row_counts([MONDAY, TUESDAY]) == {MONDAY: 2, TUESDAY: 1}
    assert not table.unsettled_partitions()


def test_recovery_preserves_later_writes(spark, table):
    with crashing_in(OVERWRITE_PATCH_TARGET, after=True):
        table.rewrite([MONDAY], doubled)
    table.append(parsed(spark, [make_request()]))
    table.recover()
    assert table.row_counts([MONDAY]) == {MONDAY: 3}


def test_append_does_not_commit_files_from_failed_append(spark, table):
    stale_task_path = f"{table.path}/_temporary/0/task_1_m_000000/log_date={MONDAY}"
    parsed(spark, [make_request()]).drop("log_date").write.parquet(stale_task_path)
    table.append(parsed(spark, [make_request(day=TUESDAY)]))
    assert table.row_counts([MONDAY, TUESDAY]) == {MONDAY: 1, TUESDAY: 2}


def test_named_rewrite_is_idempotent(table):
    for _ in range(2):
        table.rewrite([MONDAY], doubled, change="doubling")
    assert table.row_counts([MONDAY]) == {MONDAY: 2}


def test_unpartitioned_parquet_is_read_only(spark, tmp_path):
    rows = parsed(spark, [make_request(), make_request(day=TUESDAY)])
    rows.write.parquet(str(tmp_path / "export"))
    stage = parsed_stage(spark, str(tmp_path / "export"))
    assert stage.complete_days() == [MONDAY, TUESDAY]
    assert_same_rows(stage.table.read([TUESDAY]), [make_request(day=TUESDAY)])
    with pytest.raises(ValueError, match="not partitioned"):
        stage.table.append(rows)


def test_rejects_unpartitioned_parquet_without_log_date(spark, tmp_path):
    parsed(spark, [make_request()]).drop("log_date").write.parquet(
        str(tmp_path / f"logs_{MONDAY}.parquet")
    )
    with pytest.raises(ValueError, match="without a log_date"):
        parsed_stage(spark, str(tmp_path)).complete_days()


def test_ledger_marks_restarted_day_pending_despite_clock_rollback(
    spark, tmp_path, monkeypatch
):
    Ledger(spark, str(tmp_path), "parse").record("done", [MONDAY, TUESDAY])
    monkeypatch.setattr("time.time_ns", lambda: 0)
    Ledger(spark, str(tmp_path), "parse").record("started", [TUESDAY])

    ledger = Ledger(spark, str(tmp_path), "parse")
    days = [MONDAY, TUESDAY, WEDNESDAY]
    assert ledger.pending(days) == [TUESDAY, WEDNESDAY]
    assert ledger.pending(days, DaySelection(force=[MONDAY], before=WEDNESDAY)) == [
        MONDAY,
        TUESDAY,
    ]
    assert Ledger(spark, str(tmp_path), "clean").pending(days) == days


def test_temporary_folder_is_under_scratch_root_and_removed_on_exit(spark):
    with temporary_folder(spark) as temp_dir:
        assert temp_dir.startswith(get_scratch_root(spark))
        assert (
            stored(spark.range(4), f"{temp_dir}/numbers").agg(F.sum("id")).first()[0]
            == 6
        )
    assert not Path(temp_dir.removeprefix("file:")).exists()


def test_scratch_root_has_no_local_fallback_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)


@pytest.mark.parametrize(
    "ending, opened, can_join",
    [
        ("", open, False),
        ("", open, True),
        (".gz", gzip.open, False),
        (".bz2", bz2.open, False),
    ],
)
def test_large_log_is_filtered_by_multiple_tasks_into_single_file(
    spark, tmp_path, monkeypatch, ending, opened, can_join
):
    session = spark.newSession()
    log_path = tmp_path / f"access_log_{MONDAY}.log{ending}"
    task_ids = set()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr("logweir.sources.landing.LINES_PER_PIECE", 250, raising=False)
    with opened(log_path, "wt") as log_file:
        log_file.writelines(f"{number}\n" for number in range(3000))
    original_move = files.move
    original_locate = files.locate

    def move_spy(*args, **kwargs):
        task_ids.update(
            part.name.split("-")[1]
            for part in tmp_path.glob("_meta/pending/*/lines/**/part-*")
        )
        original_move(*args, **kwargs)

    def locate_without_checksums(*args):
        fs, hadoop_path = original_locate(*args)
        return fs.getRawFileSystem(), hadoop_path

    monkeypatch.setattr(files, "move", move_spy)
    if can_join:
        monkeypatch.setattr(files, "locate", locate_without_checksums)
    zone = LandingZone(session, str(tmp_path))
    zone.filter_files(
        [zone.read_every_file().first().file], lambda df: df.filter("value % 3 > 0")
    )

    expected_lines = [str(number) for number in range(3000) if number % 3]
    with opened(log_path, "rt") as log_file:
        assert log_file.read().splitlines() == expected_lines
    assert_same_rows(
        zone.read_every_file().select("value"), [(value,) for value in expected_lines]
    )
    assert len(task_ids) > 1
