"""Tests that table maintenance jobs and exports for manual review are safe to interrupt and rerun."""

import csv
import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from logweir.operators.joins import measure
from logweir.operators.parse import parse_requests
from logweir.operators.split import split_lines
from logweir.plans import exports
from logweir.plans.adopt import run_import
from logweir.plans.compact import run_compaction
from logweir.plans.erase import run_erasure
from logweir.plans.lookup_store import LookupStore
from logweir.plans.merge import merge_load, get_merged_table
from logweir.plans.refresh import run_refresh
from logweir.schemas import ERASURE_REQUESTS, HOSTNAME_UPDATES
from logweir.sources.archive import read_table
from logweir.sources.layout import Warehouse
from logweir.sources.lookup import Lookup, load_lookup
from logweir.sources.stage import enriched_stage, parsed_stage, open_timed_stage
from tests.builders import (
    MONDAY,
    TUESDAY,
    append_lines,
    crashing_in,
    enriched,
    get_file_mtimes,
    make_df,
    make_instant,
    make_log_line,
    make_enriched_request,
    parsed,
    make_request,
)
from tests.comparing import assert_same_rows, to_normalized_rows

OVERWRITE_PATCH_TARGET = "logweir.sources.table.PartitionedTable._overwrite"
LOOKUP_SCHEMA = "client string, hostname string"


@pytest.mark.parametrize("job", ["compaction", "stopped compaction", "erasure"])
def test_rewrite_preserves_columns_added_by_schema_evolution(spark, tmp_path, job):
    paths = Warehouse.under(str(tmp_path))
    base_table = parsed_stage(spark, paths.parsed).table
    timed_table = open_timed_stage(spark, paths.parsed).table
    base_table.append(parsed(spark, [make_request(url="/old")]))
    timed_table.append(
        parsed(
            spark, [make_request(url="/new"), make_request(ip="10.0.0.2")]
        ).withColumn("response_ms", F.lit(2**32))
    )
    if job == "erasure":
        Path(paths.landing).mkdir()
        run_erasure(
            spark,
            paths,
            make_df(spark, ERASURE_REQUESTS, [("10.0.0.2", make_instant(0))]),
        )
    elif job == "compaction":
        run_compaction(base_table)
    else:
        with crashing_in(OVERWRITE_PATCH_TARGET):
            run_compaction(base_table)
        base_table.recover()
    expected = [("/old", None), ("/new", 2**32)] + [("/", 2**32)] * (job != "erasure")
    assert_same_rows(timed_table.read().select("url", "response_ms"), expected)


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    spark, tmp_path
):
    table = parsed_stage(spark, str(tmp_path)).table
    for rows in (
        [make_request(), make_request(day=TUESDAY)],
        [make_request()],
        [make_request(url="/a")],
    ):
        table.append(parsed(spark, rows))
    original_rows = to_normalized_rows(table.read())
    tuesday_mtimes = get_file_mtimes(tmp_path / f"log_date={TUESDAY}")

    assert to_normalized_rows(run_compaction(table)) == [
        (MONDAY, 3, 3, 1),
        (TUESDAY, 1, 1, 1),
    ]
    assert_same_rows(table.read(), original_rows)
    assert get_file_mtimes(tmp_path / f"log_date={TUESDAY}") == tuesday_mtimes
    compacted_mtimes = get_file_mtimes(tmp_path)
    run_compaction(table)
    assert get_file_mtimes(tmp_path) == compacted_mtimes


def test_compaction_splits_large_partition_into_target_size_files(spark, tmp_path):
    rng = random.Random(1)
    table = parsed_stage(spark, str(tmp_path)).table
    rows = [make_request(url=rng.randbytes(100).hex()) for _ in range(2000)]
    table.append(parsed(spark, rows).repartition(20), regroup=False)
    run_compaction(table, target_bytes=150_000)
    sizes = [file.stat().st_size for file in tmp_path.glob("log_date=*/part-*")]
    assert len(sizes) > 1 and all(75_000 <= size <= 150_000 for size in sizes)
    assert_same_rows(table.read(), rows)


@pytest.mark.parametrize("published", [False, True])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, published
):
    table = parsed_stage(spark, str(tmp_path)).table
    for _ in range(2):
        table.append(parsed(spark, [make_request()]))
    with crashing_in(OVERWRITE_PATCH_TARGET, after=published):
        run_compaction(table)
    assert to_normalized_rows(
        run_compaction(table).select("total_records", "files_after")
    ) == [(2, 1)]


@pytest.mark.parametrize(
    "stop", [None, OVERWRITE_PATCH_TARGET, "logweir.sources.files.move"]
)
def test_compaction_skips_full_size_files(spark, tmp_path, stop):
    rng = random.Random(1)
    table = parsed_stage(spark, str(tmp_path)).table
    large_batch = [make_request(url=rng.randbytes(100).hex()) for _ in range(1000)]
    table.append(parsed(spark, large_batch))
    full_size_mtimes = get_file_mtimes(tmp_path / f"log_date={MONDAY}")
    for _ in range(2):
        table.append(parsed(spark, [make_request()]))
    if stop:
        with crashing_in(stop, after=True):
            run_compaction(table, target_bytes=150_000)
    assert to_normalized_rows(
        run_compaction(table, target_bytes=150_000).select(
            "total_records", "files_after"
        )
    ) == [(1002, 2)]
    assert full_size_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_refresh_rewrites_only_partitions_with_changed_hostnames(spark, tmp_path):
    table = enriched_stage(spark, str(tmp_path / "enriched")).table
    unchanged_rows = [
        make_enriched_request("old", ip="unlisted"),
        make_enriched_request(None, ip=None),
        make_enriched_request("a", day=TUESDAY),
    ]
    table.append(
        enriched(
            spark,
            [
                make_enriched_request("old"),
                make_enriched_request(None),
                *unchanged_rows,
            ],
        )
    )
    lookup_path = append_lines(
        tmp_path / "lookup.csv",
        "client,hostname",
        "10.0.0.1,b",
        "10.0.0.1,a",
        "10.0.0.1,",
    )
    tuesday_mtimes = get_file_mtimes(f"{table.path}/log_date={TUESDAY}")

    assert run_refresh(spark, table.path, lookup_path) == {MONDAY: 2}
    assert_same_rows(
        table.read(),
        [make_enriched_request("a"), make_enriched_request("a"), *unchanged_rows],
    )
    assert get_file_mtimes(f"{table.path}/log_date={TUESDAY}") == tuesday_mtimes
    assert run_refresh(spark, table.path, lookup_path) == {}


def test_merge_preserves_existing_requests_and_is_idempotent(spark, tmp_path):
    table = get_merged_table(spark, str(tmp_path))
    lookup_df = make_df(spark, LOOKUP_SCHEMA, [])

    def merge_lines(load_no: int, *lines: str) -> None:
        load_df = make_df(
            spark, "value string, log_date date", [(line, MONDAY) for line in lines]
        )
        merge_load(table, load_df, Lookup(lookup_df, measure(lookup_df)), load_no)

    merge_lines(
        1, make_log_line(status="500"), make_log_line(url="/late", status="101")
    )
    with crashing_in("logweir.sources.table.PartitionedTable.append", after=True):
        merge_lines(2, make_log_line(url="/late"))
    merge_lines(
        2,
        make_log_line(status="200"),
        make_log_line(url="/late"),
        make_log_line(url="/new"),
    )
    expected = [("/", "500", 1), ("/late", "200", 2), ("/new", "200", 2)]
    assert_same_rows(table.read().select("url", "status_code", "load_no"), expected)


@pytest.mark.parametrize("order", [1, -1])
def test_late_update_does_not_restore_deleted_client(spark, tmp_path, order):
    store = LookupStore(spark, str(tmp_path / "store"))
    store.load(
        make_df(
            spark,
            LOOKUP_SCHEMA,
            [("gone", "x"), ("kept", "b"), ("kept", "a"), ("", "x")],
        )
    )
    newer_updates = [
        (1, "gone", "", make_instant(9)),
        (4, "new", "wins", make_instant(5)),
    ]
    older_updates = [
        (2, "gone", "revived", make_instant(1)),
        (3, "new", "loses", make_instant(5)),
    ]
    for batch in [newer_updates, older_updates][::order]:
        store.merge(make_df(spark, HOSTNAME_UPDATES, batch * 2))
    assert_same_rows(
        store.current(), [("kept", "a", None), ("new", "wins", make_instant(5))]
    )
    store.publish(str(tmp_path / "csv"))
    assert_same_rows(
        load_lookup(spark, str(tmp_path / "csv")).rows, [("kept", "a"), ("new", "wins")]
    )


def test_interrupted_merge_preserves_previous_lookup(spark, tmp_path):
    store = LookupStore(spark, str(tmp_path))
    store.load(make_df(spark, LOOKUP_SCHEMA, [("a", "old")]))
    with crashing_in("logweir.sources.files.write_note"):
        store.merge(
            make_df(spark, HOSTNAME_UPDATES, [(1, "a", "new", make_instant(0))])
        )
    assert to_normalized_rows(store.current()) == [("a", "old", None)]


def test_daily_datasets_are_imported_once(spark, tmp_path):
    rows_by_day = {MONDAY: [make_request(), make_request()], TUESDAY: []}
    for day, requests in rows_by_day.items():
        parsed(spark, requests).drop("log_date").write.parquet(
            str(tmp_path / "old" / f"logs_{day}.parquet")
        )
    append_lines(tmp_path / "old" / "README.md", "no dataset")
    source_path = str(tmp_path / "old")
    target_path = str(tmp_path / "parsed")

    assert run_import(source_path, parsed_stage(spark, target_path)) == {
        MONDAY: 2,
        TUESDAY: 0,
    }
    assert_same_rows(parsed_stage(spark, target_path).table.read(), rows_by_day[MONDAY])
    assert run_import(source_path, parsed_stage(spark, target_path)) == {}


def test_quarantine_preserves_raw_bytes_of_all_rejected_lines(
    spark, odd_archive, tmp_path
):
    raw_df = read_table(spark, odd_archive, "raw_log")
    quarantined_df = exports.quarantine_bad_lines(raw_df, str(tmp_path / "bad"))
    rejected_df = raw_df.join(
        parse_requests(split_lines(raw_df)), "line_id", "left_anti"
    )
    assert_same_rows(quarantined_df.select(*raw_df.columns), rejected_df)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        exports.quarantine_bad_lines(raw_df, str(tmp_path / "bad"))


def test_unresolved_clients_are_exported_with_a_header(spark, tmp_path):
    requests_df = parsed(spark, [make_request("a"), make_request("b")])
    lookup_df = make_df(spark, LOOKUP_SCHEMA, [("a", "a"), ("b", "name")])
    exports.export_unresolved_clients(requests_df, lookup_df, str(tmp_path / "todo"))
    rows = [
        row
        for file in Path(tmp_path, "todo").glob("*.csv")
        for row in csv.DictReader(file.read_text().split())
    ]
    assert rows == [
        {
            "ip": "a",
            "requests": "1",
            "first_day": str(MONDAY),
            "last_day": str(MONDAY),
            "listed": "true",
        }
    ]
