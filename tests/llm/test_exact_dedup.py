import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.llm.exact_dedup import build_index, drop_copies, extend_index, find_copies
from logweir.llm.perfect_hash import PerfectHash
from logweir.sources.scratch import stored
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    texts = [generate_text(rng, 6) for _ in range(80)]
    separators = [" ", " ", "  ", "\n", " \t", "\x0b\x0c\r ", " "]
    variants = [
        rng.choice(texts).replace(" ", rng.choice(separators))
        + rng.choice(["", "", " "])
        for _ in range(200)
    ]
    return (
        list(
            zip(
                rng.sample(range(-999, 999), 300),
                variants + ["a third of all rows"] * 100,
            )
        )
        + make_edge_case_rows()
    )


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text, result = defaultdict(list), []
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        digest = hashlib.sha256(text.encode()).digest()
        result += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return result


@pytest.mark.parametrize("count", [0, 1, 2, 65, 20_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 4), np.uint64)
    keys[:, :3] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * len(perfect_hash.bits) <= 3.5 * count + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="differ"):
        PerfectHash.build(np.ones((2, 4), np.uint64))


@pytest.mark.usefixtures("small_blocks", "large_scale_plans")
def test_duplicates_match_brute_force(spark):
    assert_same_rows(
        find_copies(make_documents_df(spark, make_corpus())),
        brute_force_dedup(make_corpus()),
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        "logweir.llm.exact_dedup.digest",
        lambda text: F.unhex(F.sha2(F.substring(text, 1, 1), 256)),
    )
    rows = [row for row in make_corpus() if row[0] is not None]
    assert_same_rows(
        find_copies(make_documents_df(spark, rows)).drop("digest"),
        [row[:-1] for row in brute_force_dedup(rows)],
    )


@pytest.mark.usefixtures("small_blocks")
def test_deduplicates_new_batch_against_persisted_index(spark, tmp_path):
    history_df = make_documents_df(
        spark, [(doc_id, f"old {doc_id % 50}") for doc_id in range(100, 200)]
    )
    build_index(history_df).write.parquet(str(tmp_path / "index"))
    batch_df = make_documents_df(
        spark, [(1, "old\n7"), (2, "new"), (3, "new"), (4, "old 50")]
    )
    duplicates_df = find_copies(
        batch_df, history_df, spark.read.parquet(str(tmp_path / "index"))
    )
    assert_same_rows(
        duplicates_df.drop("digest"),
        [(1, 107, 1, False), (2, 2, 2, True), (3, 2, 2, False), (4, 4, 1, True)],
    )


@pytest.mark.usefixtures("small_blocks")
def test_incremental_index_updates_preserve_canonical_ids(spark):
    batches = [
        [(doc_id, f"old {doc_id}") for doc_id in range(100, 150)],
        [(1, "old 107"), (3, None), (2, "")],
        [],
    ]
    index_df = build_index(make_documents_df(spark, []))
    for rows in batches:
        index_df = stored(extend_index(index_df, make_documents_df(spark, rows)))
    latest_batch_df = make_documents_df(spark, [(7, "old 107"), (8, None), (9, "new")])
    duplicates_df = find_copies(
        latest_batch_df, make_documents_df(spark, sum(batches, [])), index_df
    )
    assert_same_rows(
        duplicates_df.select("doc_id", "keep_id"), [(7, 107), (8, 2), (9, 9)]
    )


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (5, "a b"),
        (3, "a  b"),
        (3, "a  b"),
        (7, None),
        (8, ""),
        (9, "c"),
        (9, "d"),
        (None, "e"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(3, "a  b"), (7, None), (9, "c"), (9, "d"), (None, "e")],
    )
