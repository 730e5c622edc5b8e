import random
from collections import Counter, defaultdict

import pytest

from logweir.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text


def group_by_shard(rows: list) -> dict[int, list]:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


@pytest.mark.parametrize("shards", [1, 2, 16])
def test_shards_are_balanced_by_bytes_despite_skew(spark, shards):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(5, 40)) for _ in range(1500)] * 2 + [
        generate_text(rng, 40)
    ] * 1500
    assignments = assign_shards(
        make_documents_df(spark, list(enumerate(texts))), shards, tolerance=0
    ).collect()
    assert sorted((row.doc_id, row.text) for row in assignments) == list(
        enumerate(texts)
    )

    sizes = [
        sum(len(row.text.encode()) + 1 for row in shard_rows)
        for shard_rows in group_by_shard(assignments).values()
    ]
    max_pair_bytes = 2 * max(len(text.encode()) + 1 for text in texts)
    assert len(sizes) == shards and all(
        abs(size - sum(sizes) / shards) <= max_pair_bytes for size in sizes
    )
    shard_count_by_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in assignments}
    )
    multi_shard_texts = [
        text for text, count in shard_count_by_text.items() if count > 1
    ]
    assert set(multi_shard_texts) <= {texts[-1]}


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [(1, "one")], [(1, "same")] * 5, []],
    ids=["odd", "one", "same", "none"],
)
def test_assigns_slot_to_every_row_and_preserves_other_columns(spark, rows):
    docs_df = make_documents_df(spark, rows)
    sharded_df = assign_shards(docs_df, 4)
    assert sorted(sharded_df.columns) == sorted(docs_df.columns)
    shards = group_by_shard(sharded_df.collect()).values()
    assert Counter(
        (row.doc_id, row.text) for shard_rows in shards for row in shard_rows
    ) == Counter(rows)


def test_documents_are_shuffled_once_and_can_be_read_back(spark, tmp_path, capsys):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(200)]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "in"))
    docs_df = spark.read.parquet(str(tmp_path / "in"))
    assign_shards(docs_df, 2).explain()
    assert capsys.readouterr().out.count("- Exchange") == 1
    write_shards(docs_df, str(tmp_path / "out"), 2)
    assert (
        sum(
            map(
                len,
                group_by_shard(
                    spark.read.parquet(str(tmp_path / "out")).collect()
                ).values(),
            )
        )
        == 200
    )
