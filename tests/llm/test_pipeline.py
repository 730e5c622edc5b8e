"""End-to-end tests for the queries and the pipeline on corpus directories."""

import random
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logweir.llm import queries
from logweir.sources.scratch import stored
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_jaccard_join import brute_force_jaccard_join

pytestmark = pytest.mark.usefixtures("tokenizer_path")

QUERIES = [
    queries.packed_pieces,
    queries.license_matches,
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.benchmark_leaks,
    queries.quality_scores,
    queries.exact_copies,
    queries.near_copy_groups,
    queries.document_languages,
    queries.shard_assignments,
    corpus_pipeline.run,
]


def write_corpus(
    spark, corpus_dir: Path, rows: list[tuple], benchmark_rows: list[tuple]
) -> str:
    language = F.when(F.col("doc_id").between(1, 999), "north")
    make_documents_df(spark, rows).withColumn("lang", language).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df(spark, "item_id long, text string", benchmark_rows).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    make_df(spark, "doc_id long, quality int, toxic int", []).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {
        doc_id: generate_text(rng, rng.randint(100, 300)) for doc_id in range(60)
    }
    benchmark_text = generate_text(rng, 30)
    rejects_by_stage = {
        "language_id": [
            (1001, None),
            (1002, ""),
            (1003, "4711"),
            (1004, "Это совсем другой язык и другое письмо"),
        ],
        "exact_dedup": [
            (1011, clean_texts[1]),
            (1012, clean_texts[1].replace(" ", "\n")),
            (2, clean_texts[2]),
        ],
        "ngram_jaccard_join": [
            (1021, apply_random_edits(rng, clean_texts[3], 1) + " ka"),
            (1022, f"{clean_texts[4]} vi"),
        ],
        "decontamination": [
            (1031, f"{generate_text(rng, 99)} {benchmark_text}"),
            (
                1032,
                f"{apply_random_edits(rng, benchmark_text, 3)} {generate_text(rng, 99)}",
            ),
        ],
    }
    retained_rows = [
        *clean_texts.items(),
        (9004, dict(make_edge_case_rows())[9004]),
        (None, generate_text(rng, 50)),
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        retained_rows + sum(rejects_by_stage.values(), []),
        [(1, benchmark_text), (2, None)],
    )

    docs_df = queries.read_table(spark, corpus_dir)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stored(stage(spark, docs_df, corpus_dir))
        del rejects_by_stage[name]
        assert filtered_df.dtypes == docs_df.dtypes
        assert_same_rows(
            filtered_df.select("doc_id", "text"),
            retained_rows + sum(rejects_by_stage.values(), []),
        )
        docs_df = filtered_df
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert_same_rows(
        packed_df.filter("start = 0").select("doc_id"),
        [(doc_id,) for doc_id, _ in retained_rows],
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(spark, tmp_path, [], [])).collect() == []


def test_exact_duplicates_match_reference_sql_on_sample_corpus(spark, sample_archive):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{sample_archive}/documents.parquet'"
        )
        expected = conn.sql(queries.EXACT_COPIES_SQL).to_arrow_table()
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.exact_copies(spark, sample_archive), expected)


@pytest.mark.thorough
def test_near_duplicates_match_brute_force_on_sample_corpus(spark, sample_archive):
    rows = queries.read_table(spark, sample_archive).select("doc_id", "text").collect()
    assert_same_rows(
        queries.near_copy_groups(spark, sample_archive),
        brute_force_jaccard_join(rows, 4, 85),
    )


@pytest.mark.thorough
@pytest.mark.parametrize(
    ("query", "table", "is_right", "accuracy"),
    [
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.93),
        (queries.quality_scores, "labels", "predicted = quality", 0.93),
        (queries.document_languages, "documents", "lang_pred = lang", 0.99),
    ],
    ids=["toxicity", "quality", "language"],
)
def test_held_out_accuracy_on_sample_corpus(
    spark, sample_archive, query, table, is_right, accuracy
):
    labels_df = queries.read_table(spark, sample_archive, table)
    eval_df = query(spark, sample_archive).filter("held_out").join(labels_df, "doc_id")
    assert eval_df.agg(F.avg(F.expr(is_right).cast("int"))).first()[0] >= accuracy
