"""Each operator applied to a corpus folder, which holds `documents`, `labels` and `benchmark` as Parquet.

The queries that learn leave a fold of the documents out, so that their results can be judged on unseen text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm.decontamination import find_contamination
from logweir.llm.exact_dedup import find_copies
from logweir.llm.jaccard_join import find_near_copies
from logweir.llm.language_id import fit_language_identifier
from logweir.llm.language_model import score_documents
from logweir.llm.licenses import find_licenses
from logweir.llm.packing import pack, resolve_tokenizer_path
from logweir.llm.quality import fit_quality_classifier
from logweir.llm.sharding import assign_shards, text_size
from logweir.llm.toxicity import fit_toxicity_model

TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a row is in the fold that is not learned from. A row without an id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens, with a checksum of its ids."""
    pieces = pack(
        read_table(spark, folder),
        resolve_tokenizer_path(TOKENIZER),
        capacity=2048,
        end_id=1,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents, with its license and its place."""
    return find_licenses(read_table(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log10 probability under a model of six sevenths of the corpus, beside a unigram baseline."""
    scores = score_documents(read_table(spark, folder), trained_on=~held_out(7, 2))
    return scores.select(
        "doc_id",
        (~F.col("trained_on")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic, and the verdict at 0.5."""
    documents = read_table(spark, folder)
    return _predict_labels(
        documents,
        fit_toxicity_model(
            documents, _read_training_labels(spark, folder, "toxic")
        ).score("text"),
        0.5,
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document and benchmark item that it holds, word for word or edited, with the passage."""
    return find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being good text, and the verdict at 0.3, which keeps doubtful ones."""
    documents = read_table(spark, folder)
    return _predict_labels(
        documents,
        fit_quality_classifier(
            documents, _read_training_labels(spark, folder, "quality")
        ).score("text"),
        0.3,
    )


EXACT_COPIES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id) = 1 AS kept, sha256(text) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
WINDOW same AS (PARTITION BY text)
"""


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one that stays of those with the same text up to white space."""
    copies = find_copies(read_table(spark, folder))
    return copies.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies, linked by 85% of their four-word shingles."""
    return find_near_copies(read_table(spark, folder), shingle_words=4, threshold=0.85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's nearest language, the cosine to it, and whether it is too far from that to be trusted."""
    documents = read_table(spark, folder)
    unseen = held_out(4, 2)
    found = fit_language_identifier(documents.filter(~unseen)).identify("text")
    rows = documents.select("doc_id", unseen.alias("held_out"), found.alias("found"))
    return rows.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.rejected",
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 16 shards of near equal bytes, with a checksum of its text.

    Balancing by bytes moves rows between all shards when one is added, so no `grown_shard` can be promised.
    """
    return assign_shards(
        read_table(spark, folder).select("doc_id", "text"), shards=16
    ).select(
        "doc_id",
        text_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _read_training_labels(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return (
        read_table(spark, folder, "labels")
        .filter(~held_out(5, 0))
        .select("doc_id", F.col(name).alias("label"))
    )


def _predict_labels(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out(5, 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
