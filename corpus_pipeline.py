"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve the input schema, including any
extra columns, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from logweir.llm.decontamination import drop_contaminated
from logweir.llm.exact_dedup import drop_copies
from logweir.llm.jaccard_join import drop_near_copies
from logweir.llm.language_id import drop_unidentified, fit_language_identifier
from logweir.llm.packing import pack, resolve_tokenizer_path
from logweir.llm.queries import TOKENIZER, read_table
from logweir.sources.scratch import stored, temporary_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the languages in `lang`.

    Documents with a null `lang` are still classified by their text.
    """
    return drop_unidentified(docs, fit_language_identifier(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by whitespace-normalized text, keeping the smallest id. Identical rows are kept once."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster.

    Documents are linked at a Jaccard threshold of 0.8 on five-word shingles. Empty texts are kept.
    """
    return drop_near_copies(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into segments of 2,048-token sequences, to be combined by `packing.assemble_sequences`."""
    return pack(docs, resolve_tokenizer_path(TOKENIZER))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with temporary_folder(spark) as temp_dir:
        for name, stage in filter_stages:
            docs = stored(stage(spark, docs, sf_dir), f"{temp_dir}/{name}")
        return stored(final_stage(spark, docs, sf_dir))
