"""Size-limited stratified sampling of labelled texts for classifier training."""

from collections import Counter
from collections.abc import Hashable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.corpus import texts
from logweir.sources.scratch import stored, temporary_folder


class Examples(NamedTuple):
    """Untruncated `texts` sampled for one label, in random order. `labelled` is its row count before sampling."""

    texts: list[str]
    labelled: int


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> dict[Hashable, Examples]:
    """Sample up to `max_rows` distinct texts and `max_bytes` in total, with an equal budget for each label.

    `labels` has columns `doc_id` and `label`. Rows with a null in either, empty texts and texts that exceed their
    label's remaining byte budget are skipped. Sampling is hash-based, so it does not depend on the partitioning.
    """
    spark = documents.sparkSession
    labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"), "label"
    ).dropna()
    label_counts = (
        labels.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .limit(max_rows)
        .toArrow()
    )
    if not len(label_counts):
        return {}
    # Sorting by this rank draws rows from every label at the same rate until that label is exhausted.
    sample_rank = (
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52) * F.col("count")
    )
    ranked_df = (
        labels.join(F.broadcast(spark.createDataFrame(label_counts)), "label")
        .withColumn("turn", sample_rank)
        .drop("count")
    )
    sampled_df = (
        ranked_df.filter(F.col("turn") < max_rows / len(label_counts))
        .distinct()
        .orderBy("turn", "label")
        .limit(max_rows)
    )
    texts_df = (
        texts(documents)
        .join(F.broadcast(sampled_df), "doc_id")
        .filter(F.col("text") != "")
    )

    with temporary_folder(spark) as temp_dir:
        texts_df = (
            texts_df.select("label", "text")
            .distinct()
            .withColumn("key", F.xxhash64("label", "text"))
        )
        texts_df = stored(texts_df, f"{temp_dir}/texts")
        text_sizes = (
            texts_df.select("key", "label", F.octet_length("text"))
            .orderBy("key")
            .limit(max_rows)
            .collect()
        )
        bytes_used, selected_keys = Counter(), []
        for key, label, size in text_sizes:
            if bytes_used[label] + size <= max_bytes / len(label_counts):
                bytes_used[label] += size
                selected_keys.append(key)
        selected_keys_df = spark.createDataFrame(
            pa.table({"key": pa.array(selected_keys, pa.int64())})
        )
        rows = (
            texts_df.join(F.broadcast(selected_keys_df), "key")
            .toArrow()
            .sort_by("key")
            .to_pylist()
        )

    sample = {
        entry["label"]: Examples([], entry["count"])
        for entry in label_counts.sort_by("label").to_pylist()
    }
    for row in rows:
        sample[row["label"]].texts.append(row["text"])
    return {label: examples for label, examples in sample.items() if examples.texts}
