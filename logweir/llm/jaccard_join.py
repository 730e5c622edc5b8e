"""Find near-duplicate pairs and clusters with an exact, size-aware set similarity join (Deng, Tao and Li, 2018).

With shingles sorted by ascending frequency, two similar sets share at least two shingles in their prefixes.
A small set enumerates the 2-subsets of its prefix and is joined with the sets that share one. That is too expensive
for a large set, which instead scans the posting lists of its prefix for sets that appear at least twice. The size
boundary between small and large is chosen to minimize the estimated total cost.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.arrays import (
    lengths_to_bounds,
    distinct,
    from_binary,
    factorize,
    segment_ids,
    concat_ranges,
    find_run_bounds,
    segment_sums,
    to_binary,
)
from logweir.llm.blocks import (
    Block,
    KeyRangeTotals,
    apply_with_global_counts,
    write_word_blocks,
)
from logweir.llm.corpus import materialize, filter_kept_documents
from logweir.llm.words import extend_fingerprints, hash_shingles
from logweir.operators.graph import connected_components
from logweir.operators.joins import many_to_many_join, salted_join
from logweir.sources.scratch import temporary_folder

BLOCK_WORDS = 1_000_000

# Relative cost: a subset is a row that is shuffled several times, while a posting list entry is one comparison.
_SUBSET_COST = 100
# A longer posting list is a large near-duplicate cluster, resolved by comparing against its hub instead of scanning.
_LONG_POSTING_LIST_SIZE = 1_000
_INITIAL_CANDIDATES_PER_SET = 16
_SETS_PER_CHUNK = 1_000
_ENTRIES_PER_BATCH = 1 << 19

# An element packs a shingle's log-frequency rank into the top byte and its fingerprint into the remaining bits.
_RANK_SHIFT = np.uint64(56)
_RANKS_PER_DOUBLING = 6
_SET_NUMBER_BITS = 22


class SimilarPairs(NamedTuple):
    """Similarity join result. Documents with equal sets form an equivalence class, identified by their smallest id.

    `members` holds each document's `doc_id`, `n_shingles` and `class_id`. `links` holds one row per similar pair of
    classes: `class_id`, the larger `other_class_id` and their exact Jaccard `similarity`.
    """

    members: DataFrame
    links: DataFrame


def find_near_copies(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    A document's set holds its distinct shingles of `shingle_words` words; a shorter document is a single shingle.
    Text is split on ASCII whitespace, and A to Z are lowercased. Two documents are linked if the Jaccard
    similarity of their sets is at least `threshold`. Sets of up to `boundary` shingles are treated as small. The
    boundary is chosen by estimated cost by default and never affects the result.

    Identical sets are deduplicated before the join. The members of each subset or posting list are first compared
    only with its hub, the most central member. A final pass checks all pairs that are not yet connected, so no link
    between clusters is missed. While too many such pairs remain, intermediate passes sample a growing number of
    candidates per set, which connects a large cluster long before all its pairs are compared.

    Null and empty texts have no shingles or links. Duplicate rows each produce an output row. Rows with a null id
    are included, and their `component_id` is null only if every id in the cluster is null.
    """
    least = _as_fraction(threshold)
    with temporary_folder(documents.sparkSession) as work:
        profiles = _build_shingle_profiles(
            documents, shingle_words, least, f"{work}/profiles"
        )
        sets, entries = _build_set_index(profiles, least, boundary, work)
        grouped = _with_group(
            sets.select("digest", "set_id"), _cluster_sets(sets, entries, least, work)
        )
        members, _ = _assign_group_ids(
            profiles, grouped.select("digest", "group"), f"{work}/members"
        )
        return materialize(members.toDF("doc_id", "n_shingles", "component_id"))[0]


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
) -> SimilarPairs:
    """Return all links between distinct sets, as defined by `find_near_copies`, and the documents for each set.

    Exact duplicates are not expanded into pairs, but n distinct, mutually similar texts still produce n(n - 1) / 2
    links, distributed across many tasks. Use `find_near_copies` to avoid that cost if only the clusters are needed.

    A null or empty text forms its own class with no links. Duplicate rows each appear as a member. A class whose ids
    are all null gets a null class id, which sorts last.
    """
    least = _as_fraction(threshold)
    with temporary_folder(documents.sparkSession) as work:
        profiles = _build_shingle_profiles(
            documents, shingle_words, least, f"{work}/profiles"
        )
        sets, entries = _build_set_index(profiles, least, boundary, work)
        singleton_group = F.col("set_id").alias("group")
        shared_entries, _ = materialize(
            _filter_multi_group_keys(entries.select("*", singleton_group)),
            f"{work}/met",
        )
        probes, _ = materialize(_build_probes(shared_entries, least), f"{work}/probes")
        links, _ = _verified(
            _find_all_candidates(probes, shared_entries, least), sets, least, work
        )

        members, group_ids = _assign_group_ids(
            profiles, sets.select("digest", singleton_group), f"{work}/members"
        )
        for endpoint in ("source", "target"):
            links = salted_join(
                links, group_ids.toDF(endpoint, f"{endpoint}_id"), [endpoint]
            )
        ids = F.array_sort(F.array("source_id", "target_id"))
        links = links.select(
            ids[0].alias("class_id"), ids[1].alias("other_class_id"), "similarity"
        )
        return SimilarPairs(
            materialize(members.toDF("doc_id", "n_shingles", "class_id"))[0],
            materialize(links)[0],
        )


def drop_near_copies(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest id, with all its columns. Rows with a null id are kept."""
    groups = find_near_copies(documents, shingle_words, threshold)
    return filter_kept_documents(
        documents, groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def choose_size_boundary(sets: DataFrame, least: Fraction) -> int:
    """Return the size cutoff between subset enumeration and posting list scans with the lowest estimated total cost."""

    def estimate_savings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            elements, starts, _, prefix_lengths = _compute_prefixes(batch, least)
            other_postings = (
                np.exp2(
                    (elements[concat_ranges(starts, prefix_lengths)] >> _RANK_SHIFT)
                    / _RANKS_PER_DOUBLING
                )
                - 1
            )
            scan_cost = segment_sums(
                np.minimum(other_postings, _LONG_POSTING_LIST_SIZE),
                lengths_to_bounds(prefix_lengths),
            )
            small_set_cost = _SUBSET_COST * prefix_lengths * (prefix_lengths - 1) / 2
            large_set_cost = _SUBSET_COST * prefix_lengths + scan_cost
            yield pa.record_batch(
                {"size": batch["size"], "saving": large_set_cost - small_set_cost}
            )

    size_bucket = F.ceil(8 * F.log2("size"))
    savings_df = (
        sets.mapInArrow(estimate_savings, "size long, saving double")
        .groupBy(size_bucket)
        .agg(F.max("size"), F.sum("saving"))
    )
    sizes, savings = zip((0, 0.0), *sorted(row[1:] for row in savings_df.collect()))
    return sizes[np.argmax(np.cumsum(savings))]


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_set_index(
    profiles: DataFrame, least: Fraction, boundary: int | None, work: str
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sets that may have a link, and their entries from `_build_index_entries`."""
    dedup_aggs = [
        F.min("set_id").alias("set_id"),
        F.first("size").alias("size"),
        F.first("elements").alias("elements"),
    ]
    sets, _ = materialize(
        profiles.dropna(subset="digest").groupBy("digest").agg(*dedup_aggs),
        f"{work}/sets",
    )
    # A set that can match on a single shared shingle must count as small, since posting list scans require two.
    boundary = max(
        choose_size_boundary(sets, least) if boundary is None else boundary,
        math.floor(1 / least),
    )
    return (
        sets,
        materialize(_build_index_entries(sets, least, boundary), f"{work}/entries")[0],
    )


def _assign_group_ids(
    profiles: DataFrame, groups: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Given a `group` per `digest`, return each document's id, size and `first_id`, and each group's `first_id`."""
    candidate_docs = profiles.dropna(subset="digest").select("doc_id", "size", "digest")
    members, _ = materialize(
        salted_join(candidate_docs, groups, ["digest"]).drop("digest"), path
    )
    group_ids = members.groupBy("group").agg(F.min("doc_id").alias("first_id"))
    singletons = profiles.filter(F.col("digest").isNull()).select(
        "doc_id", "size", F.col("doc_id").alias("first_id")
    )
    return (
        singletons.unionByName(
            salted_join(members, group_ids, ["group"]).drop("group")
        ),
        group_ids,
    )


def _build_shingle_profiles(
    documents: DataFrame, shingle_words: int, least: Fraction, path: str
) -> DataFrame:
    """Compute each document's set `size`, plus `digest` and `elements` if it shares enough shingles to have a link.

    Elements are sorted in ascending order and exclude shingles that are unique to the document.
    """

    def build_shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block's distinct shingles, each document's set as sorted indices into them, and the set bounds."""
        keys, bounds = hash_shingles(
            block["vocabulary"][block["words"]],
            lengths_to_bounds(block["lengths"]),
            shingle_words,
        )
        keys, key_idx = factorize(keys)
        members = distinct(segment_ids(bounds) << 32 | key_idx)
        return (
            keys,
            members & 0xFFFFFFFF,
            np.searchsorted(members, np.arange(len(bounds)) << 32),
        )

    def count_shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
        keys, members, _ = build_shingle_sets(block)
        return keys, np.bincount(members)

    def rank_by_frequency(counts: KeyRangeTotals) -> np.ndarray:
        ranks = np.rint(_RANKS_PER_DOUBLING * np.log2(counts.totals[:, 0]))
        return np.minimum(ranks, 255).astype(np.uint8)[counts.key_of]

    def build_block_profiles(block: Block, ranks: np.ndarray) -> pa.Table:
        keys, members, bounds = build_shingle_sets(block)
        sizes = np.diff(bounds)
        is_shared = (ranks > 0)[members]
        shared_counts = segment_sums(is_shared, bounds)
        is_candidate = (sizes > 0) & (shared_counts >= _min_overlap(sizes, least))
        selected = members[is_shared & np.repeat(is_candidate, sizes)]
        elements = ranks[selected].astype(np.uint64) << _RANK_SHIFT | keys[
            selected
        ] >> (np.uint64(64) - _RANK_SHIFT)
        element_bounds = lengths_to_bounds(shared_counts * is_candidate)
        digests = [None] * len(sizes)
        for doc_idx in np.flatnonzero(is_candidate):
            elements[element_bounds[doc_idx] : element_bounds[doc_idx + 1]].sort()
            digests[doc_idx] = xxhash.xxh3_128_digest(
                keys[members[bounds[doc_idx] : bounds[doc_idx + 1]]]
            )
        return pa.table(
            {
                "doc_id": block.listed("doc_id"),
                "set_id": block.number << _SET_NUMBER_BITS | np.arange(len(sizes)),
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "elements": to_binary(elements, element_bounds),
            }
        )

    with temporary_folder(documents.sparkSession) as work:
        blocks, key_ranges = write_word_blocks(documents, f"{work}/blocks", BLOCK_WORDS)
        schema = "doc_id long, set_id long, size long, digest binary, elements binary"
        profiles = apply_with_global_counts(
            blocks,
            blocks,
            key_ranges,
            count_shingles,
            rank_by_frequency,
            build_block_profiles,
            np.uint8,
            schema,
            f"{work}/ranks",
        )
        return materialize(profiles, path)[0]


def _min_overlap(sizes: np.ndarray, least: Fraction) -> np.ndarray:
    return -(-sizes * least.numerator // least.denominator)


def _compute_prefixes(sets: pa.RecordBatch, least: Fraction) -> tuple[np.ndarray, ...]:
    """Return the flattened elements and each set's start offset, leading unshared shingle count and prefix length."""
    elements, bounds = from_binary(sets["elements"], np.uint64)
    sizes = sets["size"].to_numpy()
    shared_counts = np.diff(bounds)
    return (
        elements,
        bounds[:-1],
        sizes - shared_counts,
        np.minimum(shared_counts - _min_overlap(sizes, least) + 2, shared_counts),
    )


def _build_index_entries(sets: DataFrame, least: Fraction, boundary: int) -> DataFrame:
    """Return one row for each subset or posting list, identified by `key`, that a set belongs to.

    A shared key implies `evidence` common shingles. One set of a pair must be `active`, so posting lists never pair two
    small sets. If this is one of a pair's first two common shingles, the set has `skipped` rarer ones the other lacks.
    """

    def generate_entries(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        elements, starts, unshared_counts, prefix_lengths = _compute_prefixes(
            batch, least
        )
        sizes = batch["size"].to_numpy()
        set_ids = batch["set_id"].to_numpy()

        def to_record_batch(
            set_idx: np.ndarray, key: np.ndarray, position: np.ndarray, evidence: int
        ) -> pa.RecordBatch:
            skipped = unshared_counts[set_idx] + np.maximum(position - 1, 0)
            active = (sizes[set_idx] > boundary) | (evidence == 2)
            columns = [
                key.view(np.int64),
                set_ids[set_idx],
                sizes[set_idx],
                skipped,
                np.full(len(key), evidence),
                active,
            ]
            return pa.record_batch(
                columns, ["key", "set_id", "size", "skipped", "evidence", "active"]
            )

        set_idx = segment_ids(lengths_to_bounds(prefix_lengths))
        position = concat_ranges(0, prefix_lengths)
        element = elements[starts[set_idx] + position]
        needs_posting = sizes[set_idx] >= math.ceil(least * (boundary + 1))
        yield to_record_batch(
            set_idx[needs_posting], element[needs_posting], position[needs_posting], 1
        )
        needs_self_pair = _min_overlap(sizes[set_idx], least) == 1
        yield to_record_batch(
            set_idx[needs_self_pair],
            extend_fingerprints(element[needs_self_pair], element[needs_self_pair]),
            position[needs_self_pair],
            2,
        )
        pair_counts = position * (sizes[set_idx] <= boundary)
        for start, end in pairwise(
            find_run_bounds(np.cumsum(pair_counts) // _ENTRIES_PER_BATCH)
        ):
            second_idx = start + segment_ids(lengths_to_bounds(pair_counts[start:end]))
            rarer_elements = elements[
                concat_ranges(starts[set_idx[start:end]], pair_counts[start:end])
            ]
            yield to_record_batch(
                set_idx[second_idx],
                extend_fingerprints(rarer_elements, element[second_idx]),
                position[second_idx],
                2,
            )

    schema = (
        "key long, set_id long, size long, skipped long, evidence long, active boolean"
    )
    return sets.mapInArrow(
        lambda batches: (rows for batch in batches for rows in generate_entries(batch)),
        schema,
    )


def _cluster_sets(
    sets: DataFrame, entries: DataFrame, least: Fraction, work: str
) -> DataFrame:
    """Return the `set_id` and connected component (`group`) of every set that has a link."""
    hub_agg = F.min(F.struct("skipped", "set_id", "size", "active")).alias("hub")
    hubs = (
        entries.groupBy("key")
        .agg(hub_agg, F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    shared_entries, _ = materialize(
        salted_join(entries, _add_other_prefix(hubs.select("key", "hub.*")), ["key"]),
        f"{work}/met",
    )
    hub_candidates = shared_entries.filter(
        (F.col("set_id") != F.col("other_set_id")) & _is_candidate_pair(least)
    )
    links, _ = _verified(
        hub_candidates.select("set_id", "other_set_id").distinct(),
        sets,
        least,
        f"{work}/with-hubs",
    )
    groups = _find_components(links)

    members = shared_entries.select(entries.columns)
    set_count = F.approx_count_distinct("set_id")
    for iteration in count():
        folder = f"{work}/{iteration}"
        sample_size = _INITIAL_CANDIDATES_PER_SET * 4**iteration
        members, _ = materialize(_with_group(members, groups), f"{folder}/grouped")
        members, member_stats = materialize(
            _filter_multi_group_keys(members), f"{folder}/open", sets=set_count
        )
        probes, probe_stats = materialize(
            _build_probes(members, least),
            f"{folder}/probes",
            pairs=set_count * F.avg("other_count"),
        )
        if not probe_stats["rows"]:
            return groups
        is_final_pass = probe_stats["pairs"] <= 2 * sample_size * member_stats["sets"]
        candidates = (
            _find_all_candidates(probes, members, least)
            if is_final_pass
            else _sample_candidates(probes, members, sample_size)
        )
        new_links, num_new_links = _verified(candidates, sets, least, folder)
        if num_new_links:
            links = links.union(new_links)
            groups = _find_components(links)
        if is_final_pass:
            return groups
        members = members.select(entries.columns)


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.select("source", "target")).toDF(
        "set_id", "group"
    )


def _filter_multi_group_keys(members: DataFrame) -> DataFrame:
    """Keep the entries whose key spans more than one `group`, and add the key's `largest` group."""
    largest_group = F.max(F.struct("count", "group"))["group"].alias("largest")
    keys = (
        members.groupBy("key", "group")
        .count()
        .groupBy("key")
        .agg(largest_group, F.count("*").alias("groups"))
    )
    return salted_join(
        members, keys.filter(F.col("groups") > 1).drop("groups"), ["key"]
    )


def _build_probes(members: DataFrame, least: Fraction) -> DataFrame:
    """Pair each member outside its key's largest group with the key's compatible `other_size` values and set counts."""
    best_case_aggs = [
        F.min("skipped").alias("skipped"),
        F.max("active").alias("active"),
        F.count("*").alias("count"),
    ]
    size_stats = _add_other_prefix(members.groupBy("key", "size").agg(*best_case_aggs))
    probe_side = members.filter(F.col("group") != F.col("largest"))
    return (
        many_to_many_join(probe_side, size_stats, ["key"])
        .filter(_is_candidate_pair(least))
        .drop("other_skipped", "other_active")
    )


def _find_all_candidates(
    probes: DataFrame, members: DataFrame, least: Fraction
) -> DataFrame:
    """Return the pairs of sets from different groups that share a subset or at least two posting lists."""
    is_canonical_order = (F.col("other_group") == F.col("largest")) | (
        F.col("group") < F.col("other_group")
    )
    pairs = many_to_many_join(
        probes, _add_other_prefix(members), ["key", "other_size"]
    ).filter(is_canonical_order & _is_candidate_pair(least))
    # The probe side varies by posting list, so order the ids to count a pair's co-occurrences in both directions.
    ordered_ids = F.least("set_id", "other_set_id"), F.greatest(
        "set_id", "other_set_id"
    )
    overlap_counts = (
        pairs.groupBy(*ordered_ids)
        .agg(F.sum("evidence"))
        .toDF("set_id", "other_set_id", "common")
    )
    return overlap_counts.filter(F.col("common") >= 2).drop("common")


def _sample_candidates(
    probes: DataFrame, members: DataFrame, sample_size: int
) -> DataFrame:
    """Sample about `sample_size` candidates from other groups for each probing set, using its largest probe."""
    join_keys = ["key", "other_size"]
    num_buckets = F.ceil(F.col("other_count") / sample_size)
    largest_probes = probes.groupBy("set_id", "group").agg(
        F.max(F.struct("other_count", *join_keys)).alias("probe")
    )
    largest_probes = largest_probes.select("set_id", "group", "probe.*")
    index_side = salted_join(
        _add_other_prefix(members),
        largest_probes.select(*join_keys, "other_count").distinct(),
        join_keys,
    )
    index_side = index_side.withColumn(
        "piece", F.pmod(F.xxhash64(F.lit(sample_size), "other_set_id"), num_buckets)
    ).drop("other_count")
    probe_side = largest_probes.withColumn(
        "piece", F.pmod(F.xxhash64("set_id", F.lit(sample_size)), num_buckets)
    )
    pairs = many_to_many_join(probe_side, index_side, [*join_keys, "piece"])
    return pairs.filter(F.col("group") != F.col("other_group")).select(
        "set_id", "other_set_id"
    )


def _add_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(
        *[name if name == "key" else f"other_{name}" for name in rows.columns]
    )


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return rows.join(groups, "set_id", "left").withColumn(
        "group", F.coalesce("group", "set_id")
    )


def _meets_jaccard_threshold(overlap: Column, least: Fraction) -> Column:
    return (
        overlap * least.denominator
        >= (F.col("size") + F.col("other_size") - overlap) * least.numerator
    )


def _is_candidate_pair(least: Fraction) -> Column:
    max_overlap = F.least(
        F.col("size") - F.col("skipped"), F.col("other_size") - F.col("other_skipped")
    )
    return (F.col("active") | F.col("other_active")) & _meets_jaccard_threshold(
        max_overlap, least
    )


def _verified(
    candidates: DataFrame, sets: DataFrame, least: Fraction, work: str
) -> tuple[DataFrame, int]:
    """Return the candidate pairs that meet the threshold, as `source`, `target` and `similarity`, and their count."""
    candidates, _ = materialize(candidates, f"{work}/candidates")
    pairs, sets = candidates, sets.drop("digest")
    for side, key in ((sets, "set_id"), (_add_other_prefix(sets), "other_set_id")):
        pairs = salted_join(
            pairs,
            side,
            [key],
            "inner",
            _SETS_PER_CHUNK,
            key_counts=candidates.groupBy(key).count(),
        )
    # Mark the UDF nondeterministic, or Spark would evaluate it twice: for the filter and for the similarity.
    overlap_udf = F.arrow_udf(_intersection_sizes, "long").asNondeterministic()
    overlap = F.col("shared")
    pairs = pairs.select(
        "set_id",
        "other_set_id",
        "size",
        "other_size",
        overlap_udf("elements", "other_elements"),
    )
    links = pairs.toDF("source", "target", "size", "other_size", "shared").filter(
        _meets_jaccard_threshold(overlap, least)
    )
    similarity = (overlap / (F.col("size") + F.col("other_size") - overlap)).alias(
        "similarity"
    )
    links, stats = materialize(
        links.select("source", "target", similarity), f"{work}/links"
    )
    return links, stats["rows"]


def _intersection_sizes(left: pa.Array, right: pa.Array) -> pa.Array:
    unpacked = [from_binary(side, np.uint64) for side in (left, right)]
    pairs = zip(*[np.split(elements, bounds[1:-1]) for elements, bounds in unpacked])
    return pa.array(
        [
            np.count_nonzero(b.take(b.searchsorted(a), mode="clip") == a)
            for a, b in pairs
        ],
        pa.int64(),
    )
