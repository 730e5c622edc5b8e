"""Set similarity join: MinHash LSH candidate generation followed by exact verification.

Sets are compared only if they share an LSH bucket. Three techniques keep buckets from growing with the data, without
reducing recall. Identical sets are deduplicated to one representative owner. A bucket that is oversized because many
sets share the same frequent items is split by the sets' rarest items (prefix filtering). A bucket that is still
oversized, because its sets draw on few distinct items, is split by set size and item partition, repeatedly for as
long as that reduces comparisons.

Items are reshuffled only for sets in an oversized bucket or a candidate pair, and never once per pair when many sets
are similar to each other.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.operators.joins import (
    TableSize,
    lookup_join,
    many_to_many_join,
    salted_join,
)
from logweir.operators.reuse import shared
from logweir.sources.scratch import stored, stored_with_size, temporary_folder

MIN_SIMILARITY = 0.8
CROWDED_BUCKET = 200

# A pair with similarity s is missed with probability (1 - s^6)^24: 0.07% at 0.8, one in 80 million at 0.9.
_BANDS = 24
_HASHES_PER_BAND = 6
_BANDS_PER_PART = 6

_BUCKET_COLUMNS = ["owner", "size", "parity", "bucket"]

# One set per bit of a 64-bit mask.
_SETS_PER_BLOCK = 64
_ITEMS_PER_SLICE = 256


def find_similar_sets(memberships: DataFrame, min_size: int) -> DataFrame:
    """Find pairs of owners whose sets have a Jaccard similarity of at least 0.8.

    Takes distinct `owner` and `item` rows, and returns `owner_a` < `owner_b`, `shared` and `similarity`.
    Large sets are never collected into a single row.
    """
    with temporary_folder(memberships.sparkSession) as work_dir:
        memberships = stored(
            memberships.hint("rebalance", "owner"), f"{work_dir}/memberships"
        )
        owners = stored(
            _signatures(memberships).filter(F.col("size") >= min_size),
            f"{work_dir}/owners",
        )
        sets = owners.groupBy("set_id", "size", "parity", "bands").agg(
            F.min("owner").alias("owner"), F.count("*").alias("owners")
        )
        sets = stored(sets, f"{work_dir}/sets")
        identical_pairs = sets.filter(F.col("owners") > 1).selectExpr(
            "set_id AS set_id_a",
            "set_id AS set_id_b",
            "size AS shared",
            "1D AS similarity",
        )
        candidates = stored(
            _candidates(_assign_lsh_buckets(sets, memberships, work_dir)),
            f"{work_dir}/candidates",
        )
        similar_pairs = _verified(candidates, sets, memberships, work_dir)
        return stored(
            _expand_to_owner_pairs(
                stored(identical_pairs.unionByName(similar_pairs), f"{work_dir}/pairs"),
                owners,
            )
        )


def _signatures(memberships: DataFrame) -> DataFrame:
    """Compute each owner's set size, 128-bit fingerprint, parity bitmap and one hash per MinHash band.

    The bands are computed in batches because Spark skips codegen for aggregates with more than 100 columns.
    """
    minhash_exprs = [
        f"min(xxhash64(part_code ^ {seed}))"
        for seed in range(_BANDS_PER_PART * _HASHES_PER_BAND)
    ]
    bands_sql = ", ".join(
        f"xxhash64({', '.join(minhash_exprs[band::_BANDS_PER_PART])})"
        for band in range(_BANDS_PER_PART)
    )
    hashed_items = memberships.select(
        "owner",
        F.xxhash64("item").alias("code"),
        F.xxhash64(F.lit(1), "item").alias("check"),
        F.explode(F.lit(list(range(_BANDS // _BANDS_PER_PART)))).alias("part"),
    )
    partial_signatures = (
        hashed_items.withColumn("part_code", F.xxhash64("part", "code"))
        .groupBy("owner", "part")
        .agg(
            F.count("*").alias("size"),
            F.array(F.bit_xor("code"), F.bit_xor("check")).alias("set_id"),
            F.expr("bit_xor(shiftleft(1L, int(code & 63)))").alias("parity"),
            F.expr(f"array({bands_sql})").alias("bands"),
        )
    )
    all_bands = F.sort_array(F.flatten(F.collect_list("bands")))
    return partial_signatures.groupBy("owner", "size", "set_id", "parity").agg(
        all_bands.alias("bands")
    )


def _assign_lsh_buckets(
    sets: DataFrame, memberships: DataFrame, work_dir: str
) -> DataFrame:
    """Assign each set to one `bucket` per band, or to several sub-buckets where that bucket is oversized.

    Oversized buckets that are not worth splitting further are flagged as `crowded`.
    """
    members = sets.withColumn("bucket", F.explode("bands")).select(*_BUCKET_COLUMNS)
    finalized = []
    for level in count():
        oversized = (
            members.groupBy("bucket").count().filter(F.col("count") > CROWDED_BUCKET)
        )
        oversized, size = stored_with_size(oversized, f"{work_dir}/crowds-{level}")
        if not size.rows:
            break
        with_counts = lookup_join(
            members, oversized, ["bucket"], size, key_counts=oversized
        )
        finalized.append(
            with_counts.filter(F.col("count").isNull()).withColumn(
                "crowded", F.lit(False)
            )
        )
        members = stored(
            with_counts.filter(F.col("count").isNotNull()).drop("count"),
            f"{work_dir}/crowded-{level}",
        )
        if not level:
            owners, owners_size = stored_with_size(
                members.select("owner", "size").distinct(), f"{work_dir}/crowded-owners"
            )
            memberships = stored(
                _join_set_items(owners, owners_size, memberships),
                f"{work_dir}/crowded-items",
            )
        sub_buckets = (
            _split_buckets_by_item_partition(members, memberships, level)
            if level
            else _split_buckets_by_rarest_items(members, memberships)
        )
        sub_buckets = stored(sub_buckets, f"{work_dir}/buckets-{level}")
        if _estimate_comparison_cost(
            sub_buckets.groupBy("bucket").count()
        ) < _estimate_comparison_cost(oversized):
            members = sub_buckets
        elif level:
            break
    finalized.append(members.withColumn("crowded", F.lit(size.rows > 0)))
    return reduce(
        DataFrame.union, [df.select(*_BUCKET_COLUMNS, "crowded") for df in finalized]
    )


def _join_set_items(
    sets: DataFrame, table_size: TableSize, memberships: DataFrame
) -> DataFrame:
    """Expand `sets` to one row per `item`. If `sets` can be broadcast, the items of other sets are not shuffled."""
    return lookup_join(memberships, sets, ["owner"], table_size).filter(
        F.col("size").isNotNull()
    )


def _estimate_comparison_cost(bucket_sizes: DataFrame) -> float:
    """Estimate the pairwise comparisons in the buckets, plus an overhead of `CROWDED_BUCKET` comparisons per member."""
    return bucket_sizes.agg(
        F.sum(F.col("count").cast("double") * (F.col("count") + CROWDED_BUCKET))
    ).first()[0]


def _split_buckets_by_rarest_items(
    members: DataFrame, memberships: DataFrame
) -> DataFrame:
    rarest_items = _get_rarest_items(memberships)
    return (
        members.join(rarest_items, "owner")
        .withColumn("bucket", F.xxhash64("bucket", "item"))
        .drop("item")
    )


def _split_buckets_by_item_partition(
    members: DataFrame, memberships: DataFrame, seed: int
) -> DataFrame:
    """Split buckets by hash-partitioning each set's items and fingerprinting each partition.

    There are more partitions than items in which two similar sets can differ, so such sets match on at least one.
    The partition count depends on `size_band`, and two sets are compared in the size band of the larger one.
    """
    if "size_band" not in members.columns:
        size_bands = F.sequence(
            _size_band(F.col("size")),
            _size_band(F.ceil(F.col("size") / MIN_SIMILARITY)),
        )
        members = members.withColumn("size_band", F.explode(size_bands))
    max_difference = (
        2
        * F.pow(2, F.col("size_band") / 2)
        * (1 - MIN_SIMILARITY)
        / (1 + MIN_SIMILARITY)
    )
    owners = (
        members.select("owner", "size_band")
        .distinct()
        .withColumn("parts", F.floor(max_difference) + 1)
    )
    placeholders = owners.select(
        "owner",
        "size_band",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)),
        F.lit(0),
    )
    item_hash = F.xxhash64(F.lit(seed), "item")
    items = memberships.join(owners, "owner").select(
        "owner", "size_band", F.pmod(item_hash, "parts"), item_hash
    )
    partitions = (
        items.union(placeholders)
        .toDF("owner", "size_band", "part", "code")
        .groupBy("owner", "size_band", "part")
    )
    fingerprinted = members.join(
        partitions.agg(F.bit_xor("code").alias("content")), ["owner", "size_band"]
    )
    return fingerprinted.withColumn(
        "bucket", F.xxhash64("bucket", "size_band", "part", "content")
    ).drop("part", "content")


def _size_band(size: Column) -> Column:
    return F.ceil(2 * F.log2(size))


def _get_rarest_items(memberships: DataFrame) -> DataFrame:
    """Return each set's rarest items for prefix filtering: one more than a similar set can be missing.

    The rarest item that two similar sets share is in both prefixes, so no pair is lost. This only runs on
    sets that resemble hundreds of others, so no single owner can skew the window.
    """
    item_counts = shared(memberships.groupBy("item").count())
    rank = F.row_number().over(Window.partitionBy("owner").orderBy("count", "item"))
    ranked = salted_join(
        memberships, item_counts, ["item"], key_counts=item_counts
    ).withColumn("rank", rank)
    remaining_fraction = (F.col("size") - F.col("rank") + 1) / F.col("size")
    return ranked.filter(remaining_fraction >= MIN_SIMILARITY).select("owner", "item")


def _candidates(buckets: DataFrame) -> DataFrame:
    """Return pairs of sets that share a bucket, pruned by two exact lower bounds on their symmetric difference.

    `slices` is the number of slices both sets are split into for verification. It is a power of two, so each set
    is split in at most two ways.
    """
    # Small buckets need no salting, so both sides of the self-join reuse one shuffle.
    small = buckets.filter(~F.col("crowded")).select(*_BUCKET_COLUMNS)
    oversized = buckets.filter("crowded").select(*_BUCKET_COLUMNS)
    small_bucket_pairs = _suffix_columns(small, "a", "bucket").join(
        _suffix_columns(small, "b", "bucket").hint("merge"), "bucket"
    )
    oversized_bucket_pairs = many_to_many_join(
        _suffix_columns(oversized, "a", "bucket"),
        _suffix_columns(oversized, "b", "bucket"),
        ["bucket"],
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    # Each differing parity bit implies at least one item in the symmetric difference.
    min_difference = F.greatest(
        F.abs(size_a - size_b),
        F.bit_count(F.col("parity_a").bitwiseXOR(F.col("parity_b"))),
    )
    max_similarity = (size_a + size_b - min_difference) / (
        size_a + size_b + min_difference
    )
    log2_slices = F.greatest(
        F.ceil(F.log2(F.greatest(size_a, size_b) / _ITEMS_PER_SLICE)), F.lit(0)
    )
    return (
        small_bucket_pairs.unionByName(oversized_bucket_pairs)
        .filter(
            (F.col("owner_a") < F.col("owner_b")) & (max_similarity >= MIN_SIMILARITY)
        )
        .select(
            "owner_a", "owner_b", F.pow(2, log2_slices).cast("long").alias("slices")
        )
        .distinct()
    )


def _suffix_columns(rows: DataFrame, side: str, *keys: str) -> DataFrame:
    return rows.toDF(
        *[name if name in keys else f"{name}_{side}" for name in rows.columns]
    )


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Assign each set in a candidate pair a `block` and a bit index (`seat`) within it.

    Sets in a block have the same minimum candidate owner, so they tend to share their other candidates too.
    """
    pair_members = candidates.select(
        F.explode(F.array("owner_a", "owner_b")).alias("owner"), "slices", "owner_a"
    )
    row_index = (
        F.row_number().over(Window.partitionBy("smallest", "slices").orderBy("owner"))
        - 1
    )
    indexed = (
        pair_members.groupBy("owner", "slices")
        .agg(F.min("owner_a").alias("smallest"))
        .withColumn("number", row_index)
    )
    block = F.xxhash64("smallest", F.floor(F.col("number") / _SETS_PER_BLOCK))
    return indexed.select(
        "owner",
        "slices",
        block.alias("block"),
        (F.col("number") % _SETS_PER_BLOCK).alias("seat"),
    )


def _verified(
    candidates: DataFrame, sets: DataFrame, memberships: DataFrame, work_dir: str
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity is at least `MIN_SIMILARITY`.

    A set is replicated once to each block that holds any of its candidates. `partners` is a bitmask of those
    candidates, indexed by `seat`.
    """
    assignments = _assign_blocks(candidates).join(
        sets.select("owner", "set_id", "size"), "owner"
    )
    assignments, assignments_size = stored_with_size(assignments, f"{work_dir}/seated")
    items = _join_set_items(assignments, assignments_size, memberships).withColumn(
        "slice", F.pmod(F.xxhash64("item"), "slices")
    )
    slices = items.groupBy(*assignments.columns, "slice").agg(
        F.collect_list("item").alias("items")
    )
    # Force a sort-merge join: these arrays are far larger in memory than on disk, so they must not be broadcast.
    slices = stored(slices, f"{work_dir}/slices").hint("merge")

    candidate_masks = (
        candidates.join(
            assignments.withColumnRenamed("owner", "owner_a"), ["owner_a", "slices"]
        )
        .groupBy(F.col("owner_b").alias("owner"), "slices", "block")
        .agg(F.expr("bit_or(shiftleft(1L, seat))").alias("partners"))
    )
    probe_slices = candidate_masks.join(
        slices.drop("block", "seat"), ["owner", "slices"]
    )
    join_keys = ["block", "slices", "slice"]
    overlaps = (
        _suffix_columns(probe_slices, "b", *join_keys)
        .join(_suffix_columns(slices, "a", *join_keys), join_keys)
        .filter(F.getbit("partners_b", "seat_a") == 1)
        .groupBy("set_id_a", "set_id_b", "size_a", "size_b")
        .agg(F.sum(F.size(F.array_intersect("items_a", "items_b"))).alias("shared"))
    )
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return (
        overlaps.withColumn("similarity", similarity)
        .filter(similarity >= MIN_SIMILARITY)
        .drop("size_a", "size_b")
    )


def _expand_to_owner_pairs(set_pairs: DataFrame, owners: DataFrame) -> DataFrame:
    pairs = set_pairs
    for side in "ab":
        pairs = many_to_many_join(
            owners.select("set_id", "owner").toDF(f"set_id_{side}", side),
            pairs,
            [f"set_id_{side}"],
        )
    is_unique_pair = (F.col("set_id_a") != F.col("set_id_b")) | (
        F.col("a") < F.col("b")
    )
    return pairs.filter(is_unique_pair).select(
        F.least("a", "b").alias("owner_a"),
        F.greatest("a", "b").alias("owner_b"),
        "shared",
        "similarity",
    )
