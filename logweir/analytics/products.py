"""Product co-view analysis.

Views are paired only with the same visitor's views in the same or adjacent time slots, never across the
full history. This is cheap for typical visitors. But a skewed visitor, such as a gateway or a scraper posing as a
browser, can view much of the catalogue every few minutes and generate far more pairs than all others.
Since each skewed visitor adds at most 1 to a pair's count, their pairs are generated only as far as they could
affect the top k. The result is exact with or without skew handling.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.analytics.visits import filter_successful_human_requests
from logweir.functions.times import MINUTE, to_time_slot
from logweir.operators.joins import lookup_join, many_to_many_join, salted_join
from logweir.operators.ranking import top_k
from logweir.operators.report import TOP_LIST_LENGTH
from logweir.sources.scratch import stored, stored_with_size

CO_VIEW_SECONDS = 5 * MINUTE

# A visitor is treated as skewed when its views pair with more than this many products in their slot on average.
CROWDED_PARTNERS = 100

_PAIR_KEYS = ["product", "other_product"]
_EXPANSION_FACTOR = 8


def co_viewed_products(requests: DataFrame, k: int = TOP_LIST_LENGTH) -> DataFrame:
    """For each product, return the top `k` products by number of visitors who viewed both within five minutes."""
    view_spans = stored(_stays(requests))
    skewed_visitors, skewed_size = stored_with_size(_find_skewed_visitors(view_spans))
    if skewed_size.rows:
        flagged = lookup_join(
            view_spans,
            skewed_visitors.withColumn("crowded", F.lit(True)),
            ["visitor"],
            skewed_size,
        )
        skewed_spans = stored(flagged.filter("crowded").drop("crowded"))
        pair_counts = stored(
            _count_visitors_per_pair(
                flagged.filter(F.col("crowded").isNull()).drop("crowded")
            )
        )
        top_pairs = _merge_skewed_visitors(pair_counts, skewed_spans, k)
    else:
        top_pairs = _top_k_co_viewed(_count_visitors_per_pair(view_spans), k)
    return top_pairs.select("product", "rank", "other_product", "visitors")


def _stays(requests: DataFrame) -> DataFrame:
    """Return view spans: the `first` and `last` view time per visitor, product and slot, enough to detect co-views.

    The visitor key is a 128-bit hash, to keep long user agent strings out of the pair join.
    """
    product = F.regexp_extract("url", r"\A/product/(\d*)", 1)
    views = filter_successful_human_requests(
        requests.filter(F.col("url").startswith("/product/") & (product != ""))
    )
    return views.groupBy(
        F.unhex(F.md5(F.concat_ws(" ", F.length("ip"), "ip", "user_agent"))).alias(
            "visitor"
        ),
        product.alias("product"),
        to_time_slot(F.col("second"), CO_VIEW_SECONDS).alias("slot"),
    ).agg(F.min("second").alias("first"), F.max("second").alias("last"))


def _expand_to_adjacent_slots(view_spans: DataFrame) -> DataFrame:
    """Replicate each view span to its own slot and both adjacent slots, as the `other_` side of a self-join."""
    return view_spans.select(
        "visitor",
        F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1)).alias("slot"),
        *[F.col(name).alias(f"other_{name}") for name in ("product", "first", "last")],
    )


def _is_within_co_view_window() -> Column:
    return (
        F.greatest(
            F.col("other_first") - F.col("last"), F.col("first") - F.col("other_last")
        )
        <= CO_VIEW_SECONDS
    )


def _counted(span_pairs: DataFrame) -> DataFrame:
    return (
        span_pairs.filter(_is_within_co_view_window())
        .groupBy(*_PAIR_KEYS)
        .agg(F.count_distinct("visitor").alias("visitors"))
    )


def _count_visitors_per_pair(view_spans: DataFrame) -> DataFrame:
    """Count distinct visitors per co-viewed pair. Each pair is counted in one direction and then mirrored."""
    span_pairs = many_to_many_join(
        view_spans, _expand_to_adjacent_slots(view_spans), ["visitor", "slot"]
    )
    pair_counts = _counted(span_pairs.filter(F.col("product") < F.col("other_product")))
    reversed_pair = F.struct(
        F.col("other_product").alias("product"), F.col("product").alias("other_product")
    )
    return pair_counts.select(
        F.inline(F.array(F.struct(*_PAIR_KEYS), reversed_pair)), "visitors"
    )


def _top_k_co_viewed(pair_counts: DataFrame, k: int) -> DataFrame:
    return top_k(pair_counts, ["product"], [F.desc("visitors"), "other_product"], k)


def _find_skewed_visitors(view_spans: DataFrame) -> DataFrame:
    slot_counts = view_spans.groupBy("visitor", "slot").agg(
        F.count("*").cast("double").alias("products")
    )
    avg_fanout = (F.sum(F.col("products") ** 2) / F.sum("products")).alias("partners")
    return (
        slot_counts.groupBy("visitor")
        .agg(avg_fanout)
        .filter(F.col("partners") > CROWDED_PARTNERS)
        .select("visitor")
    )


def _merge_skewed_visitors(
    pair_counts: DataFrame, skewed_spans: DataFrame, k: int
) -> DataFrame:
    """Return each product's top `k` pairs from regular visitors' `pair_counts` and skewed visitors' view spans.

    First add skewed visitors' counts to the existing pairs that could reach the top `k`, using the product's number
    of skewed `viewers` as an upper bound on the increase. Then scan the remaining co-viewed products in ascending
    order, raising the limit each iteration, until no unscanned product could enter the top `k`.
    """
    product_stats = skewed_spans.groupBy("product").agg(
        F.count_distinct("visitor").alias("viewers"), F.count("*").alias("stays")
    )
    product_stats = stored(product_stats)
    regular_top = stored(_top_k_co_viewed(pair_counts, k))
    cutoffs = (
        regular_top.groupBy("product")
        .agg(F.min("visitors").alias("cut_off"))
        .join(product_stats, "product")
    )
    can_reach_top_k = F.col("visitors") + F.col("viewers") >= F.col("cut_off")
    candidates = stored(
        salted_join(pair_counts, cutoffs, ["product"])
        .filter(can_reach_top_k)
        .select(*pair_counts.columns)
    )
    grouped_candidates = candidates.unionByName(
        _count_candidate_co_views(candidates, skewed_spans, product_stats)
    ).groupBy(*_PAIR_KEYS)
    top_candidates = stored(
        _top_k_co_viewed(
            grouped_candidates.agg(F.sum("visitors").alias("visitors")), k
        ).drop("rank")
    )

    results = [regular_top.join(product_stats, "product", "left_anti")]
    pending = product_stats
    for iteration in count():
        skewed_counts, scan_bounds = _count_first_candidates(
            skewed_spans, pending, 2 * k * _EXPANSION_FACTOR**iteration
        )
        # `skewed_counts` holds only a partial count for pairs that regular visitors also viewed, so take the maximum.
        grouped_pairs = (
            top_candidates.join(pending, "product", "left_semi")
            .unionByName(skewed_counts)
            .groupBy(*_PAIR_KEYS)
        )
        top_pairs = stored(
            _top_k_co_viewed(grouped_pairs.agg(F.max("visitors").alias("visitors")), k)
        )
        kth_pairs = pending.join(scan_bounds, "product").join(
            top_pairs.filter(F.col("rank") == k), "product", "left"
        )
        is_final = F.col("visitors") + (F.col("other_product") < F.col("horizon")).cast(
            "int"
        ) > F.col("viewers")
        pending, pending_size = stored_with_size(
            kth_pairs.filter(~is_final.eqNullSafe(True)).select(*product_stats.columns)
        )
        results.append(top_pairs.join(pending, "product", "left_anti"))
        if not pending_size.rows:
            return reduce(DataFrame.unionByName, results)


def _count_candidate_co_views(
    pairs: DataFrame, view_spans: DataFrame, product_stats: DataFrame
) -> DataFrame:
    """Count `visitors` for the given `pairs`, joining on the less viewed product first. Omit pairs with none."""
    for side in _PAIR_KEYS:
        pairs = lookup_join(
            pairs,
            product_stats.select("product", "stays").toDF(side, f"{side}_stays"),
            [side],
        ).dropna()
    should_swap = F.col("product_stays") > F.col("other_product_stays")
    swap_exprs = {
        side: F.when(F.col("swapped"), F.col(other)).otherwise(F.col(side))
        for side, other in (_PAIR_KEYS, _PAIR_KEYS[::-1])
    }
    oriented_pairs = pairs.select(
        *_PAIR_KEYS, should_swap.alias("swapped")
    ).withColumns(swap_exprs)
    candidate_spans = many_to_many_join(view_spans, oriented_pairs, ["product"])
    return _counted(
        candidate_spans.join(
            _expand_to_adjacent_slots(view_spans), ["visitor", "slot", "other_product"]
        ).withColumns(swap_exprs)
    )


def _count_first_candidates(
    view_spans: DataFrame, products: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Count co-views of `products` with the first `limit` products, in ascending order, per visitor and slot.

    Return the counts and each truncated product's `horizon`. Counts are complete where `other_product < horizon`.
    """
    slot_keys = ["visitor", "slot"]
    product_spans = view_spans.join(products, "product", "left_semi")
    ranked_spans = stored(top_k(view_spans, slot_keys, ["product"], limit + 1))
    span_pairs = many_to_many_join(
        product_spans,
        _expand_to_adjacent_slots(ranked_spans.filter(F.col("rank") <= limit)),
        slot_keys,
    )
    excluded_pairs = product_spans.join(
        _expand_to_adjacent_slots(ranked_spans.filter(F.col("rank") > limit)), slot_keys
    )
    scan_bounds = excluded_pairs.groupBy("product").agg(
        F.min("other_product").alias("horizon")
    )
    return (
        _counted(span_pairs.filter(F.col("product") != F.col("other_product"))),
        scan_bounds,
    )
