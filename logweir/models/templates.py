"""Learning the site's URL templates, such as `/product/{number}/{text}`, from the log itself.

Paths with the same first segment and the same depth form a family. Each word is judged at its place in its
family by its own support, however many other words stand there:

- A word that many different paths have is fixed. Behind a number nothing else counts, because a word there tends to
  be the name of that item; so one popular product does not become a template.
- Elsewhere a word is also fixed once it has been requested a few times. The exception is one with digits or several
  hyphens at a place where ever new words turn up, such as the title of a post.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.numbers import total
from logweir.functions.text import is_full_match
from logweir.functions.urls import url_path
from logweir.operators.joins import lookup_join, salted_join
from logweir.operators.reuse import shared
from logweir.sources.scratch import stored, stored_with_size

MIN_REQUESTS = 20
MIN_PATHS = 10

# A position is variable if segments below MIN_REQUESTS account for at least this share of its requests.
VARIABLE_POSITION_SHARE = 0.05

_POSITION_KEYS = ["section", "depth", "position"]


def mine_url_templates(requests: DataFrame) -> DataFrame:
    """Return each mined template with its `requests` and distinct `paths` counts and its most requested path."""
    paths = _count_requests_per_path(requests)
    most_requested = F.min(F.struct((-F.col("requests")).alias("order"), "path"))
    return (
        _templates(paths, _build_vocabulary(paths))
        .groupBy("template")
        .agg(
            F.sum("requests").alias("requests"),
            F.count("*").alias("paths"),
            most_requested.path.alias("example_path"),
        )
    )


def learn_vocabulary(requests: DataFrame) -> DataFrame:
    """Return the literal path segments and their positions, for use in `with_template`."""
    return _build_vocabulary(_count_requests_per_path(requests))


def with_template(
    df: DataFrame, vocabulary: DataFrame, url_col: str = "url"
) -> DataFrame:
    """Add each URL's `template`, replacing out-of-vocabulary segments with `{number}` or `{text}`."""
    paths = df.select(url_path(url_col).alias("path")).distinct()
    templates, size = stored_with_size(
        _templates(paths, vocabulary).toDF("_path", "template")
    )
    return lookup_join(
        df.withColumn("_path", url_path(url_col)), templates, ["_path"], size
    ).drop("_path")


def _count_requests_per_path(requests: DataFrame) -> DataFrame:
    return stored(
        requests.groupBy(url_path("url").alias("path")).agg(
            F.count("*").alias("requests")
        )
    )


def _build_vocabulary(paths: DataFrame) -> DataFrame:
    follows_number = F.exists(F.slice("words", 1, F.col("position")), _is_number)
    grouped_segments = (
        _explode_path_segments(paths)
        .filter(~_is_number(F.col("word")))
        .groupBy(*_POSITION_KEYS, "word")
    )
    request_count = F.sum(F.when(~follows_number, F.col("requests"))).alias("requests")
    support = shared(grouped_segments.agg(F.count("*").alias("paths"), request_count))

    is_frequent = F.col("requests") >= MIN_REQUESTS
    is_variable = total(
        F.when(~is_frequent, F.col("requests"))
    ) >= VARIABLE_POSITION_SHARE * F.sum("requests")
    positions = support.groupBy(*_POSITION_KEYS).agg(is_variable.alias("is_open"))
    is_slug = F.col("is_open") & F.col("word").rlike(r"\d|-.*-")
    literals = salted_join(support, positions, _POSITION_KEYS).filter(
        (F.col("paths") >= MIN_PATHS) | (is_frequent & ~is_slug)
    )
    return stored(literals.select(*_POSITION_KEYS, "word", F.lit(True).alias("fixed")))


def _templates(paths: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add a `template` column. Expects one row per distinct path."""
    word = F.col("word")
    template_segment = (
        F.when(F.col("fixed") | (word == ""), word)
        .when(_is_number(word), "{number}")
        .otherwise("{text}")
    )
    ordered_segments = F.sort_array(
        F.collect_list(F.struct("position", template_segment.alias("word")))
    ).word
    joined = lookup_join(
        _explode_path_segments(paths).drop("words"),
        vocabulary,
        [*_POSITION_KEYS, "word"],
    )
    return joined.groupBy(*paths.columns).agg(
        F.array_join(ordered_segments, "/").alias("template")
    )


def _explode_path_segments(paths: DataFrame) -> DataFrame:
    split_paths = paths.withColumn("words", F.split("path", "/"))
    keyed_paths = split_paths.withColumns(
        {"section": F.coalesce(F.get("words", 1), F.lit("")), "depth": F.size("words")}
    )
    return keyed_paths.select("*", F.posexplode("words").alias("position", "word"))


def _is_number(word: Column) -> Column:
    return is_full_match(word, r"\d+")
