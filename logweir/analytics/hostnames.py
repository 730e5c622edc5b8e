"""Hostname analytics: lookup coverage, unresolved clients, point-in-time lookups and change history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.numbers import total
from logweir.functions.text import empty_as_null
from logweir.functions.times import DAY, MINUTE, epoch_second, to_time_slot
from logweir.operators.enrich import get_current_hostnames, normalize_lookup
from logweir.operators.joins import lookup_join, salted_join
from logweir.operators.report import count_by_key
from logweir.operators.reuse import shared
from logweir.operators.timeline import with_adjacent_events
from logweir.schemas import ENRICHED_SCHEMA
from logweir.sources.scratch import stored, stored_with_size

# Maximum number of hostname changes per client to scan linearly for each request before switching to time slots.
SHORT_HISTORY = 64

_SLOT_SECONDS = 5 * MINUTE
_MIN_TIME_SENTINEL = -(2**62)
_MICROSECONDS_PER_DAY = DAY * 1_000_000


def lookup_coverage(requests: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count daily requests whose IP has a hostname, is listed without one, or is missing from the lookup.

    `extra_rows` is the join fan-out that duplicate lookup keys would cause.
    """
    lookup_counts = (
        normalize_lookup(lookup)
        .groupBy("ip")
        .agg(F.count("*").alias("listings"), F.count("hostname").alias("names"))
    )
    request_count = F.col("requests")
    return (
        count_by_key(requests, "ip")
        .join(lookup_counts, "ip", "left")
        .groupBy("log_date")
        .agg(
            total(request_count).alias("requests"),
            total(F.when(F.col("names") > 0, request_count)).alias("named"),
            total(F.when(F.col("names") == 0, request_count)).alias("nameless"),
            total(F.when(F.col("listings").isNull(), request_count)).alias("unlisted"),
            total(request_count * (F.col("listings") - 1)).alias("extra_rows"),
        )
    )


def unresolved_clients(requests: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return traffic for IPs with no hostname other than the IP itself. `listed` flags those in the lookup."""
    clients = requests.groupBy("ip").agg(
        F.count("*").alias("requests"),
        F.min("log_date").alias("first_day"),
        F.max("log_date").alias("last_day"),
    )
    hostname_counts = (
        normalize_lookup(lookup)
        .groupBy("ip")
        .agg(F.count_if(F.col("hostname") != F.col("ip")).alias("names"))
    )
    unresolved = clients.join(hostname_counts, "ip", "left").filter(
        F.coalesce("names", F.lit(0)) == 0
    )
    return unresolved.withColumn("listed", F.col("names").isNotNull()).drop("names")


def hostname_at_request_time(
    requests: DataFrame, lookup: DataFrame, updates: DataFrame
) -> DataFrame:
    """Enrich each request with the hostname from the latest update as of its timestamp, falling back to the lookup.

    The as-of join runs as an equi-join against a single row of sorted changes, which avoids join fan-out.
    If all histories are short, that row holds the client's full history. Otherwise there is one row per client
    and five-minute slot with requests, holding the hostname at the start of the slot and the changes within it.
    """
    changes, size = stored_with_size(
        _get_hostname_changes(lookup, updates, _ceil_to_second("resolved_at"))
    )
    max_history_length = (
        changes.groupBy("ip").count().agg(F.max("count")).first()[0] or 0
    )
    events = requests.withColumn(
        "second", F.coalesce(epoch_second("timestamp"), F.lit(_MIN_TIME_SENTINEL))
    )
    if max_history_length <= SHORT_HISTORY:
        joined = lookup_join(events, _collect_change_histories(changes), ["ip"], size)
    else:
        events = events.withColumn("slot", to_time_slot(F.col("second"), _SLOT_SECONDS))
        slot_counts = shared(events.groupBy("ip", "slot").count())
        joined = salted_join(
            events,
            _build_slot_histories(slot_counts, changes),
            ["ip", "slot"],
            "left",
            key_counts=slot_counts,
        )
    changes_as_of = F.filter("changes", lambda change: change.since <= F.col("second"))
    return joined.withColumn(
        "hostname", F.try_element_at(changes_as_of, F.lit(-1)).hostname
    ).select(*ENRICHED_SCHEMA.names)


def hostname_history(lookup: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 hostname history, with one row per client and [`valid_from`, `valid_to`) interval.

    An unbounded start or end is null. Updates that leave the hostname unchanged do not start a new interval.
    """
    # The timeline operators accept any integer time unit. Here the `second` column holds microseconds.
    changes = _get_hostname_changes(
        lookup, updates, F.unix_micros("resolved_at")
    ).withColumnRenamed("since", "second")
    with_previous = with_adjacent_events(
        changes, ["ip"], ["hostname"], _MICROSECONDS_PER_DAY
    )
    transitions = stored(
        with_previous.filter(
            ~F.col("hostname").eqNullSafe(F.col("previous.hostname"))
        ).select(*changes.columns)
    )
    intervals = with_adjacent_events(
        transitions, ["ip"], [], _MICROSECONDS_PER_DAY
    ).dropna(subset="hostname")
    return intervals.select(
        F.col("ip").alias("client"),
        "hostname",
        F.timestamp_micros(F.nullif("second", F.lit(_MIN_TIME_SENTINEL))).alias(
            "valid_from"
        ),
        F.timestamp_micros("next.second").alias("valid_to"),
    )


def _ceil_to_second(timestamp_col: str) -> Column:
    """Round a timestamp up to whole epoch seconds, the precision at which requests are logged."""
    whole_second = F.unix_seconds(timestamp_col)
    return whole_second + (
        F.col(timestamp_col) > F.timestamp_seconds(whole_second)
    ).cast("int")


def _get_hostname_changes(
    lookup: DataFrame, updates: DataFrame, effective_from: Column
) -> DataFrame:
    """Return the `hostname` changes per `ip`, effective from `since`. The lookup supplies the initial values."""
    latest_update = F.max(
        F.struct(
            "resolved_at", "update_id", empty_as_null("hostname").alias("hostname")
        )
    )
    grouped_updates = updates.filter(F.col("client") != "").groupBy(
        F.col("client").alias("ip"), effective_from.alias("since")
    )
    initial = get_current_hostnames(lookup).withColumn(
        "since", F.lit(_MIN_TIME_SENTINEL)
    )
    return grouped_updates.agg(latest_update.hostname.alias("hostname")).unionByName(
        initial
    )


def _collect_change_histories(changes: DataFrame, *extra_keys: Column) -> DataFrame:
    sorted_changes = F.sort_array(F.collect_list(F.struct("since", "hostname")))
    return changes.groupBy("ip", *extra_keys).agg(sorted_changes.alias("changes"))


def _build_slot_histories(request_slots: DataFrame, changes: DataFrame) -> DataFrame:
    """Return sorted `changes` per requested `ip` and `slot`: the last change before the slot, then those within it.

    Slots with neither are omitted.
    """
    slot_changes = _collect_change_histories(
        changes, to_time_slot(F.col("since"), _SLOT_SECONDS).alias("slot")
    )
    timeline = request_slots.select("ip", "slot", F.lit(True).alias("wanted")).join(
        slot_changes, ["ip", "slot"], "full"
    )
    preceding_window = (
        Window.partitionBy("ip")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_change = F.last(
        F.try_element_at("changes", F.lit(-1)), ignorenulls=True
    ).over(preceding_window)
    history = F.array_compact(
        F.concat(F.array(previous_change), F.coalesce("changes", F.array()))
    )
    return (
        timeline.withColumn("changes", history)
        .filter(F.col("wanted") & (F.size("changes") > 0))
        .drop("wanted")
    )
