"""Ticket feature rows: item counts, hour of day and one-hot store flags.

Plan, per ticket header (ticket_id, location, order_timestamp):

1. ``groupBy(ticket_id, location, order_timestamp)`` with one conditional
   sum per menu item.
2. ``sum(...) over (partition by ticket_id)`` spreads the ticket's whole
   counts onto each of its headers (a ticket with two order times gets
   two rows, each with the full counts, as the strict pandas pivot and
   merge would give).  Checked lines are already dealt by ticket, so
   neither step shuffles them; lines read from files are shuffled for both.
3. Hour, store flags and the feature vector are projections in the same
   stage.

Conditional sums are used instead of ``pivot`` because the item
vocabulary is known up front and ``pivot`` plans an extra aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.operators.vocabulary import FeatureSpace

HEADER_KEY = ["ticket_id", "location", "order_timestamp"]


def _item_sums(items) -> list[Column]:
    return [F.sum(F.when(F.col("item_name") == F.lit(name), F.col("item_count"))
                  .otherwise(F.lit(0))).cast("bigint").alias(f"_i{i}")
            for i, name in enumerate(items)]


def pivot_items(clean: DataFrame, items, strict: bool = False) -> DataFrame:
    """One row per ticket: summed counts per item in vocabulary order, and its line count.

    With ``strict`` the job fails on a ticket that has an item on two lines,
    instead of adding them up.
    """
    aggs = [*_item_sums(items), F.count(F.lit(1)).alias("lines")]
    if strict:
        aggs.append(F.greatest(F.lit(0), F.lit(0), *[F.count_if(F.col("item_name") == F.lit(name)) for name in items])
                    .alias("_most"))
        repeated = F.raise_error(F.concat(F.lit("an item is repeated on ticket "), F.col("ticket_id").cast("string")))
    rows = clean.groupBy("ticket_id").agg(*aggs)
    if strict:
        # A filter stays in the plan whichever columns are read afterwards.
        rows = rows.filter(F.when(F.col("_most") > 1, repeated).otherwise(F.lit(True)))
    return rows.select("ticket_id", F.array(*[F.col(f"_i{i}") for i in range(len(items))]).alias("counts"), "lines")


def pivot_unrepeated(rows: DataFrame, items) -> DataFrame:
    """One row per ticket with its count per item; the job fails, naming the pair, if a ticket has an item twice.

    Counts are never added up. A null item adds nothing, but its ticket keeps its row.
    """
    pair = F.concat(F.lit("ticket "), F.coalesce(F.col("ticket_id").cast("string"), F.lit("null")),
                    F.lit(" has the item '"), F.col("item_name"), F.lit("' more than once"))
    # A filter stays in the plan whichever columns are read afterwards.
    single = F.when((F.col("n") > 1) & F.col("item_name").isNotNull(), F.raise_error(pair)).otherwise(F.lit(True))
    # Both groupings use this one exchange.
    per_item = (rows.repartition("ticket_id").groupBy("ticket_id", "item_name")
                .agg(F.count(F.lit(1)).alias("n"), F.max("item_count").alias("item_count"))
                .filter(single))
    entry = F.when(F.col("item_name").isNotNull(), F.struct("item_name", "item_count"))
    names = F.array(*[F.lit(name) for name in items]).cast("array<string>")
    found = per_item.groupBy("ticket_id").agg(F.map_from_entries(F.collect_list(entry)).alias("found"))
    return found.select("ticket_id", F.transform(
        names, lambda name: F.coalesce(F.try_element_at("found", name), F.lit(0)).cast("bigint")).alias("counts"))


def ticket_headers(clean: DataFrame) -> DataFrame:
    """Distinct (ticket_id, location, order_timestamp) among the clean lines."""
    return clean.select(*HEADER_KEY).distinct()


def header_item_counts(clean: DataFrame, items) -> DataFrame:
    """Per header, the ticket's whole item counts as columns ``_i0 .. _iN``."""
    per_header = clean.groupBy(*HEADER_KEY).agg(*_item_sums(items))
    w = Window.partitionBy("ticket_id")
    return per_header.select(*HEADER_KEY, *[F.sum(f"_i{i}").over(w).cast("bigint").alias(f"_i{i}")
                                            for i in range(len(items))])


def attach_header(clean: DataFrame, items) -> DataFrame:
    """One row per ticket header carrying the ticket's full counts array."""
    wide = header_item_counts(clean, items)
    return wide.select(*HEADER_KEY, F.array(*[F.col(f"_i{i}") for i in range(len(items))]).alias("counts"))


def hour_of_day(ts: Column | str) -> Column:
    """Wall-clock hour 0-23 of a ``timestamp_ntz`` (no zone conversion)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(c).cast("int")


def store_position(location: Column | str, stores) -> Column:
    """Position of ``location`` among the store codes, from 0; null for any other value."""
    loc = F.col(location) if isinstance(location, str) else location
    place = F.array_position(F.array(*[F.lit(c) for c in stores]).cast("array<string>"), loc)
    return F.when(place > 0, place - 1).cast("int")


def store_flags(location: Column | str, stores) -> Column:
    """Array of 0/1 ints, one per store code, 1 at ``location``; null flags for a null location."""
    loc = F.col(location) if isinstance(location, str) else location
    if not stores:
        return F.array().cast("array<int>")
    position = F.array_position(F.array(*[F.lit(c) for c in stores]), loc).cast("int")
    # Repeated values compile to plain loops, which a function called for every flag does not.
    found = F.concat(F.array_repeat(F.lit(0), position - 1), F.array(F.lit(1)),
                     F.array_repeat(F.lit(0), F.lit(len(stores)) - position))
    return F.when(position > 0, found).otherwise(F.array_repeat(position, len(stores)))


def decode_store(flags: Column | str, stores) -> Column:
    """Store code at the highest position whose flag is 1; null when none is set."""
    f = F.col(flags) if isinstance(flags, str) else flags
    from_end = F.array_position(F.reverse(f), F.lit(1))
    codes = F.array(*[F.lit(c) for c in stores]) if stores else F.array().cast("array<string>")
    index = F.size(f) - from_end + F.lit(1)
    return F.when(from_end > 0, F.element_at(codes, index.cast("int")))


def one_hot_store(headers: DataFrame, stores) -> DataFrame:
    return headers.select(*HEADER_KEY, store_flags("location", stores).alias("store_flags"))


def ticket_features(clean: DataFrame, space: FeatureSpace) -> DataFrame:
    """The feature matrix keyed by ticket header.

    Columns: ticket_id, location, order_timestamp, counts array<bigint>,
    hour int, store_flags array<int>, features array<double> (counts, hour,
    flags; unscaled).
    """
    return layout_features(ticket_rows(clean, space.items), space.stores)


def ticket_rows(clean: DataFrame, items) -> DataFrame:
    """Header rows (key, counts, hour) without a store layout, for tables whose vocabulary still grows."""
    wide = header_item_counts(clean, items)
    return wide.select(*HEADER_KEY, F.array(*[F.col(f"_i{i}") for i in range(len(items))]).alias("counts"),
                       hour_of_day("order_timestamp").alias("hour"))


def layout_features(rows: DataFrame, stores) -> DataFrame:
    """Add store flags and the feature vector to (key, counts, hour) rows, for the given stores."""
    return add_vectors(rows.select(*HEADER_KEY, "counts", "hour"), stores)


def add_vectors(rows: DataFrame, stores) -> DataFrame:
    """``rows`` with ``store_flags`` and ``features``."""
    return rows.withColumn("store_flags", store_flags("location", stores)).withColumn(
        "features", F.concat(F.col("counts").cast("array<double>"), F.array(F.col("hour").cast("double")),
                             F.col("store_flags").cast("array<double>")))
