"""Shards of equal size in bytes, by histogram sort.

Documents are ordered by a hash of their text, so equal texts lie side by
side. The boundaries between shards are found by counting: each pass counts
the exact bytes in 1,024 cells around every boundary still sought, over all
partitions, and goes on inside the cells that hold one, until every boundary
is within tolerance. Only then are the rows moved, once.

Groups of equal texts stay in one shard. Those heavy enough to upset the
balance are placed first, largest first, into the emptiest shard; a group that
fits no shard is spread over all of them row by row.

A null text counts as empty. Repeated rows are placed like any equal texts.
An empty table gives an empty result. Other columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.prefix_sums import parts_for, running_total
from ticketlens.llm.storage import stored

CELL_BITS = 10


def _positions(key: str, text: str) -> list[Column]:
    body = F.coalesce(F.col(text), F.lit(""))
    return [F.col(key), (F.octet_length(body) + 1).cast("long").alias("size"),
            F.xxhash64(body).alias("text_hash"), F.xxhash64(F.col(key), body).alias("row_hash")]


def find_splitters(rows: DataFrame, targets: list[float], tolerance: float) -> list[int]:
    """Positions below which ``targets`` bytes lie, each to within ``tolerance`` bytes.

    ``rows`` has ``position`` (any long) and ``size``. A splitter is more
    exact only where a single position weighs more than the tolerance.
    """
    low_end = -(1 << 63)
    found: dict[int, int] = {}
    # For each boundary still sought: the lower end of its cell and the bytes before it.
    open_cells = {i: (low_end, 0) for i in range(len(targets))}
    bits = 64
    while open_cells:
        cell_bits = min(CELL_BITS, bits)
        left = bits - cell_bits
        starts = sorted({start for start, _ in open_cells.values()})
        inside = rows
        if bits < 64:
            inside = rows.filter(F.shiftright("position", bits).isin([s >> bits for s in starts]))
        counts: dict[int, list[tuple[int, int]]] = {}
        cell = F.shiftright("position", left) if left else F.col("position")
        for c, size in inside.groupBy(cell.alias("cell")).agg(F.sum("size")).collect():  # cells x boundaries at most
            start = c << left
            owner = (start >> bits) << bits if bits < 64 else low_end
            counts.setdefault(owner, []).append((start, size))
        width = 1 << left
        still_open = {}
        for i, (begin, before) in open_cells.items():
            place, sum_before = begin, before
            for start, size in sorted(counts.get(begin, [])):
                place = start
                if sum_before + size > targets[i]:
                    break
                sum_before += size
                place = start + width
            else:
                size = 0
            if targets[i] - sum_before <= tolerance or not size:
                found[i] = place
            elif sum_before + size - targets[i] <= tolerance:
                found[i] = place + width
            elif not left:
                found[i] = place if 2 * (targets[i] - sum_before) < size else place + 1
            else:
                still_open[i] = (place, sum_before)
        open_cells, bits = still_open, left
    return [found[i] for i in range(len(targets))]


def assign_shards(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text",
                  tolerance: float = 0.002) -> DataFrame:
    """Every document with its shard (from 0) and its slot there (from 0, without gaps).

    Returns key, text, size (bytes of the text plus 1), shard and slot.
    ``tolerance`` is the error allowed at a boundary, as a share of a shard.
    """
    spark = docs.sparkSession
    sizes = stored(docs.select(*_positions(key, text)), "sizes")
    n_rows, total = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    share = total / shards
    # Fewer than shards / tolerance groups can weigh so much.
    heavy = (sizes.groupBy("text_hash").agg(F.sum("size").alias("bytes"))
             .filter(F.col("bytes") > tolerance * share).orderBy(F.desc("bytes"), "text_hash").collect())
    load, placed, spread = [0] * shards, [], []
    for text_hash, size in heavy:
        shard = load.index(min(load))
        if load[shard] + size > share:
            spread.append((text_hash, -1))
        else:
            load[shard] += size
            placed.append((text_hash, shard))
    homes = F.broadcast(spark.createDataFrame(placed + spread, "home_hash long, home int"))

    def located(rows: DataFrame) -> DataFrame:
        return (rows.join(homes, F.col("text_hash") == F.col("home_hash"), "left")
                .withColumn("position", F.when(F.col("home") == -1, F.col("row_hash"))
                            .otherwise(F.col("text_hash"))))

    targets, below = [], 0.0
    for i in range(shards - 1):
        below += max(0.0, share - load[i])
        targets.append(below)
    light = located(sizes).filter(F.coalesce(F.col("home"), F.lit(-1)) == -1)
    splitters = find_splitters(light, targets, tolerance * share)
    # A splitter may lie one past the largest long; no position is there.
    cut = sum((F.when(F.col("position") >= F.lit(s), 1).otherwise(0) for s in splitters if s < 1 << 63), F.lit(0))
    rows = located(docs.select(*_positions(key, text), F.col(text).alias("body")))
    rows = (rows.withColumn("shard", F.when(F.col("home") >= 0, F.col("home")).otherwise(cut).cast("int"))
            .withColumn("part", F.pmod(F.col("row_hash"), F.lit(max(4, parts_for(n_rows) // shards))).cast("int"))
            .withColumn("one", F.lit(1).cast("long")))
    rows = running_total(rows, "shard", "part", ["row_hash", key], "one", "slot")
    return rows.select(key, F.col("body").alias(text), "size", "shard", "slot")
