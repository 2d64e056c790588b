"""Shards of near-equal size, by a histogram sort.

Documents are ordered by a key that keeps equal texts together. The exact number of bytes
below candidate boundaries is counted over the whole table, and the candidates around each
wanted boundary are refined until it is met. Then every row moves once, to its shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelwise.lineage import checkpointed
from parcelwise.llm.columns import columns_but, free_names

ROW_BYTES = 16
# A boundary may miss its place by this share of a shard.
TOLERANCE = 0.001
# Bits of the key that each refinement looks at.
PROBE_BITS = 14
# Bits of the key that differ between equal texts, and the share of a shard that may move to keep these together.
GROUP_BITS = 32
GROUP_SHARE = 0.02
# Rows of a shard are numbered in this many even cells, so that no task numbers a whole shard.
CELLS = 1024


def sort_key(doc_id: Column, text: Column) -> Column:
    """Equal texts share the upper half, so they are neighbours; ids spread them over the lower half."""
    upper = F.xxhash64(text).bitwiseAND(F.lit(-(1 << 32)))
    return upper.bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit((1 << 32) - 1)))


def splitters(sizes: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys at which shards begin, from rows ``key``, ``size``; the first shard has none.

    Each round counts the bytes in even slices of the intervals that still hold a wanted
    boundary. At most ``shards * 2**PROBE_BITS`` counts reach the driver, whatever the data.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / shards
    found: dict[int, int] = {}
    # Open boundaries by interval: start, width in bits, and the bytes below the start.
    open_at = {(-(1 << 63), 64, 0): list(range(1, shards))} if total else {}
    while open_at:
        width = next(iter(open_at))[1]
        step = max(0, width - PROBE_BITS)
        slice_of = F.shiftright("key", step).alias("slice")
        inside = F.shiftright("key", width).isin([start >> width for start, _, _ in open_at]) if width < 64 else F.lit(True)
        counted = sizes.filter(inside).groupBy(slice_of).agg(F.sum("size").alias("size")).orderBy("slice").collect()
        following = {}
        for (start, _, below), wanted in open_at.items():
            own = [(row["slice"] << step, row["size"]) for row in counted if start <= row["slice"] << step < start + (1 << width)]
            at = 0
            for shard in wanted:
                target = shard * total / shards
                while at < len(own) - 1 and below + own[at][1] < target:
                    below += own[at][1]
                    at += 1
                begin, size = own[at]
                after = begin + (1 << step)
                if min(target - below, below + size - target) <= allowed or step == 0:
                    found[shard] = begin if target - below <= below + size - target else after
                else:
                    following.setdefault((begin, step, below), []).append(shard)
        open_at = following
    return [min(found.get(shard, (1 << 63) - 1), (1 << 63) - 1) for shard in range(1, shards)]


def around_groups(sizes: DataFrame, starts: list[int], allowed: float) -> list[int]:
    """``starts``, each moved out of a group of equal texts, to its nearer edge, if at most ``allowed`` bytes change shard."""
    if not starts:
        return starts
    group = F.shiftright("key", GROUP_BITS)
    inside = lambda start, side: F.coalesce(F.sum(F.when((group == start >> GROUP_BITS) & side, F.col("size"))), F.lit(0))
    moved = sizes.agg(F.struct(*[inside(s, F.col("key") < s).alias(f"s{i}") for i, s in enumerate(starts)]).alias("below"),
                      F.struct(*[inside(s, F.col("key") >= s).alias(f"s{i}") for i, s in enumerate(starts)]).alias("above")).first()
    return [
        start if min(below, above) > allowed else min(((start >> GROUP_BITS) + (below > above)) << GROUP_BITS, (1 << 63) - 1)
        for start, below, above in zip(starts, moved["below"], moved["above"], strict=True)
    ]


def shard_documents(docs: DataFrame, shards: int, tolerance: float = TOLERANCE, group_share: float = GROUP_SHARE) -> DataFrame:
    """``docs`` with its rows' ``size``, ``shard`` and ``slot``, spread out by shard.

    ``docs`` has ``doc_id`` and ``text``; other columns stay as they are, but a column
    named ``size``, ``shard`` or ``slot`` is replaced. A null text counts ``ROW_BYTES`` only.
    Equal texts share a shard, unless keeping them together would make it larger or smaller
    by more than ``group_share``. Slots number a shard's rows from zero without gaps. Repeated
    rows each get a slot.
    """
    key, cell, rows, before, place = free_names(docs, "sort_key", "cell", "cell_rows", "rows_before", "cell_place")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long")
    sorted_by = sort_key(F.col("doc_id"), F.col("text"))
    keys = checkpointed(docs.select(sorted_by.alias("key"), size.alias("size")))
    starts = splitters(keys, shards, tolerance)
    total = keys.agg(F.sum("size")).first()[0] or 0
    shard = F.lit(0)
    for start in around_groups(keys, starts, group_share * total / shards):
        shard = shard + (F.col(key) >= start).cast("int")
    placed = {"shard": shard, cell: F.pmod(F.xxhash64(key), F.lit(CELLS)).cast("int")}
    # At most shards * CELLS rows, whatever the data.
    cells = keys.withColumnRenamed("key", key).withColumns(placed).groupBy("shard", cell).agg(F.count("*").alias(rows))
    earlier = Window.partitionBy("shard").orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("shard", cell, F.coalesce(F.sum(rows).over(earlier), F.lit(0)).alias(before))
    inside = Window.partitionBy("shard", cell).orderBy(key, "doc_id")
    numbered = docs.select(*columns_but(docs, "size", "shard", "slot"), size.alias("size"), sorted_by.alias(key))
    numbered = numbered.withColumns(placed).withColumn(place, F.row_number().over(inside))
    return numbered.join(F.broadcast(cells), ["shard", cell]).select(
        *columns_but(docs, "size", "shard", "slot"), "size", "shard", (F.col(before) + F.col(place) - 1).cast("long").alias("slot"),
    )
