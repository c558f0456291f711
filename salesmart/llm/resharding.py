"""Resharding with the fewest bytes moved, planned as a minimum-cost flow.

The flow runs from the old shards' sizes to the new shards' capacities; bytes that stay
cost nothing, bytes that move cost their number.  Its answer says how many bytes each old
shard keeps and sends where.  Rows then follow in stored order, so that the moved ones
lie in few files, and only files that lose a row are written anew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.staging import Staging, free_names

# Each size class spans a factor of 16.  Classes are dealt from the largest down, and each
# evens out what the one before left over, so shards end equal to within a few small rows.
CLASS_BITS = 4


def minimum_cost_flow(sizes: dict[int, int], capacities: dict[int, int]) -> dict[tuple[int, int], int]:
    """Bytes by (old shard, new shard) that fill the capacities and move the fewest bytes.

    Augments along cheapest paths of the residual graph until all bytes have a place.
    """
    source, sink = ("source", 0), ("sink", 0)
    room: dict[tuple, dict[tuple, int]] = {source: {}, sink: {}}
    cost: dict[tuple, int] = {}

    def arc(tail: tuple, head: tuple, capacity: int, price: int) -> None:
        room.setdefault(tail, {})[head] = capacity
        room.setdefault(head, {})[tail] = 0
        cost[tail, head], cost[head, tail] = price, -price

    for old, size in sizes.items():
        arc(source, ("old", old), size, 0)
        for new in capacities:
            arc(("old", old), ("new", new), size, int(old != new))
    for new, capacity in capacities.items():
        arc(("new", new), sink, capacity, 0)
    left = sum(sizes.values())
    if left > sum(capacities.values()):
        raise ValueError("the new shards are too small for the data")
    while left:
        distance, parent, changed = {source: 0}, {}, True
        while changed:
            changed = False
            for tail in list(distance):
                for head, capacity in room[tail].items():
                    through = distance[tail] + cost[tail, head]
                    if capacity and through < distance.get(head, 1 << 60):
                        distance[head], parent[head], changed = through, tail, True
        path, node = [], sink
        while node != source:
            path.append((parent[node], node))
            node = parent[node]
        amount = min(left, *(room[tail][head] for tail, head in path))
        for tail, head in path:
            room[tail][head] -= amount
            room[head][tail] += amount
        left -= amount
    return {(old, new): moved for old in sizes for new in capacities if (moved := room["new", new]["old", old])}


@dataclass
class Resharded:
    """``files`` holds all rows in their new shards; ``moves`` the planned bytes by (old, new) shard."""

    files: DataFrame
    moves: dict[tuple[int, int], int]


def _positions(sized: DataFrame) -> DataFrame:
    """Adds each row's middle on the line of all bytes of its shard and size class, in stored order.

    Running sums stay within what one task wrote; the tasks' totals shift them.
    """
    line = ["old_shard", "size_class"]
    totals = sized.groupBy(*line, "block").agg(F.sum("size").alias("total"))
    ahead = Window.partitionBy(*line).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*line, "block", F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("ahead"))
    within = Window.partitionBy(*line, "block").orderBy("row")
    summed = sized.withColumn("within", F.sum("size").over(within)).join(totals, [*line, "block"])
    return summed.withColumn("middle", F.col("ahead") + F.col("within") - F.col("size") / 2).drop("within", "ahead")


def _deal(positions: DataFrame, moves: dict[tuple[int, int], int]) -> list[tuple[int, int, int, int]]:
    """Cuts (old shard, size class, first row, new shard) that give each new shard its planned bytes."""
    owed = dict(moves)
    cuts = []
    sums = positions.groupBy("size_class", "old_shard").agg(F.sum("size").alias("size")).collect()
    for size_class in sorted({row["size_class"] for row in sums}, reverse=True):
        dealt = F.lit(None)
        for row in sums:
            if row["size_class"] != size_class:
                continue
            old, at = row["old_shard"], 0.0
            ways = sorted((new for o, new in moves if o == old), key=lambda new: (new != old, new))
            open_bytes = sum(max(0, owed[old, new]) for new in ways)
            choice = F.lit(ways[-1])
            ends = []
            for new in ways[:-1]:
                at += row["size"] * max(0, owed[old, new]) / open_bytes if open_bytes else 0
                ends.append((at, new))
            for end, new in reversed(ends):
                choice = F.when(F.col("middle") < end, new).otherwise(choice)
            dealt = F.when(F.col("old_shard") == old, choice).otherwise(dealt)
        own = positions.where(F.col("size_class") == size_class).withColumn("shard", dealt)
        for row in own.groupBy("old_shard", "shard").agg(F.sum("size").alias("size"), F.min("row").alias("first")).collect():
            owed[row["old_shard"], row["shard"]] -= row["size"]
            cuts.append((row["old_shard"], size_class, row["first"], row["shard"]))
    return cuts


def reshard(docs: DataFrame, old_shard: Column, shards: int, text_col: str = "text") -> Resharded:
    """Moves documents between shards until all ``shards`` hold nearly the same number of bytes.

    ``old_shard`` gives each row's present shard, a small number; null counts as shard 0.  A
    row's size is its text's UTF-8 bytes plus 1, so null and empty texts have size 1.  The
    result keeps every row and column and adds ``shard``, ``size``, ``old_shard`` and ``row``
    (a unique number in stored order); columns of these names in ``docs`` are replaced.
    Repeated rows and equal texts are placed one by one, so no group of copies can overfill
    a shard.  An empty table stays empty.
    """
    staging = Staging(docs.sparkSession, "resharding")
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint") + 1
    present = docs.withColumns({"old_shard": F.coalesce(old_shard.cast("int"), F.lit(0)), "size": size})
    before = staging.write(present.withColumn("row", F.monotonically_increasing_id()), "old_shard")
    size_class = F.floor(F.log2("size") / CLASS_BITS).cast("int").alias("size_class")
    block = F.shiftright("row", 33).alias("block")  # the task that wrote the row
    positions = staging.write(_positions(before.select("row", "old_shard", "size", size_class, block)))

    sizes = {row["old_shard"]: row["size"] for row in positions.groupBy("old_shard").agg(F.sum("size").alias("size")).collect()}
    total = sum(sizes.values())
    capacities = {shard: total // shards + (shard < total % shards) for shard in range(shards)}
    moves = minimum_cost_flow(sizes, capacities)

    # Rows of one shard and class change their new shard only at a cut, so the cuts (a bounded
    # number) place every row without a shuffle of the texts.
    by_line: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for old, of_class, first, shard in _deal(positions, moves):
        by_line.setdefault((old, of_class), []).append((first, shard))
    lines = [(old, c, [list(cut) for cut in sorted(cuts)]) for (old, c), cuts in by_line.items()]
    cut_shard, cut_class, all_cuts, task = free_names(docs, "cut_shard", "cut_class", "cuts", "block")
    cuts = docs.sparkSession.createDataFrame(lines, f"`{cut_shard}` int, `{cut_class}` int, `{all_cuts}` array<array<bigint>>")
    last_cut = F.element_at(F.filter(all_cuts, lambda cut: cut[0] <= F.col("row")), -1)
    same_line = (F.col("old_shard") == F.col(cut_shard)) & (size_class == F.col(cut_class))
    placed = before.join(F.broadcast(cuts), same_line).withColumn("shard", last_cut[1].cast("int"))
    placed = placed.drop(cut_shard, cut_class, all_cuts).withColumn(task, block)

    losing = placed.where("shard != old_shard").select("old_shard", task).distinct()
    losing = staging.write(losing)
    rewritten = staging.write(placed.join(losing, ["old_shard", task], "left_semi"), "shard")
    untouched = placed.join(losing, ["old_shard", task], "left_anti")
    return Resharded(rewritten.unionByName(untouched).drop(task), moves)


def with_slots(files: DataFrame) -> DataFrame:
    """Adds ``slot``, each row's place in its shard, without gaps from 0."""
    block, place, before = free_names(files, "block", "within", "ahead")
    blocks = files.withColumn(block, F.shiftright("row", 33))
    counts = blocks.groupBy("shard", block).agg(F.count("*").alias("n"))
    ahead = Window.partitionBy("shard").orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", block, F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias(before))
    within = F.row_number().over(Window.partitionBy("shard", block).orderBy("row"))
    placed = blocks.withColumn(place, within).join(counts, ["shard", block])
    return placed.withColumn("slot", F.col(before) + F.col(place) - 1).drop(block, place, before)
