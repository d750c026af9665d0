"""Move documents between shards so that each fills its capacity and the fewest bytes move."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.running import running_totals


def cheapest_transfers(sizes: Sequence[int], capacities: Sequence[int], cost: dict[tuple[int, int], int] | None = None) -> dict[tuple[int, int], int]:
    """Bytes to send from each old shard to each new one, as a minimum-cost flow.

    A byte costs 1 to move and nothing to stay in the shard of the same number, unless ``cost``
    has another price for (old, new). The capacities must sum to the sizes or more.
    """
    if sum(capacities) < sum(sizes):
        raise ValueError("the shards' capacities are less than the data")
    old, new = len(sizes), len(capacities)
    start, end = old + new, old + new + 1
    price: dict[tuple[int, int], int] = {}
    room: dict[tuple[int, int], int] = {}
    near: list[list[int]] = [[] for _ in range(end + 1)]

    def link(a: int, b: int, most: int, each: int) -> None:
        price[a, b], price[b, a], room[a, b], room[b, a] = each, -each, most, 0
        near[a].append(b)
        near[b].append(a)

    for i, size in enumerate(sizes):
        link(start, i, size, 0)
        for j in range(new):
            link(i, old + j, size, (cost or {}).get((i, j), int(i != j)))
    for j, capacity in enumerate(capacities):
        link(old + j, end, capacity, 0)
    while True:
        # The cheapest path with room left; prices may be negative on the way back.
        best, came, queue = {start: 0}, {}, deque([start])
        while queue:
            a = queue.popleft()
            for b in near[a]:
                if room[a, b] > 0 and best[a] + price[a, b] < best.get(b, 1 << 60):
                    best[b], came[b] = best[a] + price[a, b], a
                    queue.append(b)
        if end not in best:
            return {(i, j): room[old + j, i] for i in range(old) for j in range(new) if room[old + j, i]}
        path, b = [], end
        while b != start:
            path.append((came[b], b))
            b = came[b]
        amount = min(room[edge] for edge in path)
        for a, b in path:
            room[a, b] -= amount
            room[b, a] += amount


def reshard(docs: DataFrame, shards: int, capacities: Sequence[int] | None = None) -> DataFrame:
    """Add ``shard`` and ``slot`` to documents (``old_shard``, ``size``, ``order_key``, ...).

    ``old_shard`` counts from 0 and holds few values; ``size`` is 1 or more; ``order_key`` is made
    by ``random_key``.
    ``capacities`` are bytes per new shard, equal ones by default. The documents of an old shard
    are laid end to end; the flow cuts them into blocks, and a document follows the block that
    holds its middle, so a shard's size is off by about a document per block at most. ``slot``
    numbers the rows of a shard from 0, without gaps. An empty table gives an empty one.
    ``docs`` is read several times.
    """
    sizes = {r["old_shard"]: r["size"] for r in docs.groupBy("old_shard").agg(F.sum("size").alias("size")).collect()}
    total = sum(sizes.values())
    if capacities is None:
        capacities = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    flow = cheapest_transfers([sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)], capacities)
    blocks, at = [], {}
    for (i, j), amount in sorted(flow.items(), key=lambda x: (x[0][0], x[0][0] != x[0][1], x[0][1])):
        blocks.append((i, j, at.get(i, 0), at.get(i, 0) + amount))
        at[i] = at.get(i, 0) + amount
    plan = docs.sparkSession.createDataFrame(blocks, "_old int, shard int, _from long, _to long")

    placed = running_totals(docs.drop("shard", "slot").withColumn("_one", F.lit(1)), "old_shard", "order_key", {"_start": "size", "_rank": "_one"})
    middle = F.col("_start") + F.floor(F.col("size") / 2)
    moved = placed.join(F.broadcast(plan), (F.col("old_shard") == F.col("_old")) & (middle >= F.col("_from")) & (middle < F.col("_to")))
    counts = moved.groupBy("old_shard", "shard").agg(F.min("_rank").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("old_shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("old_shard", "shard", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    result = moved.join(F.broadcast(counts), ["old_shard", "shard"]).withColumn("slot", (F.col("_rank") + F.col("_shift")).cast("long"))
    return result.select(*(c for c in docs.columns if c not in ("shard", "slot")), "shard", "slot")


def rewrite_shards(resharded: DataFrame, old_dir: str, new_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Write the shards whose rows changed to ``new_dir`` and list where each shard now lies.

    ``resharded`` comes from ``reshard`` and has all columns to write, so that ids may repeat or be
    null. Shards that neither give nor take rows stay in ``old_dir``. Returns (``shard``, ``path``);
    both folders hold a folder ``shard=N`` for each shard. The segments in which ``reshard`` ranks
    rows mostly go to one shard each, so rows are written where they are, without another shuffle.
    """
    ways = resharded.select("old_shard", "shard").distinct().collect()
    changed = {shard for way in ways if way["old_shard"] != way["shard"] for shard in way}
    rows = resharded.filter(F.col("shard").isin(changed))
    rows.write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(new_dir)
    places = [(shard, f"{new_dir if shard in changed else old_dir}/shard={shard}") for shard in sorted({way["shard"] for way in ways})]
    return resharded.sparkSession.createDataFrame(places, "shard int, path string")
