"""Consistent-hash sharding with bounded loads, in DataFrame functions only.

Every shard owns ``virtual_nodes`` points on a hash ring. A row hashes to a
ring cell and belongs to the next point clockwise. When that point's shard is
full, the row continues clockwise to the next shard with room, so no shard
exceeds its capacity and adding a shard moves few rows.

The fill is decided from row counts per ring cell, a table whose size depends
on the ring alone. Rows then find their shard from their rank inside their
cell, so no task ever holds a whole shard.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VIRTUAL_NODES = 128
#: Ring cells for each virtual node; more cells place the nodes more finely.
CELLS_PER_NODE = 3


def ring_bits(shards: int, virtual_nodes: int) -> int:
    return max(8, math.ceil(math.log2(shards * virtual_nodes * CELLS_PER_NODE)))


def ring_cell(bits: int, *key: Column) -> Column:
    """The ring cell of a key: the leading bits of its 64-bit hash."""
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - bits).cast("int")


def ring_nodes(spark: SparkSession, shards: int, virtual_nodes: int, bits: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node in clockwise order."""
    nodes = spark.range(shards).select(
        F.col("id").alias("shard"), F.explode(F.sequence(F.lit(1), F.lit(virtual_nodes))).alias("replica"))
    point = F.xxhash64(F.lit("node"), "shard", "replica")
    rows = nodes.select(F.shiftrightunsigned(point, 64 - bits).alias("cell"), "shard", point.alias("point")).collect()
    return [(r.cell, r.shard) for r in sorted(rows, key=lambda r: (r.cell, r.point, r.shard))]


def fill_ring(counts: dict[int, int], nodes: list[tuple[int, int]], capacity: list[int]) -> list[tuple]:
    """Which ranks of each cell go to which shard, as (cell, low, high, shard, first slot).

    Cells are served clockwise. ``onward`` skips nodes of full shards, so the
    walk stays near-linear in the ring's size however full the shards are.
    """
    room, used = list(capacity), [0] * len(capacity)
    onward = list(range(len(nodes)))

    def open_node(i: int) -> int:
        seen = []
        while room[nodes[i][1]] == 0:
            seen.append(i)
            i = onward[i] if onward[i] != i else (i + 1) % len(nodes)
        for s in seen:
            onward[s] = i
        return i

    segments, at = [], 0
    for cell in sorted(counts):
        while at < len(nodes) and nodes[at][0] < cell:
            at += 1
        low, left, node = 0, counts[cell], at % len(nodes)
        while left:
            node = open_node(node)
            shard = nodes[node][1]
            take = min(left, room[shard])
            segments.append((cell, low, low + take, shard, used[shard]))
            room[shard] -= take
            used[shard] += take
            low, left = low + take, left - take
    return segments


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Rows each shard may take: the even share, one more for the first few, widened by ``slack``."""
    if slack > 0:
        return [math.ceil(rows * (1 + slack) / shards)] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def shard_rows(df: DataFrame, key: str, shards: int, *, slack: float = 0.0,
               virtual_nodes: int = VIRTUAL_NODES, tie_break: tuple[str, ...] = ()) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (gapless from 0 inside the shard) to every row.

    With ``slack`` 0 shard sizes differ by one row at most; a positive slack
    lets a shard take up to that share above the mean and moves fewer rows
    when the number of shards changes.

    A null key is a key like any other. Rows with equal keys are ordered by
    ``tie_break``; rows equal in all of those are interchangeable. An empty
    table gives an empty result. Existing columns called shard or slot are
    replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    bits = ring_bits(shards, virtual_nodes)
    df = df.drop("shard", "slot")
    cell = ring_cell(bits, F.col(key))
    counts = {r.cell: r["count"] for r in df.select(cell.alias("cell")).groupBy("cell").count().collect()}
    segments = fill_ring(counts, ring_nodes(df.sparkSession, shards, virtual_nodes, bits),
                         capacities(sum(counts.values()), shards, slack))
    # The plan has one row per ring cell plus one per full shard: bounded by the ring, so it is broadcast.
    plan = df.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps([dict(zip(("_c", "_low", "_high", "shard", "_first"), s)) for s in segments])),
        "array<struct<_c:int,_low:bigint,_high:bigint,shard:int,_first:bigint>>")))
    inside = Window.partitionBy("_cell").orderBy(F.xxhash64(key), key, *tie_break)
    ranked = df.withColumn("_cell", cell).withColumn("_rank", F.row_number().over(inside) - F.lit(1))
    here = (F.col("_cell") == F.col("_c")) & (F.col("_rank") >= F.col("_low")) & (F.col("_rank") < F.col("_high"))
    return (ranked.join(F.broadcast(plan), here)
            .withColumn("slot", F.col("_first") + F.col("_rank") - F.col("_low"))
            .select(*df.columns, "shard", "slot"))
