"""Connected components of a link table, and bounded all-against-all comparison inside groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchsheet.session import materialize


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Smallest id reachable from each linked id.

    ``links`` holds undirected links in the long columns ``a`` and ``b``; nulls and self-links are
    ignored. Returns ``id, component_id`` for ids with a link to another id; other ids have none.

    Each round hangs every neighbour of a node under the smallest one (large star, then small
    star), so chains halve rather than shorten by one. Only minima are aggregated per node, which
    Spark does before the shuffle, so a node with very many links gathers nothing in one task. Each
    round is written to the shared checkpoint folder.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    for _ in range(max_rounds):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        root = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(root, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct())
        edges = materialize(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if now == before:
            roots = edges.select(F.col("v").alias("u"), "v").distinct()
            return edges.union(roots).select(F.col("u").alias("id"), F.col("v").alias("component_id"))
        before = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def pair_blocks(members: DataFrame, group: str, member_id: str, block_rows: int) -> DataFrame:
    """Deal the members of each group so that every pair meets in a bounded block.

    Adds ``lo``, ``hi`` and ``block``. A group of up to ``block_rows`` members is one block (0, 0).
    A larger one is cut into blocks, and each member goes to the meeting of its block with every
    other one: no task holds more than two blocks, whatever the group's size, and no pair is
    written out. Members of a group with one member are dropped.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = members.join(sizes, group).withColumn("_k", F.ceil(F.col("_n") / block_rows).cast("int"))
    blocks = blocks.withColumn("block", F.pmod(F.xxhash64(member_id), F.col("_k")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_k") - 1))
    return (blocks.withColumn("_o", other)
            .withColumn("lo", F.least("block", "_o")).withColumn("hi", F.greatest("block", "_o"))
            .drop("_n", "_k", "_o"))


def map_blocks(dealt: DataFrame, group: str, work: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Run ``work`` on the rows of each block of :func:`pair_blocks`.

    The rows are sorted by block, so a task reads them as a stream and holds one block at a time;
    many small groups share a task without a call from Spark for each.
    """
    keys = [group, "lo", "hi"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        key = None
        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in keys]
            start = 0
            for i, now in enumerate(zip(*columns)):
                if now != key:
                    if i > start:
                        held.append(batch.slice(start, i - start))
                    if held:
                        yield work(pa.Table.from_batches(held))
                    held, key, start = [], now, i
            held.append(batch.slice(start))
        if held:
            yield work(pa.Table.from_batches(held))

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


class Forest:
    """Disjoint sets over positions 0 to n-1."""

    def __init__(self, n: int) -> None:
        self.up = list(range(n))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return i

    def join(self, i: int, j: int) -> bool:
        """Unite two sets; false if they were one already."""
        i, j = self.root(i), self.root(j)
        if i == j:
            return False
        self.up[max(i, j)] = min(i, j)
        return True
