"""Deal documents into shards of near equal bytes, keeping copies of a text together.

Best-fit decreasing: groups of equal texts are sorted by size, and each goes to the shard with the
least remaining capacity that still holds it. The smallest capacity that needs no more shards than
asked for is found by halving, so the shards come out near equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchsheet.session import materialize

BUNDLES = 4096


class RoomTree:
    """Shards by remaining capacity in a binary tree over the capacity's bits.

    The tree's depth is fixed by the capacity, so it is balanced however shards come and go.
    """

    def __init__(self, most: int) -> None:
        self.bits = most.bit_length()
        self.count: dict[tuple[int, int], int] = {}
        self.shards: dict[int, list[int]] = {}

    def _change(self, room: int, by: int) -> None:
        for depth in range(self.bits + 1):
            node = (depth, room >> (self.bits - depth))
            self.count[node] = self.count.get(node, 0) + by

    def add(self, room: int, shard: int) -> None:
        self.shards.setdefault(room, []).append(shard)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room of at least ``size``, and its room."""
        room = self._least(0, 0, size)
        if room is None:
            return None
        self._change(room, -1)
        return self.shards[room].pop(), room

    def _least(self, depth: int, prefix: int, size: int) -> int | None:
        left = self.bits - depth
        if not self.count.get((depth, prefix)) or ((prefix + 1) << left) <= size:
            return None
        if not left:
            return prefix
        low = self._least(depth + 1, 2 * prefix, size)
        return self._least(depth + 1, 2 * prefix + 1, size) if low is None else low


def best_fit_decreasing(sizes: list[int], capacity: int, most: int | None = None) -> list[int] | None:
    """Shard of each size, or null if ``most`` shards of ``capacity`` don't hold them."""
    tree, opened, placed = RoomTree(capacity), 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        found = tree.take(sizes[i])
        if found is None:
            if sizes[i] > capacity or opened == most:
                return None
            found, opened = (opened, capacity), opened + 1
        placed[i] = found[0]
        tree.add(found[1] - sizes[i], found[0])
    return placed


def fewest_bytes(sizes: list[int], shards: int) -> list[int]:
    """Best-fit decreasing at the smallest capacity that keeps to ``shards`` shards."""
    low, high = max([-(-sum(sizes) // shards), *sizes]), sum(sizes) + 1
    best = best_fit_decreasing(sizes, high, shards) or [0] * len(sizes)
    while low < high:
        middle = low + (high - low) // 8
        placed = best_fit_decreasing(sizes, middle, shards)
        if placed is None:
            low = middle + 1
        else:
            best, high = placed, middle
    return best


def shard_rows(rows: DataFrame, group: list[str], size: str, shards: int = 8) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    Rows that agree in ``group`` (nulls agree with nulls) share a shard. Only a group larger than
    a whole shard is cut, into parts of about a sixteenth, as no near equal shards could hold it.
    Groups of at least a 2000th of a shard are placed one by one: there can't be more than 2000 times
    ``shards`` of them.
    Smaller ones are bundled by a hash of the group first. So what the driver packs, and what is
    broadcast back, has a fixed bound however many rows there are. Every size must be above 0. An
    empty table gives an empty one.
    """
    spark = rows.sparkSession
    kept = materialize(rows.drop("shard", "slot", "_row", "_group").withColumn("_row", F.monotonically_increasing_id())
                       .withColumn("_group", F.xxhash64(*group, F.lit("group"))), "sized")
    groups = kept.groupBy("_group").agg(F.sum(size).alias("bytes"))
    groups = materialize(groups, "groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    share = max(1, total // shards)
    large = groups.where(F.col("bytes") * 2000 >= share).withColumn(
        "_parts", F.when(F.col("bytes") > share, F.ceil(F.col("bytes") * 16 / share)).otherwise(1).cast("int"))
    dealt = kept.join(F.broadcast(large.drop("bytes")), "_group", "left").withColumn(
        "_unit", F.struct(
            F.coalesce(F.pmod(F.xxhash64("_row"), F.col("_parts")), F.lit(-1)).cast("long").alias("part"),
            F.when(F.col("_parts").isNull(), F.pmod("_group", F.lit(BUNDLES))).otherwise(F.col("_group")).alias("of")))
    units = dealt.groupBy("_unit").agg(F.sum(size).cast("long").alias("bytes")).orderBy("_unit").collect()
    placed = fewest_bytes([u["bytes"] for u in units], shards)
    plan = spark.createDataFrame([(tuple(u["_unit"]), s) for u, s in zip(units, placed)],
                                 "_unit struct<part:long,of:long>, shard int")
    sharded = dealt.join(F.broadcast(plan), "_unit").drop("_unit", "_parts", "_group")
    return number_rows(sharded, "shard", "_row").drop("_row")


def number_rows(rows: DataFrame, group: str, row_id: str, stretches: int = 1024) -> DataFrame:
    """Add ``slot``, a gapless number from 0 within each group, without gathering a group.

    Rows are dealt into stretches by a hash of the unique ``row_id``; each stretch is numbered alone
    and moved up by the rows of those before it.
    """
    cut = rows.withColumn("_stretch", F.pmod(F.xxhash64(row_id), F.lit(stretches)).cast("int"))
    before = cut.groupBy(group, "_stretch").agg(F.count("*").alias("_n"))
    before = before.selectExpr(
        group, "_stretch", f"sum(_n) over (partition by {group} order by _stretch) - _n as _before")
    return (cut.selectExpr("*", f"row_number() over (partition by {group}, _stretch order by {row_id}) - 1 as _at")
            .join(F.broadcast(before), [group, "_stretch"])
            .withColumn("slot", (F.col("_at") + F.col("_before")).cast("long")).drop("_at", "_before", "_stretch"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of each document in 8 shards of near equal bytes; equal texts stay together."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.xxhash64(text).alias("text_hash"))
    return shard_rows(rows, ["text_hash", "text_crc32", "size"], "size", 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
