"""Pack tokenized documents into sequences of a fixed length.

Hierarchical residual packing: pieces are dealt to tasks at random, so that each has all lengths; each
task packs its own best-fit and emits the sequences that are nearly full; the others travel up a merge tree as items and are packed again. Only lengths
are packed; token ids stay where they were written.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchsheet.llm.vocabulary import end_of_word_ids, tokenizer_file
from matchsheet.session import materialize

PIECES = "piece int, start long, length long, ids binary, ids_crc32 long"


def tokenize(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
             text: str = "text") -> DataFrame:
    """Cut every document's ids, ended by ``end_id``, into pieces of at most ``capacity``.

    Columns other than the text are kept (the new ones replace columns of their name). ``ids`` holds
    little-endian unsigned 32-bit integers. A null or empty text is the piece ``[end_id]``. Texts are
    read whole, of any length.
    """
    spark = docs.sparkSession
    new = [c.split()[0] for c in PIECES.split(", ")]
    kept = docs.drop(*[c for c in new if c != text])
    source = kept.withColumnRenamed(text, "_text")
    model = spark.sparkContext.broadcast(open(tokenizer_path, encoding="utf-8").read())
    others = [c for c in source.columns if c != "_text"]
    schema = ", ".join([*(f"`{c}` {source.schema[c].dataType.simpleString()}" for c in others), PIECES])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = end_of_word_ids(model.value)
        end, width = end_id.to_bytes(4, "little"), 4 * capacity
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                rows: list[int] = []
                out: list[list] = [[], [], [], [], []]
                for row, value in enumerate(batch.column("_text")):
                    ids = encode(value.as_py() or "") + end
                    for piece, start in enumerate(range(0, len(ids), width)):
                        part = ids[start:start + width]
                        rows.append(row)
                        for column, v in zip(out, (piece, start // 4, len(part) // 4, part, zlib.crc32(part))):
                            column.append(v)
                types = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
                taken = batch.select(others).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([*taken.columns, *map(pa.array, out, types)], [*others, *new])

    return source.mapInArrow(run, schema)


def best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Bin and offset of each item, longest first into the fullest bin that still has room.

    Bins are kept by their free room, and the rooms in use as the bits of one integer, so the
    tightest bin is the lowest set bit from the item's length on.
    """
    placed = [(0, 0)] * len(lengths)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, bins = 0, 0
    for i in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        fits = rooms >> lengths[i]
        if fits:
            room = lengths[i] + (fits & -fits).bit_length() - 1
            chosen = free[room].pop()
            if not free[room]:
                rooms ^= 1 << room
        else:
            room, chosen, bins = capacity, bins, bins + 1
        placed[i] = (chosen, capacity - room)
        left = room - lengths[i]
        if not free[left]:
            rooms |= 1 << left
        free[left].append(chosen)
    return placed


def _pack_partitions(items: DataFrame, capacity: int) -> DataFrame:
    """Best-fit inside each partition of ``item, length``; a bin is named after its first item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("item", pa.int64()), ("length", pa.int64())]))
        ids, lengths = table["item"].to_pylist(), table["length"].to_pylist()
        placed = best_fit(lengths, capacity)
        fill: dict[int, int] = {}
        name: dict[int, int] = {}
        for item, length, (chosen, offset) in zip(ids, lengths, placed):
            fill[chosen] = fill.get(chosen, 0) + length
            if not offset:
                name[chosen] = item
        for at in range(0, len(ids), 50_000):
            part = placed[at:at + 50_000]
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[at:at + 50_000], pa.int64()), pa.array([name[b] for b, _ in part], pa.int64()),
                pa.array([o for _, o in part], pa.int64()), pa.array([fill[b] for b, _ in part], pa.int64())],
                ["item", "bin", "offset", "fill"])

    return items.mapInArrow(run, "item long, bin long, offset long, fill long")


def pack(items: DataFrame, capacity: int = 2048, nearly_full: float = 0.995, merge_rows: int = 50_000) -> DataFrame:
    """Place rows with a long ``length`` of 1 to ``capacity`` into as few sequences as best-fit can.

    Returns the rows with ``sequence_id`` and ``offset`` (gapless from 0 in each sequence). Sequences
    filled to ``nearly_full`` of the capacity are final; the rest are merged as items of their fill,
    ``merge_rows`` to a task, until one task has seen all that are left or a round merges fewer than
    one in a hundred. No task holds many more than ``merge_rows`` items. An empty table gives an empty one.
    """
    spark = items.sparkSession
    source = materialize(items.drop("sequence_id", "offset", "_item")
                         .withColumn("_item", F.monotonically_increasing_id()), "pieces")
    lengths = source.select(F.col("_item").alias("item"), "length")
    mixed = lengths.repartition(max(1, -(-lengths.count() // merge_rows)), F.xxhash64("item"))
    placed = materialize(_pack_partitions(mixed, capacity), "packed")
    levels, count = [], None
    open_bins = placed.where((F.col("offset") == 0) & (F.col("fill") < nearly_full * capacity))
    while True:
        left = open_bins.select(F.col("bin").alias("item"), F.col("fill").alias("length"))
        before, count = count, left.count()
        if count < 2 or before is not None and (tasks == 1 or count > 0.99 * before):
            break
        tasks = -(-count // merge_rows)
        dealt = left.coalesce(1) if tasks == 1 else left.repartition(tasks, F.xxhash64("item"))
        level = materialize(_pack_partitions(dealt, capacity), "merged")
        levels.append(level)
        open_bins = level.where((F.col("offset") == 0) & (F.col("fill") < nearly_full * capacity))
    spots = placed.select(F.col("item").alias("_item"), F.col("bin").alias("sequence_id"), "offset")
    for level in levels:
        up = level.select(F.col("item").alias("sequence_id"), F.col("bin").alias("_bin"), F.col("offset").alias("_at"))
        spots = (spots.join(up, "sequence_id", "left")
                 .select("_item", F.coalesce("_bin", "sequence_id").alias("sequence_id"),
                         (F.col("offset") + F.coalesce("_at", F.lit(0))).alias("offset")))
    return source.join(spots, "_item").drop("_item")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 2048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return pack(tokenize(docs, tokenizer_file("word_bpe_49k.json"))).drop("ids")
