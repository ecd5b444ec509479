"""Passages of a text that repeat the same few words over and over.

A run of period ``q`` is found at the scale ``s``, the power of two with ``s <= q < 2 * s``. A position is
selected there if the hash of the ``s`` words from it on is the smallest among its neighbours', so the
choice depends on the next ``2 * s`` words only, and equal passages have equal selections. In a run, each
selected position therefore has a selected twin one period earlier. Stretches inside runs of much smaller
period, known from the scales before, are left out: there every hash would be a smallest one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

LEAST_WORDS = 6
LEAST_PERIODS = 4
# Texts are searched together until they have so many words.
WORDS_HELD = 1_000_000

RUN = T.StructType([T.StructField(c, T.LongType(), False) for c in ("start", "length", "period")])
ARROW_RUNS = pa.list_(pa.struct([pa.field(c, pa.int64(), False) for c in ("start", "length", "period")]))


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit values."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def _selected(names: np.ndarray, s: int, dense: np.ndarray) -> np.ndarray:
    """Positions whose hash, or the one ``s`` places later, is the smallest from the one to the other."""
    ranks = np.where(dense[:len(names)], np.uint64(2**64 - 1), names)
    lowest, width = ranks, 1
    while width < s:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    n = len(names) - s
    lowest = np.minimum(lowest[:n], ranks[s:])
    at_end = (lowest == ranks[:n]) | (lowest == ranks[s:])
    return np.flatnonzero(at_end & (lowest != np.uint64(2**64 - 1)))


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Every run in a sequence of word numbers as ``(start, length, period)``, sorted.

    A run has at least LEAST_WORDS words and LEAST_PERIODS periods, no smaller period, and no neighbour
    that fits.
    """
    names, s, total = _mixed(words.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)), 1, len(words)
    known: list[tuple[int, int, int]] = []
    while total >= LEAST_PERIODS * s:
        dense = np.zeros(len(names), dtype=bool)
        for start, length, period in known:
            # Only here does the repetition show in every passage of s words, whatever is around it.
            if s >= LEAST_WORDS and LEAST_PERIODS * period <= s <= length:
                dense[start:start + length - s + 1] = True
        places = _selected(names, s, dense)
        names = _mixed(names[:-s] * np.uint64(0xD6E8FEB86659FD93) + names[s:])
        places = places[places < len(names)]
        contexts = names[places]
        order = np.argsort(contexts, kind="stable")
        first, second = places[order[:-1]], places[order[1:]]
        apart = second - first
        twins = (contexts[order[:-1]] == contexts[order[1:]]) & (apart >= s) & (apart < 2 * s)
        known += _grown(words, first[twins], apart[twins], s)
        s *= 2
    return sorted(known)


def _grown(words: np.ndarray, places: np.ndarray, periods: np.ndarray, s: int) -> list[tuple[int, int, int]]:
    """Join twins of one period that overlap, and let them grow as far as the period holds.

    From each place on, ``2 * s + period`` words have the period. A run's outermost twins are less than
    ``s`` words from its ends, so no more than that is compared on either side.
    """
    order = np.lexsort((places, periods))
    places, periods = places[order], periods[order]
    new = np.ones(len(places), dtype=bool)
    new[1:] = (np.diff(periods) != 0) | (np.diff(places) > 2 * s)
    heads = np.flatnonzero(new)
    lasts = np.append(heads[1:], len(places)) - 1 if len(heads) else heads
    starts, ends, periods = places[heads], places[lasts] + 2 * s + periods[heads], periods[heads]
    least = np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)
    runs = []
    for i in np.flatnonzero(ends - starts + 2 * s >= least):
        start, end, q = int(starts[i]), int(ends[i]), int(periods[i])
        low = max(0, start - s)
        differ = np.flatnonzero(words[low:start] != words[low + q:start + q])
        start = low + int(differ[-1]) + 1 if len(differ) else low
        differ = np.flatnonzero(words[end:end + s] != words[end - q:end - q + s][:len(words) - end])
        end = end + int(differ[0]) if len(differ) else min(end + s, len(words))
        if end - start >= least[i]:
            runs.append((start, end - start, q))
    return runs


def _search(texts: list[list[bytes]]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """Runs and remaining words of each text; all are searched as one sequence with marks between them."""
    numbers: dict[bytes, int] = {}
    starts, flat = [], []
    for k, words in enumerate(texts):
        starts.append(len(flat))
        flat += [numbers.setdefault(w, len(numbers)) for w in words]
        flat.append(-1 - k)
    runs = [[] for _ in texts]
    if flat:
        homes = np.array(starts)
        for start, length, period in runs_of(np.array(flat, dtype=np.int64)):
            home = int(np.searchsorted(homes, start, side="right")) - 1
            runs[home].append((start - starts[home], length, period))
    for words, inside in zip(texts, runs):
        if inside:
            kept = np.ones(len(words), dtype=bool)
            for start, length, period in inside:
                kept[start + period:start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        yield inside, b" ".join(words).decode()


def find_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to documents, in place of columns with these names and of the text.

    Words are what stands between ASCII white space, numbered from 0. ``runs`` lists every stretch with a
    smallest period ``period`` of words that holds at least four periods and six words and can't be longer,
    by start and period. ``collapsed`` joins the words that remain, by one space each, once every run is cut
    down to its first period. A null or empty text has no runs and an empty ``collapsed``; repeated rows are
    searched each for itself; other columns pass as they are; an empty table gives an empty one.

    Whole texts are searched where they are read, some million words at a time; nothing is shuffled.
    """
    others = [c for c in docs.columns if c not in ("runs", "collapsed", text)]
    source = docs.select(*others, docs[text].alias("collapsed"))
    schema = T.StructType([*source.drop("collapsed").schema, T.StructField("runs", T.ArrayType(RUN, False)),
                           T.StructField("collapsed", T.StringType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            start, held, size = 0, [], 0
            for i in range(batch.num_rows):
                held.append((texts[i].as_py() or "").encode().split())
                size += len(held[-1]) + 1
                if size >= WORDS_HELD or i == batch.num_rows - 1:
                    runs, left = zip(*_search(held))
                    rows = [[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in runs]
                    yield pa.RecordBatch.from_arrays(
                        [*batch.slice(start, i + 1 - start).columns[:-1], pa.array(rows, ARROW_RUNS), pa.array(left, pa.string())],
                        names=[*batch.schema.names[:-1], "runs", "collapsed"])
                    start, held, size = i + 1, [], 0

    return source.mapInArrow(search, schema)
