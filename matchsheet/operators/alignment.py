"""What was added, removed or changed between two versions of a list of rows."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence
from itertools import zip_longest

import numpy as np


def unchanged_rows(old: Sequence[Hashable], new: Sequence[Hashable]) -> list[tuple[int, int]]:
    """The longest list of pairs of equal rows that rises on both sides.

    Among several, the one whose first pair has the earliest old row, then the earliest new row, and so on.
    """
    same = next((k for k, (a, b) in enumerate(zip(old, new)) if a != b), min(len(old), len(new)))
    pairs = [(k, k) for k in range(same)]
    codes: dict[Hashable, int] = {}
    a, b = (np.array([codes.setdefault(row, len(codes)) for row in rows[same:]], dtype=np.int64) for rows in (old, new))
    # longest[i, j]: how many pairs the rows from i and j on still give.
    longest = np.zeros((len(a) + 1, len(b) + 1), dtype=np.uint16 if min(len(a), len(b)) < 2**16 else np.uint32)
    for i in range(len(a) - 1, -1, -1):
        here = np.maximum(longest[i + 1, :-1], np.where(b == a[i], longest[i + 1, 1:] + 1, 0))
        longest[i, :-1] = np.maximum.accumulate(here[::-1])[::-1]
    j = 0
    for i in range(len(a)):
        left = longest[i, j]
        if not left:
            break
        fits = np.flatnonzero((b[j:] == a[i]) & (longest[i + 1, j + 1:] == left - 1))
        if len(fits):
            j += int(fits[0]) + 1
            pairs.append((same + i, same + j - 1))
    return pairs


def differences(old: Sequence[Hashable], new: Sequence[Hashable]) -> Iterator[tuple[str, int | None, int | None]]:
    """``(change, old row, new row)`` for every row that is not unchanged; rows between unchanged ones pair up in order."""
    i = j = 0
    for end_i, end_j in [*unchanged_rows(old, new), (len(old), len(new))]:
        for a, b in zip_longest(range(i, end_i), range(j, end_j)):
            yield "added" if a is None else "removed" if b is None else "changed", a, b
        i, j = end_i + 1, end_j + 1
