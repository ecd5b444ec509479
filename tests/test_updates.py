"""Changes between two fetches and similar names, against plain versions on made-up rows."""

from __future__ import annotations

from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st

from matchsheet.operators.alignment import differences, unchanged_rows

ROWS = st.lists(st.sampled_from("abcd"), max_size=9)


@settings(max_examples=400, deadline=None)
@given(ROWS, ROWS)
def test_unchanged_rows_are_the_longest_and_earliest(old, new):
    @cache
    def best(i, j):
        found = [()]
        for a in range(i, len(old)):
            for b in range(j, len(new)):
                if old[a] == new[b]:
                    found.append(((a, b), *best(a + 1, b + 1)))
        return min(found, key=lambda pairs: (-len(pairs), pairs))

    assert tuple(unchanged_rows(old, new)) == best(0, 0)


def test_an_inserted_row_leaves_later_rows_alone():
    assert list(differences("abcd", "axbcd")) == [("added", None, 1)]
    assert list(differences("abc", "xyc")) == [("changed", 0, 0), ("changed", 1, 1)]
    assert list(differences("abcz", "bz")) == [("removed", 0, None), ("removed", 2, None)]
