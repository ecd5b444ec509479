"""Accent stripping, the one cleaning step Spark has no built-in expression for.

Names are decomposed with Unicode NFKD and every character with a non-zero canonical combining
class is dropped, so ``é`` becomes ``e`` while letters without a decomposition (``Ł``, ``ø``,
``đ``, ``ß``) stay. The function runs as an Arrow-batched pandas UDF: one Python call per batch,
not per row, and only on the short name column.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def strip_accents_text(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if unicodedata.combining(ch) == 0)


@F.pandas_udf(T.StringType())
def _strip_accents(texts: pd.Series) -> pd.Series:
    cache: dict[str, str] = {}
    out = []
    for t in texts:
        if t is None or (isinstance(t, float) and pd.isna(t)):
            out.append(None)
            continue
        r = cache.get(t)
        if r is None:
            r = cache[t] = strip_accents_text(t)
        out.append(r)
    return pd.Series(out, dtype="object")


def strip_accents(c: str | Column) -> Column:
    """Column with accents removed (NFKD, combining marks dropped); null stays null."""
    return _strip_accents(F.col(c) if isinstance(c, str) else c)
