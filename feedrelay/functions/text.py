"""Accent and case folding.

Spark SQL has no Unicode normalisation function, so folding is a vectorised pandas UDF: each
Arrow batch of strings is normalised with the standard library. It is used only where a job
must compare text regardless of accents (document kinds, text search).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


_COMBINING: dict[int, None] | None = None


def _drop_marks() -> dict[int, None]:
    """Translation table deleting every combining character (built once per Python worker)."""
    global _COMBINING
    if _COMBINING is None:
        _COMBINING = {cp: None for cp in range(0x110000) if unicodedata.combining(chr(cp))}
    return _COMBINING


def fold_one(text: str | None) -> str | None:
    """NFKD, drop combining marks, lower case."""
    if text is None:
        return None
    return unicodedata.normalize("NFKD", text).translate(_drop_marks()).lower()


@F.pandas_udf(StringType())
def fold(texts: pd.Series) -> pd.Series:
    return texts.map(fold_one)  # text by text, so that no step is held for a whole batch
