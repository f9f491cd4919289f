"""Text folding for search: Unicode NFKC, then full case folding.

Spark has no built-in NFKC normalisation, so folding runs as an Arrow-batched
pandas UDF (vectorised transfer, no per-row JVM round trip); the substring
test itself stays a built-in expression.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def fold(text: str) -> str:
    """NFKC, then full case folding, so case, width and composition stop mattering."""
    return unicodedata.normalize("NFKC", text).casefold()


@pandas_udf(StringType())
def fold_text(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else fold(t))


def contains_folded(text: Column, phrase: str) -> Column:
    """True when the folded text contains the folded phrase; NULL text never matches."""
    return F.coalesce(F.contains(fold_text(text), F.lit(fold(phrase))), F.lit(False))
