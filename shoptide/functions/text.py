"""Text normalisation that Spark has no built-in for.

Search keywords are folded with Unicode NFKC (full-width forms, compatibility
characters), lower-cased and white-space collapsed so spelling variants of one
query count together.  Spark has no NFKC function, so this is a vectorised
pandas UDF; callers apply it to distinct spellings only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def fold_keyword(text: str | None) -> str | None:
    """NFKC, lower case, then trim and collapse white-space runs to one space."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).lower().split())


@pandas_udf(StringType())
def normalize_keyword(texts: pd.Series) -> pd.Series:
    return texts.map(fold_keyword)
