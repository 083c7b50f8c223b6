"""Text helpers: accent folding, null-token concatenation and loose name matching."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "nan"


def _fold(value):
    if value is None:
        return None
    folded = unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode("ascii")
    return folded.strip().upper()


@F.pandas_udf(T.StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """NFKD-decompose, drop non-ASCII marks, trim and upper-case; null stays null.

    Spark has no Unicode normalisation function, so this runs as an Arrow-batched
    UDF over whole column batches.
    """
    return names.map(_fold, na_action="ignore")


def join_with_token(parts, sep: str = "_", token: str = NULL_TOKEN) -> Column:
    """Concatenate parts with a separator, writing a null part as ``token``."""
    cols = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit(token)) for p in parts]
    return F.concat_ws(sep, *cols)


def loose_key(c) -> Column:
    """Upper-cased and trimmed text, for matching names typed by people."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))
