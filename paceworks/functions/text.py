"""Text expressions: names, blanks and label normalisation.

Normalisation to Unicode composed form has no built-in Spark expression, so
``normalize_label`` is a vectorised pandas UDF; jobs apply it to distinct
labels only, after Spark has de-duplicated them, so Python sees each
spelling once rather than once per row.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def full_name(last: Column, first: Column) -> Column:
    """Last name, a space, first name; NULL when either part is NULL."""
    return F.concat(last, F.lit(" "), first)


def blank_to_null(c: Column) -> Column:
    """NULL for text made only of spaces (or empty); other text unchanged."""
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def empty_to(c: Column, default: str) -> Column:
    """``default`` for exactly empty text; NULL and other text unchanged."""
    return F.when(c == "", F.lit(default)).otherwise(c)


_INNER_SPACE = re.compile(r"\s+")


def normalize_text(value: str | None) -> str | None:
    """Composed form, upper case, outer white space removed, inner runs single.

    Applying it twice gives the same text; spellings that differ only in
    case, spacing or composition give the same text.
    """
    if value is None:
        return None
    text = unicodedata.normalize("NFC", value)
    text = unicodedata.normalize("NFC", text.upper())
    return _INNER_SPACE.sub(" ", text.strip())


@pandas_udf(StringType())
def normalize_label(values: pd.Series) -> pd.Series:
    """Vectorised ``normalize_text`` over a batch of labels."""
    return values.map(normalize_text, na_action="ignore")
