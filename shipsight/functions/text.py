"""Normalisation of the feeds' free-text labels.

Status and delay reasons arrive in varying case, with stray spaces (some of them
no-break spaces) and now and then a full-width letter. Labels are compared after
Unicode compatibility normalisation (NFKC), trimming and lower-casing.

Spark has no NFKC function, so it runs in an Arrow-batched pandas UDF, but only
on the few values that contain a non-ASCII character: NFKC leaves ASCII text
unchanged, so every other row is trimmed and lower-cased JVM-side and reaches
the UDF as a NULL.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# All of Unicode's white space, the no-break space included.
_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_NON_ASCII = r"[^\x00-\x7F]"


def trim_lower(col: Column) -> Column:
    """Trim white space at both ends and lower-case."""
    return F.lower(F.btrim(col, F.lit(_SPACE)))


@F.pandas_udf(T.StringType())
def _nfkc_trim_lower(values: pd.Series) -> pd.Series:
    return values.map(
        lambda v: unicodedata.normalize("NFKC", v).strip().lower() if isinstance(v, str) else None
    )


def has_non_ascii(col: Column) -> Column:
    return col.rlike(_NON_ASCII)


def normalize_label(col: Column) -> Column:
    """NFKC-normalise, trim and lower-case a label; NULL stays NULL."""
    non_ascii = has_non_ascii(col)
    return F.when(non_ascii, _nfkc_trim_lower(F.when(non_ascii, col))).otherwise(trim_lower(col))


def normalize_status(col: Column) -> Column:
    """Order status compared case-insensitively, without surrounding spaces."""
    return trim_lower(col)


def reason_or_null(normalized: Column) -> Column:
    """A normalised delay reason, or NULL when the scan carries none."""
    return F.when(normalized != F.lit("none"), normalized)
