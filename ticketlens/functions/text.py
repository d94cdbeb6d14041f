"""Item-name normalisation: Unicode NFC, outer white space removed, lower case.

Spark SQL has no Unicode normal-form function, so NFC runs in a small
Arrow-batched function.  NFC leaves ASCII text unchanged, so
``with_normalised_name`` sends only names with a non-ASCII character to
Python; every other one is trimmed and lower-cased in the JVM.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions with the task, so Python workers need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# "\z" is the very end; "$" would also match before a last line terminator such as U+2028.
_ASCII_ONLY = r"^[\x00-\x7F]*\z"
# Outer white space as Python's str.strip() sees it, restricted to ASCII:
# the tab to carriage-return controls, the four separators 0x1C to 0x1F and space.
_ASCII_SPACE = "[\\x09-\\x0D\\x1C-\\x1F ]"


def _normalise_text(value: str | None) -> str | None:
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().lower()


@F.pandas_udf(T.StringType())
def _nfc_strip_lower(names: pd.Series) -> pd.Series:
    return names.map(_normalise_text, na_action="ignore")


def with_normalised_name(df: DataFrame, col: str, out: str) -> DataFrame:
    """``df`` with ``out`` = normalised ``col``.

    The Arrow function receives null for every ASCII name, which JVM
    expressions normalise, so the input is read once and little text moves.
    """
    c = F.col(col)
    plain = c.isNull() | c.rlike(_ASCII_ONLY)
    trimmed = F.lower(F.regexp_replace(c, f"^{_ASCII_SPACE}+|{_ASCII_SPACE}+\\z", ""))
    return df.withColumn(out, F.when(plain, trimmed).otherwise(_nfc_strip_lower(F.when(~plain, c))))


def normalise_python(value: str | None) -> str | None:
    """The same normalisation for driver-side values (vocabulary entries)."""
    return _normalise_text(value)


def service_mode_key(col: Column | str) -> Column:
    """Service mode lower-cased with '-' read as '_' ('Drive-Thru' -> 'drive_thru')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.lower(c), "-", "_")


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal from a naive datetime, with no time-zone conversion."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
