"""Normalised keys for free text typed by restaurant owners.

Spark has no Unicode normalisation function, so NFC runs in an Arrow-batched
pandas UDF. Callers apply it after an aggregate has reduced the rows to
distinct values (or one row per inspection), never on raw citation rows.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship these functions to Python workers by value, so workers need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACES = re.compile(r"\s+")


def cuisine_key_text(value: str) -> str:
    """Trimmed of surrounding white space, Unicode NFC, lower case."""
    return unicodedata.normalize("NFC", value.strip()).lower()


def name_key_text(value: str) -> str:
    """Trimmed, inner white space collapsed to one space, Unicode NFC, upper case."""
    return unicodedata.normalize("NFC", _SPACES.sub(" ", value.strip())).upper()


@F.pandas_udf(T.StringType())
def cuisine_key(values: pd.Series) -> pd.Series:
    return values.map(cuisine_key_text, na_action="ignore")


@F.pandas_udf(T.StringType())
def name_key(values: pd.Series) -> pd.Series:
    return values.map(name_key_text, na_action="ignore")
