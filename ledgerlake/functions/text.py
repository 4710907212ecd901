"""Unicode text keys that Spark SQL has no built-in function for.

Spark has no NFKC normalisation, so these are Arrow-batched pandas UDFs.
Callers apply them to distinct values after aggregation (a few thousand
cities or names), never to every operation row.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship these small functions inside each task, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _city_key(value: str) -> str:
    return unicodedata.normalize("NFKC", value).lower().strip()


def _name_key(value: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", value).lower().split())


@F.pandas_udf(StringType())
def city_key(s: pd.Series) -> pd.Series:
    """NFKC form, lower case, surrounding white space removed."""
    return s.map(_city_key, na_action="ignore")


@F.pandas_udf(StringType())
def name_key(s: pd.Series) -> pd.Series:
    """NFKC form, lower case, trimmed, inner white-space runs made one space."""
    return s.map(_name_key, na_action="ignore")
