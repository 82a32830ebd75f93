"""Composed Unicode text, which Spark has no built-in function for.

Kept apart because it alone needs pandas; import it where it is used.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Each text in composed form (NFC); null stays null."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")
