"""Text normalisation for comparing spellings of product lines."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_form(c: str | Column, fold_case: bool = False) -> Column:
    """Unicode NFC without surrounding white space, in lower case; with ``fold_case``
    letters whose case changes their spelling, such as ``ß`` and ``SS``, are equal too.

    Spark has no NFC function, so this is an Arrow-batched pandas UDF. Apply
    it to distinct spellings (after aggregation), not to fact rows. The
    batch function is defined here so it is shipped to the workers by value
    and needs nothing from this package there.
    """
    def fold_batch(values: pd.Series) -> pd.Series:
        import unicodedata

        def fold(s):
            text = unicodedata.normalize("NFC", s).strip()
            return text.casefold() if fold_case else text.lower()
        return values.map(fold, na_action="ignore")

    udf = F.pandas_udf(fold_batch, T.StringType())
    return udf(F.col(c) if isinstance(c, str) else c)
