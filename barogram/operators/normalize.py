"""Unicode normalisation of place names.

Spark has no Unicode normalisation function, so the normal form is computed
in Python by a vectorised (Arrow) pandas UDF. It is applied to distinct
spellings only, after Spark has reduced the rows to one per spelling.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_form(name: str | None) -> str | None:
    """Compatibility normalisation, case folding, and single inner spaces."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", name).casefold()
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def _normal_form(names: pd.Series) -> pd.Series:
    return names.map(normal_form)


def normalized_name(col: Column) -> Column:
    return _normal_form(col)
