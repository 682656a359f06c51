"""Name normal forms for spotting spellings that split one real cell.

Spark has no Unicode normalization function, so NFC runs in a vectorized
pandas UDF. Callers apply it to distinct names only (after an aggregate), so
the Python work grows with the vocabulary, not with the reports.
"""

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def normal_form(names: pd.Series) -> pd.Series:
    """NFC form, trimmed of surrounding white space, in lower case."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())
