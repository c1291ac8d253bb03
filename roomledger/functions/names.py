"""A key under which different spellings of one person's name meet."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_SPACES = re.compile(f"[{WHITE_SPACE}]+")


def name_key(name: str) -> str:
    """`name` without differences in case, Unicode form and white space.

    Case is folded in full, so 'ß' equals 'SS'. Accents, punctuation and the order of words stay.
    """
    if name.isascii():
        folded = name.lower()
    else:
        # Folding can undo a normal form and depends on it, so the form is taken before and after.
        folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
    return _SPACES.sub(" ", folded).strip(" ")


@pandas_udf(StringType())
def name_keys(names: pd.Series) -> pd.Series:
    """name_key of every name; Spark has no functions for Unicode forms or full case folding."""
    return names.map(name_key, na_action="ignore")
