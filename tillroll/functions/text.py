"""Text helpers: Unicode-aware stripping and the standard missing-value tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The missing-value tokens that a CSV reader treats as null by default: the empty
# string and the common spreadsheet and NumPy spellings of "not available".
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# (?U) makes \s match every Unicode white-space character (tabs, no-break spaces,
# ideographic spaces), not only ASCII ones; Spark's trim removes plain spaces only.
_EDGE_WS = r"(?U)^\s+|\s+$"


def strip_ws(col: Column | str) -> Column:
    """Remove white space of any kind from both ends of a string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WS, "")


def null_tokens(col: Column | str, tokens=MISSING_TOKENS) -> Column:
    """Null when the value equals one of ``tokens`` exactly (case and spaces matter)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*tokens), c)
