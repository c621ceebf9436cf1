"""What counts as a word in running text, for SQL expressions and for byte strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Everything between ASCII white space; ``bytes.split()`` cuts UTF-8 text at the same places.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
