"""Words of a text: maximal runs of anything but space, tab, and line breaks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; none for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")
