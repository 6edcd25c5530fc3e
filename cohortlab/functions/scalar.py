"""Scalar column functions.

Everything here builds a ``Column`` from built-in Spark expressions, so it
stays in whole-stage code generation and never calls back into Python.
All parsing is tolerant: text that does not parse gives null instead of an
error, which keeps ANSI mode on without failing jobs on dirty rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# ISO-8601 date-time with a mandatory offset: 'Z', or a sign and hh, hhmm or hh:mm.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: ColumnLike) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else is null."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def parse_iso_timestamp(c: ColumnLike) -> Column:
    """ISO-8601 date-time with an offset to a UTC instant; anything else is null.

    Text without an offset, with slashes or with an out-of-range field (hour 25)
    gives null rather than a guess in the session time zone.
    """
    text = _col(c)
    return F.when(text.rlike(ISO_WITH_OFFSET), text.try_cast("timestamp"))


def days_before(index_date: ColumnLike, date: ColumnLike, gap_days: int = 0) -> Column:
    """Signed days from ``date`` to ``index_date - gap_days`` (positive when earlier)."""
    index = _col(index_date)
    if gap_days:
        index = F.date_sub(index, gap_days)
    return F.datediff(index, _col(date))


def clean_name(c: ColumnLike) -> Column:
    """Lower-case a drug or lab name; white space is kept as typed."""
    return F.lower(_col(c))


def parse_number(c: ColumnLike) -> Column:
    """Number text with optional thousands commas to a double; unparsable text is null."""
    return F.regexp_replace(_col(c), ",", "").try_cast("double")


def icd9_category(c: ColumnLike) -> Column:
    """ICD-9 category: the first 4 characters of an E code, else the first 3."""
    code = _col(c)
    return F.when(code.startswith("E"), F.substring(code, 1, 4)).otherwise(F.substring(code, 1, 3))


def keyed_draw(seed: int | str, *keys: ColumnLike) -> Column:
    """A repeatable uniform draw in [0, 1) for a seed and key columns.

    The text ``seed:key1:key2...`` is hashed with md5; the first 8 hex digits,
    read unsigned and divided by 2^32, give the draw.  It depends only on the
    key, never on row order or partitioning.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[_col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def sigmoid(margin: ColumnLike) -> Column:
    """Logistic function 1 / (1 + e^-margin)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(margin)))


def softmax(logits: ColumnLike) -> Column:
    """Class probabilities of a logit array, shifted by the maximum for stability."""
    a = _col(logits)
    top = F.array_max(a)
    exps = F.transform(a, lambda x: F.exp(x - top))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(exps, lambda x: x / total)


def argmax(values: ColumnLike) -> Column:
    """0-based position of the largest element; ties go to the lower position."""
    a = _col(values)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def set_jaccard(a: ColumnLike, b: ColumnLike) -> Column:
    """|a ∩ b| / |a ∪ b| of two arrays taken as sets; 0 when both are empty."""
    x, y = F.array_distinct(_col(a)), F.array_distinct(_col(b))
    inter = F.size(F.array_intersect(x, y)).cast("double")
    union = F.size(F.array_union(x, y)).cast("double")
    return F.coalesce(F.try_divide(inter, union), F.lit(0.0))


def svmlight_line(label: ColumnLike, indices: ColumnLike, values: ColumnLike) -> Column:
    """``label idx:value ...`` with values printed to 6 decimals, single spaces."""
    pairs = F.arrays_zip(_col(indices).alias("i"), _col(values).alias("v"))
    entries = F.transform(pairs, lambda e: F.format_string("%d:%.6f", e["i"], e["v"]))
    return F.concat_ws(" ", _col(label).cast("string"), F.array_join(entries, " "))


def map_codes(c: ColumnLike, transform: Callable[[Column], Column] = icd9_category) -> Column:
    """Apply a caller-supplied code transform (a Column function or a pandas UDF)."""
    return transform(_col(c))


#: Ranges of the ICD-9 chapters by the first three digits of a code.
ICD9_CHAPTERS = ((1, 139), (140, 239), (240, 279), (280, 289), (290, 319), (320, 389), (390, 459), (460, 519), (520, 579),
                 (580, 629), (630, 679), (680, 709), (710, 739), (740, 759), (760, 779), (780, 799), (800, 999))


def icd9_chapter(c: ColumnLike) -> Column:
    """ICD-9 chapter of a code without dots: ``E``, ``V`` or a range such as ``001-139``; null if there is none."""
    code = _col(c)
    number = F.when(code.rlike("^[0-9]{3}"), F.substring(code, 1, 3).try_cast("int"))
    chapter = F.when(F.substring(code, 1, 1).isin("E", "V"), F.substring(code, 1, 1))
    for low, high in ICD9_CHAPTERS:
        chapter = chapter.when(number.between(low, high), F.lit(f"{low:03d}-{high:03d}"))
    return chapter
