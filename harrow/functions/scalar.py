"""Scalar column functions used by the panel, cleaning and extraction jobs.

All of them are compositions of built-in ``pyspark.sql.functions``, so they run
inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """A floating NaN becomes NULL; other values, NULL included, pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def percent_of(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den * 100`` as a double; NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double")) * F.lit(100.0)


def strict_cast(c: ColumnOrName, data_type: str) -> Column:
    """Casts ``c``; a present value that does not convert fails the job.

    The failure does not depend on the session's ANSI setting: the cast is
    tried, and a non-NULL input with a NULL result raises an error naming the
    value.
    """
    c = _col(c)
    converted = c.try_cast(data_type)
    message = F.concat(F.lit(f"cannot cast to {data_type}: "), c.cast("string"))
    return F.when(c.isNotNull() & converted.isNull(), F.raise_error(message)).otherwise(converted)


def trimmed_bigint(c: ColumnOrName) -> Column:
    """Integer text with surrounding spaces removed, read as a 64-bit integer.

    NULL stays NULL. Any other text fails the job, because a silently dropped
    count would corrupt every running total.
    """
    return strict_cast(F.trim(_col(c)), "bigint")


def to_calendar_date(c: ColumnOrName) -> Column:
    """The calendar date of a timestamp without time zone (time of day dropped)."""
    return _col(c).cast("date")


def coalesce_value(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a`` if it is not NULL, else ``b``."""
    return F.coalesce(_col(a), _col(b))


def prefix_through(c: ColumnOrName, sep: str = ",") -> Column:
    """Text from the start up to and including the first ``sep``.

    An empty string when ``sep`` does not occur; NULL for NULL.
    """
    c = _col(c)
    return F.substring(c, F.lit(1), F.instr(c, sep))


def split_before_first(c: ColumnOrName, sep: str = ",") -> Column:
    """Text before the first ``sep``; NULL when ``sep`` does not occur."""
    c = _col(c)
    pos = F.instr(c, sep)
    return F.when(pos > 0, F.substring(c, F.lit(1), pos - 1))


def split_after_first(c: ColumnOrName, sep: str = ",") -> Column:
    """Text after the first ``sep``, leading space kept.

    At most as many characters as ``c`` has without trailing spaces are taken,
    so trailing spaces of the whole text are cut. Without ``sep`` the whole text
    is returned unchanged.
    """
    c = _col(c)
    pos = F.instr(c, sep)
    return F.when(
        pos > 0, F.substring(c, pos + F.lit(len(sep)), F.length(F.rtrim(c)))
    ).otherwise(c)


def part_from_right(c: ColumnOrName, n: int, max_parts: int = 4) -> Column:
    """The ``n``-th part from the right, cutting at commas and periods alike.

    Every comma counts as a period. More than ``max_parts`` parts gives NULL,
    as does a missing or empty part. Spaces are kept (``' TN'``).
    """
    parts = F.split(F.replace(_col(c), F.lit(","), F.lit(".")), r"[.]", -1)
    part = F.try_element_at(parts, F.lit(-n))
    return F.when(F.size(parts) <= max_parts, F.nullif(part, F.lit("")))


def recode_yes_no(c: ColumnOrName) -> Column:
    """``'Y'`` becomes ``'Yes'`` and ``'N'`` becomes ``'No'``.

    The test is on the upper-cased value without trailing spaces, so ``'y'``
    and ``'Y '`` recode too. Other values, NULL included, stay as they are.
    """
    c = _col(c)
    key = F.upper(F.rtrim(c))
    return F.when(key == "Y", F.lit("Yes")).when(key == "N", F.lit("No")).otherwise(c)


def after_last(c: ColumnOrName, sep: str) -> Column:
    """Text after the last ``sep``, or all of it when ``sep`` is absent."""
    return F.substring_index(_col(c), sep, -1)


def nth_token(c: ColumnOrName, n: int, sep: str = " ") -> Column:
    """The ``n``-th (1-based) part of the text cut at each single ``sep``.

    NULL when there are fewer than ``n`` parts.
    """
    import re

    return F.get(F.split(_col(c), re.escape(sep), -1), n - 1)


def cast_numeric(c: ColumnOrName, data_type: str, strict: bool = True) -> Column:
    """Casts to a numeric type: ``bigint`` truncates, ``decimal(p,s)`` rounds half
    away from zero, ``double`` is 8-byte floating point.

    Strict casts fail the job on text that is not a number or a value that does
    not fit; with ``strict=False`` such values become NULL.
    """
    c = _col(c)
    return strict_cast(c, data_type) if strict else c.try_cast(data_type)


def standardize_date(c: ColumnOrName, formats: list[str] | None = None) -> Column:
    """A calendar date from a timestamp, a date or text.

    Without ``formats`` the value is cast (strictly). With ``formats`` text is
    parsed with each pattern in turn (for example ``'MMMM d, yyyy'`` for
    ``April 9, 2013``), and text matching none gives NULL.
    """
    c = _col(c)
    if not formats:
        return c.cast("date")
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])
