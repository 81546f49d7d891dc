"""URL parts of stored pages: the business name and the page parameter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path_segment_after(url: Column | str, marker: str = "/review/") -> Column:
    """The path segment that follows ``marker`` (up to ``/``, ``?`` or ``#``)."""
    url = F.col(url) if isinstance(url, str) else url
    import re

    return F.regexp_extract(url, re.escape(marker) + r"([^/?#]*)", 1)


def page_parameter(url: Column | str, name: str = "page") -> Column:
    """Integer value of the first ``name`` query parameter, else NULL.

    Only an optional sign followed by decimal digits counts as an integer, so
    ``'3.0'``, ``''`` and ``'x'`` give NULL, as does a value beyond 32 bits.
    """
    url = F.col(url) if isinstance(url, str) else url
    raw = F.try_parse_url(url, F.lit("QUERY"), F.lit(name))
    return F.when(raw.rlike(r"^[+-]?[0-9]+$"), raw.try_cast("int"))
