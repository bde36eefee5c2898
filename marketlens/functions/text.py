"""Text expressions: category paths, fixed-offset codes, name normalisation and serving keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_levels(c, sep: str = "-", n: int = 5) -> list[Column]:
    """The first ``n`` parts of a category path as integers; a missing or non-numeric part is 0."""
    parts = F.split(_col(c), sep)
    return [F.coalesce(F.get(parts, i).try_cast("bigint"), F.lit(0).cast("bigint")) for i in range(n)]


def slice_code(c, start: int, length: int | None = None) -> Column:
    """Substring at a 1-based offset; without ``length`` the rest of the text."""
    c = _col(c)
    if length is None:
        return F.substr(c, F.lit(start))
    return F.substr(c, F.lit(start), F.lit(length))


def normalize_names(c, replacements: Sequence[tuple[str, str]], lower: bool = False) -> Column:
    """Apply literal replacements in order, then optionally lower-case."""
    out = _col(c)
    for old, new in replacements:
        out = F.replace(out, F.lit(old), F.lit(new))
    return F.lower(out) if lower else out


def serving_key(prefix: str, ts_or_date, hour, suffix: str) -> Column:
    """Key such as ``fav:level2:2024-3-5:03h:top5``.

    Month and day are not zero-padded; the hour is two digits.
    """
    d = _col(ts_or_date)
    return F.format_string(
        "%s%d-%d-%d:%02dh:%s",
        F.lit(prefix), F.year(d), F.month(d), F.dayofmonth(d), _col(hour), F.lit(suffix),
    )
