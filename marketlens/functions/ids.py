"""Identifier expressions: prefixed UUID ids and MD5 hash keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical lower-case UUID text: 8-4-4-4-12 hexadecimal digits.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_suffix(c) -> Column:
    """Text after the first ':' of a prefixed id such as ``user:<uuid>``; NULL when there is no ':'."""
    return F.get(F.split(_col(c), ":", 2), 1)


def is_uuid(c) -> Column:
    return F.coalesce(_col(c).rlike(UUID_PATTERN), F.lit(False))


def extract_uuid(c) -> Column:
    """Lower-cased UUID after the prefix, or NULL when the id does not carry a valid one.

    A malformed id yields NULL instead of failing the query, so callers can count
    or reject such rows.
    """
    suffix = F.lower(id_suffix(c))
    return F.when(suffix.rlike(UUID_PATTERN), suffix)


def uuid_bytes(c) -> Column:
    """The 16 bytes of a UUID text, for moving many ids; :func:`uuid_text` gives the text back."""
    return F.unhex(F.replace(_col(c), F.lit("-")))


def uuid_text(c) -> Column:
    return F.regexp_replace(F.lower(F.hex(_col(c))), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


def hash_key(*cols, sep: str = "_") -> Column:
    """Lower-case hex MD5 of the parts' decimal text joined by ``sep``.

    ``concat`` (not ``concat_ws``) keeps a NULL part visible: the key is NULL
    instead of silently hashing a shorter text.
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.md5(F.concat(*parts))
