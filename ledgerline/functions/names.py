"""Loose matching of column names typed by people or renamed by migrations."""

from __future__ import annotations

import re

# Request names typed by people: any white space, underscores and hyphens are ignored.
_LOOSE = re.compile(r"[\s_\-]+")
# Column names renamed by a migration: spaces, underscores and hyphens are ignored.
_SEPARATORS = re.compile(r"[ _\-]+")


def loose_name(name: str, prefix: str = "") -> str:
    """Lower case, an optional leading ``prefix`` removed, then white space, ``_`` and ``-`` deleted."""
    low = name.lower()
    if prefix and low.startswith(prefix.lower()):
        low = low[len(prefix):]
    return _LOOSE.sub("", low)


def column_stem(name: str, prefix: str = "") -> str:
    """Lower case, an optional leading ``prefix`` removed, then spaces, ``_`` and ``-`` deleted."""
    low = name.lower()
    if prefix and low.startswith(prefix.lower()):
        low = low[len(prefix):]
    return _SEPARATORS.sub("", low)
