"""Helpers for column names that come from data, such as the header of an export."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Append the zero-based position to each duplicated column name (case-insensitive)."""
    name_counts = Counter(name.lower() for name in header)
    return [
        name if name_counts[name.lower()] == 1 else f"{name}{position}"
        for position, name in enumerate(header)
    ]
