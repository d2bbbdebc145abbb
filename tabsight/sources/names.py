"""Names for the columns of typed tables."""

from __future__ import annotations

from collections.abc import Iterable


def unique_names(names: Iterable[str], taken: Iterable[str] = ("upload_id", "line_no")) -> list[str]:
    """Column names that differ in more than case from each other and from those already ``taken``."""
    taken = set(taken)
    out = []
    for n in names:
        base = name = n or "unnamed"
        k = 0
        while name.lower() in taken:
            k += 1
            name = f"{base}.{k}"
        taken.add(name.lower())
        out.append(name)
    return out
