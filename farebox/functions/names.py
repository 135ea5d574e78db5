"""Snake-case column names for loaded files.

The loader renames every source column by these steps, in order:

1. strip outer white space;
2. turn each run of characters other than ASCII letters, digits and ``_``
   into one ``_``;
3. put ``_`` between any character and a following capital that starts a
   run of lower-case letters (``PULocation`` -> ``PU_Location``);
4. put ``_`` between a lower-case letter or digit and a following capital
   (``LocationID`` -> ``Location_ID``);
5. collapse repeated ``_``; lower-case; strip outer ``_``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

_NOT_WORD = re.compile(r"[^A-Za-z0-9_]+")
_BEFORE_CAPITAL_WORD = re.compile(r"(?<=.)(?=[A-Z][a-z])")
_LOWER_THEN_CAPITAL = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
_REPEATED_UNDERSCORE = re.compile(r"_{2,}")


def normalize_column_name(name: str) -> str:
    """Snake-case one source column name (see the module docstring)."""
    out = _NOT_WORD.sub("_", name.strip())
    out = _BEFORE_CAPITAL_WORD.sub("_", out)
    out = _LOWER_THEN_CAPITAL.sub("_", out)
    out = _REPEATED_UNDERSCORE.sub("_", out)
    return out.lower().strip("_")


def normalized_names(names: Iterable[str]) -> list[str]:
    """Normalise a list of names; two names with one result is an error."""
    names = list(names)
    seen: dict[str, str] = {}
    out = []
    for name in names:
        new = normalize_column_name(name)
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {name!r} both normalise to {new!r}"
            )
        seen[new] = name
        out.append(new)
    return out
