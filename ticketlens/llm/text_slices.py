"""Very long texts in slices, so that lists of their words stay small."""

from __future__ import annotations

import re
from collections.abc import Iterator

SLICE = 1 << 20
_SPACE = re.compile(r"\s")


def slices(text: str, size: int = SLICE) -> Iterator[str]:
    """The whole text in parts of about ``size`` characters, cut at white space only."""
    at = 0
    while at < len(text):
        gap = _SPACE.search(text, at + size)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end
