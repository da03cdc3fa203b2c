"""Fast word splitting on UTF-8 bytes.

All rules treat only ASCII characters as separators or as letters to lower-case,
and the bytes of non-ASCII characters are never ASCII, so bytes are safe to split.
"""

from __future__ import annotations

_KEEP = set(b"0123456789abcdefghijklmnopqrstuvwxyz") | set(range(128, 256))
_ALNUM = bytes(b if b in _KEEP else 32 for b in bytes(range(256)).lower())


def alnum_words(text: str | None) -> list[bytes]:
    """Lower-case words of ASCII letters, digits and any non-ASCII characters."""
    return text.encode().translate(_ALNUM).split() if text else []


def spaced_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as they are."""
    return text.encode().split() if text else []


def lower_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.encode().lower().split() if text else []
