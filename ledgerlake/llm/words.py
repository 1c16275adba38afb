"""Fast splitting of UTF-8 texts into plain words."""

from __future__ import annotations

# ASCII letters are lower-cased, digits and all bytes of non-ASCII characters stay, and the rest parts words.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of digits, lower-cased ASCII letters and non-ASCII characters; none for NULL."""
    return (text or b"").translate(_PLAIN).split()
