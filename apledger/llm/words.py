"""Words of a text for matching: runs of digits, letters A to Z in lower case, and characters beyond ASCII."""

from __future__ import annotations

#: For every byte of UTF-8, the one it counts as; what belongs to no word counts as a blank.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def split_words(data: bytes) -> list[bytes]:
    return data.translate(WORD_BYTES).split()
