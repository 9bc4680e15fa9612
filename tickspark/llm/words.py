"""Cut texts where byte-level tokenizers always cut them.

The split pattern of byte-level vocabularies lets a word take one space before
it. A single space therefore starts a new piece, and a text can be encoded word
by word, which lets words be remembered. Of a longer run of white space, the
last character belongs to the word after it, if there is one, and the others
form a piece of their own. ``split_words`` cuts texts by these rules.
"""

from __future__ import annotations

import re

#: How byte-level vocabularies split a text before merging.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: Vocabulary files write each byte as one letter: printable Latin-1 characters
#: stand for themselves, the other bytes for the letters from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_REST = [b for b in range(256) if b not in _PRINTABLE]
BYTE_LETTERS = {b: chr(b) for b in _PRINTABLE} | {b: chr(0x100 + i) for i, b in enumerate(_REST)}
_LETTER_BYTES = {c: b for b, c in BYTE_LETTERS.items()}


def letters_to_bytes(token: str) -> bytes:
    """The bytes that a token of a vocabulary file stands for."""
    return bytes(_LETTER_BYTES[c] for c in token)


#: White space as the tokenizers see it; Python's own ``\s`` has four control characters more.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(f"[{_SPACE}]?[^{_SPACE}]+|[{_SPACE}]+(?=[{_SPACE}][^{_SPACE}])|[{_SPACE}]+")


def split_words(text: str) -> list[str]:
    """Pieces of ``text`` that can be encoded one by one: words with the white space before them, and longer white space."""
    return _WORD.findall(text)
