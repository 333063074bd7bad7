"""Encode long text without white space in halves and join them exactly.

The text is cut in half until its parts are short, and all parts are encoded
in one call, which the ``tokenizers`` library spreads over its threads. Then
neighbours are joined from the bottom up. Tokens next to a cut can be wrong,
so a window around the cut is encoded again and grows until it shares a whole
token with the left side and one with the right side.

Sharing a token is enough. Merging is local: a row of tokens is the encoding
of its text when every two neighbours are, and each pair of the joined row
lies within the left side, the window or the right side. The last token of a
part carries the end-of-word mark, so it never counts as shared while text
follows. Text whose reading depends on what stands before it (contractions,
special tokens, characters that change length when normalised) is not cut.
"""

from __future__ import annotations

from itertools import pairwise
from unicodedata import is_normalized

from tokenizers import Tokenizer

#: Longer text is cut in half.
LEAF_CHARS = 256
#: Characters on each side of a cut in its first window.
WINDOW_CHARS = 32

#: Id, first character and end of a token.
Token = tuple[int, int, int]


def _tokens(encoding, shift: int) -> list[Token]:
    return [(i, a + shift, b + shift) for i, (a, b) in zip(encoding.ids, encoding.offsets, strict=True)]


def _join(tokenizer: Tokenizer, text: str, left: list[Token], right: list[Token], cut: int) -> list[Token]:
    """Tokens of the text that ``left`` and ``right`` cover, which meet at ``cut``."""
    first, end = left[0][1] if left else cut, right[-1][2] if right else cut
    far = WINDOW_CHARS
    while True:
        keep = len(left)
        while keep and (left[keep - 1][1] > cut - far or keep > 1 and left[keep - 2][2] > left[keep - 1][1]):
            keep -= 1
        keep = max(keep - 1, 0)
        start = left[keep][1] if keep else first
        stop = min(end, cut + far)
        window = _tokens(tokenizer.encode(text[start:stop], add_special_tokens=False), start)
        left_agrees = not keep or bool(window) and window[0] == left[keep]
        if left_agrees and stop == end:
            return left[:keep] + window
        places = {t: i for i, t in enumerate(right[:-1]) if t[1] < stop}
        shared = next((i for i in range(len(window) - 2, 0, -1) if window[i] in places and window[i][1] > cut), None)
        if left_agrees and shared is not None:
            return left[:keep] + window[:shared] + right[places[window[shared]] :]
        far *= 2


def can_cut(text: str) -> bool:
    """Whether parts of ``text`` read the same wherever it is cut."""
    return "'" not in text and "<|" not in text and is_normalized("NFC", text) and len(text.lower()) == len(text)


def encode_halves(tokenizer: Tokenizer, text: str, leaf: int = LEAF_CHARS) -> list[int]:
    """Ids of ``text``, equal to those of encoding it in one piece; none for an empty text."""
    bounds = [0, len(text)]
    if not can_cut(text):
        return tokenizer.encode(text, add_special_tokens=False).ids
    while any(b - a > leaf for a, b in pairwise(bounds)):
        bounds = sorted({*bounds, *((a + b) // 2 for a, b in pairwise(bounds))})
    parts = tokenizer.encode_batch([text[a:b] for a, b in pairwise(bounds)], add_special_tokens=False)
    rows = [_tokens(e, a) for e, a in zip(parts, bounds, strict=False)]
    while len(rows) > 1:
        cuts = bounds[1:-1:2]
        rows = [_join(tokenizer, text, *rows[2 * i : 2 * i + 2], cut) for i, cut in enumerate(cuts)] + rows[2 * len(cuts) :]
        bounds = [*bounds[:-1:2], bounds[-1]]
    return [i for i, _, _ in rows[0]]
