"""Whole texts as arrays of code points, in portions of bounded size, for hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

PORTION = 1 << 19  # code points handled at once


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def portions(texts: Iterable[str | None], ahead: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cut texts into portions ``(letters, numbers, starts)``.

    ``letters`` holds lower-cased code points with everything that is no letter as 0. Each piece
    starts at ``starts[i]``, belongs to text ``numbers[i]`` and is followed by the ``ahead``
    code points that come next in its text, or by 0 at the end, so that an n-gram of up to
    ``ahead + 1`` characters is seen from every position exactly once. Those extra positions are
    the last ``ahead`` of each piece.
    """
    pieces, numbers, lengths, held = [], [], [], 0

    def flush():
        points = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        letters = np.where(_letters()[points], points, 0).astype(np.uint32)
        return letters, np.array(numbers), np.concatenate(([0], np.cumsum(lengths)[:-1])).astype(np.int64)

    for number, text in enumerate(texts):
        text = (text or "").lower()
        for at in range(0, max(len(text), 1), PORTION):
            piece = text[at : at + PORTION + ahead]
            piece += "\0" * (min(PORTION, len(text) - at) + ahead - len(piece))
            pieces.append(piece)
            numbers.append(number)
            lengths.append(len(piece))
            held += len(piece)
            if held >= PORTION:
                yield flush()
                pieces, numbers, lengths, held = [], [], [], 0
    if pieces:
        yield flush()


def hashed(letters: np.ndarray, n: int, buckets: int) -> np.ndarray:
    """Bucket of the n-gram that starts at each position but the last ``n - 1``."""
    end = len(letters) - n + 1
    mixed = letters[:end] + np.uint32(n)
    for k in range(1, n):
        mixed = mixed * np.uint32(0x01000193) + letters[k : end + k]
    mixed *= np.uint32(0x9E3779B1)
    return mixed >> np.uint32(32 - int(buckets).bit_length() + 1)
