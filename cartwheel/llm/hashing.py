"""64-bit hashes of the words of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text hashed at once.
CHUNK = 1 << 20

BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
_BYTE = np.random.default_rng(20240501).integers(0, 2**64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def words(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The hashes of each UTF-8 text's words, in order.

    Words are runs without ASCII white space; A-Z count as a-z.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    gap = _SPACE[data]
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if len(data) and not gap[0]:
        edge = np.concatenate([[0], edge])
    start, end = edge[0::2], edge[1::2]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * _powers(BASE, len(data)))])
    found = mix((sums[end] - sums[start]) * _powers(_INVERSE, len(data) + 1)[start])
    low = 0
    for high in np.searchsorted(start, ends).tolist():
        yield found[low:high]
        low = high


def chunks(texts: list[bytes]) -> Iterator[slice]:
    """Cut a list of texts into runs of about ``CHUNK`` bytes; a long text is a run of its own."""
    start = total = 0
    for i, t in enumerate(texts):
        total += len(t)
        if total >= CHUNK:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
