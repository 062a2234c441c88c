"""Sets of word shingles as 64-bit hashes, computed with numpy over the bytes of a text."""

from __future__ import annotations

import numpy as np

SHINGLE = 5
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))  # A-Z only
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_random = np.random.default_rng(20240611)
_LETTER = _random.integers(0, 2**64, 256, "uint64")
_PLACE = _random.integers(0, 2**64, SHINGLE, "uint64") | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers: dict[str, np.ndarray] = {}


def _power(kind: str, n: int) -> np.ndarray:
    """The first n powers of the base, or of its inverse, modulo 2**64."""
    if kind not in _powers or len(_powers[kind]) < n:
        factors = np.full(max(n, 1 << 16), _BASE if kind == "up" else pow(_BASE, -1, 2**64), "uint64")
        factors[0] = 1
        _powers[kind] = np.cumprod(factors)
    return _powers[kind][:n]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def word_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash for each word, A-Z lower-cased, and where the words start and end in the UTF-8 text."""
    letters = np.frombuffer((text or "").encode("utf-8", "replace").translate(_LOWER), "uint8")
    inside = np.concatenate([[False], ~_SPACE[letters], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is a polynomial in its letters, taken from running sums over the text.
    sums = np.concatenate([np.zeros(1, "uint64"), np.cumsum(_LETTER[letters] * _power("up", len(letters)))])
    return _mix((sums[ends] - sums[starts]) * _power("down", len(letters) + 1)[starts]), starts, ends


def span_hashes(words: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """A hash for each span words[low:high], from the words' hashes."""
    sums = np.concatenate([np.zeros(1, "uint64"), np.cumsum(words * _power("up", len(words)))])
    return _mix((sums[high] - sums[low]) * _power("down", len(words) + 1)[low])


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of n words."""
    low = np.arange(max(0, len(words) - n + 1))
    return span_hashes(words, low, low + n)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words, A-Z lower-cased.

    A text with fewer words is one shingle of them all; one without words has none.
    """
    words, _, _ = word_hashes(text)
    if not len(words):
        return np.empty(0, "uint64")
    n = min(SHINGLE, len(words))
    together = np.full(len(words) - n + 1, n, "uint64")
    for k in range(n):
        together += _mix(words[k : len(words) - n + 1 + k] * _PLACE[k])
    return np.unique(_mix(together))


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the sets share at least ``percent`` per cent of their union."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common > 0 and 100 * common >= percent * (len(a) + len(b) - common)


def common_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two of the sets have in common, as a matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[place] > 1
    owner, place = owner[shared], (np.cumsum(held > 1) - 1)[place[shared]]
    common = np.zeros((len(sets), len(sets)), "int64")
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):  # a matrix of all would be large
        low, high = np.searchsorted(place, [start, start + 4096])
        has = np.zeros((len(sets), 4096), "float32")
        has[owner[low:high], place[low:high] - start] = 1
        common += (has @ has.T).astype("int64")
    return common
