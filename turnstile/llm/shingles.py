"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
TEXT_BYTES = 1 << 20  # text hashed in one step, which takes some 50 times as much memory; a longer text is a step of its own

_rng = np.random.default_rng(20240501)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE = _rng.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_POWERS = np.ones(1, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    """``_BASE`` to the powers 0 to n-1, modulo 2**64."""
    global _POWERS
    if len(_POWERS) < n:
        steps = np.full(max(n, 1 << 10), _BASE, np.uint64)
        steps[0] = 1
        _POWERS = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[:n]


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word: a maximal run of bytes other than ASCII white space."""
    gap = _SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gap, [True]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    # Powers count from the word's own start, so equal words hash alike anywhere.
    place = np.arange(len(data))
    place[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, len(data))))
    longest = int((ends - starts).max())
    powers = _powers(longest + 1)
    values = np.where(gap, np.uint64(0), _BYTE[_LOWER[data]] * powers[np.minimum(place, longest)])
    return starts, _mix(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64))


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text its distinct shingles as sorted hashes.

    A-Z count as a-z. A text of fewer words than a shingle has one, its whole
    sequence; one without words has none.
    """
    held: list[bytes] = []
    size = 0
    for i, text in enumerate(texts):
        held.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(held[-1])
        if size >= TEXT_BYTES or i == len(texts) - 1:
            yield from _sets(held)
            held, size = [], 0


def _sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    # A space ends each text, so that no word reaches into the next one.
    starts, words = _word_hashes(np.frombuffer(b" ".join([*texts, b""]), np.uint8))
    ends = np.cumsum([len(text) + 1 for text in texts])
    cuts = np.searchsorted(starts, ends)
    runs = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS):
        runs += words[k : k + len(runs)] * _PLACE[k]
    runs = _mix(runs)
    begin = 0
    for end in cuts:
        n = end - begin
        if n >= SHINGLE_WORDS:
            found = np.sort(runs[begin : end - SHINGLE_WORDS + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif n:
            short = (words[begin:end] * _PLACE[:n]).sum(dtype=np.uint64) + np.uint64(n)
            yield _mix(np.array([short], np.uint64))
        else:
            yield np.empty(0, np.uint64)
        begin = end
