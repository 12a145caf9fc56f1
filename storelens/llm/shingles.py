"""Sets of word shingles as sorted 64-bit hashes, computed for many texts at once.

Words are runs of anything but ASCII white space, with A-Z lower-cased. A text
of fewer than ``WIDTH`` words has its whole sequence as its one shingle; a text
without words has none. Equal shingles have equal hashes; two different ones
among a billion share a hash with a chance of about three in a hundred, which
moves one intersection size by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from storelens.llm.common import by_bytes

WIDTH = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (the splitmix64 finaliser)."""
    x = x + _ODD
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in the bytes, and where each word starts."""
    letter = (data != 32) & ((data < 9) | (data > 13))
    before = np.empty_like(letter)
    before[:1], before[1:] = False, letter[:-1]
    starts = np.flatnonzero(letter & ~before)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    kept = np.flatnonzero(letter)
    first = np.searchsorted(kept, starts)
    lengths = np.diff(np.append(first, len(kept)))
    place = mixed((np.arange(len(kept)) - np.repeat(first, lengths)).astype(np.uint64)) | np.uint64(1)
    sums = np.add.reduceat((data[kept].astype(np.uint64) + np.uint64(1)) * place, first)
    return mixed(sums + lengths.astype(np.uint64) * _ODD), starts


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, in ascending order."""
    weights = mixed(np.arange(1, WIDTH + 1, dtype=np.uint64)) | np.uint64(1)
    for part in by_bytes(texts):
        raw = [text.encode("utf-8", "surrogatepass").lower() for text in texts[part]]
        words, starts = _word_hashes(np.frombuffer(b"\n".join(raw), np.uint8))
        ends = np.cumsum([len(x) + 1 for x in raw])
        cuts = np.searchsorted(starts, np.append(0, ends))
        room = max(0, len(words) - WIDTH + 1)
        runs = np.zeros(room, np.uint64)
        for k in range(WIDTH):
            runs += words[k: k + room] * weights[k]
        runs = mixed(runs)
        for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if high - low >= WIDTH:
                yield np.unique(runs[low: high - WIDTH + 1])
            elif high > low:
                yield mixed((words[low:high] * weights[: high - low]).sum(keepdims=True) + np.uint64(high - low))
            else:
                yield np.zeros(0, np.uint64)
