"""Word shingles of whole texts as sets of 48-bit hashes, and their SuperMinHash signatures."""

from __future__ import annotations

import numpy as np

from creditspark.llm.text_batches import LOWER

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE, _STEP, _GOLDEN = np.uint64(0x100000001B3), np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mixed(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)[LOWER]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each white-space separated word (A-Z lower-cased), and each text's offsets into them."""
    letter = ~_SPACE[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    text_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[text_starts] = letter[text_starts]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    at = np.flatnonzero(letter)
    lengths = np.diff(np.append(np.searchsorted(at, starts), len(at)))
    power = np.cumprod(np.full(int(lengths.max()), _BASE))
    place = np.arange(len(at)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return mixed(np.add.reduceat(_LETTER[data[at]] * power[place], np.cumsum(lengths) - lengths)), bounds


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text index, hash)`` of each text's distinct ``size``-word shingles, sorted.

    A text of fewer words has its whole word sequence as one shingle; one
    without words has none.  A block holds at most 65,536 texts.
    """
    words, bounds = word_hashes(data, offsets)
    counts = np.diff(bounds)
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), shingles)
    start = np.repeat(bounds[:-1], shingles) + np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    length = np.minimum(counts[text], size)
    value = np.zeros(len(text), np.uint64)
    for k in range(size):
        inside = length > k
        if inside.all():
            value = mixed(value * _STEP + words[start + k])
        else:
            value[inside] = mixed(value[inside] * _STEP + words[start[inside] + k])
    key = np.sort((text.astype(np.uint64) << np.uint64(48)) | (value >> np.uint64(16)))
    key = key[np.append(True, key[1:] != key[:-1])] if len(key) else key
    return (key >> np.uint64(48)).astype(np.int64), key & np.uint64((1 << 48) - 1)


def super_minhash(text: np.ndarray, shingle: np.ndarray, texts: int, slots: int) -> np.ndarray:
    """SuperMinHash signatures (Ertl, 2017): a ``texts x slots`` array; ``slots`` must be prime.

    Every shingle visits all slots in an order of its own, and a slot takes the
    shingle that comes to it at the lowest rank, ties by a random value.  All
    shingles take a rank together, so that a text is finished, and its shingles
    leave, as soon as its slots are filled.  The orders are arithmetic
    progressions modulo ``slots``, which need no stored permutation.
    """
    signature = np.full(texts * slots, np.iinfo(np.uint64).max, np.uint64)
    filled = np.zeros(texts * slots, bool)
    scattered = mixed(shingle * _GOLDEN + np.uint64(1))
    n = np.uint64(slots)
    slot = (scattered % n).astype(np.int64)
    step = (scattered // n % (n - np.uint64(1))).astype(np.int64) + 1
    salts = np.arange(1, slots + 1, dtype=np.uint64) * _GOLDEN
    for salt in salts:
        target = text * slots + slot
        free = ~filled[target]
        taken = target[free]
        np.minimum.at(signature, taken, mixed(scattered[free] + salt))
        filled[taken] = True
        open_text = ~filled.reshape(texts, slots).all(axis=1)
        stay = open_text[text]
        if not stay.any():
            break
        slot = (slot + step) % slots
        if not stay.all():
            text, scattered, slot, step = text[stay], scattered[stay], slot[stay], step[stay]
    return signature.reshape(texts, slots)
