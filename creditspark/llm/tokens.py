"""Byte-level BPE ids of whole texts at corpus speed.

The tokenizer never merges across a single space between two words, so a text
is cut there and each distinct word is encoded once per worker; its ids are then
gathered for every place where it stands.  The ids equal those of encoding the
whole text in one call.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditspark.llm.text_batches import ragged_positions, text_blocks, text_bytes

#: Words a worker remembers before it gives up the rare ones.
WORDS_KEPT = 200_000
#: New words handed to the tokenizer as one string.
JOINED_WORDS = 250
#: Bytes of text encoded at a time.
ENCODE_BYTES = 1 << 20
#: Bytes of new words that the tokenizer gets in one call.
TOKENIZER_BYTES = 1 << 18

_ASCII_SPACE = np.zeros(256, bool)
_ASCII_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: First bytes of the characters among which Unicode's other white space lies.
_WIDE_SPACE_LEAD = np.zeros(256, bool)
_WIDE_SPACE_LEAD[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words start: at each text's start and at each single space between two words.

    A space beside a character that could be white space outside ASCII is left
    inside its word, which only makes that word longer.
    """
    n = len(data)
    cut = np.zeros(n + 1, bool)
    if n > 2:
        here = np.flatnonzero(data[1:-1] == 32) + 1
        after, before = data[here + 1], data[here - 1]
        good = ~(_ASCII_SPACE[after] | _WIDE_SPACE_LEAD[after] | _ASCII_SPACE[before])
        wide = before >= 0x80
        good &= ~(wide & ((data[here - 2] == 0xC2) | _WIDE_SPACE_LEAD[data[np.maximum(here - 3, 0)]]))
        cut[here[good]] = True
    cut[offsets] = True
    return np.flatnonzero(cut[:n])


class WordEncoder:
    """Encodes blocks of texts with one tokenizer file, remembering words it has seen."""

    def __init__(self, path: str, words_kept: int | None = None):
        self._words_kept = words_kept or WORDS_KEPT
        # Spark already runs a task on each core; threads of the tokenizer's own would each hold memory of their own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._bytes_of = np.zeros(self.vocabulary_size, np.int64)
        for token, i in vocabulary.items():  # a byte-level token has one character for each byte
            self._bytes_of[i] = len(token)
        self.forget()

    def forget(self) -> None:
        """Give up the remembered words until new texts come."""
        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, np.uint32)
        self._ends = np.zeros(1, np.int64)
        self._blocks = np.zeros(0, np.int64)

    def _forget_rare(self) -> None:
        """Give up the words that stood in one block only: most never come again."""
        often = np.flatnonzero(self._blocks > 1)
        if len(often) > self._words_kept // 2:
            self.forget()
            return
        lengths = np.diff(self._ends)[often]
        self._ids = self._ids[ragged_positions(self._ends[often], lengths)]
        self._words, self._ends = self._words.take(pa.array(often)), np.append(0, np.cumsum(lengths))
        self._blocks = np.ones(len(often), np.int64)

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids and each text's number of them.  The tokenizer's own results take some hundred bytes an id, so few texts
        at a time are given to it."""
        ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for first, end, _, _ in text_blocks(texts, TOKENIZER_BYTES):
            encoded = [e.ids for e in self._tokenizer.encode_batch_fast(
                texts.slice(first, end - first).cast(pa.large_string()).to_pylist(), add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32, int(lengths[-1].sum())))
        return np.concatenate(ids), np.concatenate(lengths)

    def _learn(self, words: pa.Array) -> None:
        """Encode new words: those that a space sets apart many at a time, the rest singly."""
        data, offsets = text_bytes(words)
        last = np.maximum(offsets[1:] - 1, 0)
        apart = (np.diff(offsets) > 1) & (data[offsets[:-1]] == 32) & (data[last] < 0x80) & ~_ASCII_SPACE[data[last]]
        apart &= ~_ASCII_SPACE[data[np.minimum(offsets[:-1] + 1, len(data) - 1)]]
        plain, rest = words.filter(pa.array(apart)), words.filter(pa.array(~apart))
        for group, joined in ((plain, True), (rest, False)):
            if not len(group):
                continue
            if joined:
                group_data, bounds = text_bytes(group)
                ends = np.append(bounds[:-1:JOINED_WORDS], bounds[-1])
                ids, _ = self._encode_texts(pa.Array.from_buffers(
                    pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(group_data)]))
                lengths = np.diff(np.searchsorted(np.cumsum(self._bytes_of[ids]), bounds, side="right"))
            else:
                ids, lengths = self._encode_texts(group)
            self._words = pa.concat_arrays([self._words, group])
            self._ids = np.concatenate([self._ids, ids])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(lengths)])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block's texts, and each text's ``n + 1`` offsets into them."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if len(self._words) > self._words_kept:
            self._forget_rare()
        starts = word_starts(data, offsets)
        bounds = np.append(starts, len(data)).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        known = pc.index_in(coded.dictionary, value_set=self._words)
        if known.null_count:
            before = len(self._words)
            new = coded.dictionary.filter(known.is_null())
            self._learn(new)
            added = pc.index_in(new, value_set=self._words[before:])
            known = pc.replace_with_mask(known, known.is_null(), pc.add(added, pa.scalar(before, pa.int32())))
        known = known.to_numpy(zero_copy_only=False)
        self._blocks = np.append(self._blocks, np.zeros(len(self._words) - len(self._blocks), np.int64))
        self._blocks[known] += 1
        at = known[coded.indices.to_numpy()]
        first = self._ends[at]
        lengths = self._ends[at + 1] - first
        ids = self._ids[ragged_positions(first, lengths)]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ids, before[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=2)
def word_encoder(path: str, words_kept: int | None = None) -> WordEncoder:
    """The worker's encoder for a tokenizer file."""
    return WordEncoder(path, words_kept)
