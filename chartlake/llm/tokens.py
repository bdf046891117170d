"""Encode texts as token ids inside Spark tasks.

Most words in a corpus are repeats, and a cache lookup is far cheaper than encoding. Texts are
therefore split at guaranteed token boundaries, each distinct word in a batch is encoded once, and
each worker keeps a bounded word cache. The ids are identical to those from encoding whole texts.
"""

import os
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORD_BYTES = 96
_SLOTS_PER_WORD = 4
_WORDS_PER_CALL = 5_000

# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Detects tokenizers that merge across split points or add a start-of-text marker.
_PROBE_TEXT = "It's one of the  12 345 cafés,\n and so,\nin.the\t end.\n\nA.\nB . . ( c ) 世界 мир \u0301x "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition. It ships with the tasks, so executors need no copy."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return this worker's encoder. The encoder and its word cache are reused across tasks."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_str(definition))


def binary_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(byte_offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


class Encoder:
    """Encodes whole texts, without truncation, padding or added special tokens."""

    def __init__(self, tokenizer: Tokenizer, max_cached_words: int = 1_000_000):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._memory = _WordCache(max_cached_words)

        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[
            [
                *_MULTIBYTE_SPACE_LEAD_BYTES,
                *(t.content.encode()[0] for t in added_tokens),
            ]
        ] = False
        self._may_cut = not any(
            t.rstrip or set(t.content) & set(" \n.,") for t in added_tokens
        )
        self._may_cut = self._may_cut and self._cuts_are_harmless()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, appending ``end_id`` to each. Return flat ids and text offsets."""
        data, text_offsets = _flatten_binary_array(texts)
        is_split = (
            self._word_ends(data) if self._may_cut else np.zeros(len(data) + 1, bool)
        )
        # Don't split before a text's last byte: the lookahead byte belongs to the next text.
        is_split[text_offsets[1:] - 1] = False
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)

        words = binary_array(data, splits).dictionary_encode()
        dictionary_ids = self._memory.ids_of(words.dictionary, self._encode_words)
        id_bytes, word_offsets = _flatten_binary_array(
            dictionary_ids.take(words.indices)
        )
        offsets = (
            word_offsets[np.searchsorted(splits, text_offsets)] // ID_TYPE.itemsize
        )
        ids = np.insert(id_bytes.view(np.uint32), offsets[1:], end_id).astype(
            ID_TYPE, copy=False
        )
        return ids, offsets + np.arange(len(offsets))

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        """Mark splits at a word's leading space or newline and its trailing period or comma."""
        is_split = np.zeros(len(data) + 1, bool)
        current, following = data[:-1], data[1:]
        before_word = self._starts_word[following]
        ends_line = (current == ord("\n")) & before_word
        is_split[:-2] = ends_line | (current == ord(" ")) & before_word
        is_split[1:-1] |= ends_line
        before_punctuation = np.flatnonzero(
            (following == ord(".")) | (following == ord(","))
        )
        is_split[before_punctuation + 1] |= _IS_LETTER[current[before_punctuation]]
        return is_split

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoded = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            texts = [word.decode(errors="replace") for word in batch]
            results = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            encoded += [array("I", result.ids).tobytes() for result in results]
        return pa.array(encoded, pa.large_binary())

    def _cuts_are_harmless(self) -> bool:
        ids, _ = self.encode(pa.array([_PROBE_TEXT.encode()]), 0)
        return (
            ids[:-1].tolist()
            == self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )


class _WordCache:
    """Caches token ids for up to ``capacity`` short words, in flat arrays far smaller than a dict.

    Each word hashes to a slot that holds an entry index. Entry 0 is the empty word.
    """

    def __init__(self, capacity: int):
        self._capacity, self._count = capacity, 1
        self._slots = np.zeros(_SLOTS_PER_WORD * capacity, np.int32)
        # One row for the words and one for their ids. Only the part in use occupies memory.
        self._bytes = np.empty((2, _MAX_CACHED_WORD_BYTES * capacity), np.uint8)
        self._offsets = np.zeros((2, capacity + 1), np.int64)

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Look up the token ids of distinct words, calling ``encode`` on cache misses."""
        hashes = np.fromiter(map(hash, words.to_numpy(zero_copy_only=False)), np.int64)
        slots = hashes % len(self._slots)
        stored = map(binary_array, self._bytes, self._offsets[:, : self._count + 1])
        cached_words, cached_ids = (
            values.take(self._slots[slots]) for values in stored
        )
        is_miss = pc.not_equal(cached_words, words).to_numpy(zero_copy_only=False)
        new_words = words.filter(is_miss)
        new_ids = encode(new_words)
        self._add(slots[is_miss], new_words, new_ids)
        return pc.replace_with_mask(cached_ids, is_miss, new_ids)

    def _add(self, slots: np.ndarray, *columns: pa.Array) -> None:
        if self._count == self._capacity:
            # Evict the newest entries, since frequent words tend to be cached early.
            self._count -= self._capacity // 4
            self._slots[self._slots >= self._count] = 0
        is_short = np.maximum(*map(pc.binary_length, columns)) <= _MAX_CACHED_WORD_BYTES
        start = self._count
        to_insert = np.flatnonzero(is_short & (self._slots[slots] == 0))[
            : self._capacity - start
        ]
        self._count += len(to_insert)
        self._slots[slots[to_insert]] = np.arange(start, self._count)
        for data, offsets, values in zip(self._bytes, self._offsets, columns):
            new_bytes, new_offsets = _flatten_binary_array(values.take(to_insert))
            offsets[start : self._count + 1] = offsets[start] + new_offsets
            data[offsets[start] : offsets[self._count]] = new_bytes


def _flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and zero-based value offsets of a binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
