"""Encode texts as token ids, stored as little-endian unsigned 32-bit integers."""

import json
import os
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
# Words are deduplicated per slab (a batch of texts), which is split and reassembled in chunks.
SLAB_BYTES = 16 << 20
CHUNK_BYTES = 1 << 18
# Words and their token ids are cached across slabs until the cache exceeds this size.
KNOWN_BYTES = 32 << 20
_WORDS_PER_CALL = 2_000


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 offsets (0 to ``len(data)``) that byte-level BPE never merges across.

    An offset is marked where a space or newline follows non-whitespace, or where a full stop
    or comma follows an ASCII letter. All other boundaries are left to the tokenizer.
    """
    starts = np.zeros(len(data) + 1, bool)
    previous, current = data[:-1], data[1:]
    starts[1:-1] = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    # Non-ASCII whitespace is encoded as C2 plus one byte, or as E1 to E3 plus two bytes.
    starts[2:] &= data[:-1] != 0xC2
    starts[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    starts[1:-1] |= ((current == ord(".")) | (current == ord(","))) & is_letter
    return starts


def _get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and data buffer of an Arrow string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _chunk_texts(texts: pa.Array, size: int) -> list[pa.Array]:
    """Group consecutive texts into chunks of about ``size`` bytes."""
    starts = np.flatnonzero(
        np.diff(_get_offsets_and_bytes(texts)[0][:-1] // size, prepend=-1)
    )
    return [texts[start:end] for start, end in pairwise([*starts, len(texts)])]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a zero-copy array of all words, and each text's offsets into that array."""
    text_offsets, data = _get_offsets_and_bytes(texts)
    is_boundary = _find_word_starts(data)
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(offsets, text_offsets)


def _supports_per_word_encoding(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """A ``tokenizers`` wrapper that caches token ids per word when that gives identical output."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._by_word = _supports_per_word_encoding(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._forget()

    def _forget(self) -> None:
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the token ids of each text, without adding special tokens."""
        if not self._by_word:
            yield from (self._ids(text.as_py()).tobytes() for text in texts)
            return
        for slab in _chunk_texts(texts, SLAB_BYTES):
            yield from self._encode_slab(slab)
            if self._known_words.nbytes + self._known_ids.nbytes > KNOWN_BYTES:
                self._forget()

    def _encode_slab(self, texts: pa.Array) -> Iterator[bytes]:
        chunks, text_offsets = zip(*map(_split_words, _chunk_texts(texts, CHUNK_BYTES)))
        indices = self._learn(chunks)
        for offsets in text_offsets:
            id_offsets, ids = _get_offsets_and_bytes(
                self._known_ids.take(indices[: offsets[-1]])
            )
            indices = indices[offsets[-1] :]
            yield from (
                ids[start:end].tobytes() for start, end in pairwise(id_offsets[offsets])
            )

    def _learn(self, chunks: Sequence[pa.Array]) -> pa.Array:
        """Encode and cache any new words in ``chunks``, and return every word's cache index."""
        n_cached = len(self._known_words)
        encoded = (
            pa.chunked_array([self._known_words, *chunks])
            .dictionary_encode()
            .combine_chunks()
        )
        self._known_words = encoded.dictionary
        new_ids = [
            self._word_ids(self._known_words.slice(start, _WORDS_PER_CALL))
            for start in range(n_cached, len(self._known_words), _WORDS_PER_CALL)
        ]
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return encoded.indices[n_cached:]

    def _word_ids(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        joinable = [
            word for word in words if word[0] in " \n" and not word[-1].isspace()
        ]
        ids_by_word = dict(zip(joinable, self._ids_of_joined(joinable)))
        all_ids = [ids_by_word.get(word) or self._ids(word).tobytes() for word in words]
        return pa.array(all_ids, pa.large_binary())

    def _ids_of_joined(self, words: list[str]) -> list[bytes]:
        """Encode the concatenated words in one call, then split the ids per word by byte length."""
        ids = self._ids("".join(words))
        word_ends = np.cumsum([len(word.encode()) for word in words])
        split_indices = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_ends, side="right"
        )
        packed = ids.tobytes()
        offsets = [0, *(split_indices * ID_TYPE.itemsize).tolist()]
        return [packed[start:end] for start, end in pairwise(offsets)]

    def _ids(self, text: str) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, ID_TYPE)
