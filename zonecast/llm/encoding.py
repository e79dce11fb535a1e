"""Encode batches of text as token ids with the ``tokenizers`` library."""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A worker clears its token id cache once the cached words exceed this size.
MAX_CACHE_BYTES = 24 * 2**20


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def _encodes_words_independently(definition: dict) -> bool:
    """Return whether a word's token ids are guaranteed to be context-independent, as in plain byte-level BPE."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and model["type"] == "BPE"
        and not (
            model["dropout"]
            or model["continuing_subword_prefix"]
            or model["end_of_word_suffix"]
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or " " in token["content"]
            or "\n" in token["content"]
            for token in definition["added_tokens"]
        )
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words (zero-copy, keeping leading whitespace) and return them with per-text word offsets.

    Splits occur before a space or newline that follows a known non-whitespace character: visible ASCII, or a
    two-byte UTF-8 character from U+00C0 upwards. No byte-level token spans such a boundary.
    """
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = data.slice(text_offsets[0], text_offsets[-1] - text_offsets[0])
    text_offsets = text_offsets - text_offsets[0]
    utf8_bytes = np.frombuffer(data, np.uint8)

    is_visible = (utf8_bytes > 0x20) & (utf8_bytes < 0x7F)
    is_visible[1:] |= (utf8_bytes[:-1] >= 0xC3) & (utf8_bytes[:-1] <= 0xDF)
    is_boundary = np.zeros(len(utf8_bytes) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (utf8_bytes[1:] == ord(" ")) | (utf8_bytes[1:] == ord("\n"))
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int64)
    return pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    ), np.searchsorted(boundaries, text_offsets)


class Encoder:
    """Batch encoder that produces the same ids as tokenizing each full text without adding special tokens.

    If the tokenizer allows it, each distinct word is encoded once and cached, which is many times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.id_limit = max(vocabulary.values()) + 1
        self._by_word = _encodes_words_independently(
            json.loads(self._tokenizer.to_str())
        )
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(self.id_limit, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            encoded = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            ids = pa.array(encoded, pa.list_(pa.uint32()))
            return ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy())
        words, word_offsets = _split_into_words(texts)
        words = words.dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy()[word_offsets])

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def _recall(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids for an array of distinct words, tokenizing only the cache misses."""
        if self._words.nbytes > MAX_CACHE_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        if len(uncached_words):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(uncached_words)
            )
            self._words = pa.concat_arrays([self._words, uncached_words])
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(uncached_words)]
            )
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        [encoding] = self._tokenizer.encode_batch_fast(
            [word_list], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        token_ends = np.cumulative_sum(self._token_bytes[ids], include_initial=True)
        word_ends = np.cumulative_sum(
            pc.binary_length(words).to_numpy(), include_initial=True
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, word_ends), ids
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this worker process's encoder, reusing its word cache across tasks."""
    # Disable tokenizer parallelism by default, as Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
