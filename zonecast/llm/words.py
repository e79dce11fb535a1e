"""Dictionary-encoded words for a batch of texts, so that string operations run once per distinct word."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch in which text ``i`` consists of ``vocabulary`` entries ``ids[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize the texts on whitespace."""
        word_lists = pc.utf8_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        empty_positions = np.flatnonzero(ids == encoded.dictionary.index("").as_py())
        offsets = word_lists.offsets.to_numpy()
        return cls(
            encoded.dictionary,
            np.delete(ids, empty_positions),
            offsets - np.searchsorted(empty_positions, offsets),
        )

    def respelled(self, vocabulary: pa.Array) -> TokenizedTexts:
        """Return a copy with the vocabulary replaced, keeping the same ids and offsets."""
        return replace(self, vocabulary=vocabulary)

    def normalised(self) -> TokenizedTexts:
        """Apply Unicode NFKD normalisation, lowercase and re-tokenize into alphanumeric runs."""
        lowercased = pc.utf8_lower(pc.utf8_normalize(self.vocabulary, "NFKD"))
        subtokens = TokenizedTexts.of(
            pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", " ")
        )
        id_lists = pa.ListArray.from_arrays(
            subtokens.offsets.astype(np.int32), subtokens.ids
        ).take(self.ids)
        offsets = id_lists.offsets.to_numpy()[self.offsets].astype(np.int64)
        return TokenizedTexts(
            subtokens.vocabulary, id_lists.flatten().to_numpy(), offsets
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def spellings(self) -> np.ndarray:
        """The vocabulary as Python strings."""
        return self.vocabulary.to_numpy(zero_copy_only=False)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each vocabulary entry, stable across batches."""
        encoded = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )

    def of_text(self, text_index: int) -> list[str]:
        return self.spellings[
            self.ids[self.offsets[text_index] : self.offsets[text_index + 1]]
        ].tolist()

    def matching(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of the vocabulary entries that contain a match for the regex."""
        return pc.match_substring_regex(self.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )

    def characters(self, character_class: str) -> np.ndarray:
        """Count the characters of a regex class, such as ``\\pL``, in each vocabulary entry."""
        return pc.utf8_length(
            pc.replace_substring_regex(self.vocabulary, f"[^{character_class}]+", "")
        ).to_numpy()

    def lengths(self) -> np.ndarray:
        """Return the length of each vocabulary entry in characters."""
        return pc.utf8_length(self.vocabulary).to_numpy()

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum counts by text, given one count per word occurrence."""
        return np.diff(
            np.cumulative_sum(word_values, dtype=np.int64, include_initial=True)[
                self.offsets
            ]
        )

    def total(self, vocabulary_values: np.ndarray) -> np.ndarray:
        """Sum counts over the words of each text, given one count per vocabulary entry."""
        return self.per_text(vocabulary_values[self.ids])
