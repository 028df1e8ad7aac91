"""Tokenize batches of text into dictionary-encoded arrays, so that Python processes each distinct word only once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from basketry.llm.batches import to_string_array

# Byte translation table that lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
ALPHANUMERIC_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# The same separators as a regex, for text that is already lowercased.
NON_ALPHANUMERIC_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text `i` consists of the words `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each of the given positions in `codes`."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every token in `codes`."""
        return np.fromiter(
            map(xxh3_64_intdigest, to_string_array(self.vocabulary)), np.uint64
        )[self.codes]


def split_words(texts: pa.Array, translation: bytes | None = None) -> TokenizedTexts:
    """Split texts on ASCII whitespace after applying the optional byte translation. Texts must not be null."""
    if translation is not None:
        _, offsets, data = pa.concat_arrays([texts]).buffers()
        translated = pa.py_buffer(data.to_pybytes().translate(translation))
        texts = pa.Array.from_buffers(
            texts.type, len(texts), [None, offsets, translated]
        )
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(pa.array(is_word)).dictionary_encode()
    bounds = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def shingle_hashes(word_hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash every shingle of `width` consecutive words, including shingles that cross text boundaries."""
    num_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = np.full(num_shingles, seed, np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + num_shingles]
        hashes *= HASH_MULTIPLIER
    return hashes
