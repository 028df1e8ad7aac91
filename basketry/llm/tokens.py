"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from itertools import pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from basketry.llm.batches import Columns, map_batches, to_string_array
from basketry.llm.expressions import text_or_empty
from basketry.llm.words import split_words

MAX_SEQUENCE_LENGTH = 4096
WORD_CACHE_SIZE = 200_000
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())

_LATIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = '!"#$%&)*,.:;?'
_PROBE_TEXT = (
    f"It's 12 o'clock,  ZOË.\nAnd\tnow{_TRAILING_PUNCTUATION} {_LATIN_LETTERS} ... ?"
)


def _encode(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return the token ids of each word.

    Words made of lowercase letters need no normalisation or pre-tokenization, so they go straight to the model.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    tokenize = tokenizer.model.tokenize
    char_map = {
        ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
        for letter in _LATIN_LETTERS
        if pre_tokenizer
    }

    def encode_word(word: str, is_lower_alpha: bool) -> list[int]:
        if not is_lower_alpha:
            return _encode(tokenizer, word)
        return [
            token.id
            for token in tokenize(word if word.isascii() else word.translate(char_map))
        ]

    lower_alpha_mask = pc.match_substring_regex(words, f"^[{_LATIN_LETTERS.lower()}]+$")
    return pa.array(
        map(encode_word, to_string_array(words), to_string_array(lower_alpha_mask)),
        _TOKEN_IDS_TYPE,
        size=len(words),
    )


class WordCache:
    """A word-level token id cache that calls the tokenizer only on cache misses.

    This is several times faster than encoding full texts, and exact for tokenizers that lowercase, drop whitespace
    and split off trailing punctuation. Use `suits` to check compatibility.
    """

    def __init__(self, max_words: int = WORD_CACHE_SIZE):
        self._max_words = max_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    @classmethod
    def suits(cls, tokenizer: Tokenizer) -> bool:
        """Return whether word-level encoding matches the tokenizer's own output on a probe text."""
        return next(
            cls().encode(tokenizer, pa.array([_PROBE_TEXT]))
        ).tolist() == _encode(tokenizer, _PROBE_TEXT)

    def encode(self, tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return an iterator with one array of token ids per text."""
        vocabulary, codes, offsets = split_words(texts.cast(pa.string()))
        is_plain = pc.match_substring_regex(
            vocabulary, f"^[{_LATIN_LETTERS}]+[{_TRAILING_PUNCTUATION}]*$"
        )
        base_words = pc.if_else(
            is_plain,
            pc.utf8_lower(pc.ascii_rtrim(vocabulary, _TRAILING_PUNCTUATION)),
            vocabulary,
        )
        punctuation = pc.if_else(
            is_plain, pc.utf8_ltrim(vocabulary, _LATIN_LETTERS), ""
        )
        parts = pa.concat_arrays(
            [self._words, base_words, punctuation]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, _encode_words(tokenizer, parts.dictionary[len(self._words) :])]
        )
        interleaved = ids.take(
            parts.indices.to_numpy()[len(self._words) :]
            .reshape(2, len(vocabulary))
            .T.ravel()
        )
        ids_by_word = pa.LargeListArray.from_arrays(
            interleaved.offsets.to_numpy()[::2], interleaved.flatten()
        )
        self._words, self._ids = (
            parts.dictionary[: self._max_words],
            ids[: self._max_words],
        )
        return (
            ids_by_word.take(codes[start:end]).flatten().to_numpy()
            for start, end in pairwise(offsets)
        )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_length: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each full `text`, append `eos_id`, and split the result only if it exceeds `max_length` tokens.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and
    `token_ids` as little-endian uint32 values. The tokenizer is broadcast, so executors do not need its file.

    Null or empty text produces only `eos_id`. Rows are processed independently, so null ids and duplicate rows are
    preserved, and empty input produces empty output. Other columns are not read.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cache = WordCache() if WordCache.suits(tokenizer) else None
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> Iterator[np.ndarray | list[int]]:
        # Disable tokenizer threading by default: each task gets one core, and other Spark tasks use the rest.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return (
            cache.encode(tokenizer_bc.value, texts)
            if cache
            else (_encode(tokenizer_bc.value, text) for text in to_string_array(texts))
        )

    def split_into_pieces(batch: pa.RecordBatch) -> Columns:
        pieces = []
        for row_index, ids in enumerate(encode(batch["text"])):
            ids_with_eos = np.append(ids, eos_id).astype("<u4")
            for piece_index, start in enumerate(
                range(0, len(ids_with_eos), max_length)
            ):
                piece = ids_with_eos[start : start + max_length]
                pieces.append(
                    (row_index, piece_index, start, len(piece), piece.tobytes())
                )
        row_indices, *columns = zip(*pieces, strict=True)
        return [batch["doc_id"].take(pa.array(row_indices)), *columns]

    fields = StructType.fromDDL(
        "piece int, start bigint, length bigint, token_ids binary"
    )
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    return map_batches(
        texts, split_into_pieces, StructType([texts.schema["doc_id"], *fields])
    )
