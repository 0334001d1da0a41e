"""Tokenise documents with a `tokenizers` file and split them into pieces that fit in a sequence."""

from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode
from tokenizers import Tokenizer

from duetally.llm.batches import with_arrow_columns, slice_by_bytes
from duetally.llm.documents import sanitise_text
from duetally.llm.ragged import (
    lengths_to_offsets,
    listed,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from duetally.llm.slice_cache import SliceCache, cache_per_worker
from duetally.llm.words import split_words

MAX_CACHED_WORDS = 1_000_000

# Bytes of text per tokenizer call. Kept small because the tokenizer uses about 100 bytes per token.
TOKENIZER_BYTES = 1 << 12


def tokenise_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    word_by_word: bool = False,
) -> DataFrame:
    """Return a row per piece: doc_id, piece (from 0), start, length and ids (little-endian uint32).

    Each text is encoded in full without added special tokens, then eos_id is appended. Only
    documents longer than max_length are split, into full pieces and a remainder. A null or empty
    text yields just eos_id. Each row is treated as a separate document, regardless of doc_id.

    word_by_word tokenises each distinct word once, which is several times faster. It is only valid
    for tokenizers that drop whitespace, never merge across it, and never merge a letter with the
    punctuation that follows it.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_cls = _CachedWordEncoder if word_by_word else _TextEncoder
    get_encoder = cache_per_worker(
        docs.sparkSession, partial(encoder_cls, tokenizer_json)
    )

    def tokenise_batch(texts: pa.Array) -> list:
        return [_split_into_pieces(*get_encoder().encode(texts), max_length, eos_id)]

    tokenised = with_arrow_columns(
        docs.select("doc_id", "text"),
        sanitise_text(),
        tokenise_batch,
        "pieces array<binary>",
    )
    return tokenised.select(
        "doc_id", posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * max_length).alias("start"),
        expr("octet_length(ids) div 4").alias("length"),
        "ids",
    )


def _split_into_pieces(
    ids: np.ndarray, offsets: np.ndarray, max_length: int, eos_id: int
) -> pa.Array:
    """Append eos_id to each document and split it into a list of binary-packed pieces."""
    ids = np.insert(ids, offsets[1:], eos_id)
    offsets = offsets + np.arange(len(offsets))
    piece_counts = -(-np.diff(offsets) // max_length)
    starts = (
        np.repeat(offsets[:-1], piece_counts)
        + concat_ranges(0, piece_counts) * max_length
    )
    return listed(
        pack_binary(ids, np.append(starts, len(ids))), lengths_to_offsets(piece_counts)
    )


class _TextEncoder:
    """Tokenizer wrapper with truncation and padding disabled."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [n for token, n in vocabulary.items() if token.endswith(suffix)]
            ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts, with per-text offsets."""
        return unpack_binary(_encode_in_batches(self._separately, texts), "<u4")

    def packed_words(self, words: pa.Array) -> pa.Array:
        """Return the binary-packed token IDs of each word."""
        is_alpha = np.asarray(pc.utf8_is_alpha(words.cast(pa.large_string())))
        non_alpha_ids = _encode_in_batches(self._separately, words.filter(~is_alpha))
        results = pa.concat_arrays(
            [non_alpha_ids, _encode_in_batches(self._jointly, words.filter(is_alpha))]
        )
        return results.take(np.argsort(np.argsort(is_alpha, kind="stable")))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _separately(self, texts: list[str]) -> pa.Array:
        id_lists = self._ids(texts)
        return pack_binary(
            np.fromiter(chain.from_iterable(id_lists), "<u4"),
            lengths_to_offsets([*map(len, id_lists)]),
        )

    def _jointly(self, words: list[str]) -> pa.Array:
        """Encode alphabetic words as one text if end-of-word tokens delimit them, else singly."""
        ids = np.array(self._ids([" ".join(words)])[0], "<u4")
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(words):
            return self._separately(words)
        return pack_binary(ids, np.append(0, word_ends))


class _CachedWordEncoder:
    """Word-level encoder that calls the tokenizer only for cache misses."""

    def __init__(self, tokenizer_json: str):
        encoder = _TextEncoder(tokenizer_json)
        self._cached = SliceCache(encoder.packed_words, MAX_CACHED_WORDS)
        special_tokens = encoder.tokenizer.get_added_tokens_decoder().values()
        self._is_letter = _byte_mask(ascii_letters)
        self._is_mark = _byte_mask(punctuation) & ~_byte_mask(
            "".join(map(str, special_tokens))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts, with per-text offsets."""
        words, word_offsets = split_words(texts)
        utf8, byte_offsets = unpack_binary(words)
        # Splitting letters from the punctuation that follows them greatly reduces cache misses.
        is_boundary = np.zeros(len(utf8) + 1, bool)
        is_boundary[1:-1] = self._is_letter.take(utf8[:-1]) & self._is_mark.take(
            utf8[1:]
        )
        is_boundary[byte_offsets] = True
        slice_offsets = np.flatnonzero(is_boundary)
        ids, token_offsets = unpack_binary(
            self._cached(pack_binary(utf8, slice_offsets)), "<u4"
        )
        return (
            ids,
            token_offsets[np.searchsorted(slice_offsets, byte_offsets[word_offsets])],
        )


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


def _encode_in_batches(
    encode: Callable[[list[str]], pa.Array], strings: pa.Array
) -> pa.Array:
    texts = strings.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
    results = [
        encode(texts[batch]) for batch in slice_by_bytes(strings, TOKENIZER_BYTES)
    ]
    return pa.chunked_array(results, pa.large_binary()).combine_chunks()
