"""Byte-level BPE encoding and decoding with the tokenizers library, over Arrow batches and without a shuffle.

Most words in a corpus repeat, so each batch is split into chunks at guaranteed pre-tokenizer
boundaries. Each worker keeps an LRU cache of encoded chunks and tokenizes only the cache misses.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbline.llm.arrays import (
    to_byte_buffer,
    from_byte_buffer,
    build_list_array,
    sizes_to_offsets,
)
from curbline.llm.documents import document_id, select_id_and_text
from curbline.llm.vocabulary import CHAR_TO_BYTE, Vocabulary
from curbline.llm.workers import map_column

_REMEMBERED_CHUNKS = 400_000
_MAX_CACHED_CHUNK_BYTES = 48
_CHUNKS_PER_CALL = 256
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()

_BYTES = np.arange(256)
_IS_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_ENDS_LETTERS = (_BYTES < 0x80) & ~_IS_LETTER
# Bytes that cannot start a whitespace character. Non-ASCII whitespace uses one of these four UTF-8 lead bytes.
_STARTS_NO_SPACE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])

_INT_ARRAY_TYPE = "array<int>"


def encode(docs: DataFrame, vocabulary: Vocabulary, decoded: bool = False) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, token ``ids`` and the code point offsets ``starts`` and ``ends``.

    A token containing a partial character spans the whole character, so adjacent spans may overlap.
    No special tokens are added, and any in the input are encoded as ordinary text. If ``decoded``
    is true, the same task also decodes the IDs into a binary ``decoded`` column.

    Null or empty text yields no tokens. Each input row produces one output row, even if its ID is
    null or duplicated, and an empty input produces an empty output. Other columns are ignored.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        codec = codec_of(vocabulary)
        ids = codec.encode(texts)
        return [ids, *codec.offsets(ids), *([codec.decode(ids)] if decoded else [])]

    output_types = {
        "ids": _INT_ARRAY_TYPE,
        "starts": _INT_ARRAY_TYPE,
        "ends": _INT_ARRAY_TYPE,
    } | ({"decoded": "binary"} if decoded else {})
    return map_column(select_id_and_text(docs), "text", encode_batch, **output_types)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each (doc_id, ids) row, returning ``doc_id``, the ``decoded`` bytes and their ``text``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    In ``text``, a character truncated at either end becomes U+FFFD, as does a null or unknown
    token ID. A null array is treated as empty.
    """
    ids_df = encoded_df.select(
        document_id(),
        F.coalesce(F.col("ids").try_cast(_INT_ARRAY_TYPE), F.array()).alias("ids"),
    )
    decoded_df = map_column(
        ids_df, "ids", lambda ids: [codec_of(vocabulary).decode(ids)], decoded="binary"
    )
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


@lru_cache(maxsize=1)
def codec_of(vocabulary: Vocabulary) -> Codec:
    """Return the worker's cached codec, which is reused across tasks."""
    return Codec(vocabulary)


class Codec:
    """BPE encoder and decoder that processes one Arrow batch at a time."""

    def __init__(self, vocabulary: Vocabulary):
        # Disable tokenizer parallelism by default because Spark allocates one core per worker.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = True

        self._unknown = vocabulary.size
        tokens = [_REPLACEMENT] * (vocabulary.size + 1)
        for token, token_id in self._tokenizer.get_vocab(
            with_added_tokens=False
        ).items():
            tokens[token_id] = token.translate(CHAR_TO_BYTE).encode("latin-1")
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            tokens[token_id] = added_token.content.encode()
        self._tokens = pa.array(tokens, pa.binary())
        data, offsets = to_byte_buffer(self._tokens)
        is_char_start = data & 0xC0 != 0x80
        self._token_bytes = np.diff(offsets)
        self._characters_started = np.diff(
            sizes_to_offsets(is_char_start)[offsets]
        ).astype(np.int32)
        self._characters_touched = (
            self._characters_started + ~is_char_start[offsets[:-1]]
        )

        self._chunks = pa.array([], pa.binary())
        self._chunk_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = to_byte_buffer(texts)
        split_offsets = _find_safe_split_offsets(data, text_offsets)
        chunks = from_byte_buffer(data, split_offsets).dictionary_encode()
        ids = self._recall(chunks.dictionary).take(chunks.indices)
        return build_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(split_offsets, text_offsets)],
        )

    def offsets(self, ids: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each token's start and end offsets within its text, in code points."""
        flat_ids = ids.flatten().to_numpy()
        sizes = ids.value_lengths().to_numpy()
        list_offsets = sizes_to_offsets(sizes)
        char_offsets = sizes_to_offsets(self._characters_started[flat_ids]).astype(
            np.int32
        )
        ends = char_offsets[1:] - np.repeat(char_offsets[list_offsets[:-1]], sizes)
        return build_list_array(
            ends - self._characters_touched[flat_ids], list_offsets
        ), build_list_array(ends, list_offsets)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        data, offsets = to_byte_buffer(
            self._tokens.take(np.minimum(flat_ids.view(np.uint32), self._unknown))
        )
        return from_byte_buffer(
            data, offsets[sizes_to_offsets(ids.value_lengths().to_numpy())]
        )

    def _recall(self, chunks: pa.BinaryArray) -> pa.ListArray:
        """Return token IDs for distinct chunks, tokenizing cache misses and updating the LRU cache."""
        batch_indices = (
            pc.index_in(self._chunks, value_set=chunks).fill_null(-1).to_numpy()
        )
        is_hit = batch_indices >= 0
        lookup_indices = np.full(len(chunks), -1)
        lookup_indices[batch_indices[is_hit]] = np.flatnonzero(is_hit)
        miss_indices = np.flatnonzero(lookup_indices < 0)
        lookup_indices[miss_indices] = len(self._chunks) + np.arange(len(miss_indices))

        new_chunks = chunks.take(miss_indices)
        all_ids = pa.concat_arrays([self._chunk_ids, self._tokenize(new_chunks)])
        is_cacheable = pc.binary_length(chunks).to_numpy() <= _MAX_CACHED_CHUNK_BYTES
        retained_indices = np.concatenate(
            [lookup_indices[is_cacheable], np.flatnonzero(~is_hit)]
        )[:_REMEMBERED_CHUNKS]
        self._chunks = pa.concat_arrays([self._chunks, new_chunks]).take(
            retained_indices
        )
        self._chunk_ids = all_ids.take(retained_indices)
        return all_ids.take(lookup_indices)

    def _tokenize(self, chunks: pa.BinaryArray) -> pa.ListArray:
        texts = chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            [texts[start : start + _CHUNKS_PER_CALL]]
            for start in range(0, len(texts), _CHUNKS_PER_CALL)
        )
        encodings = (
            self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0]
            for batch in batches
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        # Tokens cover the input without gaps, so their cumulative byte lengths locate the chunk boundaries.
        return build_list_array(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), to_byte_buffer(chunks)[1]
            ),
        )


def _find_safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the input can be split without changing the pre-tokenizer's matches.

    Splits occur at text boundaries, between an ASCII letter and an ASCII non-letter, and at the last whitespace
    before a visible character. A space stays attached to that character; other whitespace forms its own chunk.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    prev_bytes, next_bytes = data[:-1], data[1:]
    space_offsets = np.flatnonzero(_IS_SPACE[prev_bytes])
    last_space_offsets = space_offsets[
        _STARTS_NO_SPACE[next_bytes[space_offsets]] & ~is_boundary[space_offsets + 1]
    ]
    is_boundary[1:-1] |= _IS_LETTER[prev_bytes] & _ENDS_LETTERS[next_bytes]
    is_boundary[last_space_offsets] = True
    is_boundary[last_space_offsets[prev_bytes[last_space_offsets] != 0x20] + 1] = True
    return np.flatnonzero(is_boundary)
