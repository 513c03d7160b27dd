"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wagewheel.llm.arrays import expand_counts
from wagewheel.llm.documents import DOC_ID, TEXT, map_texts

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLICE_BYTES = 6 * 1024**2
_MAX_CACHE_BYTES = 56 * 1024**2
_TEXTS_PER_CALL = 2048
_PUNCTUATION = ".,;:!?#$%&*"
_LATIN_1_LEAD_BYTE = 0xC3
_PROBE_TEXT = "It's  one\nprobe, of\t12 Words. é "


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into chunks of at most `max_tokens`.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length`, and `ids` as little-endian uint32 values. An empty text yields one chunk holding
    only `end_id`. `tokenizer_file` is in the `tokenizers` format and is read only on the driver.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _CachingEncoder(
                broadcast_state.value["definition"]
            )
        ids, offsets = broadcast_state.value["encoder"].encode(batch["text"])
        ids = np.insert(ids.astype("<u4", copy=False), offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        doc_index, piece_index = expand_counts(-(-token_counts // max_tokens))
        lengths = np.minimum(
            max_tokens, token_counts[doc_index] - piece_index * max_tokens
        )
        byte_offsets = (ids.itemsize * np.append(0, np.cumsum(lengths))).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": piece_index * max_tokens,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_index), buffers),
            }
        )

    texts = docs.selectExpr(f"{DOC_ID} AS doc_id", f"{TEXT} AS text")
    return map_texts(texts, tokenize_batch, _PIECE_SCHEMA, _SLICE_BYTES)


class _CachingEncoder:
    """Tokenizer wrapper that caches ids per word when whitespace acts only as a separator."""

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        fits_uint16 = self._tokenizer.get_vocab_size() <= 2**16
        self._id_lists = pa.list_(pa.uint16() if fits_uint16 else pa.uint32())
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, word_ids = (
            self._tokenize(pa.array(t)).flatten()
            for t in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self._by_word = text_ids.equals(word_ids)
        self._by_stem = _ignores_case_and_splits_punctuation(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        if not self._by_word:
            ids = self._tokenize(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        lookup_fn = self._look_up_stems if self._by_stem else self._look_up
        ids = lookup_fn(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.take(words.offsets).to_numpy()

    def _look_up_stems(self, words: pa.Array) -> pa.ListArray:
        """Look up "Word," as "word" and ",", which leaves far fewer distinct strings to encode."""
        dict_encoded = _split_trailing_punctuation(words).dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.to_numpy()[::2], ids.values)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        input_positions = pc.index_in(self._words, words)
        hit_positions = input_positions.drop_null().to_numpy()
        take_indices = np.full(len(words), -1)
        take_indices[hit_positions] = np.arange(len(hit_positions))
        new_words = words.filter(take_indices < 0)
        take_indices[take_indices < 0] = len(hit_positions) + np.arange(len(new_words))
        new_ids = self._tokenize(new_words)
        ids = pa.concat_arrays(
            [*self._ids.filter(input_positions.is_valid()).chunks, new_ids]
        )
        if len(new_words):
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._ids = pa.chunked_array([*self._ids.chunks, new_ids])
        return ids.take(take_indices)

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        id_batches = [pa.array([], self._id_lists)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts.slice(start, _TEXTS_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], self._id_lists)
            )
        return pa.concat_arrays(id_batches)

    def _forget(self) -> None:
        self._words = pa.chunked_array([], pa.string())
        self._ids = pa.chunked_array([], self._id_lists)


def _ignores_case_and_splits_punctuation(tokenizer: Tokenizer) -> bool:
    def pre_tokenize(text: str) -> list[str]:
        normalized = tokenizer.normalizer.normalize_str(text)
        return [
            token for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return (
        None not in (tokenizer.normalizer, tokenizer.pre_tokenizer)
        and not any(
            f"a{token}".rstrip(_PUNCTUATION).isalpha() for token in added_tokens
        )
        and all(
            pre_tokenize(f"A{c}{p}") == pre_tokenize(f"a{c}") + pre_tokenize(p)
            for c in "bé"
            for p in _PUNCTUATION
        )
    )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two strings: its lowercased letters and its trailing punctuation.

    Words containing other characters are left unchanged. A word that does not end in a Latin-1
    letter keeps its punctuation, because normalization may change that letter.
    """
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    is_alpha = pc.utf8_is_alpha(stems).to_numpy(zero_copy_only=False)
    lowercased = pc.if_else(is_alpha, pc.ascii_lower(words), words)
    word_ends = np.cumsum(pc.binary_length(words).to_numpy())
    stem_ends = (
        word_ends
        - pc.subtract(pc.binary_length(words), pc.binary_length(stems)).to_numpy()
    )
    data = np.append(
        np.frombuffer(lowercased.buffers()[2], np.uint8), np.zeros(2, np.uint8)
    )
    is_latin = (data[stem_ends - 1] < 0x80) | (
        data[stem_ends - 2] == _LATIN_1_LEAD_BYTE
    )
    boundaries = np.stack(
        [np.where(is_alpha & is_latin, stem_ends, word_ends), word_ends], axis=1
    )
    offsets = pa.py_buffer(np.append(0, boundaries).astype(np.int32))
    return pa.Array.from_buffers(
        pa.string(), boundaries.size, [None, offsets, pa.py_buffer(data)]
    )
