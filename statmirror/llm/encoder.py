"""Byte-level BPE encoding that deduplicates words before tokenizing them.

A byte-level BPE tokenizer splits text into pre-tokens with a fixed regex and applies merges only
within each pre-token. Text can therefore be split at any position that is a pre-token boundary
regardless of the wider context. Concatenating the segments' token IDs gives those of the full text.
"""

from __future__ import annotations

import itertools
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from statmirror.llm.batches import lengths_to_offsets, run_sums

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENIZER_BYTES = 64 << 20

_SPACE, _LINE_FEED = b" \n"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_SEGMENTS_PER_CALL = 256


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Validate and broadcast a `tokenizers` JSON file, by default the one in `TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{file} is larger than {MAX_TOKENIZER_BYTES} bytes")
    tokenizer_json = file.read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"]
            or token["rstrip"]
            or [token["content"]] != token["content"].split()
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(f"{file} is no plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(tokenizer_json)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class SegmentEncoder:
    """Batch encoder whose IDs exactly match `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, tokenizer_json: str):
        # Default to single-threaded tokenization, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._ends_word = (np.arange(256) > _SPACE) & (np.arange(256) < 0x7F)
        self._starts_word = np.arange(256) > _SPACE
        self._starts_word[_UNICODE_SPACE_LEAD_BYTES] = False
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._starts_word[token.content.encode()[0]] = False

    def segment(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at pre-token boundaries and return all segments and the count per text.

        Splits occur before a space or line feed that follows a word, or before a space that
        precedes one. Each split depends only on the previous character and the next two.
        """
        content, offsets = get_utf8_buffers(texts)
        space_idx = np.flatnonzero((content == _SPACE) | (content == _LINE_FEED))
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[offsets] = True
        follows_word = self._ends_word[content[space_idx - 1]]
        precedes_word = (
            self._starts_word[content.take(space_idx + 1, mode="clip")]
            & ~is_boundary[space_idx + 1]
        )
        is_boundary[
            space_idx[follows_word | (precedes_word & (content[space_idx] == _SPACE))]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
        )
        return segments, np.diff(np.searchsorted(boundaries, offsets))

    def count(self, segments: pa.Array) -> np.ndarray:
        """Return the token count of each segment."""
        codes, _, offsets = self._encode_distinct(segments)
        return np.diff(offsets)[codes]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count per text."""
        segments, segments_per_text = self.segment(texts)
        codes, token_ids, offsets = self._encode_distinct(segments)
        token_counts = np.diff(offsets)[codes]
        id_lists = pa.LargeListArray.from_arrays(offsets, token_ids)
        return id_lists.take(codes).flatten().to_numpy(), run_sums(
            token_counts, segments_per_text
        )

    def _encode_distinct(
        self, segments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize each distinct segment once.

        Returns a dictionary code per segment, the concatenated token IDs of the distinct segments,
        and each code's offset into those IDs.
        """
        dict_array = pc.dictionary_encode(segments)
        content, offsets = get_utf8_buffers(dict_array.dictionary)
        # A space followed by a word always starts a pre-token, so segments that begin this way can
        # be concatenated into a single tokenizer input.
        can_concat = (np.diff(offsets) > 1) & (content[offsets[:-1]] == _SPACE)
        can_concat &= self._starts_word[content.take(offsets[:-1] + 1, mode="clip")]
        order = np.argsort(~can_concat, kind="stable")
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        joinable = distinct[can_concat]
        standalone = distinct[~can_concat]
        batch_size = _SEGMENTS_PER_CALL
        batches = itertools.chain(
            (
                ["".join(joinable[i : i + batch_size])]
                for i in range(0, len(joinable), batch_size)
            ),
            (
                list(standalone[i : i + batch_size])
                for i in range(0, len(standalone), batch_size)
            ),
        )
        id_lists = (
            encoding.ids
            for texts in batches
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        )
        token_ids = np.fromiter(itertools.chain.from_iterable(id_lists), np.uint32)
        token_starts = lengths_to_offsets(self._token_bytes[token_ids])
        id_offsets = np.searchsorted(
            token_starts, lengths_to_offsets(np.diff(offsets)[order])
        )
        return (
            np.argsort(order).astype(np.int32)[dict_array.indices.to_numpy()],
            token_ids,
            id_offsets,
        )
