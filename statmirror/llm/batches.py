"""Convert a task's Arrow batches into flat arrays of dictionary-encoded words.

String operations run once per distinct word in a batch. Per-occurrence work uses integer codes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_EDGE_PUNCTUATION = ".,;:!?\"'()"


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks of about `block_bytes` of `text`, without splitting any row."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
        )
        start, consumed_bytes = 0, 0
        while start < len(batch):
            stop = min(
                int(
                    np.searchsorted(
                        end_offsets, consumed_bytes + block_bytes - buffered_bytes
                    )
                )
                + 1,
                len(batch),
            )
            buffer.append(batch.slice(start, stop - start))
            buffered_bytes += end_offsets[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = end_offsets[stop - 1]
            if buffered_bytes >= block_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` of all runs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each run of values. Empty runs sum to zero."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, encoded), np.uint64, len(encoded))


def chain_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Hash each word sequence by combining the hashes of its prefix and its last word."""
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed + word_hashes


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: `codes` index `vocabulary`, and `lengths` counts words per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on runs of ASCII whitespace (space and U+0009 to U+000D)."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = pc.dictionary_encode(
            words if non_empty.all() else words.filter(non_empty)
        )
        lengths = run_sums(non_empty, pc.list_value_length(word_lists).to_numpy())
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    def through(self, expansions: TokenizedTexts) -> TokenizedTexts:
        """Expand each word to zero or more tokens; `expansions` has one text per distinct word."""
        counts = expansions.lengths[self.codes]
        indices = run_indices(
            lengths_to_offsets(expansions.lengths)[self.codes], counts
        )
        return expansions._replace(
            codes=expansions.codes[indices], lengths=run_sums(counts, self.lengths)
        )


def strip_punctuation(
    words: pa.Array, tokenize: Callable[[str], list[str]]
) -> pa.Array:
    """Trim surrounding punctuation, then apply `tokenize` to words that aren't all letters."""
    trimmed = pc.utf8_trim(words, _EDGE_PUNCTUATION)
    non_alpha = pc.invert(pc.utf8_is_alpha(trimmed))
    replacements = [
        " ".join(tokenize(word)) for word in trimmed.filter(non_alpha).to_pylist()
    ]
    return pc.replace_with_mask(
        trimmed, non_alpha, pa.array(replacements, trimmed.type)
    )
