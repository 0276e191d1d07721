"""Incremental token counts that track edits without re-encoding the whole document.

Each document has a segment tree. Its leaves are segments of whole pre-tokens, and each node stores
the character and token counts of its subtree. An edit locates the affected leaves by character
offset, re-encodes only those, and updates their ancestors' sums. The root holds the exact count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sort_array, struct

from statmirror.llm.batches import lengths_to_offsets, iter_text_blocks
from statmirror.llm.encoder import SegmentEncoder, broadcast_tokenizer
from statmirror.llm.tables import select_id_and_text

_CHARS, _TOKENS = 0, 1
# A segment boundary depends only on characters within this distance, so edits beyond it are safe.
_CONTEXT_CHARS = 2
_BUILD_BLOCK_BYTES = 8 << 20
_EDIT_BLOCK_BYTES = 2 << 20
_TREE_SCHEMA = "doc_id bigint, text string, tree binary, n_tokens bigint"


class SegmentTree:
    """An array-backed binary tree of character and token sums. Unused leaves hold zeros."""

    def __init__(self, leaves: np.ndarray):
        self._build(leaves)

    @classmethod
    def from_bytes(cls, data: bytes) -> SegmentTree:
        """Deserialize a tree written by `to_bytes`."""
        return cls(np.frombuffer(zlib.decompress(data), "<i4").reshape(-1, 2))

    def to_bytes(self) -> bytes:
        """Serialize and compress the non-empty leaves. Sums can be rebuilt without re-encoding."""
        leaves = self._nodes[self._width :]
        return zlib.compress(leaves[leaves[:, _CHARS] > 0].astype("<i4").tobytes(), 1)

    @property
    def chars(self) -> int:
        """The number of characters in the text."""
        return int(self._nodes[1, _CHARS])

    @property
    def tokens(self) -> int:
        """The number of tokens in the text."""
        return int(self._nodes[1, _TOKENS])

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf at `position`, clamped to the text bounds."""
        position = max(0, min(position, self.chars - 1))
        char_counts = self._nodes[:, _CHARS]
        node, start = 1, 0
        while node < self._width:
            node *= 2
            if start + (left_chars := int(char_counts[node])) <= position:
                node, start = node + 1, start + left_chars
        return node - self._width, start, start + int(char_counts[node])

    def replace(self, first: int, last: int, leaves: np.ndarray) -> None:
        """Replace leaves `first` through `last` and update their ancestors' sums.

        If the new leaves do not fit, they are redistributed with the other leaves of the smallest
        subtree that has enough capacity. A full tree doubles in size.
        """
        low, high, height = first, last + 1, 0
        slots, merged = self._nodes[self._width :], leaves
        while len(merged) > high - low:
            if high - low == self._width:
                self._build(np.zeros((2 * len(merged), 2), np.int32))
                slots = self._nodes[self._width :]
                high = self._width
                break
            height += 1
            low = first >> height << height
            high = (last >> height) + 1 << height
            merged = np.concatenate([slots[low:first], leaves, slots[last + 1 : high]])
            merged = merged[merged[:, _CHARS] > 0]
        slots[low:high] = 0
        slots[low + np.arange(len(merged)) * (high - low) // max(1, len(merged))] = (
            merged
        )
        self._mend(low, high)

    def _build(self, leaves: np.ndarray) -> None:
        # Leave every other leaf empty so that most edits fit in place.
        self._width = 1 << (2 * len(leaves) - 1).bit_length()
        self._nodes = np.zeros((2 * self._width, 2), np.int32)
        self._nodes[self._width : self._width + 2 * len(leaves) : 2] = leaves
        self._mend(0, 2 * len(leaves))

    def _mend(self, low: int, high: int) -> None:
        nodes = self._nodes
        low = low + self._width
        high = high + self._width
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            nodes[low:high] = (
                nodes[2 * low : 2 * high : 2] + nodes[2 * low + 1 : 2 * high : 2]
            )


def _compute_leaf_counts(encoder: SegmentEncoder, texts: pa.Array) -> list[np.ndarray]:
    """Return the per-segment character and token counts for each text."""
    segments, segments_per_text = encoder.segment(texts)
    counts = np.column_stack(
        [pc.utf8_length(segments).to_numpy(), encoder.count(segments)]
    )
    return np.split(
        counts.astype(np.int32), lengths_to_offsets(segments_per_text)[1:-1]
    )


class _EditableDocument:
    """The mutable state of a document while its edits are applied."""

    def __init__(
        self, text: str, tree_bytes: bytes | None, edits: list[dict | None] | None
    ):
        self.text = text
        self.tree = SegmentTree.from_bytes(tree_bytes) if tree_bytes else None
        self.edits = [
            edit for edit in edits or () if edit and edit["start"] is not None
        ]
        self.encoded_chars = 0

    def splice(self, edit: dict) -> tuple[int, int, str]:
        """Apply an edit to the text, and return the range of stale leaves and its new text."""
        start = max(0, min(edit["start"], len(self.text)))
        end = max(start, min(edit["end"] or 0, len(self.text)))
        first, low, _ = self.tree.locate(start - _CONTEXT_CHARS)
        last, _, high = self.tree.locate(end + _CONTEXT_CHARS)
        region = (
            self.text[low:start] + (edit["replacement"] or "") + self.text[end:high]
        )
        self.text = self.text[:low] + region + self.text[high:]
        self.encoded_chars += len(region)
        return first, last, region


def _build(tokenizer: Broadcast, batches: Iterator[pa.RecordBatch]):
    encoder = None
    for block in iter_text_blocks(batches, _BUILD_BLOCK_BYTES):
        encoder = encoder or SegmentEncoder(tokenizer.value)
        trees = map(SegmentTree, _compute_leaf_counts(encoder, block["text"]))
        serialized_trees, token_counts = zip(
            *((tree.to_bytes(), tree.tokens) for tree in trees)
        )
        with_trees = block.append_column("tree", pa.array(serialized_trees))
        yield with_trees.append_column("n_tokens", pa.array(token_counts))


def _apply_edits_to_batches(tokenizer: Broadcast, batches: Iterator[pa.RecordBatch]):
    encoder = None
    for block in iter_text_blocks(batches, _EDIT_BLOCK_BYTES):
        encoder = encoder or SegmentEncoder(tokenizer.value)
        docs = list(
            map(
                _EditableDocument,
                *(block[name].to_pylist() for name in ("text", "tree", "edits")),
            )
        )
        stale = [doc for doc in docs if not doc.tree or doc.tree.chars != len(doc.text)]
        for doc, leaves in zip(
            stale,
            _compute_leaf_counts(encoder, pa.array([d.text for d in stale], "str")),
        ):
            doc.tree, doc.encoded_chars = SegmentTree(leaves), len(doc.text)
        tokens_before = [doc.tree.tokens for doc in docs]
        # Tokenize the n-th edit of every document in a single batch.
        pending, edit_index = docs, 0
        while pending := [doc for doc in pending if edit_index < len(doc.edits)]:
            first_leaves, last_leaves, regions = zip(
                *(doc.splice(doc.edits[edit_index]) for doc in pending)
            )
            for doc, *update in zip(
                pending,
                first_leaves,
                last_leaves,
                _compute_leaf_counts(encoder, pa.array(regions)),
            ):
                doc.tree.replace(*update)
            edit_index += 1
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "text": [doc.text for doc in docs],
                "tree": [doc.tree.to_bytes() for doc in docs],
                "n_tokens": [doc.tree.tokens for doc in docs],
                "tokens_before": tokens_before,
                "encoded_chars": [doc.encoded_chars for doc in docs],
            }
        )


def build_token_trees(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `tree` and `n_tokens` to each row of `doc_id` and `text`, ready to persist and edit.

    Null text is treated as empty, empty text has zero tokens, and long texts are not truncated.
    Duplicate rows and rows with a null id are preserved. Empty input returns an empty DataFrame.
    No shuffle is required.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    return select_id_and_text(docs).mapInArrow(partial(_build, tokenizer), _TREE_SCHEMA)


def attach_edits(trees: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Set `edits` from a log of `doc_id`, `sequence`, `start`, `end` and `replacement`.

    Edits are ordered by `sequence`, nulls first, with ties broken by the other columns. Log rows
    are deduplicated, and edits with no matching document are ignored.
    """
    edit = struct("sequence", "start", "end", "replacement")
    edits = edit_log.groupBy("doc_id").agg(sort_array(collect_set(edit)).alias("edits"))
    return trees.drop("edits").join(edits, "doc_id", "left")


def apply_edits(trees: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Apply each row's array of `edits` in order, and update `text`, `tree` and `n_tokens`.

    Each edit replaces code points `[start, end)` of the previous edit's result with `replacement`.
    The output also includes `tokens_before` and `encoded_chars`, the number of characters encoded.

    Out-of-range offsets are clamped to the text bounds. An `end` that is null or before `start`
    means an insertion, and a null replacement a deletion. Null arrays, null edits and edits with a
    null start are no-ops. A tree that is null or does not match the text length is rebuilt. No
    shuffle is required.
    """
    tokenizer = broadcast_tokenizer(trees.sparkSession, tokenizer_path)
    return select_id_and_text(trees, col("tree"), col("edits")).mapInArrow(
        partial(_apply_edits_to_batches, tokenizer),
        f"{_TREE_SCHEMA}, tokens_before bigint, encoded_chars bigint",
    )
