"""Format multimodal conversations for training.

A turn is a list of text, image, audio and document parts. A visitor flattens them, in order, into
escaped text and placeholders. It records what each placeholder refers to, and how many tokens it
will expand to once the attachment is encoded.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    col,
    lit,
    struct,
    substring_index,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from statmirror.llm.encoder import SegmentEncoder, broadcast_tokenizer

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
TURN_START = "<|turn|>"
BODY_START = "<|body|>"
TURN_END = "<|end|>"

# Matches the start of a special token from this or another common chat template, and the escape
# character itself. Only the first character is replaced, so the text stays readable.
_CONTROL_PATTERN = re.compile(r"&|<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])")
_ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;"}
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?){re.escape(BODY_START)}(.*?){re.escape(TURN_END)}",
    re.DOTALL,
)
_TURN_BATCH_SIZE = 2048

_SPAN_FIELDS = [("start", pa.int64()), ("end", pa.int64())]
_ATTACHMENT_FIELDS = [
    ("type", pa.string()),
    ("uri", pa.string()),
    *_SPAN_FIELDS,
    ("tokens", pa.int64()),
]
_FORMATTED_FIELDS = [
    ("text", pa.string()),
    ("loss_spans", pa.list_(pa.struct(_SPAN_FIELDS))),
    ("attachments", pa.list_(pa.struct(_ATTACHMENT_FIELDS))),
    ("n_tokens", pa.int64()),
]
_TURN_GROUP_FIELDS = [("conv_id", pa.int64()), ("stretch", pa.int64())]
_TURN_SCHEMA = pa.schema(
    [*_TURN_GROUP_FIELDS, ("turn", pa.int64()), *_FORMATTED_FIELDS]
)
_CHUNK_SCHEMA = pa.schema(
    [
        *_TURN_GROUP_FIELDS,
        ("chunk", pa.int64()),
        ("n_turns", pa.int64()),
        *_FORMATTED_FIELDS,
    ]
)

Part = dict[str, Any]


def escape(text: str) -> str:
    """Escape chat template special tokens and ampersands in the text."""
    return _CONTROL_PATTERN.sub(lambda match: _ESCAPES[match[0]], text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    for character, escaped in reversed(_ESCAPES.items()):
        text = text.replace(escaped, character)
    return text


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into (role, text) pairs, leaving placeholders in the text."""
    return [
        (unescape(role), unescape(body))
        for role, body in _TURN_PATTERN.findall(formatted)
    ]


class AttachmentTokenConfig(NamedTuple):
    """Settings for attachment token counts. A missing or invalid size counts as one unit."""

    patch_pixels: int = 28
    max_image_tokens: int = 1024
    audio_tokens_per_second: int = 25
    tokens_per_page: int = 512


def _size(part: Part, field: str) -> float:
    size = part.get(field)
    return size if size is not None and 0 < size < 2**31 else 1


class PartFlattener:
    """Visitor that collects a turn's attachments and the text runs between them."""

    def __init__(self, expansion: AttachmentTokenConfig):
        self._expansion = expansion
        self.runs: list[list[str]] = [[]]
        self.attachments: list[Part] = []

    def visit(self, part: Part | None) -> None:
        """Dispatch on the part's type, defaulting to text. Null parts are skipped."""
        if part is not None:
            getattr(self, f"visit_{part.get('type') or 'text'}", self.visit_unknown)(
                part
            )

    def visit_text(self, part: Part) -> None:
        """Append text to the current run, so special tokens split across parts get escaped too."""
        self.runs[-1].append(part.get("text") or "")

    def visit_image(self, part: Part) -> None:
        """Add an image attachment with one token per patch, capped at `max_image_tokens`."""
        patch_size = self._expansion.patch_pixels
        num_patches = math.ceil(_size(part, "width") / patch_size) * math.ceil(
            _size(part, "height") / patch_size
        )
        self._attach("image", part, min(num_patches, self._expansion.max_image_tokens))

    def visit_audio(self, part: Part) -> None:
        """Add an audio attachment with one token per frame."""
        num_frames = _size(part, "seconds") * self._expansion.audio_tokens_per_second
        self._attach("audio", part, math.ceil(num_frames))

    def visit_document(self, part: Part) -> None:
        """Add a document attachment with a fixed number of tokens per page."""
        self._attach(
            "document", part, _size(part, "pages") * self._expansion.tokens_per_page
        )

    def visit_unknown(self, part: Part) -> None:
        """Add an attachment of unknown type as a single token, preserving its URI."""
        self._attach("unknown", part, 1)

    def _attach(self, kind: str, part: Part, num_tokens: int) -> None:
        self.attachments.append(
            {"type": kind, "uri": part.get("uri"), "tokens": num_tokens}
        )
        self.runs.append([])
        self.visit_text(part)


def _get_turn_group_key(row: dict) -> dict:
    return {"conv_id": row["conv_id"], "stretch": row["stretch"]}


def _format_turn(
    row: dict, expansion: AttachmentTokenConfig, trained_role: str
) -> tuple[dict, list[str]]:
    """Return the formatted turn and the text segments not yet included in its token count."""
    flattener = PartFlattener(expansion)
    for part in row["parts"] or ():
        flattener.visit(part)
    role = escape(row["role"] or "")
    runs = [escape("".join(run)) for run in flattener.runs]
    segments = [TURN_START, role, BODY_START]
    loss_spans = []
    offset = sum(map(len, segments))
    for run, attachment in zip(runs, [*flattener.attachments, None]):
        if run and row["role"] == trained_role:
            loss_spans.append({"start": offset, "end": offset + len(run)})
        marker = f"<|{attachment['type']}|>" if attachment else TURN_END
        segments += [run, marker]
        offset += len(run) + len(marker)
        if attachment:
            attachment.update(start=offset - len(marker), end=offset)
    num_markers = len((TURN_START, BODY_START, TURN_END))
    turn = {
        **_get_turn_group_key(row),
        "turn": row["turn"],
        "text": "".join(segments),
        "loss_spans": loss_spans,
        "attachments": flattener.attachments,
        "n_tokens": num_markers
        + sum(attachment["tokens"] for attachment in flattener.attachments),
    }
    return turn, [role, *runs]


def _format_turns(
    tokenizer: Broadcast,
    expansion: AttachmentTokenConfig,
    trained_role: str,
    batches: Iterator[pa.RecordBatch],
):
    encoder = None
    for batch in batches:
        encoder = encoder or SegmentEncoder(tokenizer.value)
        for start in range(0, len(batch), _TURN_BATCH_SIZE):
            rows = batch.slice(start, _TURN_BATCH_SIZE).to_pylist()
            turns, turn_segments = zip(
                *(_format_turn(row, expansion, trained_role) for row in rows)
            )
            _, token_counts = encoder.encode(pa.array(turn_segments).flatten())
            token_counts = iter(token_counts.tolist())
            for turn, segments in zip(turns, turn_segments):
                turn["n_tokens"] += sum(next(token_counts) for _ in segments)
            yield pa.RecordBatch.from_pylist(turns, _TURN_SCHEMA)


def _concat_turns(turns: list[dict], chunk_index: int) -> dict:
    merged_spans, offset = {"loss_spans": [], "attachments": []}, 0
    for turn in turns:
        for name, spans in merged_spans.items():
            spans += (
                {**s, "start": s["start"] + offset, "end": s["end"] + offset}
                for s in turn[name]
            )
        offset += len(turn["text"])
    return {
        **_get_turn_group_key(turns[0]),
        "chunk": chunk_index,
        "n_turns": len(turns),
        "text": "".join(turn["text"] for turn in turns),
        "n_tokens": sum(turn["n_tokens"] for turn in turns),
        **merged_spans,
    }


def _chunk_turns(chunk_tokens: int, batches: Iterator[pa.RecordBatch]):
    """Concatenate a stream of sorted turns into chunks, buffering at most one chunk of turns."""
    buffer, num_tokens, chunk_index = [], 0, 0
    for batch in batches:
        chunks = []
        for turn in batch.to_pylist():
            same_group = bool(buffer) and _get_turn_group_key(
                buffer[0]
            ) == _get_turn_group_key(turn)
            if buffer and (
                not same_group or num_tokens + turn["n_tokens"] > chunk_tokens
            ):
                chunks.append(_concat_turns(buffer, chunk_index))
                buffer = []
                num_tokens = 0
                chunk_index = chunk_index + 1 if same_group else 0
            buffer.append(turn)
            num_tokens += turn["n_tokens"]
        yield pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)
    if buffer:
        yield pa.RecordBatch.from_pylist(
            [_concat_turns(buffer, chunk_index)], _CHUNK_SCHEMA
        )


def content_part(kind: str, **fields: Column) -> Column:
    """Build a content part struct of the given type, with unspecified fields set to null."""
    values = {"type": lit(kind), **fields}
    return struct(
        *(
            lit(values.get(name)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def format_conversations(
    turns: DataFrame,
    parts: Column | None = None,
    tokenizer_path: str | None = None,
    expansion: AttachmentTokenConfig = AttachmentTokenConfig(),
    trained_role: str = "assistant",
    stretch_turns: int | None = 1024,
    chunk_tokens: int = 131_072,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and content parts into training conversations.

    `parts` is an array column and defaults to a single part built from `text`. The output includes
    `text`, `n_turns`, `loss_spans` covering the text from `trained_role`, `attachments` (type, uri,
    span and tokens), and `n_tokens`, which includes expanded attachments and one token per marker.
    Span offsets are in code points. An attachment's text follows its placeholder as a caption.

    To bound memory use, long conversations are split at turn boundaries into multiple rows, ordered
    by `stretch` and `chunk`. Turns are partitioned into ranges of `stretch_turns` turn numbers,
    identified by `stretch`, and each range is split into chunks of up to `chunk_tokens` tokens.
    With `stretch_turns=None`, a single task emits all chunks of a conversation in order, for
    consumers that must read them sequentially.

    Null roles, texts and parts are treated as empty. Null conv_ids form one conversation, and null
    turn numbers sort last in `stretch` 0. Ties are broken by role, then text. Duplicate rows are
    preserved, and oversized turns are never split or truncated. Empty input produces empty output.
    """
    parts = array(content_part("text", text=col("text"))) if parts is None else parts
    turn = col("turn").cast("bigint")
    turn_bucket = (
        call_function("div", turn, lit(stretch_turns)) if stretch_turns else lit(0)
    )
    bucketed_df = turns.select(
        "conv_id",
        zeroifnull(turn_bucket).alias("stretch"),
        turn,
        "role",
        parts.alias("parts"),
    )
    tokenizer = broadcast_tokenizer(turns.sparkSession, tokenizer_path)
    formatted_df = bucketed_df.mapInArrow(
        partial(_format_turns, tokenizer, expansion, trained_role),
        from_arrow_schema(_TURN_SCHEMA),
    )
    tiebreakers = [
        substring_index("text", marker, 1) for marker in (BODY_START, TURN_END)
    ]
    return (
        formatted_df.repartition("conv_id", "stretch")
        .sortWithinPartitions(
            "conv_id", "stretch", asc_nulls_last("turn"), *tiebreakers
        )
        .mapInArrow(
            partial(_chunk_turns, chunk_tokens), from_arrow_schema(_CHUNK_SCHEMA)
        )
    )
