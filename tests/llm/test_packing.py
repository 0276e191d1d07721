"""Compare encoding with the tokenizer's own output, and packing with a sequential reference."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from statmirror.llm import jobs, packing
from statmirror.llm.encoder import broadcast_tokenizer
from statmirror.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_DOCS,
    generate_edge_case_text,
    make_df,
    generate_text,
    with_conflicting_columns,
)

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary"


def decode_token_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


def get_sequence_lengths(pieces, capacity):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


def test_segmented_encoding_matches_full_text_encoding(encoder, encode):
    rng = random.Random(4)
    texts = [generate_edge_case_text(rng, 25) for _ in range(6000)]
    ids, counts = encoder.encode(pa.array(["skipped", *texts]).slice(1))
    actual = [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == list(map(encode, texts))


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_tokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@pytest.mark.parametrize("seed", range(20))
def test_patterns_match_sequential_packing(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1, rng.choice([5, 30, 64])) for _ in range(200)] + [
        seed + 1
    ] * 100
    packs = []
    for length in sorted(lengths, reverse=True):
        packs.sort()
        if packs and packs[0] + length <= 64:
            packs[0] += length
        else:
            packs.append(length)
    patterns = packing.shortest_pack_first(Counter(lengths), 64)
    assert sorted(p.used for p in patterns for _ in range(p.sequences)) == sorted(packs)


def test_packed_sequences_round_trip_to_document_tokens(spark, encode):
    rows = [(n, generate_text(n % 30, n % 30 * 2)) for n in range(90)] + EDGE_CASE_DOCS
    docs = with_conflicting_columns(make_df(spark, rows))
    assignments = packing.assign_pieces_to_sequences(
        packing.split_into_pieces(docs, capacity=100), 100
    )
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(assignments, 100).collect()
    }
    pieces = assignments.collect()
    assert sum(get_sequence_lengths(pieces, 100)) > 0.99 * 100 * len(sequences)
    actual = Counter(
        (p.doc_id, p.doc_tokens, p.start + position, token)
        for p in pieces
        for position, token in enumerate(
            decode_token_ids(sequences[p.sequence_id].ids)[p.offset :][: p.length]
        )
    )
    encoded = [(doc_id, [*encode(text), 1]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )


def test_pads_to_capacity_unless_length_is_power_of_two(spark):
    rows = [(n, 0, n, np.full(n, 9, "<u4").tobytes()) for n in (7, 8, 12)]
    assignments = packing.assign_pieces_to_sequences(
        make_df(spark, rows, PIECE_SCHEMA), 12
    )
    sequences = packing.assemble_sequences(assignments, 12, pad_id=300).collect()
    actual = {row.n_tokens: decode_token_ids(row.ids) for row in sequences}
    assert actual == {7: [9] * 7 + [300] * 5, 8: [9] * 8, 12: [9] * 12}


def test_rejects_oversized_or_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.assign_pieces_to_sequences(
            make_df(spark, [(1, 0, 13, b""), (2, 0, None, b"")], PIECE_SCHEMA), 12
        )


def test_job_checksums_and_padding(spark, larger_dir, encode):
    docs = read_table(spark, larger_dir, "documents").collect()
    token_ids = {doc.doc_id: np.array([*encode(doc.text), 1], "<u4") for doc in docs}
    pieces = jobs.packed_pieces(spark, larger_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    lengths = get_sequence_lengths(pieces, 2048)
    assert (
        sum(lengths) == sum(map(len, token_ids.values())) > 0.99 * 2048 * len(lengths)
    )


def test_empty_input(spark):
    assert jobs.build_packing_plan(make_df(spark, [])).count() == 0
