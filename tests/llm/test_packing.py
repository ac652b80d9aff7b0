import math
import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from portillon.llm.packing import (
    AttentionCost,
    pack_balanced_sequences,
    pack_documents,
    build_padded_sequences,
)
from portillon.llm.queries import (
    VOCABULARY_FILENAME,
    packed_pieces,
    resolve_vocabulary_file,
)
from portillon.llm.tokens import as_bytes, encoder_for
from tests.llm.helpers import TEXTS_SCHEMA, generate_text, read_stored_rows, table


def read_tokenizer_definition(name=VOCABULARY_FILENAME):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def brute_force_packing(lengths, capacity, cost):
    """Compute the expected packing by evaluating every sequence for every piece."""
    queue = [
        (min(capacity, n - offset), doc, offset)
        for doc, n in enumerate(lengths)
        for offset in range(0, n, capacity)
    ]
    sequences = [[] for _ in range(math.ceil(sum(lengths) / capacity))]
    while queue:
        queue.sort(key=lambda piece: (-piece[0], *piece[1:]))
        length, doc, start = queue.pop(0)
        free_capacity = [
            capacity - sum(piece[2] for piece in sequence) for sequence in sequences
        ]
        loads = [sum(cost(piece[2]) for piece in sequence) for sequence in sequences]
        best_index = min(
            range(len(sequences)),
            key=lambda n: (-min(free_capacity[n], length), loads[n]),
        )
        sequences[best_index].append(
            (doc, start, min(length, free_capacity[best_index]))
        )
        if length > free_capacity[best_index]:
            queue.append(
                (
                    length - free_capacity[best_index],
                    doc,
                    start + free_capacity[best_index],
                )
            )
    return sequences


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70), max_size=40))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    cost = AttentionCost(1, 0.25)
    assert pack_balanced_sequences(lengths, 32, cost) == brute_force_packing(
        lengths, 32, cost
    )


def test_quadratic_cost_breaks_ties_between_equally_full_sequences():
    sequences = pack_balanced_sequences([6, 3, 3, 2], 10, AttentionCost(1, 1))
    assert [[piece.length for piece in sequence] for sequence in sequences] == [
        [6],
        [3, 3, 2],
    ]


@pytest.mark.parametrize("name", [VOCABULARY_FILENAME, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_ids(name):
    encode = encoder_for(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    edge_cases = st.sampled_from(
        [
            " ",
            "\n",
            "\v",
            "\u00a0",
            "\x1c",
            "\u0301",
            "Σ",
            "İ",
            "'s",
            "e",
            "~",
            "<|endoftext|>",
        ]
    )

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(edge_cases | st.text(max_size=4)).map("".join))
    def assert_ids_match(text):
        assert encode(text.encode()) == as_bytes(
            tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_ids_match()


def test_packs_every_token_once_with_minimal_padding(spark, small_dir):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    token_ids = {
        row["doc_id"]: [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1]
        for row in read_stored_rows(small_dir, "documents")
    }
    pieces = packed_pieces(spark, small_dir).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            as_bytes(token_ids[piece.doc_id][piece.start : piece.start + piece.length])
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert max(sequence_lengths.values()) == 2048 and len(
        sequence_lengths
    ) == math.ceil(sum(doc_offsets.values()) / 2048)


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, generate_text(3, 20_000)),
        (4, "twice"),
        (4, "twice"),
        (4, "other"),
    ]
    rows += [(n, generate_text(n, n)) for n in range(10, 60)]
    documents_df = table(spark, rows, TEXTS_SCHEMA)
    pieces, repartitioned_pieces = (
        pack_documents(
            df, resolve_vocabulary_file(), end_id=1, capacity=64, group_bytes=4000
        ).collect()
        for df in (documents_df, documents_df.repartition(5))
    )
    assert sorted(map(repr, pieces)) == sorted(map(repr, repartitioned_pieces))
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)

    reassembled = defaultdict(bytes)
    encode = encoder_for(read_tokenizer_definition())
    for piece in sorted(pieces, key=lambda piece: piece.start):
        reassembled[piece.doc_id, piece.occurrence] += piece.ids
    expected = [
        (repr(doc_id), encode((text or "").encode()) + as_bytes([1]))
        for doc_id, text in rows
    ]
    assert sorted(
        (repr(doc_id), ids) for (doc_id, _), ids in reassembled.items()
    ) == sorted(expected)


def test_pads_sequences_unless_length_is_a_power_of_two(spark):
    rows = [
        (0, 2, 1, as_bytes([7]), 1.0),
        (0, 0, 2, as_bytes([5, 6]), 2.0),
        (1, 0, 4, as_bytes([1, 2, 3, 4]), 4.0),
    ]
    pieces_df = spark.createDataFrame(
        rows,
        "sequence_id bigint, offset bigint, length bigint, ids binary, cost double",
    )
    sequences = sorted(
        build_padded_sequences(pieces_df, pad_id=9, capacity=8).collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [5, 6, 7, 9, 9, 9, 9, 9],
        [1, 2, 3, 4],
    ]
    assert [row.lengths for row in sequences] == [[2, 1], [4]]
