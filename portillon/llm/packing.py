"""Pack documents into full training sequences with balanced attention cost."""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from portillon.llm.corpus import utf8
from portillon.llm.tasks import Rows, lots, map_groups
from portillon.llm.tokens import ID_BYTES, Encoder, as_bytes, encoder_for
from portillon.sources.files import Location

PIECE_SCHEMA = (
    "doc_id bigint, occurrence int, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, cost double"
)

_SEQUENCES_PER_GROUP = 2**32


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece that attends only to itself.

    In a transformer with hidden size d, the ratio of ``quadratic`` to ``linear`` is about 1 to 6d.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 1024)

    def __call__(self, length: int) -> float:
        """Return the cost of a piece of ``length`` tokens."""
        return self.linear * length + self.quadratic * length * length


class Piece(NamedTuple):
    """A contiguous span of one document's tokens."""

    document: int
    start: int
    length: int


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int = 2048,
    cost: AttentionCost = AttentionCost(),
    group_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Tokenize (``doc_id``, ``text``) rows, append the EOS token ``end_id`` to each, and pack them into sequences.

    Returns one ``PIECE_SCHEMA`` row per piece. ``ids`` holds the piece's tokens as little-endian unsigned 32-bit
    integers, ``start`` is its position in the document and ``offset`` its position in the sequence. Documents are
    hash-partitioned into groups of about ``group_bytes``, which ``pack_balanced_sequences`` packs independently, each
    with less than one sequence of padding. The result does not depend on how the input is partitioned.

    A null or empty text produces only the EOS token. Every row is packed, even if its id is null; ``occurrence``
    numbers the rows that share a ``doc_id``, starting from 0.
    """
    spark = documents.sparkSession
    texts = documents.select(col("doc_id").cast("bigint"), utf8("text"))
    total_bytes = texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 1
    group = pmod(xxhash64("doc_id"), lit(math.ceil(total_bytes / group_bytes)))
    vocabulary = spark.sparkContext.broadcast(
        Location(spark, tokenizer_file).read_text()
    )

    def pack_group(key: tuple, rows: Iterator[tuple]) -> Rows:
        encoded = _tokenize_rows(
            rows, encoder_for(vocabulary.value), as_bytes([end_id])
        )
        sequence_id = key[0] * _SEQUENCES_PER_GROUP
        for batch in lots(encoded, 4 * ID_BYTES * group_bytes):
            for sequence in pack_balanced_sequences(
                [len(ids) // ID_BYTES for *_, ids in batch], capacity, cost
            ):
                yield from _iter_piece_rows(sequence, sequence_id, batch, cost)
                sequence_id += 1

    return map_groups(
        texts.withColumn("group", group), ["group"], pack_group, PIECE_SCHEMA
    )


def pack_balanced_sequences(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> list[list[Piece]]:
    """Pack documents of the given lengths into the minimum number of sequences, balancing their cost.

    Pieces are assigned longest first, each to the lowest-cost sequence with enough free space. A document is split
    only if it exceeds ``capacity`` or fits in no sequence. In the latter case it fills the largest gap and the
    remainder is requeued.
    """
    queue = [
        (-min(capacity, length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    heapq.heapify(queue)
    sequences = [[] for _ in range(math.ceil(sum(lengths) / capacity))]
    # Piece lengths never increase, so a sequence stays in the space heap until pieces fit, then moves to the cost heap.
    space_heap = [(-capacity, 0.0, seq_index) for seq_index in range(len(sequences))]
    cost_heap = []
    while queue:
        negated_length, doc_index, start = heapq.heappop(queue)
        while space_heap and space_heap[0][0] <= negated_length:
            negated_space, seq_cost, seq_index = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (seq_cost, seq_index, negated_space))
        if cost_heap:
            seq_cost, seq_index, negated_space = heapq.heappop(cost_heap)
        else:
            negated_space, seq_cost, seq_index = heapq.heappop(space_heap)
            heapq.heappush(
                queue,
                (negated_length - negated_space, doc_index, start - negated_space),
            )
        length = -max(negated_length, negated_space)
        sequences[seq_index].append(Piece(doc_index, start, length))
        heapq.heappush(
            space_heap, (negated_space + length, seq_cost + cost(length), seq_index)
        )
    return sequences


def build_padded_sequences(
    pieces: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with its token ``ids``, piece ``lengths`` and total ``cost``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "length", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("tokens"), F.sum("cost").alias("cost")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded_length = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(capacity).cast("int")
    )
    return sequences.select(
        "sequence_id",
        rpad(ids, ID_BYTES * padded_length, lit(as_bytes([pad_id]))).alias("ids"),
        col("parts.length").alias("lengths"),
        "cost",
    )


def _tokenize_rows(rows: Iterator[tuple], encode: Encoder, eos_bytes: bytes) -> Rows:
    for doc_id, doc_rows in groupby(rows, itemgetter(0)):
        for occurrence, (_, text) in enumerate(doc_rows):
            yield doc_id, occurrence, encode(text) + eos_bytes


def _iter_piece_rows(
    sequence: list[Piece], sequence_id: int, documents: list[tuple], cost: AttentionCost
) -> Rows:
    offset = 0
    for doc_index, start, length in sequence:
        doc_id, occurrence, ids = documents[doc_index]
        piece_ids = ids[ID_BYTES * start : ID_BYTES * (start + length)]
        yield doc_id, occurrence, start, length, piece_ids, len(
            ids
        ) // ID_BYTES, sequence_id, offset, cost(length)
        offset += length
