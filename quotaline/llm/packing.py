"""Documents packed into training sequences by bounded-space best fit.

Texts become token ids, long ones are cut to the sequence length, and each piece
goes into the open sequence that it fills best. A fixed number of sequences is
open at a time. A bitset holds one bit per amount of free space, so the best
one is found with a shift and a bit scan. When all are open, the fullest closes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.llm.tokens import encoder, ship, shipped, text_blocks

LENGTH = 1024
OPEN_SEQUENCES = 1024
END_ID = 2
BLOCK_BYTES = 1 << 20  # text whose pieces a task holds at a time


class Packer:
    """Best fit with at most ``limit`` open sequences of ``length`` tokens."""

    def __init__(self, length: int, limit: int):
        self.length, self.limit = length, limit
        self.free = 0  # bit f is set if an open sequence has f tokens left
        self.open: dict[int, list[int]] = {}
        self.n_open = self.n_started = 0

    def place(self, size: int) -> tuple[int, int]:
        """The sequence and the offset for a piece of ``size`` tokens."""
        fits = self.free >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            sequence = self._take(left)
        else:
            if self.n_open == self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            sequence, left = self.n_started, self.length
            self.n_started += 1
        if left > size:
            self.open.setdefault(left - size, []).append(sequence)
            self.free |= 1 << left - size
            self.n_open += 1
        return sequence, self.length - left

    def _take(self, left: int) -> int:
        same = self.open[left]
        sequence = same.pop()
        if not same:
            self.free ^= 1 << left
        self.n_open -= 1
        return sequence


def _pack(tokenizer: str, length: int, limit: int, end_id: int):
    columns = ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(shipped(tokenizer), encoding="utf-8") as file:
            encode = encoder(file.read())
        packer, task = Packer(length, limit), TaskContext.get().partitionId() << 33
        for rows in (block for batch in batches for block in text_blocks(batch, "text", BLOCK_BYTES)):
            out: list[list] = [[] for _ in columns]
            for doc, text in zip(rows.column("id").to_pylist(), rows.column("text")):
                numbers = [*encode(text.as_py() or ""), end_id]
                n, ids = len(numbers), struct.pack(f"<{len(numbers)}I", *numbers)
                starts = [0, *range(n % length or length, n, length)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], n])):
                    sequence, offset = packer.place(stop - start)
                    own = ids[4 * start:4 * stop]
                    for column, value in zip(out, (doc, piece, start, stop - start, crc32(own), task + sequence, offset, own)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[0], rows.schema.field("id").type), pa.array(out[1], pa.int32()),
                 *(pa.array(x, pa.int64()) for x in out[2:7]), pa.array(out[7], pa.binary())], columns)

    return run


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, open_sequences: int = OPEN_SEQUENCES,
         end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer's JSON; strings of its added tokens in a
    text become those tokens. Each text is followed by ``end_id``; a longer one is cut into pieces of ``length``, of which the first
    may be shorter. Returns one row per piece: id, ``piece``, ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` in the
    sequence and ``ids`` (little-endian 32-bit). Null texts count as empty, repeated
    rows are packed each, and an empty table gives an empty result. Every task
    packs its own documents, so at most ``open_sequences`` per task stay part-filled.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (rows.mapInArrow(_pack(ship(docs.sparkSession, tokenizer), length, open_sequences, end_id),
                            f"id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, "
                            "offset long, ids binary").withColumnRenamed("id", id_col))
