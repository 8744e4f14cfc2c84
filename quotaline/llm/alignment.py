"""Tokens of two tokenizers aligned with each other, and how often each pair meets.

Both tokenizers cut the same bytes. Where a token of each ends at the same place, a
group of aligned tokens ends; between, the tokens overlap. Each stretch between two
neighbouring ends of either kind lies in exactly one token of each tokenizer, so
these stretches are the overlapping pairs.

Every step runs on the tokens of many texts at once: ends are running sums of token
lengths within each text, the two sides meet in a hash join on text and end, and pairs
are counted per block of texts. Spark adds up the blocks' counts, and each block
gets back only the counts of its own pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaline.llm.staging import staged
from quotaline.llm.tokens import encoder, ship, shipped, text_blocks, vocabulary_bytes

BLOCK_BYTES = 2 << 20  # text aligned and counted at a time
_TEXT = 40  # bits for a place in a text; the bits above hold the text's number


def _byte_bpe(file: str) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """The ids of texts that begin with a space, and the bytes of each id."""
    with open(file, encoding="utf-8") as spec:
        text = spec.read()
    encode, known = encoder(text, added_tokens=False), vocabulary_bytes(text)
    return (lambda texts: [encode(" " + t) for t in texts]), [known.get(i, b"") for i in range(max(known) + 1)]


def _pieces(file: str) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """The same for a SentencePiece model, which adds the space itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return (lambda texts: model.encode(texts, num_threads=1),
            [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
             for i, name in enumerate(names)])


class Side:
    """One tokenizer's view of a block of texts."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], known: list[bytes]):
        self.encode, self.known = encode, pa.array(known, pa.binary())
        self.sizes = pc.binary_length(self.known)
        self.names = pa.array([str(i) for i in range(len(known))])

    def ids(self, texts: list[str]) -> pa.ListArray:
        return pa.array(self.encode(texts), pa.list_(pa.int32()))

    def spells(self, ids: pa.ListArray, texts: pa.Array) -> pa.Array:
        """Whether the tokens' bytes are exactly those of each text."""
        own = pa.ListArray.from_arrays(ids.offsets, self.known.take(ids.flatten()))
        return pc.equal(pc.binary_join(own, b""), texts)

    def ends(self, ids: pa.ListArray, use: pa.Array, name: str) -> pa.Table:
        """Text and end of each token of the texts to use, as one number."""
        text, token = pc.list_parent_indices(ids), ids.flatten()
        wanted = use.take(text)
        text, token = text.filter(wanted).to_numpy(), token.filter(wanted)
        total = np.cumsum(self.sizes.take(token).to_numpy().astype(np.int64))
        first = np.flatnonzero(np.diff(text, prepend=-1))  # sums start again with each text
        before = np.repeat(np.r_[0, total][first], np.diff(np.r_[first, len(text)]))
        return pa.table({"end": text << _TEXT | total - before, name: token})


def _joined(values: pa.Array, group: np.ndarray, groups: int, separator: str) -> pa.Array:
    """The texts of each group, joined; ``group`` ascends."""
    ends = np.cumsum(np.bincount(group, minlength=groups))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), values), separator)


def align_block(texts: pa.Array, one: Side, two: Side) -> pa.Table:
    """One row per text: its numbers of tokens, groups and links, the groups, and its pairs.

    ``linked`` and ``times`` say how often the text links each pair. Pairs are numbered by their
    place in ``pairs``, which the first row holds for the whole block, with their counts in it.
    """
    plain, n = texts.to_pylist(), len(texts)
    spaced = pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b"")
    a, b = one.ids(plain), two.ids(plain)
    use = pc.and_(pc.greater(pc.binary_length(texts), 0), pc.and_(one.spells(a, spaced), two.spells(b, spaced)))
    ends = (one.ends(a, use, "a").join(two.ends(b, use, "b"), "end", join_type="full outer", use_threads=False)
            .sort_by("end").combine_chunks())
    text = ends["end"].to_numpy() >> _TEXT
    a, b = (ends[name].combine_chunks() for name in "ab")
    in_a, in_b = (pc.is_valid(side).to_numpy(zero_copy_only=False) for side in (a, b))
    closes = in_a & in_b
    group = np.cumsum(closes) - closes
    sides = (_joined(side.names.take(ids.drop_null()), group[valid], int(closes.sum()), ",")
             for side, ids, valid in ((one, a, in_a), (two, b, in_b)))
    groups = _joined(pc.binary_join_element_wise(*sides, "|"), text[closes], n, ";")

    links = pa.table({"text": text, "a": pc.fill_null_backward(a), "b": pc.fill_null_backward(b)})
    own = links.group_by(["text", "a", "b"], use_threads=False).aggregate([([], "count_all")])
    pairs = own.group_by(["a", "b"], use_threads=False).aggregate([("count_all", "sum")])
    pairs = pairs.append_column("pair", pa.array(np.arange(len(pairs)), pa.int32()))
    own = own.join(pairs.select(["a", "b", "pair"]), ["a", "b"], use_threads=False).sort_by("text").combine_chunks()
    held = pa.array(np.r_[0, np.cumsum(np.bincount(own["text"].to_numpy(), minlength=n))], pa.int32())
    counted = pa.StructArray.from_arrays(
        [pairs["a"].combine_chunks(), pairs["b"].combine_chunks(), pairs["count_all_sum"].combine_chunks()], ["a", "b", "n"])
    first = pa.array(np.r_[0, np.full(n, len(pairs))], pa.int32())
    return pa.table({
        **{name: pa.array(np.bincount(text[rows], minlength=n), pa.int64())
           for name, rows in (("n_a", in_a), ("n_b", in_b), ("n_groups", closes), ("n_links", slice(None)))},
        "groups": groups,
        "linked": pa.ListArray.from_arrays(held, own["pair"].combine_chunks()),
        "times": pa.ListArray.from_arrays(held, own["count_all"].combine_chunks().cast(pa.int32())),
        "pairs": pa.ListArray.from_arrays(first, counted)})


def _align(byte_bpe: str, pieces: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = Side(*_byte_bpe(shipped(byte_bpe))), Side(*_pieces(shipped(pieces)))
        block = TaskContext.get().partitionId() << 33
        for rows in (part for batch in batches for part in text_blocks(batch, "text", BLOCK_BYTES)):
            out = align_block(pc.fill_null(rows.column("text"), ""), one, two)
            out = out.add_column(0, "id", rows.column("id")).add_column(1, "block", pa.array([block] * len(rows), pa.int64()))
            block += 1
            yield from out.to_batches()

    return run


def align(docs: DataFrame, byte_bpe: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of every whole text; one row per input row.

    ``byte_bpe`` is the path of a byte-level BPE tokenizer's JSON (A), ``pieces`` of a SentencePiece
    model (B). A text is read with a space before it; strings of special tokens are plain text.
    Returns id, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, the ``groups`` (``a1,a2|b1;a3|b2,b3``)
    and the links by pair: see :func:`link_totals`. A text that is null or empty, or that a
    tokenizer changes, has no tokens. Repeated rows stay, and other columns are not read.
    """
    spark, id_type = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(
        _align(ship(spark, byte_bpe), ship(spark, pieces)),
        f"id {id_type}, block long, n_a long, n_b long, n_groups long, n_links long, groups string, linked array<int>, "
        "times array<int>, pairs array<struct<a: int, b: int, n: long>>").withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold each pair (a, b, ``count``), and whether it is the ``best`` for its b."""
    counts = aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("n").alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def link_totals(aligned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Replace the links of each text by ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose pair is the most frequent one of the corpus for its second
    token, ties included; ``count_sum`` adds up the corpus counts of all links. ``aligned`` is read
    several times, so write it first. However frequent a pair is, each block holds it once.
    """
    held = aligned.where(F.size("pairs") > 0).select("block", F.posexplode("pairs").alias("pair", "own"))
    known = (held.select("block", "pair", "own.a", "own.b").join(pair_counts(aligned), ["a", "b"])
             .select(F.col("block").alias("holder"), "pair", "count", "best"))
    rows = aligned.drop("pairs")
    kept = [f for f in rows.schema.fields if f.name not in ("block", "linked", "times")]

    def total(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        place = pairs["pair"].to_numpy()
        count, best = (np.zeros(len(place), np.int64) for _ in range(2))
        count[place], best[place] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
        linked, times = (texts[name].combine_chunks() for name in ("linked", "times"))
        pair, often = linked.flatten().to_numpy(), times.flatten().to_numpy()
        text = pc.list_parent_indices(linked).to_numpy()
        sums = np.zeros((2, len(texts)), np.int64)
        np.add.at(sums[0], text, best[pair] * often)
        np.add.at(sums[1], text, count[pair] * often)
        return texts.select([f.name for f in kept]).append_column("n_best", pa.array(sums[0])).append_column(
            "count_sum", pa.array(sums[1]))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", n_best long, count_sum long"
    return rows.groupBy("block").cogroup(known.groupBy("holder")).applyInArrow(total, schema)


def aligned_documents(docs: DataFrame, byte_bpe: str, pieces: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """:func:`align` and :func:`link_totals` in one, with the SHA-256 of the groups in place of the groups."""
    aligned = align(docs, byte_bpe, pieces, id_col, text_col)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rows = staged(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignment")
    return link_totals(rows, id_col)
