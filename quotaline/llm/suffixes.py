"""Passages that repeat across documents, found with a sparse suffix array.

A full suffix array holds one entry per word. Here only the suffixes that start
at minimisers stay: places whose next ``ANCHOR`` words hash lowest within a window.
The choice depends on the words alone, so two copies of a passage keep the same
suffixes, and every passage of ``min_words`` holds at least one. Suffixes that
start with the same anchor are sorted by what follows, each is compared with its
nearest neighbours of smaller document id, and the match is extended to the left
and to the right. The same is done with the suffixes sorted by what comes before
the anchor, as the longest match may lie on that side. With three or more suffixes of one anchor, a passage can
lie on both sides of it and be shared with none of these neighbours, so there all stretches of ``min_words`` around
the anchor are compared as well. Longer passages hold several minimisers, whose matches merge.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaline.llm.staging import staged
from quotaline.llm.tokens import text_blocks

MIN_WORDS = 50
GROUP_ROWS = 20_000  # suffixes with one anchor that are sorted in one task
BLOCK_BYTES = 1 << 20  # text whose suffixes a task holds at a time

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_POWERS = np.cumprod(np.full(4096, _BASE, np.uint64), dtype=np.uint64)
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_WORD = re.compile(r"[^ \t\n\r\x0b\x0c]+")


def word_hashes(text: str | None) -> np.ndarray:
    """A 32-bit hash of each word; words are split at ASCII white space.

    A word's hash is a polynomial in its bytes, summed for all words at once.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace") + b" ", np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
    if not len(starts):
        return np.empty(0, np.uint32)
    inside = np.flatnonzero(~space)
    firsts = np.searchsorted(inside, starts)
    place = inside - np.repeat(starts, np.diff(np.r_[firsts, len(inside)]))
    sums = np.add.reduceat((data[inside] + np.uint64(1)) * _POWERS[place & len(_POWERS) - 1], firsts)
    return ((sums ^ sums >> np.uint64(29)) * _MIX >> np.uint64(32)).astype(np.uint32)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each window, in a logarithmic number of steps."""
    size = 1
    while size * 2 <= width:
        values, size = pick(values[:-size], values[size:]), size * 2
    rest = width - size
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def minimisers(hashes: np.ndarray, anchor: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors that are lowest in some window of ``window`` positions."""
    n = len(hashes) - anchor + 1
    if n < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = np.zeros(n, np.uint64)
    for i in range(anchor):
        grams = grams * _BASE + hashes[i:i + n]
    grams ^= grams >> np.uint64(31)
    grams *= _MIX
    grams ^= grams >> np.uint64(29)
    lowest = _sliding(grams, window, np.minimum)
    edge = np.zeros(window - 1, np.uint64)
    kept = np.flatnonzero(_sliding(np.r_[edge, lowest, edge], window, np.maximum) == grams)
    chosen = grams[kept]
    if (chosen[1:] == chosen[:-1]).any():  # one word over and over: an anchor per window is enough
        thin, last = [], (None, 0)
        for i, (at, gram) in enumerate(zip(kept.tolist(), chosen.tolist())):
            if gram != last[0] or at - last[1] >= window:
                thin.append(i)
                last = (gram, at)
        kept, chosen = kept[thin], chosen[thin]
    return kept, chosen


def _select_anchors(anchor: int, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places, grams = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                kept, chosen = minimisers(word_hashes(text.as_py()), anchor, window)
                ids.append(np.full(len(kept), doc, np.int64))
                places.append(kept.astype(np.int32))
                grams.append(chosen.view(np.int64))
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (ids, places, grams)],
                                                 ["id", "at", "gram"])

    return run


def _add_context(anchor: int, reach: int):
    """Rows (id, text, places, grams, hot) to one row per suffix with the words around its anchor.

    ``before`` runs from the anchor to the left, ``after`` to the right.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (block for batch in batches for block in text_blocks(batch, "text", BLOCK_BYTES)):
            for doc, text, places, grams, hot in zip(*(c.to_pylist() for c in rows.columns)):
                hashes = word_hashes(text)
                at = np.array(places)
                padded = np.r_[np.zeros(reach, np.uint32), hashes, np.zeros(reach, np.uint32)]
                steps = np.arange(reach)
                before = padded[at[:, None] + reach - 1 - steps]
                after = padded[at[:, None] + reach + anchor + steps]
                binary = [pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * reach), len(at),
                                                               [None, pa.py_buffer(x.astype(">u4").tobytes())])
                          .cast(pa.binary()) for x in (before, after)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams, pa.int64()), binary[1], binary[0], pa.array(np.full(len(at), doc, np.int64)),
                     pa.array(at.astype(np.int32)), pa.array(np.minimum(at, reach).astype(np.int32)),
                     pa.array(np.minimum(len(hashes) - at - anchor, reach).astype(np.int32)), pa.array(hot, pa.bool_())],
                    ["gram", "after", "before", "id", "at", "n_before", "n_after", "hot"])

    return run


def smaller_neighbours(groups: list, ids: list, order: list) -> list[list[int]]:
    """For each suffix, the nearest one before and after it in ``order`` with the same anchor and a smaller id, or -1."""
    sides = []
    for order in (order, order[::-1]):
        near, stack, group = [-1] * len(ids), [], None
        for i in order:
            if groups[i] != group:
                group, stack = groups[i], []
            while stack and ids[stack[-1]] >= ids[i]:
                stack.pop()
            if stack:
                near[i] = stack[-1]
            stack.append(i)
        sides.append(near)
    return sides


def _running_hashes(near: np.ndarray) -> list[np.ndarray]:
    """For each row of words, the hash of its first 0, 1, 2, ... words."""
    sums = [np.zeros(len(near), np.uint64)]
    for column in near.T.astype(np.uint64):
        sums.append(sums[-1] * _BASE + column + np.uint64(1))
    return sums


def _stretches(gram: np.ndarray, before: np.ndarray, after: np.ndarray, n_before: np.ndarray, n_after: np.ndarray
               ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each number of words before the anchor, the suffixes whose stretch fits into the text and its hashes."""
    to_left, to_right = _running_hashes(before), _running_hashes(after)
    reach = before.shape[1]
    for left in range(reach + 1):
        there = np.flatnonzero((n_before >= left) & (n_after >= reach - left))
        key = (gram[there].view(np.uint64) * _BASE + to_left[left][there]) * _BASE + np.uint64(left)
        key = (key ^ key >> np.uint64(31)) * _MIX  # so that words on the two sides can't make up for each other
        key = (key ^ key >> np.uint64(29)) + to_right[reach - left][there] * _BASE
        yield left, there, key


def _compare(anchor: int, reach: int, min_words: int):
    """Sorted suffixes to spans of words that a document of smaller id holds as well."""

    def words(column: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), ">u4").reshape(-1, reach)

    def equal(one: np.ndarray, two: np.ndarray, most: np.ndarray) -> np.ndarray:
        differs = np.c_[one != two, np.ones(len(one), bool)]
        return np.minimum(differs.argmax(axis=1), most)

    def spans(table: pa.Table) -> pa.RecordBatch:
        gram, ids, at, n_before, n_after = (table[c].to_numpy() for c in ("gram", "id", "at", "n_before", "n_after"))
        after, before = words(table["after"].combine_chunks()), words(table["before"].combine_chunks())
        out, groups, owners = [], gram.tolist(), ids.tolist()
        to_left = table["before"].to_pylist()
        orders = [list(range(len(ids))), sorted(range(len(ids)), key=lambda i: (groups[i], to_left[i], owners[i]))]
        for near in (n for order in orders for n in smaller_neighbours(groups, owners, order)):
            other = np.array(near, np.int64)
            mine = np.flatnonzero(other >= 0)
            other = other[mine]
            right = equal(after[mine], after[other], np.minimum(n_after[mine], n_after[other]))
            left = equal(before[mine], before[other], np.minimum(n_before[mine], n_before[other]))
            long = left + anchor + right >= min_words
            mine, other, left, right = mine[long], other[long], left[long], right[long]
            out.append((ids[mine], at[mine] - left, at[mine] + anchor + right, ids[other]))
        _, group, size = np.unique(gram, return_inverse=True, return_counts=True)
        several = np.flatnonzero(size[group] > 2)
        several = several[np.argsort(ids[several], kind="stable")]
        if len(several):
            own, place = ids[several], at[several].astype(np.int64)
            most, least, owner = np.full(len(own), -1), np.full(len(own), reach), own.copy()
            for left, there, key in _stretches(gram[several], before[several], after[several], n_before[several], n_after[several]):
                _, first, same = np.unique(key, return_index=True, return_inverse=True)
                holder = own[there[first[same]]]  # the smallest id, as the rows are in its order
                found = there[holder < own[there]]
                most[found], least[found] = left, np.minimum(least[found], left)
                owner[there] = np.minimum(owner[there], holder)
            found = most >= 0  # all stretches hold the anchor, so together they are one
            out.append((own[found], place[found] - most[found], place[found] - least[found] + min_words, owner[found]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out)],
                                          ["id", "start", "end", "first_id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held else table
            gram = held["gram"].to_numpy()
            cut = int(np.argmax(gram == gram[-1]))  # the last anchor may go on in the next batch
            if cut:
                yield spans(held.slice(0, cut))
                held = held.slice(cut)
        if held:
            yield spans(held)

    return run


def _window_keys(reach: int):
    """Hot suffixes to a hash of each stretch of ``min_words`` words around the anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram, ids, at, n_before, n_after = (batch.column(batch.schema.get_field_index(c)).to_numpy()
                                                for c in ("gram", "id", "at", "n_before", "n_after"))
            before, after = (np.frombuffer(b"".join(batch.column(batch.schema.get_field_index(c)).to_pylist()), ">u4")
                             .reshape(-1, reach) for c in ("before", "after"))
            for left, there, key in _stretches(gram, before, after, n_before, n_after):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(ids[there]),
                     pa.array((at[there] - left).astype(np.int64))], ["key", "id", "start"])

    return run


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, group_rows: int = GROUP_ROWS,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stretches of at least ``min_words`` words that a document of smaller id also holds.

    Returns (id, ``start_word``, ``end_word`` exclusive, ``first_`` + id: the smallest such document found);
    words count from 0 and are split at ASCII white space. Removing all these
    stretches leaves one copy of each passage. An anchor in more than
    ``group_rows`` places isn't sorted in one task: there, all stretches of
    ``min_words`` around it are grouped by their hash instead, which is exact
    and spreads. Ids must be whole numbers; rows without id or text take no
    part, rows that repeat an id are the same document, texts shorter than
    ``min_words`` never match, and other columns are not read.
    """
    anchor = min_words // 2
    window, reach = min_words - anchor + 1, min_words - anchor
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    anchors = staged(texts.mapInArrow(_select_anchors(anchor, window), "id long, at int, gram long"), "anchors")
    shared = anchors.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    wanted = (anchors.join(shared, "gram").groupBy("id")
              .agg(F.collect_list(F.struct("at", "gram", (F.col("n") > group_rows).alias("hot"))).alias("found")))
    suffixes = staged(texts.join(wanted, "id").select("id", "text", "found.at", "found.gram", "found.hot")
                      .mapInArrow(_add_context(anchor, reach), "gram long, after binary, before binary, id long, at int, "
                                  "n_before int, n_after int, hot boolean"), "suffixes")
    spans = (suffixes.where("not hot").repartition("gram").sortWithinPartitions("gram", "after", "id", "at")
             .mapInArrow(_compare(anchor, reach, min_words), "id long, start long, end long, first_id long"))
    keys = suffixes.where("hot").mapInArrow(_window_keys(reach), "key long, id long, start long")
    firsts = keys.groupBy("key").agg(F.min("id").alias("first_id"))
    hot_spans = (keys.join(firsts, "key").where("id > first_id")
                 .select("id", "start", (F.col("start") + min_words).alias("end"), "first_id"))
    by_start = Window.partitionBy("id").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    merged = (spans.union(hot_spans).withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
              .withColumn("passage", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("id", "passage").agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"),
                                            F.min("first_id").alias("first_id")))
    return merged.select(F.col("id").alias(id_col), "start_word", "end_word", F.col("first_id").alias(f"first_{id_col}"))


def without_words(text: str, spans: list) -> str:
    """``text`` without the words from start to end of each span; the rest stays as it is."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, end in sorted(spans):
        kept.append(text[at:places[start][0]])
        at = places[end][0] if end < len(places) else len(text)
    return "".join([*kept, text[at:]])


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``docs`` with each repeated passage left only in the document of smallest id.

    Columns and rows stay; documents without repeats keep their exact text.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else without_words(t, [(x["start_word"], x["end_word"]) for x in s])
                          for t, s in zip(texts, spans)], dtype=object)

    found = repeated_passages(docs, min_words, id_col=id_col, text_col=text_col)
    spans = found.groupBy(F.col(id_col).alias("_id")).agg(
        F.collect_list(F.struct("start_word", "end_word")).alias("_spans"))
    joined = docs.join(spans, F.col(id_col) == F.col("_id"), "left")
    repeats = F.when(F.col("_spans").isNotNull(), F.col(text_col))  # only these texts leave the JVM
    return joined.withColumn(text_col, F.when(F.col("_spans").isNull(), F.col(text_col))
                             .otherwise(cut(repeats, F.col("_spans")))).select(docs.columns)
