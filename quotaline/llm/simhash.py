"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint holds the majority bits of the hashes of a text's word shingles.
Fingerprints that differ in few bits are found by walking a binary trie against
itself: a pair of nodes carries the number of bits in which its two prefixes
differ and is dropped once that exceeds the budget.

One trie over all fingerprints would need every pair of top-level nodes. So the
64 bits are cut into blocks and the trie is built once for each choice of
``max_bits`` blocks, with the other blocks' bits on top. Two fingerprints within
the budget agree on the whole top part of at least one of these tries, so each
subtree below a top part can be joined with itself on its own, anywhere on the
cluster. A subtree has few bits left, which bounds how many fingerprints it can
hold whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quotaline.llm.components import connected_components
from quotaline.llm.staging import staged

BLOCKS = 6
HASH_SEED = 42
LEAF = 64  # subtrees up to this size are compared directly


def fingerprint_of(text: str | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of one text; zero without any word."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    grams = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(HASH_SEED)), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The fingerprint as a column: words are split at ASCII white space, A-Z lower-cased."""

    @F.pandas_udf("long")
    def mark(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return mark(text)


def trie_links(codes: np.ndarray, max_bits: int) -> np.ndarray:
    """Join the trie over sorted, distinct ``codes`` with itself.

    Returns for each code the position of the first code of its group, where
    codes at most ``max_bits`` apart share a group.
    """
    parent = list(range(len(codes)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    pairs = [(0, len(codes), 0, len(codes), 63, 0)]
    while pairs:
        a, a_end, b, b_end, bit, errors = pairs.pop()
        if errors > max_bits or a == a_end or b == b_end:
            continue
        if bit < 0 or max(a_end - a, b_end - b) <= LEAF:
            apart = np.bitwise_count(codes[a:a_end, None] ^ codes[None, b:b_end])
            for i, j in zip(*(x.tolist() for x in np.nonzero(apart <= max_bits))):
                one, two = root(a + i), root(b + j)
                parent[max(one, two)] = min(one, two)
            continue
        set_bit = np.uint64(1 << bit)
        a_mid = a + int(np.count_nonzero(codes[a:a_end] & set_bit == 0))
        b_mid = b + int(np.count_nonzero(codes[b:b_end] & set_bit == 0))
        pairs.append((a, a_mid, b, b_mid, bit - 1, errors))
        pairs.append((a_mid, a_end, b_mid, b_end, bit - 1, errors))
        pairs.append((a, a_mid, b_mid, b_end, bit - 1, errors + 1))
        if a != b:  # a node paired with itself has this pair already
            pairs.append((a_mid, a_end, b, b_mid, bit - 1, errors + 1))
    return np.fromiter(map(root, range(len(codes))), np.int64, len(codes))


def _subtree_links(max_bits: int):
    """Batches of (trie, top, code), sorted, to links (a, b) between codes."""

    def links(trie: np.ndarray, top: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, (trie[1:] != trie[:-1]) | (top[1:] != top[:-1])])
        ends = np.r_[starts[1:], len(code)]
        paired = ends - starts == 2
        first, second = code[starts[paired]], code[starts[paired] + 1]
        close = np.bitwise_count((first ^ second).view(np.uint64)) <= max_bits
        a, b = [second[close]], [first[close]]
        for start, end in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist()):
            own = np.sort(code[start:end].view(np.uint64))
            group = trie_links(own, max_bits)
            linked = group != np.arange(len(own))
            a.append(own[linked].view(np.int64))
            b.append(own[group[linked]].view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = [np.empty(0, np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate([x, y.to_numpy()]) for x, y in zip(left, batch.columns)]
            if not len(rows[0]):
                continue
            ended = (rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1])
            cut = int(np.count_nonzero(ended))  # the last subtree may go on in the next batch
            if cut:
                yield links(*(x[:cut] for x in rows))
            left = [x[cut:] for x in rows]
        if len(left[0]):
            yield links(*left)

    return run


def close_codes(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``code`` values at most ``max_bits`` apart.

    Within a subtree only the links that hold a group together are returned,
    not every pair.
    """
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must be from 0 to {BLOCKS - 1}")
    edges = [round(64 * i / BLOCKS) for i in range(BLOCKS + 1)]
    block = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    free = [sum(chosen) for chosen in combinations(block, max_bits)]
    tops = [F.col("code").bitwiseAND(F.lit(int(np.uint64(~m & (1 << 64) - 1).view(np.int64)))) for m in free]
    return (codes.select("code", F.posexplode(F.array(*tops)).alias("trie", "top"))
            .select(F.col("trie").cast("long").alias("trie"), "top", "code")
            .repartition("trie", "top").sortWithinPartitions("trie", "top")
            .mapInArrow(_subtree_links(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` (hex) and ``component_id``.

    ``component_id`` is the smallest id reachable over fingerprints at most
    ``max_bits`` apart. Texts that are null or without words have fingerprint
    zero and link like any other. Repeated rows stay repeated; a null id keeps
    its row but never names a component. An empty table gives an empty result,
    and other columns of ``docs`` are not read.
    """
    marked = staged(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("code")),
                    "fingerprints")
    codes = marked.groupBy("code").agg(F.min("id").alias("first_id"))
    roots = connected_components(close_codes(codes.select("code"), max_bits))
    grouped = (codes.join(roots, codes.code == roots.node, "left")
               .select("code", "first_id", F.coalesce("root", "code").alias("root")))
    firsts = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(firsts, "root").select("code", "component_id")
    return marked.join(named, "code").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
