"""Benchmark decontamination with spaced seeds.

A seed is a mask over neighbouring words in which some positions are ignored, so
two passages still share a seed after a word under an ignored position was
replaced. Every window of every document is hashed under each mask and looked up
among the windows of the benchmark. Around a hit, document and benchmark item are
laid on top of each other and compared word by word.

Everything runs on Spark's built-in functions: a document's words stay in its
row until a window hits, so only hits are shuffled, once for each way in which an
item lies on a document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaline.llm.staging import staged

#: Whichever fifth of its words was replaced, an item of 13 to 25 words shares a seed under one of these.
MASKS = ("1110111", "11011011", "111101111", "1111011", "11100001011")
MIN_WORDS = 13
SIMILARITY = 0.8
BLOCK_WORDS = 1_000_000  # benchmark words looked up in one pass; bounds what is broadcast


#: Scripts written without spaces: each of their characters is a word. All begin at U+0E00, which is quick to test first.
UNSPACED = (r"[\x{E00}-\x{10FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]")


def words(text: Column) -> Column:
    """Hashes of the lower-cased runs of letters, marks and digits, and of single characters of unspaced scripts."""
    between = r"[^\p{L}\p{M}\p{N}]+"
    # Looking around every character for such a script costs more than looking for one first.
    runs = F.when(text.rlike(UNSPACED), F.split(F.lower(text), rf"{between}|(?<={UNSPACED})|(?={UNSPACED})")
                  ).otherwise(F.split(F.lower(text), between))
    return F.transform(F.array_remove(runs, ""), lambda w: F.xxhash64(w))


def _windows(rows: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """One row per word position and mask with the ``seed`` of the window that starts there."""
    # The outer form spares a filter on the array's size, which would split every text again.
    placed = rows.select("*", F.posexplode_outer("words").alias("at", "_"))
    seeds = [F.when(F.col("at") + len(mask) <= F.size("words"),
                    F.xxhash64(F.lit(int(mask, 2)), *(F.get("words", F.col("at") + i)
                                                      for i, bit in enumerate(mask) if bit == "1")))
             for mask in masks]
    return placed.select(*rows.columns, "at", F.explode(F.array(*seeds)).alias("seed"))


def _under_item(hits: DataFrame) -> DataFrame:
    """Cut each hit's ``words`` to those under the item; ``shift`` is below 0 where the item begins before them.

    A copied item is hit by most of its windows under every mask. These hits are equal after the
    cut and become one row. Removing repeats right after the lookup also keeps the hits of a long
    document out of the row buffer, where all of them would be in memory at once.
    """
    shift = F.col("at") - F.col("item_at")
    before = F.least(shift, F.lit(0))
    return hits.select("id", "item", "n_words", before.alias("shift"),
                       F.slice("words", shift - before + 1, F.col("n_words") + before).alias("words")).distinct()


def _overlap(similarity: float) -> Column:
    """Most equal words in any stretch of the item laid over the document where they make up ``similarity``.

    Each equal word adds to a running sum and each other word takes from it, so that a stretch
    is similar enough if the sum is no lower at its end than at its start. With the places between
    words sorted by their sum, the best start for an end is the one with the fewest equal words so far.
    """
    scale = 1_000_000
    share = int(similarity * scale)
    size = F.size("item_words")

    def point(equal: Column, other: Column) -> Column:
        return F.struct((equal * F.lit(scale - share).cast("long") - other * F.lit(share).cast("long")).alias("sum"),
                        equal.alias("equal"))

    others = F.filter(F.sequence(F.lit(0), size - 1),
                      lambda i: ~F.get("words", F.col("shift") + i).eqNullSafe(F.get("item_words", i)))
    around = F.transform(F.concat(others, F.array(size)),  # the best stretches begin and end beside other words
                         lambda at, n: F.array(point(at - n, n), point(at - n, n + 1)))
    points = F.sort_array(F.concat(F.array(point(F.lit(0), F.lit(0))), F.flatten(around)))

    def step(state: Column, here: Column) -> Column:
        fewest = F.least(state["fewest"], here["equal"])
        return F.struct(fewest.alias("fewest"), F.greatest(state["best"], here["equal"] - fewest).alias("best"))

    return F.aggregate(points, F.struct(size.alias("fewest"), F.lit(0).alias("best")), step)["best"]


def contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY,
                 masks: tuple[str, ...] = MASKS, block_words: int = BLOCK_WORDS, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Returns (id, item, ``n_words`` of the item, ``n_equal`` words). A document
    holds an item if a stretch in which at least ``similarity`` of the words are
    equal has ``min_words`` equal words, or ``similarity`` of the item where that
    is less. Items under 13 words can escape when some of their words were replaced,
    and items shorter than every mask are only found unchanged. A benchmark item of one or
    two common words is thus in many documents; leave such items out of ``benchmark``.
    Null texts and texts without words never match. Rows without an id take no part, repeated
    rows count once, and other columns are not read. A large benchmark is looked up in
    blocks, one after the other, so that executors hold the windows of one block at a time.
    """
    items = (benchmark.select(F.col(item_col).alias("item"), words(F.col(item_text_col)).alias("item_words"))
             .where("item is not null and item_words is not null").distinct())
    total = items.agg(F.sum(F.size("item_words"))).first()[0] or 0
    least = min(map(len, masks))
    sizes = items.select(F.size("item_words").alias("n")).where(F.col("n").between(1, least - 1)).distinct().collect()
    whole = {r.n: "1" * r.n for r in sizes}  # masks that cover a short item as a whole
    texts = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words")).where("id is not null")
    places = _windows(texts, (*masks, *whole.values()))
    blocks = max(1, -(-total // block_words))
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        named = part.withColumnRenamed("item_words", "words")
        placed = [_windows(named, masks), *(_windows(named.where(F.size("words") == n), (mask,)) for n, mask in whole.items())]
        seeds = (reduce(DataFrame.union, placed).where("seed is not null")
                 .select("seed", "item", F.size("words").alias("n_words"), F.col("at").alias("item_at")))
        hits = _under_item(places.join(F.broadcast(seeds), "seed")).join(F.broadcast(part), "item")
        pairs = hits.select("id", "item", "n_words", _overlap(similarity).alias("n_equal"))
        found.append(staged(pairs, "benchmark-block") if blocks > 1 else pairs)
    enough = F.least(F.lit(min_words), F.ceil(F.col("n_words") * similarity))
    return (reduce(DataFrame.union, found).where(F.col("n_equal") >= enough)
            .groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col), "n_words")
            .agg(F.max("n_equal").alias("n_equal")))
