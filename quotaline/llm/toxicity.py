"""Toxic texts found by a support vector machine with a subsequence string kernel.

The kernel of two words counts the letter triples that both hold in the same order,
also with letters between them; the longer a triple's stretch, the less it counts. An
insult with inserted letters, or written with gaps, so stays close to the plain one.

Words of labelled sentences train the machine. The kernel with a few hundred landmark
words stands for the kernel with all of them (Nyström's method). As triples are few, the
trained machine folds into one weight per triple, and scoring a text is a running sum
over its letters. A text is as toxic as its worst word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaline.llm.staging import staged

SENTENCES = 12_000  # labelled sentences of each class that train the machine, about
TEXTS = 4_000  # labelled texts of each class that they come from, and that set the scale of the scores, about
SENTENCE_WORDS = 40  # longer sentences count as several
LANDMARKS = 256
WORD = 20  # letters; longer words are seen through a window
REACH = 3  # places from one letter of a triple to the next, at most
DECAY = 0.7
LETTERS = 32
BLOCK_CHARS = 1 << 20  # characters scored at a time

_GAPS = [(one, two) for one in range(1, REACH + 1) for two in range(1, REACH + 1)]
#: The length of a word's vector if no triple repeats: what a word's kernel values are divided by.
_SIZE = np.sqrt([0.0, *(sum(DECAY ** (2 * (a + b)) * max(0, n - a - b) for a, b in _GAPS) for n in range(1, WORD + 1))])
_SIZE[_SIZE == 0] = np.inf  # under three letters there is nothing to compare


def letter_table() -> np.ndarray:
    """A number for each code point: 1 to 26 for a to z, further ones for other letters, 0 for the rest."""
    table = np.fromiter((27 + c % 5 if chr(c).isalpha() else 0 for c in range(0x110000)), np.uint8, 0x110000)
    for first in "Aa":
        table[ord(first):ord(first) + 26] = range(1, 27)
    return table


def triples(letters: np.ndarray, last: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each pair of gaps: the number of the triple that begins at each letter, and what it counts.

    ``last`` holds the end of each letter's word; the number is 0 where the triple would leave the word.
    """
    wide = letters.astype(np.int32)
    first, second, left = wide * LETTERS ** 2, wide * LETTERS, last - np.arange(len(letters))
    for one, two in _GAPS:
        n = len(letters) - one - two
        if n > 0:
            number = first[:n] + second[one:one + n]
            number += wide[one + two:]
            number *= left[:n] > one + two
            yield number, DECAY ** (one + two)


class Reader:
    """Turns text into letters and the words they belong to."""

    def __init__(self):
        self.table = letter_table()

    def words(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The letters of a text and the place where each one's word ends.

        White space ends a word, other characters inside it don't count. Single letters that
        follow each other are one word, so spelling an insult out doesn't hide it.
        """
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
        found = self.table[codes]
        space = np.cumsum((codes <= 32) | (codes == 0xA0))
        places = np.flatnonzero(found)
        letters, token = found[places], space[places]
        starts = np.flatnonzero(np.diff(token, prepend=-1))
        sizes = np.diff(np.r_[starts, len(letters)])
        alone = sizes == 1
        starts = starts[~(alone & np.r_[False, alone[:-1]])]
        ends = np.r_[starts[1:], len(letters)][:len(starts)]
        return letters, np.repeat(ends, ends - starts)


def text_parts(text: str) -> Iterator[str]:
    """A text in parts that end at white space where there is any nearby."""
    start = 0
    while start + BLOCK_CHARS < len(text):
        space = text.rfind(" ", start + BLOCK_CHARS // 2, start + BLOCK_CHARS)
        yield text[start:space if space > 0 else start + BLOCK_CHARS]
        start = space if space > 0 else start + BLOCK_CHARS - 2 * WORD  # inside a long run, parts overlap
    yield text[start:]


@dataclass
class Machine:
    """A trained machine: a weight per triple (none for number 0), a bias, and the share of toxic texts from each value on."""

    weights: np.ndarray
    bias: float
    values: list[float]
    shares: list[float]

    def value(self, reader: Reader, text: str | None) -> float:
        """The value of the worst word of a text; the bias without any word."""
        worst = 0.0
        for block in text_parts(text or ""):
            letters, ends = reader.words(block)
            worth = np.zeros(len(letters) + 1)
            for number, weight in triples(letters, ends):
                worth[1:len(number) + 1] += (self.weights * weight)[number]
            if len(letters):
                total, at = np.cumsum(worth), np.arange(len(letters))
                stop = np.minimum(ends, at + WORD)
                begins = np.r_[True, ends[1:] != ends[:-1]]
                seen = begins | (at + WORD <= ends)
                worst = max(worst, float(((total[stop] - total[at]) / _SIZE[stop - at])[seen].max()))
        return worst + self.bias

    def score(self, values: np.ndarray) -> np.ndarray:
        """The share of toxic texts among labelled ones of this value, from 0 to 1."""
        return np.interp(values, self.values, self.shares) if self.values else np.zeros(len(values))


def kernel_rows(words: list[str], reader: Reader) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, triple and what it counts, for every triple of every word in turn; words are cut to ``WORD`` letters."""
    parts = [reader.table[np.frombuffer(w.encode("utf-32-le", "replace"), "<u4")] for w in words]
    parts = [p[p > 0][:WORD] for p in parts]
    sizes = np.array([len(p) for p in parts])
    letters, ends = np.concatenate(parts), np.repeat(np.cumsum(sizes), sizes)
    owner = np.repeat(np.arange(len(words)), sizes)
    rows = [(owner[:len(n)][n > 0], n[n > 0], np.full((n > 0).sum(), w)) for n, w in triples(letters, ends)]
    word, number, weight = (np.concatenate(x) for x in zip((np.zeros(0, int), np.zeros(0, int), np.zeros(0)), *rows))
    order = np.argsort(word, kind="stable")
    return word[order], number[order], (weight / _SIZE[sizes][word])[order]


def train(words: pd.DataFrame, landmarks: int = LANDMARKS, penalty: float = 1e4) -> tuple[np.ndarray, float]:
    """Weights and bias from words with the number of ``toxic`` and ``clean`` sentences that hold them.

    Both classes weigh the same. The landmarks are the words most typical of each class.
    """
    reader = Reader()
    toxic, clean = (words[c].to_numpy(float) / max(1, words[c].sum()) for c in ("toxic", "clean"))
    typical = np.argsort(clean - toxic, kind="stable")
    chosen = np.unique(np.r_[typical[:landmarks // 2], typical[::-1][:landmarks // 2]])
    word, number, weight = kernel_rows(words["word"].tolist(), reader)
    marks = np.zeros((LETTERS ** 3, len(chosen)), np.float32)
    place = np.full(len(words), -1)
    place[chosen] = range(len(chosen))
    own = place[word] >= 0
    np.add.at(marks, (number[own], place[word[own]]), weight[own])
    near = np.zeros((len(words), len(chosen)), np.float32)
    shared = marks.any(axis=1)[number]  # other triples add nothing
    word, number, weight = word[shared], number[shared], weight[shared].astype(np.float32)
    for rows in np.split(np.arange(len(word)), np.flatnonzero(np.diff(word // 1024)) + 1):
        starts = np.flatnonzero(np.diff(word[rows], prepend=-1))
        near[word[rows][starts]] = np.add.reduceat(marks[number[rows]] * weight[rows, None], starts)
    size, axes = np.linalg.eigh(near[chosen])
    useful = size > 1e-6 * size.max(initial=0)
    project = axes[:, useful] / np.sqrt(size[useful])  # turns kernel values into coordinates
    points = np.c_[near @ project.astype(np.float32), np.ones(len(words), np.float32)]

    keep = np.eye(points.shape[1])
    keep[-1, -1] = 1e-6  # the bias is free
    plane = np.zeros(points.shape[1])
    for _ in range(50):  # Newton steps on the squared hinge loss, which is piecewise quadratic
        value = points @ plane
        above, below = penalty * toxic * (value < 1), penalty * clean * (value > -1)
        new = np.linalg.solve(keep + (points * (above + below).astype(np.float32)[:, None]).T @ points,
                              points.T @ (above - below))
        if np.allclose(new, plane, atol=1e-6):
            break
        plane = new
    return marks @ (project @ plane[:-1]), float(plane[-1])


def chosen_texts(labelled: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` texts of each class, chosen by a hash of the id."""
    counts = {r.toxic: r.n for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    parts = 1 << 30
    share = F.when(F.col("toxic") == 1, parts * min(limit, counts.get(1, 0)) // max(1, counts.get(1, 0))).otherwise(
        parts * min(limit, counts.get(0, 0)) // max(1, counts.get(0, 0)))
    return labelled.where(F.pmod(F.xxhash64("id"), F.lit(parts)) < share)


def sentence_words(texts: DataFrame, limit: int) -> DataFrame:
    """Words of about ``limit`` sentences of each class, with the number of sentences that hold them.

    A sentence that many texts share counts once; it is clean if any clean text holds it.
    """
    lines = F.explode(F.split(F.lower("text"), r"[.!?]\s+|\n"))
    words = F.filter(F.split("line", r"\s+"), lambda w: w != "")
    cut = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(SENTENCE_WORDS)),
                      lambda i: F.slice("words", i + 1, SENTENCE_WORDS))
    sentences = (texts.select("toxic", lines.alias("line")).select("toxic", words.alias("words")).where(F.size("words") > 0)
                 .select("toxic", F.explode(cut).alias("words")).groupBy("words").agg(F.min("toxic").alias("toxic"))
                 .withColumn("id", F.col("words")))
    kept = chosen_texts(sentences, limit).select("toxic", F.explode(F.array_distinct("words")).alias("word"))
    return (kept.where(F.length("word") <= 4 * WORD).groupBy("word")
            .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))


def learn(docs: DataFrame, labels: DataFrame, sentences: int = SENTENCES, texts: int = TEXTS, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> Machine:
    """Train on documents whose label is 0 or 1.

    The samples are bounded by ``sentences`` and ``texts``: one task gets the words of the sentences, and the
    driver gets a value and a label for each of the texts. Three quarters of the texts train the machine, the rest
    set the scale. Null texts and labels teach nothing; without texts of both classes every score is 0.
    """
    marks = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
             .where("id is not null and toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic")))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    # About twice as many ids as ``texts`` are chosen, so they can be sent to the documents.
    sample = staged(rows.join(F.broadcast(chosen_texts(marks, texts)), "id"), "labelled")
    scale = F.pmod(F.xxhash64("id", F.lit("scale")), F.lit(4)) == 0

    def fit(words: pd.DataFrame) -> pd.DataFrame:
        if not (words["toxic"].any() and words["clean"].any()):
            return pd.DataFrame({"weights": [None], "bias": [None]})
        weights, bias = train(words.sort_values("word", ignore_index=True))
        return pd.DataFrame({"weights": [weights.tolist()], "bias": [bias]})

    fitted = (sentence_words(sample.where(~scale), sentences).withColumn("all", F.lit(0)).groupBy("all")
              .applyInPandas(fit, "weights array<double>, bias double").collect())
    if not (fitted and fitted[0].weights):
        return Machine(np.zeros(LETTERS ** 3), 0.0, [], [])
    machine = Machine(np.array(fitted[0].weights), fitted[0].bias, [], [])
    known = sample.where(scale).select(_values(machine)("text").alias("value"), "toxic").toPandas()
    machine.values, machine.shares = rising_shares(known["value"].to_numpy(), known["toxic"].to_numpy())
    return machine


def rising_shares(values: np.ndarray, toxic: np.ndarray) -> tuple[list[float], list[float]]:
    """The share of toxic texts as a function that never falls: neighbours that fall are pooled."""
    groups: list[list[float]] = []  # texts, toxic ones, lowest and highest value
    for value, label in sorted(zip(values.tolist(), toxic.tolist())):
        groups.append([1, label, value, value])
        while len(groups) > 1 and groups[-2][1] * groups[-1][0] >= groups[-1][1] * groups[-2][0]:
            n, k, _, high = groups.pop()
            groups[-1] = [groups[-1][0] + n, groups[-1][1] + k, groups[-1][2], high]
    points = [(value, k / n) for n, k, low, high in groups for value in dict.fromkeys((low, high))]
    return [v for v, _ in points], [s for _, s in points]


def _values(machine: Machine, scores: bool = False):
    @F.pandas_udf("double")
    def value(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader()
        for texts in batches:
            found = np.array([machine.value(reader, t) for t in texts])
            yield pd.Series(machine.score(found) if scores else found, dtype="float64")

    return value


def toxicity(text: Column, machine: Machine) -> Column:
    """The score of each whole text from 0 to 1: how many labelled texts like it are toxic.

    Null and empty texts score like texts without any word.
    """
    return _values(machine, scores=True)(text)


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of the documents kept for measuring accuracy, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """Learn from the labelled documents that aren't held out and score all.

    Returns (id, ``held_out``, ``score``, ``predicted``) per row; ``predicted`` is 1 from ``threshold`` on.
    Repeated rows stay, and other columns are not read.
    """
    machine = learn(docs.where(~held_out(id_col)), labels.where(~held_out(id_col)), id_col=id_col, text_col=text_col,
                    label_col=label_col)
    found = docs.select(F.col(id_col), held_out(id_col).alias("held_out"), toxicity(F.col(text_col), machine).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
