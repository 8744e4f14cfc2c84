"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram is bound by shifting its
letters' vectors according to their place and multiplying them; a text is the
sum of its n-grams; a language's prototype is the sum of its texts. Unrelated
n-grams are nearly orthogonal, so the cosine of a text with a prototype measures
how many n-grams they share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 512
ORDER = 3
SLOTS = 1024  # letters share a vector if their code points agree modulo this
SAMPLE = 2000  # labelled texts read for each language, about
UNKNOWN = "und"
CHUNK = 4096  # n-grams bound at a time
TEXTS = 1000  # texts compared at a time


class Profiler:
    """Counts the n-grams of texts and binds them into vectors."""

    def __init__(self, dimensions: int = DIMENSIONS):
        letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SLOTS + 1, dimensions))
        self.shifted = [np.roll(letters, ORDER - 1 - i, axis=1) for i in range(ORDER)]
        self.is_letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)

    def grams(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The distinct n-grams of a text and their share of its length as a vector.

        Runs of other characters count as one gap; without any letter there is nothing. As n-grams
        are nearly orthogonal, the length of their sum is taken from their counts.
        """
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
        letter = self.is_letter[codes]
        if not letter.any():
            return np.empty(0, np.int64), np.empty(0)
        slots = np.r_[SLOTS, np.where(letter, codes % SLOTS, SLOTS), SLOTS].astype(np.int64)
        slots = slots[np.r_[True, (slots[1:] != SLOTS) | (slots[:-1] != SLOTS)]]
        grams, counts = np.unique(slots[:-2] << 22 | slots[1:-1] << 11 | slots[2:], return_counts=True)
        return grams, counts / np.sqrt(np.dot(counts, counts))

    def vectors(self, grams: np.ndarray) -> np.ndarray:
        """The bound vector of each n-gram, of length one."""
        bound = self.shifted[0][grams >> 22] * self.shifted[1][grams >> 11 & 2047] * self.shifted[2][grams & 2047]
        return bound.astype(np.float32) / np.float32(np.sqrt(bound.shape[1]))

    def bundle(self, texts: Iterable[str | None]) -> np.ndarray:
        """The sum of the unit vectors of all texts."""
        parts = [self.grams(t) for t in texts]
        grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        weights = np.bincount(place, np.concatenate([w for _, w in parts]), len(grams))
        return sum((weights[i:i + CHUNK] @ self.vectors(grams[i:i + CHUNK]) for i in range(0, len(grams), CHUNK)),
                   np.zeros(self.shifted[0].shape[1]))

    def cosines(self, texts: list[str | None], prototypes: np.ndarray) -> np.ndarray:
        """The cosine of each text with each unit prototype; not a number without any letter."""
        parts = [self.grams(t) for t in texts]
        grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        near = np.concatenate([np.empty((0, len(prototypes)), np.float32),
                               *(self.vectors(grams[i:i + CHUNK]) @ prototypes.T for i in range(0, len(grams), CHUNK))])
        out, at = np.full((len(texts), len(prototypes)), np.nan), 0
        for row, (own, weights) in enumerate(parts):
            if len(own):
                out[row] = weights @ near[place[at:at + len(own)]]
                at += len(own)
        return out


def learn(labelled: DataFrame, sample: int = SAMPLE, text_col: str = "text", lang_col: str = "lang",
          id_col: str = "doc_id") -> dict[str, list[float]]:
    """A prototype for each value of ``lang``, from about ``sample`` texts of each, chosen by a hash of the id.

    Rows without text or language teach nothing. One vector per language returns to the driver.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
                           ).where("text is not null and lang is not null")
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return {}
    parts = 1 << 30
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, parts * min(sample, n) // n)))
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(parts)) < share[F.col("lang")])

    def bundle(texts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": texts["lang"][:1], "vector": [Profiler().bundle(texts["text"]).tolist()]})

    learned = chosen.select("lang", "text").groupBy("lang").applyInPandas(bundle, "lang string, vector array<double>")
    return {r.lang: r.vector for r in learned.collect() if any(r.vector)}


def identify(text: Column, prototypes: dict[str, list[float]]) -> Column:
    """A struct of ``lang`` and ``score`` for each whole text.

    ``score`` is the cosine with the nearest prototype, from 0 to 1. A text that is
    null or has no letter is ``und`` with score 0, as is every text when nothing was learned.
    """
    names = sorted(prototypes)
    vectors = np.array([prototypes[n] for n in names], np.float32).reshape(len(names), -1 if names else DIMENSIONS)
    vectors /= np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        profiler = Profiler()
        for texts in batches:
            found = []
            for at in range(0, len(texts), TEXTS):
                part = texts.iloc[at:at + TEXTS].tolist()
                for row in profiler.cosines(part, vectors) if names else [[np.nan]] * len(part):
                    best = int(np.argmax(row))
                    found.append((UNKNOWN, 0.0) if np.isnan(row[best]) else
                                 (names[best], float(min(1.0, max(0.0, row[best])))))
            yield pd.DataFrame(found, columns=["lang", "score"])

    return predict(text)


def held_out(id_col: str = "doc_id") -> Column:
    """The third of the documents kept for measuring accuracy, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def identify_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """Learn from the labelled documents that aren't held out and predict the language of all.

    Returns (id, ``held_out``, ``lang_pred``, ``score``) per row; repeated rows stay, null
    texts are ``und``, and other columns are not read.
    """
    prototypes = learn(docs.where(~held_out(id_col)), text_col=text_col, lang_col=lang_col, id_col=id_col)
    found = docs.select(F.col(id_col), held_out(id_col).alias("held_out"),
                        identify(F.col(text_col), prototypes).alias("_found"))
    return found.select(id_col, "held_out", F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))
