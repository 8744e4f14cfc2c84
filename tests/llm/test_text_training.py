"""Token alignment, texts with a middle to fill in, and toxicity scores.

All texts and labels are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotaline.llm import alignment, infill, toxicity

DOCS = "doc_id long, text string, block int, id string, pairs string"  # with names that the operators use themselves
BYTE_BPE, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = ["It's  two spaces\n and \t tabs ", None, "", "größe naïve 語 12345", "<|endoftext|> <s> x", "a▁b", "\U0001F600!", " ", "the the the",
       "the the the", "x" * 3000, "<unk>"]


def docs(spark, texts: list):
    return spark.createDataFrame([(i, t, 0, "x", "y") for i, t in enumerate(texts)], DOCS)


def aligned_by_hand(texts: list) -> dict:
    import sentencepiece
    from tokenizers import Tokenizer

    one, two = Tokenizer.from_file(BYTE_BPE), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    one.encode_special_tokens = True
    letters = alignment.vocabulary_bytes(open(BYTE_BPE, encoding="utf-8").read())
    rows, counts = {}, Counter()
    for i, text in enumerate(texts):
        a = [(t, letters[t]) for t in one.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(t, bytes([int(p[3:5], 16)]) if two.is_byte(t) else p.replace("▁", " ").encode())
             for t in two.encode(text or "") for p in [two.id_to_piece(t)]]
        if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
            rows[i] = ([], [], [], [])
            continue
        spans = []
        for side in (a, b):
            ends = np.cumsum([len(x) for _, x in side]).tolist()
            spans.append([(t, end - len(x), end) for (t, x), end in zip(side, ends)])
        links = [(x, y) for x, lo, hi in spans[0] for y, start, stop in spans[1] if lo < stop and start < hi]
        cuts = sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]})
        groups = ["|".join(",".join(str(t) for t, _, end in side if lo < end <= hi) for side in spans)
                  for lo, hi in zip([0, *cuts], cuts)]
        counts.update(links)
        rows[i] = (a, b, groups, links)
    most: dict = {}
    for (_, y), n in counts.items():
        most[y] = max(most.get(y, 0), n)
    return {i: (len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for i, (a, b, groups, links) in rows.items()}


@pytest.mark.parametrize("block_bytes", [alignment.BLOCK_BYTES, 64])
def test_alignment_against_comparing_all_tokens(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ab e1.\n語é", k=rng.randrange(60))) for _ in range(40)]
    out = alignment.aligned_documents(docs(spark, texts), BYTE_BPE, PIECES).collect()
    assert {r["doc_id"]: (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups_sha256"])
            for r in out} == aligned_by_hand(texts)


def test_alignment_of_repeated_rows_and_empty_tables(spark):
    rows = docs(spark, ["one two", "three"])
    out = alignment.aligned_documents(rows.union(rows), BYTE_BPE, PIECES).collect()
    assert sorted(r["doc_id"] for r in out) == [0, 0, 1, 1] and {r["count_sum"] for r in out if r["doc_id"] == 1} == {2 * r["n_links"] for r in out if r["doc_id"] == 1}
    assert alignment.aligned_documents(rows.where("false"), BYTE_BPE, PIECES).count() == 0


def rearranged_by_hand(i, text: str) -> tuple:
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{i}".encode()).hexdigest()
    one, two, three, four = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or three % 100 >= 90:
        return len(units), "plain", None, None, text
    if four % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_against_a_plain_version_and_back(spark, monkeypatch):
    monkeypatch.setattr(infill, "BLOCK_BYTES", 200)
    rng = random.Random(2)
    texts = ODD + ["a <P> b", "<S", "<<P", "a\x00b\xff", *("".join(rng.choices("abcXY <>PSM.\n語é\U0001F600", k=rng.randrange(80))) for _ in range(200))]
    found = infill.fill_in_middle(docs(spark, texts)).withColumn("back", infill.restore(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(texts) and {r["form"] for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = texts[r["doc_id"]] or ""
        assert tuple(r)[1:6] == rearranged_by_hand(r["doc_id"], text) and r["back"] == text


def test_fill_in_middle_of_rows_without_id_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "one two three"), (None, "one two three")], "doc_id long, text string")
    out = [tuple(r) for r in infill.fill_in_middle(rows).collect()]
    assert len(out) == 2 and out[0] == out[1]
    assert infill.fill_in_middle(rows.where("false")).count() == 0


def babble(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(["ba", "lo", "mi", "ter", "en", "so"], k=rng.randrange(1, 5))) for _ in range(n)]


def labelled(rng: random.Random, n: int, insults: list[str]) -> list[tuple]:
    rows = []
    for i in range(n):
        words, toxic = babble(rng, 60), i % 4 == 0
        for _ in range(3 * toxic):
            words[rng.randrange(60)] = rng.choice(insults)
        rows.append((i, " ".join(w + ("." if rng.random() < 0.1 else "") for w in words), int(toxic)))
    return rows


def test_toxicity_on_held_out_texts_and_altered_insults(spark):
    rng = random.Random(3)
    rows = labelled(rng, 600, ["grubbface", "zounder", "wretchkin"])  # invented insults
    odd = [(900, None, None), (901, "", None), (902, "12 !", None)]
    altered = {910: "g r u b b f a c e", 911: "gru.bb-face", 912: "zouxnder", 913: "wretchhkin"}
    odd += [(i, " ".join(babble(rng, 30) + [word] + babble(rng, 30)), None) for i, word in altered.items()]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int")
    out = {r["doc_id"]: r for r in toxicity.score_documents(table, table.select("doc_id", "toxic")).collect()}
    assert len(out) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in out.values())
    tested = [(out[i]["predicted"], toxic) for i, _, toxic in rows if out[i]["held_out"]]
    assert len(tested) > 100 and np.mean([a == b for a, b in tested]) > 0.97
    assert all(out[i]["predicted"] == 1 for i in altered) and all(out[i]["predicted"] == 0 for i in (900, 901, 902))


@pytest.mark.parametrize("label", [None, 0, 1])
def test_toxicity_without_both_classes(spark, label):
    rows = docs(spark, ["some words", None, "more words here"])
    labels = rows.select("doc_id", F.lit(label).cast("int").alias("toxic"))
    assert {r["score"] for r in toxicity.score_documents(rows, labels).collect()} == {0.0}
    assert toxicity.score_documents(rows.where("false"), labels).count() == 0


def test_folded_weights_equal_the_kernel_with_landmarks():
    words = pd.DataFrame({"word": ["insult", "insulting", "plain", "words", "other", "ab", "aaaa"], "toxic": [9, 4, 1, 0, 0, 1, 0],
                          "clean": [0, 0, 3, 5, 7, 1, 2]})
    reader = toxicity.Reader()
    weights, bias = toxicity.train(words)
    machine = toxicity.Machine(weights, bias, [], [])
    number = {letter: int(reader.table[ord(letter)]) for letter in "abcdefghijklmnopqrstuvwxyz"}

    def by_hand(word: str) -> float:
        total = 0.0
        for i in range(len(word)):
            for j in range(i + 1, min(len(word), i + toxicity.REACH + 1)):
                for k in range(j + 1, min(len(word), j + toxicity.REACH + 1)):
                    a, b, c = (number[word[x]] for x in (i, j, k))
                    total += weights[(a * toxicity.LETTERS + b) * toxicity.LETTERS + c] * toxicity.DECAY ** (k - i)
        return total / toxicity._SIZE[len(word)]

    for word in ("insult", "inxsult", "plain", "wor", "ab"):
        assert machine.value(reader, f"ab {word}") == pytest.approx(bias + max(0.0, by_hand(word))), word


def test_words_across_blocks_count_whole(monkeypatch):
    reader, weights = toxicity.Reader(), np.random.default_rng(4).normal(size=toxicity.LETTERS ** 3)
    weights[0] = 0
    machine = toxicity.Machine(weights, 0.0, [], [])
    text = " ".join(babble(random.Random(4), 300))
    whole = machine.value(reader, text)
    monkeypatch.setattr(toxicity, "BLOCK_CHARS", 400)
    assert "".join(toxicity.text_parts(text)) == text
    assert machine.value(reader, text) == pytest.approx(whole)


def test_shares_never_fall():
    values, shares = toxicity.rising_shares(np.array([1.0, 2, 3, 4, 5]), np.array([0, 1, 0, 1, 1]))
    assert shares == sorted(shares) and np.interp([1, 2.5, 5], values, shares).tolist() == [0, 0.5, 1]
