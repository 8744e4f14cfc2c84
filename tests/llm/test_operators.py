"""Training-data operators against brute force, exact round trips and held-out accuracy.

All texts, vectors and pages are made up for the tests.
"""

from __future__ import annotations

import os
import random
import tempfile
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quotaline.llm import (decontaminate, hilbert, language, licences, packing, simhash, suffixes, vantage, warc,
                           wrappers)
from quotaline.llm.components import connected_components

DOCS = "doc_id long, text string, fingerprint int, id string"  # with names that the operators use themselves


def docs(spark, texts: dict):
    return spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], DOCS)


def sentence(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.mark.parametrize("relax, least", [(1.0, 1.0), (1.3, 0.9)])
def test_nearest_against_brute_force(spark, relax, least):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 8)) + rng.normal(size=(20, 8)).repeat(30, axis=0) * 2
    points[100:140] = points[100]  # many equal vectors
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [1.0]), (1004, [None] * 8)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)] + odd, "vec_id long, embedding array<double>")
    found = vantage.nearest(df, df.where("vec_id % 50 = 0"), k=5, relax=relax, shard_rows=150).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        cosine = np.round(unit @ unit[q], 12)
        cosine[q] = -9
        own = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == q)
        assert [rank for rank, _ in own] == [1, 2, 3, 4, 5]
        hits += len({v for _, v in own} & set(np.lexsort((np.arange(600), -cosine))[:5].tolist()))
    assert hits >= least * 60
    assert {r["query_id"] for r in found} == set(range(0, 600, 50))


def test_scaled_copies_of_a_vector_tie(spark):
    rows = [(i, [0.3 * i, 0.7 * i, 0.11 * i]) for i in range(1, 41)] + [(0, [1.0, 2.0, 0.5])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for shard_rows in (8192, 10):
        found = vantage.nearest(df, df.where("vec_id = 0"), k=5, shard_rows=shard_rows).orderBy("rank").collect()
        assert [r["vec_id"] for r in found] == [1, 2, 3, 4, 5]


def test_trie_join_finds_all_close_codes(spark):
    rng = random.Random(2)
    codes = [rng.getrandbits(64) for _ in range(60)]
    codes += [c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in codes for _ in range(4)]
    signed = [c - (1 << 64) if c >> 63 else c for c in set(codes)]
    links = simhash.close_codes(spark.createDataFrame([(c,) for c in signed], "code long"), 2)
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    label = {c: c for c in signed}
    for _ in range(len(signed)):
        new = {c: min(label[d] for d in signed if ((c ^ d) & (1 << 64) - 1).bit_count() <= 2) for c in signed}
        if new == label:
            break
        label = new
    assert {c: roots.get(c, c) for c in signed} == label


def test_near_duplicates_of_odd_rows(spark):
    found = simhash.near_duplicates(docs(spark, {5: "A b\tc d", 3: "a B c d", 9: None, 7: "", 8: " \n"})).collect()
    groups = {r["doc_id"]: r["component_id"] for r in found}
    assert groups == {5: 3, 3: 3, 9: 7, 7: 7, 8: 7}
    assert {r["fingerprint"] for r in found if r["component_id"] == 7} == {"0" * 16}
    assert simhash.near_duplicates(docs(spark, {1: "x"}).where("false")).count() == 0


def test_repeated_rows_of_a_document_stay_once(spark):
    rng = random.Random(9)
    one, two = (" ".join(sentence(rng, 40)) for _ in range(2))
    rows = docs(spark, {1: one, 2: one, 3: two})
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, rows.union(rows), "")
    assert kept.columns == rows.columns and sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [(1, one), (3, two)]


def test_decontamination_tolerates_replaced_words(spark):
    rng = random.Random(3)
    items = {i: sentence(rng, 20) for i in range(4)}
    swapped = list(items[1])
    swapped[4] = swapped[11] = "other"
    texts = {1: " ".join(sentence(rng, 30) + items[0] + sentence(rng, 5)), 2: " ".join(["x", *swapped, "y"]).upper(),
             3: " ".join(sentence(rng, 50)), 4: " ".join(items[2][:8] + sentence(rng, 20)), 5: None, 6: ""}
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()] + [(9, None), (10, "too short")],
                                  "item_id long, text string")
    for block_words in (1_000_000, 30):  # in one pass and in several
        found = decontaminate.contaminated(docs(spark, texts), bench, block_words=block_words).collect()
        assert {(r["doc_id"], r["item_id"]): r["n_equal"] for r in found} == {(1, 0): 20, (2, 1): 18}


def test_decontamination_of_texts_without_spaces(spark):
    item = "天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往"
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = {1: f"前言{item}后记", 2: f"前言{item[:9]}改{item[10:]}", 3: item[::-1]}
    found = decontaminate.contaminated(docs(spark, texts), bench).collect()
    assert {r["doc_id"]: r["n_equal"] for r in found} == {1: 20, 2: 19}


def test_decontamination_finds_items_shorter_than_every_mask_unchanged(spark):
    bench = spark.createDataFrame([(1, "Who wrote it?"), (2, "one"), (3, "who wrote it in the first place of all"), (4, "?")],
                                  "item_id long, text string")
    texts = {1: "Well, who wrote it then", 2: "who never wrote it", 3: "One", 4: "in the first", 5: None}
    found = decontaminate.contaminated(docs(spark, texts), bench).collect()
    assert {(r["doc_id"], r["item_id"]): r["n_equal"] for r in found} == {(1, 1): 3, (3, 2): 1}


def test_decontamination_finds_short_items_wherever_words_are_replaced(spark):
    rng = random.Random(7)
    items = {n: sentence(rng, n) for n in (16, 18, 20)}
    cases = [(n, set(out)) for n in items for out in combinations(range(n), 2)]
    cases += [(16, set(out)) for out in combinations(range(16), 3)]
    texts = {i: " ".join(["x", *("other" if at in out else w for at, w in enumerate(items[n])), "y"])
             for i, (n, out) in enumerate(cases)}
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["n_equal"] for r in decontaminate.contaminated(docs(spark, texts), bench).collect()}
    assert found == {(i, n): n - len(out) for i, (n, out) in enumerate(cases)}


def test_a_long_document_that_repeats_an_item_fits_in_memory(spark):
    item = " ".join(f"w{i}" for i in range(20))
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = {1: " ".join([item] * 2500), 2: item.removeprefix("w0 w1 ")}  # 150,000 hits in 50,000 words
    found = decontaminate.contaminated(docs(spark, texts), bench).collect()
    assert {(r["doc_id"], r["n_words"]): r["n_equal"] for r in found} == {(1, 20): 20, (2, 20): 18}


def test_all_hits_of_one_copy_of_an_item_are_compared_once(spark):
    hits = spark.createDataFrame([(1, 7, 4, at, at - 2, list(range(9))) for at in (2, 3, 3, 4)],
                                 "id long, item long, n_words int, at int, item_at int, words array<long>")
    assert [tuple(r) for r in decontaminate._under_item(hits).collect()] == [(1, 7, 4, 0, [2, 3, 4, 5])]


def test_masks_share_a_seed_whichever_words_are_replaced():
    masks = [(len(m), sum(1 << i for i, bit in enumerate(m) if bit == "1")) for m in decontaminate.MASKS]
    for n in range(13, 26):
        seeds = [mask << at for length, mask in masks for at in range(n - length + 1)]
        for out in combinations(range(n), n // 5):
            replaced = sum(1 << i for i in out)
            assert any(not seed & replaced for seed in seeds), (n, out)


@pytest.mark.parametrize("group_rows", [20_000, 3])
def test_repeated_passages_against_brute_force(spark, group_rows):
    rng = random.Random(4)
    shared = [sentence(rng, n) for n in (50, 64, 120, 49)]
    texts = {i: " ".join(sentence(rng, rng.randrange(40)) + shared[i % 4] + sentence(rng, rng.randrange(40)))
             for i in range(24)}
    texts |= {30: None, 31: "short", 32: " ".join(["same"] * 200)}
    found = suffixes.repeated_passages(docs(spark, texts), group_rows=group_rows).collect()
    got = {i: set() for i in texts}
    for r in found:
        got[r["doc_id"]] |= set(range(r["start_word"], r["end_word"]))
    seen: dict = {}
    for i, text in sorted(texts.items()):
        words, repeated = (text or "").split(), set()
        for at in range(len(words) - 49):
            if seen.setdefault(tuple(words[at:at + 50]), i) != i:
                repeated |= set(range(at, at + 50))
        assert got[i] == repeated, i


def test_repeated_passages_in_variants_of_one_text(spark):
    rng = random.Random(8)
    base = sentence(rng, 400)
    texts = {i: " ".join(w if rng.random() > 0.02 else f"x{rng.randrange(10 ** 9)}" for w in base) for i in range(300)}
    got = {i: set() for i in texts}
    for r in suffixes.repeated_passages(docs(spark, texts)).collect():
        got[r["doc_id"]] |= set(range(r["start_word"], r["end_word"]))
    seen: dict = {}
    for i, text in texts.items():
        words, repeated = text.split(), set()
        for at in range(len(words) - 49):
            if seen.setdefault(tuple(words[at:at + 50]), i) != i:
                repeated |= set(range(at, at + 50))
        assert got[i] == repeated, i


def test_cutting_passages_keeps_one_copy(spark):
    rng = random.Random(5)
    passage = " ".join(sentence(rng, 60))
    texts = {1: f"first {passage} end", 2: f"second  {passage}\nlast line", 3: "alone"}
    cut = {r["doc_id"]: r["text"] for r in suffixes.drop_repeated_passages(docs(spark, texts)).collect()}
    assert cut == {1: texts[1], 2: "second  last line", 3: "alone"}


def test_hilbert_curve_visits_neighbours_and_deals_evenly(spark):
    cells = {hilbert.curve_index((x, y, z), 3): (x, y, z) for x in range(8) for y in range(8) for z in range(8)}
    assert sorted(cells) == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(cells[i], cells[i + 1])) == 1 for i in range(511))
    rows = [(i, None if i == 5 else f"t{i % 7}", f"s{i % 3}" if i % 11 else None, i * i) for i in range(103)]
    out = hilbert.hilbert_shards(spark.createDataFrame(rows, "doc_id long, text string, source string, n long"),
                                 ["source", "n"], shards=8).collect()
    by_shard = {s: sorted(r["slot"] for r in out if r["shard"] == s) for s in range(8)}
    assert {len(x) for x in by_shard.values()} == {12, 13} and all(x == list(range(len(x))) for x in by_shard.values())


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {1: "It's  two spaces\n and \t tabs ", 2: None, 3: "", 4: "größe naïve 12345 " * 40, 5: "<|endoftext|> x", 6: "a b\nc d"}
    rows = packing.pack(docs(spark, texts), path, length=64).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in texts.items():
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2], i
        assert all(r["length"] == 64 for r in own[1:])
    filled: dict = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 64


def test_full_packer_closes_the_fullest():
    packer = packing.Packer(10, 2)
    assert [packer.place(n) for n in (6, 7, 8, 4, 2)] == [(0, 0), (1, 0), (2, 0), (0, 6), (2, 8)]


def test_language_on_held_out_texts(spark):
    rng = random.Random(6)
    parts = {"xx": ["ba", "lo", "mi"], "yy": ["sch", "ung", "er"], "zz": ["être", "ç", "oi"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(12)), lang)
            for i in range(150) for lang in [list(parts)[i % 3]]] + [(900, None, "xx"), (901, "12 !", "xx"), (902, "Balo", None)]
    out = language.identify_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    truth = {i: lang for i, _, lang in rows}
    tested = [r for r in out if r["held_out"] and r["doc_id"] < 900]
    assert tested and all(r["lang_pred"] == truth[r["doc_id"]] for r in tested)
    assert {r["doc_id"]: r["lang_pred"] for r in out if r["doc_id"] >= 900} == {900: "und", 901: "und", 902: "xx"}


def test_language_without_labels_or_rows(spark):
    rows = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert {r["lang_pred"] for r in language.identify_documents(rows).collect()} == {"und"}
    assert language.identify_documents(rows.where("false")).count() == 0


def test_pipeline_names_missing_languages(spark):
    rows = [(i, f"{w} {w}s {w}en", lang) for i in range(30) for w, lang in [(("balo", "xx"), ("schung", "yy"))[i % 2]]]
    rows += [(50, "balo balos", None), (51, "schung", "und"), (52, "schung", "xx"), (53, "!", "xx")]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {r["doc_id"]: r["lang"] for r in kept.where("doc_id >= 50").collect()} == {50: "xx", 51: "yy", 52: "xx"}


@pytest.mark.parametrize("label", [None, "und"])
def test_unlabelled_documents_with_letters_stay(spark, label):
    texts = {1: "some words", 2: None, 3: "12 !", 4: "Ünï", 5: "語"}
    unlabelled = docs(spark, texts).withColumn("lang", F.lit(label).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert kept.columns == unlabelled.columns and {r["doc_id"] for r in kept.collect()} == {1, 4, 5}


def test_licence_phrases_and_notices(spark):
    mit = licences.NOTICES["mit"][1]
    texts = {1: "All rights reserved. ALL RIGHTS RESERVED", 2: f"head {mit.replace('charge', 'cost')} tail",
             3: "the general public", 4: None, 5: "x CC-BY 4.0 general public license"}
    out = {r["doc_id"]: r for r in licences.scan_licences(docs(spark, texts)).collect()}
    assert (out[1]["starts"], out[1]["labels"], out[1]["n_words"]) == ([0, 3], ["reserved"], 6)
    assert out[2]["labels"] == ["mit"] and 0.8 <= out[2]["score"] < 1 and not out[2]["base_labels"]
    assert not out[3]["labels"] and out[4]["n_words"] == 0
    assert out[5]["base_labels"] == ["cc-by", "gpl"] and out[5]["starts"] == [1, 5]


def test_long_notices_with_a_changed_word(spark):
    rng = random.Random(11)
    notice = sentence(rng, 420)
    changed = notice[:210] + ["other"] + notice[211:]
    out = licences.scan_licences(docs(spark, {1: " ".join(changed)}), notices={"long": [" ".join(notice)]}).first()
    assert out["labels"] == ["long"] and out["score"] > 0.99


def test_page_text_without_furniture(spark):
    page = ("<html><head><title>T</title><script>if (a<b) x='</p>'</script></head><body><nav><ul><li>m<li>n</ul></nav>"
            "<div class='cookie-notice'>c</div><article><h1>Head</h1><p>One &amp; <b>t</b>wo<br>three<p>Four\n five</p>"
            "<div id=comments><p>reader</p></div><form>f</form></article><aside>s</aside><footer>z</footer></body></html>")
    plain = "<body><div class=menu>m</div><div><p>Only</p></div></body>"
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", page.replace("<p>Four\n five</p>", "")),
            (3, "http://b.example/", plain), (4, None, None), (5, "no url", "")]
    out = wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in out} == {1: "Head\nOne & two three\nFour five", 2: "Head\nOne & two three",
                                                     3: "Only", 4: "", 5: ""}
    pattern = {r["host"]: r["pattern"] for r in wrappers.infer_wrappers(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert "(<li>#</>)+" in pattern["a.example"]


def test_pages_with_and_without_an_article_on_one_host(spark):
    article, plain = "<body><div>aside</div><article><p>In</article></body>", "<body><div class=menu>m</div><div><p>Out</div></body>"
    rows = [(1, "http://a.example/1", article), (2, "http://a.example/2", plain), (3, None, article), (4, None, plain),
            (5, "http://a.example/5", "<body><article></article><div><p>Out</div></body>")]
    out = wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in out} == {1: "In", 2: "Out", 3: "In", 4: "Out", 5: "Out"}


def pages(spark, htmls: list):
    return spark.createDataFrame([(i, "http://a.example/", h, "x") for i, h in enumerate(htmls)],
                                 "page_id long, url string, html string, _host string")


def test_texts_on_every_page_of_a_host_are_its_template(spark):
    rng = random.Random(10)
    stories = [" ".join(sentence(rng, 30)) for _ in range(8)]
    htmls = [f"<div>Join our list today</div><div><h2>News</h2><p>{s}</p></div><div>All times are local</div>" for s in stories]
    out = wrappers.extract_text(pages(spark, htmls)).collect()
    assert {r["page_id"]: r["text"] for r in out} == dict(enumerate(stories))
    few = wrappers.extract_text(pages(spark, htmls[:2])).collect()  # too few pages to tell
    assert {r["text"].count("\n") for r in few} == {3}
    copies = wrappers.extract_text(pages(spark, htmls[:1] * 9)).collect()
    assert len(copies) == 9 and {r["text"] for r in copies} == {few[0]["text"] if few[0]["page_id"] == 0 else few[1]["text"]}
    assert wrappers.extract_text(pages(spark, htmls).where("false")).count() == 0


def test_the_longer_part_is_the_article_and_forms_can_hold_pages(spark):
    story = "A long story about many things that goes on for a while."
    htmls = [f"<article>Teaser</article><div>{story}</div>", f"<form><div>{story}</div></form>", f"<p>{story}</p><form>Name</form>"]
    for html in htmls:
        assert wrappers.extract_text(pages(spark, [html])).first()["text"] == story


def test_pages_nested_without_end(spark):
    htmls = ["<div>x" * 100_000, "<div>" * 5000 + "y" + "</div>" * 5000 + "<p>z", "<i>a</i><div>b<p>c" * 3000]
    found = {r["page_id"]: r["text"] for r in wrappers.extract_text(pages(spark, htmls)).collect()}
    assert found[0].count("x") == 100_000 and found[1] == "y\nz" and found[2].count("b") == 3000


def test_names_that_only_mention_furniture_keep_the_text():
    def kept(html: str) -> str:
        return wrappers.main_text(html, set(wrappers.text_slots(wrappers.wrapper_of([path for path, _ in wrappers.blocks(html)]))))

    for name in ("has-sidebar", "no-sidebar", "post comments-open", "related-work", "market-share", "binary_search"):
        for tag in ("body", "main", "article", "section", "div", "h2", "p"):
            assert kept(f"<{tag} class='{name}'>text</{tag}>") == "text", (tag, name)
    assert kept("<body id=search><h2 id='comments'>Head</h2><p class=notice>text</p></body>") == "Head\ntext"
    assert kept("<article class='comment'>reader</article><article>text</article>") == "text"
    for name in ("commentlist", "cookiebar", "topnav", "ad", "ad-300x250", "cookie-notice", "main-nav", "sidebar-left", "box share-buttons", "related-posts", "menu__item"):
        assert kept(f"<div class='{name}'>other</div><p>text</p>") == "text", name


def test_archives_round_trip(spark):
    same = "<p>same</p>" * 50
    rows = [(3, "http://a/3", same), (1, "http://a/1 x\r\ny", same), (2, None, None), (4, "http://a/4", ""), (5, "u", "ü" * 9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="archives-")
    listed = warc.write_archives(pages, folder).collect()
    out = {r["page_id"]: r for r in warc.read_archives(spark.createDataFrame(listed)).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in out.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("revisit", 2), 5: ("response", None)}
    assert bytes(out[1]["payload"]).decode() == same and out[3]["payload_bytes"] == len(same)
    assert out[5]["payload_digest"] == warc.digest(("ü" * 9).encode())
