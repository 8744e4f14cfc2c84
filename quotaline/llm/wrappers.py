"""Main text of web pages, taken with wrappers inferred from pages of the same host.

A wrapper is a regular expression over a page's tokens without alternatives:
tags, text slots, and groups that are optional or repeated. It starts as the
first page. Each further page is aligned with it, and every mismatch turns into
an optional group, a repeated group or a text slot. The slots outside menus,
adverts and other page furniture can hold the main text. A text that stands in the
same slot on every page of a host belongs to the template, whatever its element is called.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.llm.staging import staged

TEXT = "#"
DEPTH = 100  # elements nested deeper count as the one around them
TEMPLATE_PAGES = 5  # pages that must share a text before it belongs to the template
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>|([^<]+|<)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]{2,}")

#: Elements that stand inside a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr img br".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold an article.
ARTICLE = {"article", "main"}
#: Elements that never belong to the main text. A form does if it holds the whole page.
FURNITURE = set("head nav header footer aside button select textarea menu dialog fieldset object canvas".split())
#: Words that make a class, id or role the name of page furniture.
FURNITURE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header menu modal nav navbar navigation newsletter notice notices overlay pagination popup promo promotion "
    "related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that may stand beside them: which one it is, or which part. With any other word the name says something else,
#: as in has-sidebar, comments-open or related-work.
BESIDE_NAMES = set(
    "area articles bar body bottom box btn button buttons container content desktop div fixed form global google gpt group "
    "icon icons inner item items left link links list main mobile module outer page panel placeholder post posts primary "
    "right row secondary section site slot sticky top unit wrap wrapper".split())
#: Elements that hold the text itself; their names never make them furniture, but an article can be a reader's comment.
CONTENT = ARTICLE | set("html body h1 h2 h3 h4 h5 h6 p".split())
#: Elements that close an open one of the same set, as their end tags may be left out.
SIBLINGS = [{"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]


@cache
def furniture_in(word: str) -> str | None:
    """The furniture word in a name or in a compound such as topnav; empty for a word beside it, None for others."""
    if word in FURNITURE_NAMES:
        return word
    if word in BESIDE_NAMES:
        return ""
    for at in range(2, len(word) - 1):
        one, two = word[:at], word[at:]
        if one in FURNITURE_NAMES and two in BESIDE_NAMES:
            return one
        if two in FURNITURE_NAMES and one in BESIDE_NAMES:
            return two
    return None


def key_of(tag: str, attributes: str) -> str:
    """A tag with its furniture words: two pages' elements match if these agree."""
    if tag in CONTENT and tag != "article":
        return tag
    names: set[str] = set()
    for name in " ".join(m.strip("\"'") for m in _NAMES.findall(attributes.lower())).split():
        words = [furniture_in(w) for w in _WORDS.findall(name)]
        if None not in words:
            names |= {w for w in words if w}
    return ".".join([tag, *sorted(names & {"comment", "comments"} if tag == "article" else names)])


def blocks(html: str | None) -> Iterator[tuple[tuple[str, ...], str]]:
    """The text blocks of a page in order, each with the keys of the elements around it.

    Elements inside a line don't end a block. Character references are decoded
    and white space becomes single spaces.
    """
    stack: list[str] = []
    pieces: list[str] = []
    deeper = 0  # open elements beyond the depth that is kept

    def close() -> tuple[tuple[str, ...], str] | None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        return (tuple(stack), text) if text else None

    for token in _TOKEN.finditer(html or ""):
        text, tag = token[5], (token[3] or "").lower()
        if text is not None:
            pieces.append(text)
        elif tag in INLINE:
            if tag == "br":
                pieces.append(" ")
        elif tag:
            if block := close():
                yield block
            if token[2] and deeper:
                deeper -= 1
            elif token[2]:
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i].split(".")[0] == tag:
                        del stack[i:]
                        break
            else:
                closes = {tag} if tag not in VOID else set()
                for group in SIBLINGS:
                    if tag in group:
                        closes = group
                        while stack and stack[-1].split(".")[0] in closes:
                            stack.pop()
                if tag not in VOID:
                    if stack and stack[-1] == "p":  # a paragraph ends where another block begins
                        stack.pop()
                    if len(stack) < DEPTH:
                        stack.append(key_of(tag, token[4]))
                    else:
                        deeper += 1
    if block := close():
        yield block


# A wrapper is a list of nodes [key, mark, children]. The mark is "" for once, "?" for
# optional, "+" for repeated and "*" for both. A text slot has the key TEXT.

def _mark(*marks: str) -> str:
    optional, repeated = any(m in "?*" and m for m in marks), any(m in "+*" and m for m in marks)
    return "*" if optional and repeated else "?" if optional else "+" if repeated else ""


def fold(nodes: list) -> list:
    """Turn nodes with the same key into one repeated group, at the place of the first."""
    out: dict[str, list] = {}
    for key, mark, children in nodes:
        if key in out:
            out[key] = [key, _mark(out[key][1], mark, "+" if key != TEXT else ""), align(out[key][2], children)]
        else:
            out[key] = [key, mark, children]
    return list(out.values())


def align(one: list, two: list) -> list:
    """The wrapper that accepts what either of two wrappers accepts.

    Nodes are matched in order along a longest common subsequence of keys. What
    only one side has becomes optional.
    """
    if one == two:
        return one
    longest = [[0] * (len(two) + 1) for _ in range(len(one) + 1)]
    for i in reversed(range(len(one))):
        for j in reversed(range(len(two))):
            longest[i][j] = (longest[i + 1][j + 1] + 1 if one[i][0] == two[j][0]
                             else max(longest[i + 1][j], longest[i][j + 1]))
    out, i, j = [], 0, 0
    while i < len(one) or j < len(two):
        if i < len(one) and j < len(two) and one[i][0] == two[j][0]:
            out.append([one[i][0], _mark(one[i][1], two[j][1]), align(one[i][2], two[j][2])])
            i, j = i + 1, j + 1
        elif j == len(two) or i < len(one) and longest[i + 1][j] >= longest[i][j + 1]:
            out.append([one[i][0], _mark(one[i][1], "?"), one[i][2]])
            i += 1
        else:
            out.append([two[j][0], _mark(two[j][1], "?"), two[j][2]])
            j += 1
    return fold(out)


def wrapper_of(paths: list[tuple[str, ...]]) -> list:
    """The wrapper that accepts one page, from the element paths of its text blocks."""
    root: list = []
    before = None
    for path in paths:
        level = root
        for key in (*path, TEXT):
            if not level or level[-1][0] != key:
                level.append([key, "", []])
            node, level = level[-1], level[-1][2]
            if path == before and key != TEXT:
                innermost = node
        if path == before and path:
            innermost[1] = "+"  # the element came twice in a row
        before = path

    def tidy(nodes: list) -> list:
        return fold([[key, mark, tidy(children)] for key, mark, children in nodes])

    return tidy(root)


def pattern(wrapper: list) -> str:
    """The wrapper as a readable regular expression."""
    return "".join(TEXT if key == TEXT else f"(<{key}>{pattern(children)}</>){mark}" for key, mark, children in wrapper)


def text_slots(wrapper: list) -> list[str]:
    """Paths of the text slots that can hold the main text: all outside page furniture."""
    slots: list[tuple[str, ...]] = []

    def visit(nodes: list, path: tuple[str, ...]) -> None:
        for key, _, children in nodes:
            if key == TEXT:
                slots.append(path)
            elif key.split(".")[0] not in FURNITURE and "." not in key:
                visit(children, (*path, key))

    visit(wrapper, ())
    return sorted({"/".join(s) for s in slots})


def slot_text(path: str, text: str) -> str:
    """A short digest of a text in its slot."""
    return blake2b(f"{path}\n{text}".encode("utf-8", "replace"), digest_size=8).hexdigest()


def main_text(html: str | None, slots: set[str], template: frozenset[str] | set[str] = frozenset()) -> str:
    """The blocks of a page in ``slots`` that don't belong to the host's ``template``.

    Each page decides for itself. A form counts only if there is nothing else. The blocks inside article
    elements are the article, unless those outside are over three times as long and it is a teaser. If most of the text is on
    every page, the pages are copies of each other and nothing is taken for a template.
    """
    found = [("/".join(path), path, text) for path, text in blocks(html)]
    found = [b for b in found if b[0] in slots]
    found = [b for b in found if not any(key.split(".")[0] == "form" for key in b[1])] or found

    def size(part: list) -> int:
        return sum(len(text) for *_, text in part)

    if template:
        own = [b for b in found if slot_text(b[0], b[2]) not in template]
        found = own if 2 * size(own) >= size(found) else found
    inside, outside = ([b for b in found if ARTICLE.isdisjoint(b[1]) == out] for out in (False, True))
    return "\n".join(text for *_, text in (inside if 3 * size(inside) >= size(outside) else outside))


class Template:
    """The texts that stand in the same slot on every page seen, for one host."""

    def __init__(self):
        self.slots: dict[str, list] = {}  # slot to its number of pages and the digests of the texts they share

    def add(self, slots: dict[str, tuple[int, set[str]]]) -> None:
        for slot, (pages, texts) in slots.items():
            known = self.slots.setdefault(slot, [0, texts])
            known[:] = known[0] + pages, known[1] & texts


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, html) to one wrapper and template per host and task."""
    wrappers: dict[str, list] = {}
    templates: dict[str, Template] = {}
    seen: set[tuple] = set()
    for batch in batches:
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
            paths: list[tuple[str, ...]] = []
            texts: dict[str, tuple[int, set[str]]] = {}
            for path, text in blocks(html.as_py()):
                slot = "/".join(path)
                texts.setdefault(slot, (1, set()))[1].add(slot_text(slot, text))
                if paths[-2:] != [path, path]:  # more of the same add nothing
                    paths.append(path)
            templates.setdefault(host, Template()).add(texts)
            shape = (host, hash(tuple(paths)))
            if paths and shape not in seen:  # a known shape changes nothing
                if len(seen) < 100_000:
                    seen.add(shape)
                page = wrapper_of(paths)
                wrappers[host] = align(wrappers[host], page) if host in wrappers else page
    shared = [json.dumps({slot: (n, sorted(t)) for slot, (n, t) in templates[h].slots.items()}) for h in wrappers]
    yield pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()),
                                      pa.array([json.dumps(w) for w in wrappers.values()], pa.string()),
                                      pa.array(shared, pa.string())], ["host", "wrapper", "template"])


def _merge(parts: pd.DataFrame) -> pd.DataFrame:
    wrapper: list | None = None
    for text in parts["wrapper"].drop_duplicates().sort_values():
        wrapper = json.loads(text) if wrapper is None else align(wrapper, json.loads(text))
    template = Template()
    for text in parts["template"]:
        template.add({slot: (n, set(texts)) for slot, (n, texts) in json.loads(text).items()})
    shared = sorted(t for n, texts in template.slots.values() if n >= TEMPLATE_PAGES for t in texts)
    return pd.DataFrame({"host": parts["host"][:1], "pattern": [pattern(wrapper)], "slots": [text_slots(wrapper)],
                         "template": [shared]})


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per host: ``host``, the wrapper's ``pattern``, the ``slots`` that can hold main text and the ``template``.

    The template holds digests of the texts that are the same on all pages with their slot, from
    ``TEMPLATE_PAGES`` pages on. Every page takes part. Each task first aligns its own pages, so only one small
    wrapper per host and task is shuffled. Pages without a host share one wrapper.
    """
    parts = pages.select(host(url_col), F.col(html_col).alias("html")).mapInArrow(
        _infer, "host string, wrapper string, template string")
    return parts.groupBy("host").applyInPandas(
        _merge, "host string, pattern string, slots array<string>, template array<string>")


def host(url_col: str = "url"):
    """The host of a URL, empty if it has none."""
    found = F.regexp_extract(F.lower(F.col(url_col)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.coalesce(found, F.lit("")).alias("host")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: id, url, ``text`` (blocks joined by line ends) and ``n_chars``.

    A null or empty page has an empty text. Repeated rows stay, other columns are not read,
    and an empty table gives an empty result. The wrappers are written first, so that Spark knows their
    size and sends them to the pages while they are small.
    """
    @F.pandas_udf("string")
    def text(htmls: pd.Series, slots: pd.Series, templates: pd.Series) -> pd.Series:
        known: dict[str, set] = {"": set()}
        out = []
        for html, *lists in zip(htmls, slots, templates):
            wanted, template = (known.setdefault(x or "", set((x or "").split("\n"))) for x in lists)
            out.append(main_text(html, wanted, template))
        return pd.Series(out, dtype=object)

    rows = pages.select(F.col(id_col), F.col(url_col), F.col(html_col).alias("_html"), host(url_col).alias("_host"))
    wrappers = staged(infer_wrappers(pages, url_col, html_col).select(
        F.col("host").alias("_host"), F.array_join("slots", "\n").alias("_slots"),
        F.array_join("template", "\n").alias("_template")), "wrappers")
    return (rows.join(wrappers, "_host", "left").select(id_col, url_col, text("_html", "_slots", "_template").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
