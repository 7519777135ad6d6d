"""Main text of web pages, with the template of each site deduced from its own pages.

Pages of one host are made from a few layouts, so what belongs to a layout occurs alike. Every element
(known by its path of tags and classes) and every block of text on a page is a token, and a token's
occurrence vector says how often each page of the host has it. Tokens with equal vectors form an
equivalence class. A class is valid if enough pages have it and its texts lie within an element of it
that also holds text that differs from page to page: a layout has slots, while an article that was
published many times has none. Valid classes nest as their elements do and make up the
host's template. The texts of the template (notices, captions of menus, closing lines) are dropped,
and what is left are its slots.

Of the slots, those of the article are returned: text in an article or main element, or in one
whose class or id says that it holds the content, but not in menus, headers and footers of the
page, sidebars, forms, adverts, notices or readers' comments. A page that marks no such element
gives all other text except blocks that are mostly links.

Vectors are compared by a sum of hashes over pages, so that a host with any number of pages needs
one number for each token, and copies of a page count as one page.

Markup is read as browsers read it, in time that grows with its length only: a quote counts where a
value begins, elements of unknown name stand within a line, and nesting ends at a fixed depth. Where a
browser would hide all the rest of a page because an element like a button is never closed, or closes
itself, the text after it is kept.

Defined cases: a null or empty html gives an empty text. Pages without a url share one host. Hosts
with few pages have no template of their own; for them the elements alone decide. A tag that the page's
end cuts off is left out.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrelay.llm.tables import corpus_table, keep

#: So many different pages of a host must have a text for it to belong to the template.
LEAST_PAGES = 8
#: Deeper elements count as neighbours instead of nesting further.
DEEPEST = 100

_VALUE = r"""\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+"""
_ATTRIBUTE = re.compile(rf"([^\s/>][^\s/>=]*+)(?:{_VALUE})?+")
#: A comment, a tag, or a declaration. What begins like one and doesn't end is matched by the last branch.
_MARKUP = re.compile(rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{_ATTRIBUTE.pattern})*+)>
    |(?:[!?]|/(?![a-zA-Z]))[^>]*+>|(?=[a-zA-Z!?/])(?!/\Z).*+)""", re.S | re.X)
_CLOSING = re.compile(r"</([a-zA-Z][^\s/>]*+)")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NAMING = set("class id role itemprop".split())
#: Elements whose content is text without markup, and none to read.
_RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>", re.I) for tag in "script style title textarea iframe xmp noembed noframes".split()}
#: Other elements whose content is no text to read.
_HIDDEN = set("noscript template object svg math canvas audio video select button".split())
#: Elements that begin and end a block of text; all others stand within a line.
_BLOCKS = set("""address article aside blockquote body caption center col colgroup dd details dialog dir div dl dt fieldset
    figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split())
_EMPTY = set("col hr".split())
#: Elements that end where the next of their kind begins.
_CHAINED = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "body": "head"}
_AROUND = set("nav footer aside form dialog menu".split())
_AROUND_WORDS = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification
    overlay pagination popup promo promotion recommended related replies reply search share sharing sidebar signup skip social
    sponsor sponsored subscribe subscription toolbar widget contentinfo complementary""".split())
_CONTENT_WORDS = set("article articlebody content entry main post story".split())


class Element(NamedTuple):
    tag: str
    path: int     # hash of the tags and classes from the root down to here
    around: bool  # part of what surrounds the article
    main: bool    # the article, or within it


class Block(NamedTuple):
    text: str
    linked: int   # characters of it that are links
    path: tuple[int, ...]
    around: bool
    main: bool


def _hash(*parts: object) -> int:
    return xxhash.xxh64_intdigest("\0".join(map(str, parts)).encode("utf-8", "replace")) - (1 << 63)


def _enter(parent: Element, tag: str, attributes: str) -> Element:
    named = {name.lower(): value.strip("\"'") for name, value in reversed(_ATTRIBUTE.findall(attributes))} if attributes else {}
    words = {w.lower() for name in _NAMING & named.keys() for w in _NAME_WORD.findall(named[name])}
    # Classes with digits mostly number the page or its article.
    classes = " ".join(c for c in named.get("class", "").split() if not any(map(str.isdigit, c)))
    article = tag in ("article", "main") and not words & {"comment", "comments", "reply", "replies"}
    if tag in ("html", "body"):
        around = main = False
    elif article and parent.tag not in _AROUND:
        around, main = parent.around and parent.main, True
    else:
        around = parent.around or tag in _AROUND or (tag == "header" and not parent.main) or bool(words & _AROUND_WORDS)
        main = parent.main or (not around and bool(words & _CONTENT_WORDS))
    return Element(tag, _hash(parent.path, tag, classes), around, main)


class _Page:
    """The blocks and elements of a page while its markup is read from beginning to end."""

    def __init__(self, html: str) -> None:
        self.html = html
        self.last_closing = {found[1].lower(): found.start() for found in _CLOSING.finditer(html)}
        self.stack, self.open = [Element("", 0, False, False)], Counter()
        self.hidden = 0  # place in the stack of the outermost element whose content isn't read
        self.blocks: list[Block] = []
        self.elements: Counter = Counter()
        self.text: list[str] = []
        self.linked, self.in_link = 0, False

    def add_text(self, part: str) -> None:
        if part and not self.hidden:
            self.text.append(part)
            self.linked += len(part) * self.in_link

    def end_block(self) -> None:
        if self.text and not self.hidden:
            whole = " ".join(unescape("".join(self.text)).split())
            if whole:
                top = self.stack[-1]
                self.blocks.append(Block(whole, self.linked, tuple(e.path for e in self.stack[1:]), top.around, top.main))
            self.text, self.linked = [], 0

    def push(self, element: Element) -> None:
        self.stack.append(element)
        self.open[element.tag] += 1

    def pop_to(self, depth: int) -> None:
        while len(self.stack) > depth:
            self.open[self.stack.pop().tag] -= 1
        if self.hidden >= depth:
            self.hidden = 0

    def open_element(self, tag: str, attributes: str, at: int) -> None:
        if tag in _HIDDEN:
            self.add_text(" ")
            if not attributes.endswith("/") and len(self.stack) <= DEEPEST:
                self.push(Element(tag, self.stack[-1].path, False, False))
                self.hidden = self.hidden or len(self.stack) - 1
        elif tag in _BLOCKS:
            if self.hidden and self.last_closing.get(self.stack[self.hidden].tag, -1) < at:
                self.pop_to(self.hidden)
            self.end_block()
            if self.stack[-1].tag == "p" or self.stack[-1].tag in _CHAINED.get(tag, "").split():
                self.pop_to(len(self.stack) - 1)
            if tag not in _EMPTY:
                if len(self.stack) > DEEPEST:
                    self.pop_to(DEEPEST)
                self.push(_enter(self.stack[-1], tag, attributes))
                self.elements[self.stack[-1].path] += not self.hidden

    def close_element(self, tag: str) -> None:
        if self.open[tag]:
            depth = next(k for k in range(len(self.stack) - 1, 0, -1) if self.stack[k].tag == tag)
            if self.hidden >= depth and tag in _BLOCKS:
                self.pop_to(self.hidden)
            if tag in _BLOCKS:
                self.end_block()
            self.pop_to(depth)
        elif tag in _BLOCKS:
            self.end_block()

    def read(self) -> None:
        at = 0
        while found := _MARKUP.search(self.html, at):
            self.add_text(self.html[at:found.start()])
            at, tag = found.end(), (found[2] or "").lower()
            if tag in _RAW and not found[1]:
                self.add_text(" ")
                if self.last_closing.get(tag, -1) >= at:
                    end = _RAW[tag].search(self.html, at)
                    at = end.end() if end else at
                elif tag in ("script", "style"):
                    at = len(self.html)
            elif tag == "a":
                self.in_link = not found[1]
            elif tag == "br":
                self.add_text(" ")
            elif tag and found[1]:
                self.close_element(tag)
            elif tag:
                self.open_element(tag, found[3], at)
        self.add_text(self.html[at:])
        self.pop_to(self.hidden or len(self.stack))
        self.end_block()


def parse(html: str) -> tuple[list[Block], Counter]:
    """The page's blocks of text, and how often it has each element path."""
    page = _Page(html)
    page.read()
    return page.blocks, +page.elements


def main_text(html: str | None, fixed: set[int] = frozenset()) -> str:
    """The article's blocks, joined by empty lines; ``fixed`` are the template's texts."""
    blocks = [b for b in parse(html or "")[0] if not b.around and not (fixed and _hash(b.path[-1:], b.text) in fixed)]
    if any(b.main for b in blocks):
        return "\n\n".join(b.text for b in blocks if b.main)
    return "\n\n".join(b.text for b in blocks if 2 * b.linked <= len(b.text))


def host(url: str | Column) -> Column:
    """The url's host in lower case; empty where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def page_tokens(pages: DataFrame) -> DataFrame:
    """(host, page, tokens) of each page (url, html); a token is (token, times, within, content), where
    ``within`` holds the element paths around a text and is null for an element, and ``content`` is a hash
    of all text in an element."""
    def tokens(batches):
        for batch in batches:
            rows = []
            for html in batch["html"]:
                blocks, elements = parse(html or "")
                texts, content = Counter(), Counter()
                for b in blocks:
                    text = _hash(b.path[-1:], b.text)
                    texts[text, b.path] += 1
                    for path in b.path:
                        content[path] = (content[path] * 31 + text) % (1 << 61)
                rows.append([{"token": t, "times": n, "within": None, "content": content[t]} for t, n in elements.items()]
                            + [{"token": t, "times": n, "within": list(path), "content": None} for (t, path), n in texts.items()])
            yield pd.DataFrame({"host": batch["host"], "page": batch["page"], "tokens": rows})

    rows = pages.select(host(F.col("url")).alias("host"), F.xxhash64("html").alias("page"), "html")
    return rows.mapInPandas(tokens, "host string, page bigint, tokens array<struct<token bigint, times int, within array<bigint>, content bigint>>")


def templates(pages: DataFrame) -> DataFrame:
    """(host, fixed) for each host whose pages (url, html) have texts of a template."""
    tokens = keep(page_tokens(pages).dropDuplicates(["host", "page"]), "page-tokens")
    vector = F.sum(F.xxhash64("page", "token.times").cast("decimal(38,0)")).alias("vector")
    classes = keep(tokens.select("host", "page", F.explode("tokens").alias("token")).groupBy("host", "token.token").agg(
        vector, F.count("*").alias("pages"), F.max("token.within").alias("within"),
        (F.min("token.content") < F.max("token.content")).alias("differs")).where(F.col("pages") >= LEAST_PAGES), "token-classes")
    elements = classes.where("within IS NULL AND differs").select("host", F.col("token").alias("element"), "vector")
    texts = classes.where("within IS NOT NULL").select("host", "token", "vector", F.explode("within").alias("element"))
    return texts.join(elements, ["host", "element", "vector"]).groupBy("host").agg(F.collect_set("token").alias("fixed"))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of each page (page_id, url, html)."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([main_text(html, frozenset() if fixed is None else set(fixed)) for html, fixed in zip(pages, templates)], dtype=object)

    fixed = keep(templates(pages), "page-templates")
    rows = pages.select("page_id", "url", "html", host(F.col("url")).alias("host")).join(fixed, "host", "left")
    return rows.select("page_id", "url", extract("html", "fixed").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page, and its length in characters."""
    return extract_text(corpus_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
