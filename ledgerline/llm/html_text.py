"""Main text of web pages, found by a recurrent labeller of text blocks.

A page is cut into blocks of text between block-level tags.  A bidirectional LSTM reads the
sequence of all blocks, each given by hashed vectors of its tag path and of its words, and so
judges every block in the context of the whole page: article, or menu, advert, comment and the like.

The network is trained when the job starts, on pages that ``training_page`` makes up: articles
in many layouts among menus, notices, adverts, forms, comments and footers.
"""

from __future__ import annotations

import functools
import html
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.lstm import SequenceLabeller

PATH_FEATURES, WORD_FEATURES = 128, 32
TRAINING_PAGES = 700
_PAGES_AT_ONCE = 256

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base col embed hr input link meta param source track".split())
_HIDDEN = frozenset("script style noscript template textarea title select svg iframe object math canvas audio video".split())
_CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.S
)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@functools.lru_cache(maxsize=100_000)
def _bucket(word: str, buckets: int) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % buckets


@functools.lru_cache(maxsize=20_000)
def _tag_bits(tag: str, names: str) -> int:
    """The words of a tag and its names as bits, one for each of ``PATH_FEATURES`` buckets."""
    words = re.findall(r"[A-Za-z]+|[0-9]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", f"{tag} {names}"))
    return functools.reduce(lambda bits, w: bits | 1 << _bucket(w.lower(), PATH_FEATURES), words, 0)


def blocks(page: str) -> list[tuple[int, str, float]]:
    """Blocks in page order: bits of the whole tag path, text, and the share of it inside links."""
    found: list[tuple[int, str, float]] = []
    stack: list[tuple[str, int]] = []  # open tags with the bits of their path
    is_open: Counter[str] = Counter()
    parts: list[str] = []
    linked = in_link = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            tag, bits = stack[-1] if stack else ("", 0)
            found.append((bits | 1 << _bucket("last:" + tag, PATH_FEATURES), text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    while m := _MARKUP.search(page, at):
        if m.start() > at:
            parts.append(page[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = int(not m[1])
            elif tag == "br":
                parts.append(" ")
            continue
        if tag in _HIDDEN:
            if not m[1] and not m[3].endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page) if tag in ("script", "style") else at
            continue
        flush()
        if is_open[tag] and (m[1] or tag in _CLOSES_ITSELF and stack[-1][0] == tag):
            closed = ""
            while closed != tag:
                closed, _ = stack.pop()
                is_open[closed] -= 1
        if not m[1] and tag not in _EMPTY:
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(m[3])) if m[3] else ""
            stack.append((tag, _tag_bits(tag, names) | (stack[-1][1] if stack else 0)))
            is_open[tag] += 1
    parts.append(page[at:])
    flush()
    return found


def block_features(page: list[tuple[int, str, float]]) -> np.ndarray:
    """One row per block: tag path, words, and a few measures of form."""
    x = np.zeros((len(page), PATH_FEATURES + WORD_FEATURES + 6), np.float32)
    for row, (path, text, linked) in zip(x, page, strict=True):
        row[:PATH_FEATURES] = np.unpackbits(np.frombuffer(path.to_bytes(PATH_FEATURES // 8, "little"), np.uint8), bitorder="little")
        words = text.lower().split(" ")
        places = np.fromiter((_bucket(w, WORD_FEATURES) for w in words), np.int64, len(words))
        row[PATH_FEATURES:-6] = np.bincount(places, minlength=WORD_FEATURES) / len(words)
        row[-6:] = (
            np.log1p(len(words)) / 4, linked, text[-1] in ".!?:\"”»", sum(map(text.count, ",.")) / len(words),
            any(c in text for c in "©|»→"), len(words) < 4,
        )
    return x


_SYLLABLES = "ba ten or li sha ment qui der an the on er in es ou ré ción ung keit ver le de la en st".split()
_MAIN = "⁂"  # marks the article's text in made-up pages


def training_page(rng: random.Random) -> str:
    """A made-up page; blocks of its article end with the mark ``_MAIN``."""

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choice(_SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(low, high)))

    def prose(low: int = 1, high: int = 5) -> str:
        return " ".join(words(1, 18).capitalize() + "." for _ in range(rng.randint(low, high)))

    def named(tag: str, names: str, inner: str) -> str:
        """The tag with one of the usual names, or without any if the tag says enough."""
        plain = tag not in ("div", "section", "ul") and rng.random() < 0.6
        name = rng.choice(names.split())
        name = rng.choice([name, name, f"{name}-{words(1, 1)}", f"site-{name}", f"{name} {words(1, 1)}"])
        return f"<{tag}>{inner}</{tag}>" if plain else f'<{tag} {rng.choice(["class", "class", "id"])}="{name}">{inner}</{tag}>'

    def links(low: int, high: int) -> str:
        items = [f'<a href="/{words(1, 1)}">{words(1, 3)}</a>' for _ in range(rng.randint(low, high))]
        return rng.choice(["<ul><li>" + "</li><li>".join(items) + "</li></ul>", " | ".join(items), "<p>" + "</p><p>".join(items) + "</p>"])

    def boilerplate(kind: str) -> str:
        if kind == "menu":
            return named(rng.choice(["nav", "nav", "div", "ul"]), "nav menu navbar navigation breadcrumb breadcrumbs topbar toc", links(2, 10))
        if kind == "header":
            return named(rng.choice(["header", "header", "div"]), "header masthead banner logo branding", rng.choice([words(1, 4), f"<h1>{words(1, 4)}</h1><p>{prose(1, 1)}</p>", links(2, 5)]))
        if kind == "advert":
            return named(rng.choice(["div", "div", "aside", "section"]), "ad ads advert advertisement sponsored sponsor promo banner adbox adsense", rng.choice([prose(), f"<p>{prose(1, 3)}</p>", f"<a href='/x'>{prose(1, 1)}</a>"]))
        if kind == "notice":
            return named(rng.choice(["div", "div", "section"]), "cookie cookies consent notice alert gdpr popup modal newsletter subscribe disclaimer", f"<p>{prose(1, 3)}</p>" + rng.choice(["", f"<button>{words(1, 2)}</button>"]))
        if kind == "sidebar":
            return named(rng.choice(["aside", "aside", "div"]), "sidebar widget related recommended trending popular more share social tags author-box", rng.choice([f"<h3>{words(1, 4)}</h3>" + links(2, 6), f"<h3>{words(1, 3)}</h3><p>{prose(1, 4)}</p>", f"<p>{prose(1, 4)}</p>", prose()]))
        if kind == "form":
            return f"<form action='/{words(1, 1)}'><label>{words(1, 3)}</label><input type='text'><p>{prose(1, 1)}</p><button>{words(1, 2)}</button></form>"
        if kind == "comments":
            entries = "".join(named(rng.choice(["div", "li", "article"]), "comment reply comment-body", rng.choice([f"<b>{words(1, 2)}</b><p>{prose(1, 4)}</p>", f"<p>{prose(1, 4)}</p>", prose()])) for _ in range(rng.randint(1, 6)))
            return named(rng.choice(["section", "div", "ol"]), "comments comment-list discussion responses replies disqus", rng.choice(["", f"<h2>{words(1, 3)}</h2>", f"<h3>{words(1, 2)}</h3>"]) + entries).replace("<article>", '<article class="comment">')
        return named(rng.choice(["footer", "footer", "div"]), "footer copyright colophon legal bottom", rng.choice([f"&copy; {words(1, 2)} &middot; {prose(1, 2)}", f"<p>{prose(1, 2)}</p>", links(2, 8), f"<p>&copy; 2020 {words(1, 3)}</p>" + links(1, 4)]))

    kinds = ["menu", "header", "advert", "notice", "sidebar", "form", "comments"]
    body = []
    for k in range(rng.randint(1, 25)):
        text = rng.choice([prose(1, 1), prose(), prose(2, 9), words(1, 3).capitalize() + "."]) + _MAIN
        tag = rng.choice(["p"] * 12 + ["h2", "h3", "blockquote", "li", "pre", "div", "td"])
        if tag.startswith("h"):
            text = words(1, 8) + _MAIN
        text = rng.choice([text] * 6 + [f"<b>{text}<br>", f"<a href='/y'>{words(1, 2)}</a> {text}", f"<span>{text}</span>"])
        body.append({"li": f"<ul><li>{text}</li></ul>", "td": f"<table><tr><td>{text}</td></tr></table>"}.get(tag, f"<{tag}>{text}</{tag}>"))
        if rng.random() < 0.04:
            body.append(boilerplate(rng.choice(["advert", "sidebar", "notice", "form"])))
    title = rng.choice(["", f"<h1>{words(1, 14)}{_MAIN}</h1>", f"<h1>{words(2, 12).capitalize()}.{_MAIN}</h1>"])
    inside = boilerplate("comments") if rng.random() < 0.15 else ""
    article = named(rng.choice(["article", "article", "main", "div", "section", "td"]), "content article post entry story main text body article-body post-content", title + "".join(body) + inside)
    before = [boilerplate(rng.choice(kinds[:6])) for _ in range(rng.randint(0, 4))]
    after = [boilerplate(rng.choice(kinds[2:])) for _ in range(rng.randint(0, 3))] + ([boilerplate("footer")] if rng.random() < 0.85 else [])
    page = "".join([*before, article, *after])
    return f"<html><body>{named('div', 'page wrapper container layout', page) if rng.random() < 0.4 else page}</body></html>"


def labelled_pages(count: int, seed: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Block features and labels of made-up pages."""
    rng = random.Random(seed)
    features, labels = [], []
    for _ in range(count):
        found = blocks(training_page(rng))
        labels.append(np.array([_MAIN in text for _, text, _ in found], np.float32))
        features.append(block_features([(path, text.replace(_MAIN, "").strip() or "-", linked) for path, text, linked in found]))
    return features, labels


@functools.lru_cache(maxsize=1)
def trained_labeller() -> SequenceLabeller:
    model = SequenceLabeller(PATH_FEATURES + WORD_FEATURES + 6)
    model.fit(*labelled_pages(TRAINING_PAGES, seed=11), epochs=6)
    return model


def main_texts(pages: list[str], model: SequenceLabeller) -> list[str]:
    """The article of each page: its blocks joined by blank lines."""
    texts = []
    for start in range(0, len(pages), _PAGES_AT_ONCE):
        found = [blocks(p) for p in pages[start : start + _PAGES_AT_ONCE]]
        scores = model.predict([block_features(f) for f in found])
        texts += ["\n\n".join(text for (_, text, _), p in zip(f, s, strict=True) if p >= 0.5) for f, s in zip(found, scores, strict=True)]
    return texts


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every whole page.

    A NULL or empty html, or a page without an article, gives an empty text of 0 characters.  Repeated
    rows give repeated results, ids and urls may be NULL, and other columns are ignored.
    """
    model = trained_labeller()

    def extract(page: pd.Series) -> pd.Series:
        return pd.Series(main_texts(page.tolist(), model), dtype=object)

    text = F.pandas_udf(extract, "string")(F.coalesce("html", F.lit("")))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
