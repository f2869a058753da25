"""The main text of web pages, without the boilerplate that the pages of a host share.

Markup often says what a part of a page is: an article, a menu, a footer. Where it does not, the
other pages of the host tell: a long run of words that several of them have comes from the
site's template. Such runs are found as in a suffix array over the joined word streams of a
host, where positions with the same next words are neighbours. Here each position is named after
its next ``RUN`` words, by doubling: the name of 2n words comes from two names of n words. Names
are hashes instead of ranks, so that names given by different tasks agree, and Spark brings
neighbours together by grouping on host and name. Only one row for each name and task is
shuffled, however many pages of a host share it.

Text inside an article always stays, as copies of an article are no boilerplate. Of the rest,
shared runs go. What is left of a menu, footer or other part whose markup states that it is not
the main text goes as well, since a host's only page shares nothing.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..session import checkpoint_dir
from .stored import stored
from .url_filter import host_and_path

#: Words that a shared run has at least.
RUN = 8
ARTICLE, OPEN, FURNITURE = "article", "open", "furniture"

#: Elements whose text is never shown as a part of the page.
HIDDEN = "head|script|style|noscript|template|textarea|select|option|button|svg|iframe|object|title"
#: Elements that hold something else than the main text.
FURNITURE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
#: Words in a class, id or role that say the same.
FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "footer header menu modal nav navbar navigation newsletter notice notices popup promo related search share sharing sidebar "
    "social sponsored widget".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: A new one of these ends an open paragraph or item of the same kind.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th"}

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({HIDDEN})(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


def _role(tag: str, attributes: str, above: str) -> str:
    """What the text in an element is, given the element that it stands in."""
    if above == FURNITURE or tag in FURNITURE_TAGS:
        return FURNITURE
    if tag in ("article", "main"):
        return ARTICLE
    if attributes and tag not in ("html", "body"):
        words = {w for value in NAMES.findall(attributes) for w in re.findall("[a-z]+", value.lower())}
        if words & FURNITURE_NAMES:
            return FURNITURE
    return above


def blocks(page: str | None) -> Iterator[tuple[str, str]]:
    """(role, text) of the pieces of text between block elements, in page order; white space is single blanks."""
    held: list[str] = []
    open_: list[tuple[str, str]] = [("", OPEN)]
    end = 0

    def text() -> str:
        found = " ".join(html.unescape("".join(held)).split())
        held.clear()
        return found

    for mark in MARKUP.finditer(page or ""):
        held.append(page[end : mark.start()])
        end = mark.end()
        closing, tag, attributes = mark.group(2), (mark.group(3) or "").lower(), mark.group(4)
        if not tag:
            continue
        if tag not in INLINE and (found := text()):
            yield open_[-1][1], found
        if closing:
            place = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == tag), 0)
            # An inline element that was never opened, or only outside of this block, closes nothing.
            if place and (tag not in INLINE or all(t in INLINE for t, _ in open_[place:])):
                if found := text() if open_[place][1] != open_[place - 1][1] else "":
                    yield open_[-1][1], found
                del open_[place:]
        elif tag not in VOID and not attributes.endswith("/"):
            if tag in SELF_CLOSING:
                while open_[-1][0] in INLINE or open_[-1][0] == tag:
                    same = open_.pop()[0] == tag
                    if same:
                        break
            role = _role(tag, attributes, open_[-1][1])
            if role != open_[-1][1] and (found := text()):
                yield open_[-1][1], found
            open_.append((tag, role))
    held.append((page or "")[end:])
    if found := text():
        yield open_[-1][1], found


def _names(words: list[str], run: int) -> np.ndarray:
    """A hash for every ``run`` consecutive words."""
    names = pd.util.hash_array(np.array(words, object), categorize=False)
    have = 1
    while have < run and len(names) > 1:
        step = min(have, run - have)
        names = (names[:-step] * np.uint64(0x9E3779B97F4A7C15) + names[step:]) * np.uint64(0xBF58476D1CE4E5B9)
        names ^= names >> np.uint64(29)
        have += step
    return names.view(np.int64)


def _streams(pages: DataFrame, run: int) -> DataFrame:
    """(host, page, name, place, open): the named positions of each page's words outside articles."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for host, page, text in zip(*(batch.column(c) for c in ("host", "page", "html"))):
                outside = [(role == OPEN, word) for role, found in blocks(text.as_py()) if role != ARTICLE for word in found.split(" ")]
                if len(outside) >= run:
                    names = _names([word for _, word in outside], run)
                    unsure = np.array([role for role, _ in outside])
                    near = np.array([unsure[i : i + run].any() for i in range(len(names))])
                    yield pa.RecordBatch.from_pydict({
                        "host": pa.array([host.as_py()] * len(names), pa.string()), "page": pa.array([page.as_py()] * len(names), pa.int64()),
                        "name": names, "place": np.arange(len(names), dtype=np.int32), "open": near,
                    })

    return pages.mapInArrow(task, "host string, page long, name long, place int, open boolean")


@F.pandas_udf(StringType())
def _kept(pages: pd.Series, shared: pd.Series, run: pd.Series) -> pd.Series:
    """The articles' text and what is open and in no shared run, by the places where these begin."""
    def kept(page: str | None, starts: np.ndarray | None, run: int) -> str:
        covered = {i + k for i in (starts if starts is not None else ()) for k in range(run)}
        place, out = 0, []
        for role, text in blocks(page):
            if role == ARTICLE:
                out.append(text)
                continue
            words = text.split(" ")
            if role == OPEN:
                out.append(" ".join(w for i, w in enumerate(words, place) if i not in covered))
            place += len(words)
        return " ".join(filter(None, out))

    return pd.Series([kept(*row) for row in zip(pages, shared, run)], dtype=object)


def extract(pages: DataFrame, run: int = RUN) -> DataFrame:
    """``pages`` (url, html, ...) with their main text in ``text``, replacing a column of that name.

    Character references are decoded, white space is single blanks. Every row stays: a null or
    empty page, or one without main text, has an empty text. Pages without a url, or whose url
    has no host, count as one host. Pages with the same html count as one page, so that repeated
    rows share no runs with each other. Broken markup is read as far as it goes.
    """
    checkpoint_dir(pages.sparkSession)
    host, page = host_and_path(F.col("url"))[0], F.xxhash64("html")
    named = stored(_streams(pages.where("html is not null").select(host.alias("host"), page.alias("page"), "html"), run))
    # Only runs that reach into text of unknown role decide anything.
    shared = named.groupBy("host", "name").agg(F.min("page").alias("low"), F.max("page").alias("high"), F.max("open").alias("open"))
    shared = stored(shared.where("low < high and open").select("host", "name"))
    places = stored(named.where("open").join(shared, ["host", "name"]).groupBy("host", "page").agg(F.collect_set("place").alias("places")))
    names = [c for c in pages.columns if c != "text"]
    rows = pages.select(host.alias("host"), page.alias("page"), F.struct(*names).alias("row"))
    return rows.join(places, ["host", "page"], "left").select("row.*", _kept("row.html", "places", F.lit(run)).alias("text"))
