"""The main text of web pages, by boosted trees over a page's elements.

Every element is judged by how much text and how many links it and its
siblings hold, where it stands, its tag and the words in its class, id and
role. A decoding pass over the tree then picks the likeliest choice in which no
element is kept inside one that is dropped.

The trees are fitted on pages made from a seed, which arrange articles and the
things around them in many ways and so know the right answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq.llm.boosting import BoostedTrees, boost
from airq.llm.common import slices, table, texts_of
from airq.llm.dom import Page, read_page, text_blocks

TAGS = {t: i for i, t in enumerate("html head body main article section div p h1 h2 h3 h4 ul ol li a nav header footer aside form button table tr td figure blockquote pre".split())}
#: Words in class, id and role that pages commonly use, for articles and for what stands around them.
NAMED_MAIN = "article main content post entry story body text page".split()
NAMED_OTHER = (
    "nav menu navigation header banner masthead footer sidebar side widget complementary contentinfo ad ads advert advertisement sponsor sponsored promo "
    "comment comments reply disqus cookie consent notice alert popup modal related share social subscribe newsletter signup login search breadcrumb "
    "breadcrumbs pagination tags meta copyright toolbar form"
).split()
NAMED = {w: i for i, w in enumerate([*NAMED_MAIN, *NAMED_OTHER])}
NUMBERS = 12
WORDS = re.compile(r"[a-z]+")


def element_features(page: Page) -> np.ndarray:
    """A row for each element: text, links, children, depth and siblings, then its tag and named words."""
    n = len(page.tags)
    rows = np.zeros((n, NUMBERS + len(TAGS) + len(NAMED)), np.float32)
    length, linked, elements, children, depth, place = ([0] * n for _ in range(6))
    for element, piece in page.pieces:
        length[element] += len(piece)
    for i in range(1, n):
        depth[i], place[i] = depth[page.parents[i]] + 1, children[page.parents[i]]
        children[page.parents[i]] += 1
    own = length.copy()
    for i in range(n - 1, 0, -1):
        if page.tags[i] == "a":
            linked[i] = length[i]
        up = page.parents[i]
        length[up] += length[i]
        linked[up] += linked[i]
        elements[up] += elements[i] + 1
    total = max(1, length[0])
    for i, row in enumerate(rows):
        up = max(0, page.parents[i])
        row[:NUMBERS] = (
            depth[i], length[i], length[i] / total, linked[i] / max(1, length[i]), own[i] / max(1, length[i]), elements[i],
            length[i] / (elements[i] + 1), children[i], place[i], place[i] / max(1, children[up] - 1), length[i] / max(1, length[up]), children[up],
        )
        if (tag := TAGS.get(page.tags[i])) is not None:
            row[NUMBERS + tag] = 1
        if page.names[i]:
            for word in WORDS.findall(page.names[i]):
                if word in NAMED:
                    row[NUMBERS + len(TAGS) + NAMED[word]] = 1
    return rows


def decode(parents: list[int], log_odds: np.ndarray) -> list[bool]:
    """The likeliest choice of elements in which whatever is kept has a kept parent.

    ``log_odds`` are those of keeping an element whose parent is kept.
    """
    keep, drop = (-np.logaddexp(0, -log_odds)).tolist(), (-np.logaddexp(0, log_odds)).tolist()
    for i in range(len(parents) - 1, 0, -1):
        keep[parents[i]] += max(keep[i], drop[i])
    kept = [True] * len(parents)
    for i in range(1, len(parents)):
        kept[i] = kept[parents[i]] and keep[i] > drop[i]
    return kept


def made_page(rng: np.random.Generator) -> str:
    """A made-up page; the main text's words all begin with "x", and no others do."""
    pick = lambda *options: options[rng.integers(len(options))]
    some = lambda low, high: int(rng.integers(low, high + 1))

    def words(low: int, high: int, lead: str = "") -> str:
        return " ".join(lead + "".join(rng.choice(list("aeionrstlm"), some(2, 8))) for _ in range(some(low, high))) + pick("", ".", ".")

    links = lambda n: "".join(f'<li><a href="/{i}">{words(1, 3)}</a></li>' for i in range(n))
    named = lambda *names: pick(f' class="{pick(*names)}"', f' id="{pick(*names)}"', f' class="{pick(*names)} c{some(1, 9)}"')

    def other() -> str:
        return pick(
            lambda: f"<nav><ul>{links(some(2, 9))}</ul></nav>",
            lambda: f"<div{named('nav', 'menu', 'navigation', 'breadcrumb', 'pagination')}><ul>{links(some(2, 9))}</ul></div>",
            lambda: f"<header>{pick('<h1>' + words(1, 4) + '</h1>', '')}<p>{words(1, 12)}</p></header>",
            lambda: f"<div{named('header', 'banner', 'masthead', 'toolbar')}><p>{words(1, 12)}</p></div>",
            lambda: f"<div{named('ad', 'ads', 'advert', 'advertisement', 'sponsored', 'promo')}>{pick('', '<p>')}{words(2, 60)}</div>",
            lambda: f"<aside{pick('', named('sidebar', 'widget', 'related'))}><h3>{words(1, 3)}</h3><p>{words(4, 60)}</p><ul>{links(some(0, 5))}</ul></aside>",
            lambda: f"<div{named('sidebar', 'side', 'widget', 'related', 'share', 'social')}><h3>{words(1, 3)}</h3><p>{words(4, 60)}</p></div>",
            lambda: f"<div{named('cookie', 'consent', 'notice', 'alert', 'popup', 'modal')}><p>{words(5, 40)}</p><button>{words(1, 2)}</button></div>",
            lambda: f"<form{pick('', named('subscribe', 'newsletter', 'search', 'login'))}><label>{words(1, 6)}</label><p>{words(1, 12)}</p><input><button>{words(1, 2)}</button></form>",
        )()

    def comments() -> str:
        inside = "".join(f"<{t}{named('comment', 'reply')}><p>{words(3, 80)}</p></{t}>" for t in [pick("div", "li", "article")] * some(1, 6))
        return f"<{(t := pick('section', 'div'))}{named('comments', 'disqus')}><h2>{words(1, 3)}</h2>{inside}</{t}>"

    body = "".join(
        pick(
            *[lambda: f"<p>{pick('', '<b>')}{words(1, 120, 'x')}{pick('</p>', '</p>', '<br>')}"] * 6,
            lambda: f"<h2>{words(1, 8, 'x')}</h2>",
            lambda: f"<p>{words(3, 30, 'x')} <a href='#'>{words(1, 4, 'x')}</a> {words(1, 30, 'x')}</p>",
            lambda: f"<ul>{''.join(f'<li>{words(1, 15, chr(120))}</li>' for _ in range(some(1, 5)))}</ul>",
            lambda: f"<blockquote><p>{words(3, 40, 'x')}</p></blockquote>",
            lambda: f"<pre>{words(2, 30, 'x')}</pre>",
            lambda: f"<table><tr><td>{words(1, 6, 'x')}</td><td>{words(1, 6, 'x')}</td></tr></table>",
        )()
        + (other() if rng.random() < 0.05 else "")
        for _ in range(pick(1, some(1, 3), some(1, 14)))
    )
    article = f"<h1>{words(1, 14, 'x')}</h1>" * (rng.random() < 0.8) + body + comments() * (rng.random() < 0.15)
    tag = pick("article", "article", "main", "div", "section")
    article = f"<{tag}{pick('', named(*NAMED_MAIN)) if tag != 'div' else pick(named(*NAMED_MAIN), named(*NAMED_MAIN), '')}>{article}</{tag}>"
    for _ in range(some(0, 2)):
        article = f"<div{pick('', named('page', 'main', 'content', 'wrap'))}>{article}{other() * (rng.random() < 0.3)}</div>"
    footer = pick(f"<footer>&copy; {words(1, 30)}</footer>", f"<div{named('footer', 'copyright', 'contentinfo')}><p>{words(1, 30)}</p></div>", "")
    before, after = ("".join(other() for _ in range(some(0, 3))) for _ in range(2))
    return f"<html><head><title>{words(1, 5)}</title></head><body>{before}{article}{comments() * (rng.random() < 0.3)}{after}{footer}</body></html>"


@lru_cache(maxsize=1)
def fitted_trees(pages: int = 400, seed: int = 5) -> BoostedTrees:
    """Trees fitted on made-up pages, where an element is right to keep if main text stands in it.

    Only elements whose parent is kept are learned from, as decoding asks about no others.
    """
    rng = np.random.default_rng(seed)
    rows, labels = [], []
    for _ in range(pages):
        page = read_page(made_page(rng))
        main = [False] * len(page.tags)
        for element, piece in page.pieces:
            main[element] |= piece.lstrip().startswith("x")
        for i in range(len(main) - 1, 0, -1):
            main[page.parents[i]] |= main[i]
        asked = [i for i in range(1, len(main)) if main[page.parents[i]]]
        rows.append(element_features(page)[asked])
        labels += [main[i] for i in asked]
    return boost(np.concatenate(rows), np.array(labels, float), trees=50)


def main_texts(sources: list[str], trees: BoostedTrees) -> list[str]:
    """The main text of each page, one line for each block; empty if there is none."""
    pages = [read_page(s) for s in sources]
    rows = [element_features(p) for p in pages]
    odds = np.split(trees.log_odds(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1]) if rows else []
    return [text_blocks(p, decode(p.parents, o)) for p, o in zip(pages, odds)]


def extract_main_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """``pages`` with ``text`` in place of its HTML, and ``n_chars``, the text's code points.

    A null, empty or text-free page gives an empty text. Columns named
    ``text`` or ``n_chars`` that ``pages`` has already are replaced.
    """
    trees = fitted_trees()
    kept = [f for f in pages.schema.fields if f.name not in (source, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            if batch.num_rows:
                texts = pa.array(main_texts(texts_of(batch, source), trees), pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*(f.name for f in kept), "text"])

    columns = [f"`{f.name}`" for f in kept]
    found = pages.select(*columns, f"`{source}`").mapInArrow(extract, T.StructType([*kept, T.StructField("text", T.StringType())]))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
