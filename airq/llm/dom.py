"""A page's elements and text, read leniently from HTML."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

#: A comment, or a tag whose quoted attributes may hold ">"; a tag with an unclosed quote ends at its first ">". One cut off by the page's end is no text.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>|</?[a-zA-Z!?][^>]*\Z", re.S)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
HIDDEN = set("script style noscript template textarea svg iframe title".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that end an open one of the kinds named.
ENDS = {tag: {"p"} for tag in "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()}
ENDS |= {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
#: Elements that an open one of another kind isn't ended through.
WALLS = set("html body table td th ul ol dl div section article aside nav main header footer form".split())


@dataclass
class Page:
    """Elements in page order; ``parents`` are earlier ones. ``pieces`` are texts with the element that each stands in."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    names: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    pieces: list[tuple[int, str]] = field(default_factory=list)


def read_page(source: str) -> Page:
    """Read a whole page. Inline elements are part of the block that they stand in, except links.

    Missing end tags are supplied as browsers do in plain cases, and stray
    ones are passed over. An inline element that isn't text-like ends no
    block; a block's start or end is noted as an empty piece.
    """
    page, open_, at = Page(), [0], 0
    while at < len(source):
        m = MARKUP.search(source, at)
        text = source[at : m.start() if m else len(source)]
        if text:
            page.pieces.append((open_[-1], text))
        if not m:
            break
        at = m.end()
        closing, tag, rest = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            for i in range(len(open_) - 1, 0, -1):
                if page.tags[open_[i]] == tag:
                    del open_[i:]
                    break
            page.pieces.append((open_[-1], " " if tag in INLINE and tag == "br" else "" if tag in INLINE else "\n"))
        elif tag in HIDDEN:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif tag in INLINE and tag != "a":
            if tag == "br":
                page.pieces.append((open_[-1], " "))
        elif tag not in VOID or tag == "hr":
            for i in range(len(open_) - 1, 0, -1):
                if (here := page.tags[open_[i]]) in ENDS.get(tag, ()):
                    del open_[i:]
                    break
                if here in WALLS:
                    break
            if tag != "a":
                page.pieces.append((open_[-1], "\n"))
            if tag not in ("html", "hr"):
                page.tags.append(tag)
                page.names.append(" ".join(n.strip("\"'") for n in NAMES.findall(rest)).lower() if "=" in rest else "")
                page.parents.append(open_[-1])
                open_.append(len(page.tags) - 1)
    return page


def text_blocks(page: Page, kept) -> str:
    """The text of the elements for which ``kept`` holds: one line for each block, white space made single."""
    lines, line = [], []
    for element, piece in [*page.pieces, (0, "\n")]:
        if piece == "\n":
            if text := " ".join(html.unescape("".join(line)).split()):
                lines.append(text)
            line = []
        elif kept[element]:
            line.append(piece)
    return "\n".join(lines)
