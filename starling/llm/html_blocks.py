"""Read an HTML page as a sequence of text blocks, and make labelled pages to learn from."""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements within a line of text. All others start and end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content is not text of the page.
SILENT = frozenset("script style template noscript svg math iframe object textarea select".split())
# A new one of these ends an open one.
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
_ATTRIBUTE_WORD = re.compile(r"[a-z]+")
_OPEN_TAG_AT_END = re.compile(r"<[!/?a-zA-Z][^<>]*\Z")


@dataclass
class Block:
    path: tuple[str, ...]   # names and class, id and role words of the elements around it
    text: str
    linked: int = 0         # characters inside links


class BlockReader(HTMLParser):
    """Collects the blocks of a page; unclosed and misplaced tags are borne."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.path: tuple[str, ...] = ()
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = False
        self.silent = ""

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(self.path, text, self.linked))
        self.parts, self.linked = [], 0

    def _close(self, tag: str) -> None:
        names = [name for name, _ in self.open]
        if tag in names:
            del self.open[len(names) - 1 - names[::-1].index(tag):]
        self.path = tuple(part for _, parts in self.open for part in parts)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent:
            return
        if tag in SILENT:
            self.silent = tag
        elif tag in INLINE:
            self.in_link = self.in_link or tag == "a"
        else:
            self.end_block()
            if tag in VOID:
                return
            if tag in CLOSED_BY_NEXT and self.open and self.open[-1][0] == tag:
                self._close(tag)
            words = {f"{name}:{word}" for name, value in attrs if name in ("class", "id", "role") and value
                     for word in _ATTRIBUTE_WORD.findall(value.lower())}
            self.open.append((tag, (tag, *sorted(w.partition(":")[2] for w in words))))
            self.path += self.open[-1][1]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in SILENT:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            self.silent = "" if tag == self.silent else self.silent
        elif tag == "a":
            self.in_link = False
        elif tag not in INLINE:
            self.end_block()
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) * self.in_link


def read_blocks(html: str | None) -> list[Block]:
    """Text blocks of a page in order, with single spaces and decoded character references.

    A tag cut off by the end of the page is left out.
    """
    if not html:
        return []
    reader = BlockReader()
    reader.feed(_OPEN_TAG_AT_END.sub("", html))
    reader.close()
    reader.end_block()
    return reader.blocks


# --- made-up pages whose main text is known ----------------------------------

# A character for private use, which no made-up word has.
MARK = "\ue000"
SYLLABLES = "ka lo mi ter an st ou bel rin da é sch ión qu ve po ham zu ne gri".split()
PHRASES = {
    "menu": ["home", "about us", "contact", "archive", "news", "sign in", "shop"],
    "footer": ["© {w} 2020", "all rights reserved", "terms of use · privacy", "© {w}.com · {s}", "imprint"],
    "notice": ["we use cookies to improve this site", "please accept our cookies", "{s}"],
    "advert": ["advertisement", "buy {w} now", "sponsored: {s}", "{s}", "{s}"],
    "form": ["subscribe to our newsletter", "your email", "search", "{s}"],
    "aside": ["related articles", "most read", "{s}", "share this", "tags: {w}"],
    "comments": ["{w} wrote: {s}", "reply", "3 comments", "{s}", "{s} {s}"],
}
WRAPPERS = {
    "menu": ["nav", "nav", "div class='menu'", "ul class='nav navigation'", "div role='navigation'", "div id='navbar'"],
    "header": ["header", "div class='header'", "div id='masthead'", "div role='banner'"],
    "footer": ["footer", "footer", "div class='footer'", "div id='site-footer'", "div role='contentinfo'"],
    "notice": ["div class='cookie notice'", "div class='banner alert'", "section id='consent'", "div role='alert'"],
    "advert": ["div class='ad'", "div class='ad'", "div class='ads sponsored'", "div id='advert'", "aside class='promo'"],
    "form": ["form", "form class='newsletter'", "div class='subscribe form'"],
    "aside": ["aside", "aside", "div class='sidebar'", "div class='related'", "div id='sidebar' class='widget'"],
    "comments": ["section class='comments'", "div id='comments'", "div class='comment list'", "ol class='commentlist'"],
}
MAIN = ["article", "article", "article", "main", "main><article", "div class='content'", "div id='content'",
        "div class='post entry'", "div class='article body'", "section class='story text'", "div role='main'", "div"]


def made_up_page(draw: random.Random) -> str:
    """A page of invented words; ``MARK`` opens every block of its main text."""
    word = lambda: "".join(draw.choices(SYLLABLES, k=draw.randint(1, 4)))
    sentence = lambda n=0: " ".join(word() for _ in range(n or draw.randint(2, 14))).capitalize() + draw.choice([".", ".", "", "!"])

    def wrap(opening: str, inside: str) -> str:
        tags = opening.split("><")
        return f"<{opening}>{inside}" + "".join(f"</{t.split()[0]}>" for t in reversed(tags))

    def other(kind: str) -> str:
        phrases = PHRASES.get(kind, PHRASES["menu"] + ["{s}"])
        lines = [draw.choice([*phrases, "{s}"]).format(w=word(), s=sentence()) for _ in range(draw.randint(1, 6))]
        if kind == "menu" or draw.random() < 0.2:
            lines = [f"<a href='/{word()}'>{draw.choice([line, word()])}</a>" for line in lines]
        tag = draw.choice(["li", "li", "div"] if kind == "menu" else ["p", "div", "span", "", "h3"])
        inside = "".join(f"<{tag}>{line}</{tag}>" if tag else line + " " for line in lines)
        return wrap(draw.choice(WRAPPERS[kind]), f"<ul>{inside}</ul>" if tag == "li" else inside)

    def main_block(tag: str) -> str:
        text = " ".join(sentence() for _ in range(draw.choice([1, 1, 2, 5, 12])))
        if draw.random() < 0.08:
            text = (draw.choice([word(), sentence(2), word() + draw.choice(["###", "!!", " |"])]) + " ") * draw.randint(2, 60)
        elif draw.random() < 0.15:
            text = sentence(1) if draw.random() < 0.5 else f"{text} <a href='/x'>{word()}</a> {sentence()}"
        if draw.random() < 0.1:
            text = f"<b>{text}<br>{MARK}{sentence()}"
        return f"<{tag}>{MARK}{text}" + (f"</{tag}>" if tag != "p" or draw.random() < 0.8 else "")

    parts = [main_block("h1")] if draw.random() < 0.8 else []
    for _ in range(draw.choice([1, 2, 4, 8, 16])):
        parts.append(main_block(draw.choice(["p"] * 9 + ["h2", "blockquote", "li", "div", "pre"])))
        if draw.random() < 0.03:
            parts += [f"<p>{MARK}{sentence(draw.randint(1, 3))}</p>"] * draw.randint(2, 40)
        if draw.random() < 0.07:
            parts.append(other(draw.choice(["advert", "aside", "form", "notice"])))
    if draw.random() < 0.2:
        parts.append(other("comments"))
    before = [other(k) for k in ("notice", "header", "menu", "advert", "form") if draw.random() < 0.5]
    after = [other(k) for k in ("comments", "aside", "advert", "form", "notice", "footer") if draw.random() < 0.45]
    draw.shuffle(before)
    body = "".join([*before, wrap(draw.choice(MAIN), "".join(parts)), *after])
    if draw.random() < 0.3:
        body = wrap(f"div class='{draw.choice(['page', 'wrapper', 'container', word()])}'", body)
    page = f"<html><head><title>{sentence()}</title></head><body>{body}</body></html>"
    return page[:draw.randrange(len(page) // 2, len(page))] if draw.random() < 0.1 else page
