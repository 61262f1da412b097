"""Find and remove passages of test items in training texts.

The items' words are held in a generalised suffix automaton. Training words are
streamed through it; at each word it knows the longest passage of any item that
ends there.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from starling.llm.text import plain_columns, with_result
from starling.session import ensure_checkpoint_dir, scratch_path

# Words are runs of digits, letters a-z and non-ASCII characters, after A-Z is
# lower-cased. Every byte of a non-ASCII character is above 0x7F, so the rule
# can be applied to the bytes of UTF-8 texts.
_IS_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]")
_FOLD = bytes(b if _IS_WORD.match(bytes([b])) else 32 for b in range(256)).lower()
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

Span = tuple[int, int]


def normal_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text under the comparison rule; none for a missing text."""
    return text.translate(_FOLD).split() if text else []


class PassageAutomaton:
    """Suffix automaton over the words of all items.

    A passage is ``window`` consecutive words of an item, or a whole item that
    has fewer. Its size is in proportion to the number of item words.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        listed = [(name, words) for name, words in items if words]
        for _, words in listed:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.words = frozenset(self.next[0])
        # Items by the state of a passage; shorter passages also keep their length.
        self.full: dict[int, set[str]] = {}
        self.short: dict[int, dict[int, set[str]]] = {}
        for name, words in listed:
            for end, (state, matched) in enumerate(self._walk(words), 1):
                if matched >= window:
                    self.full.setdefault(self._cut(state), set()).add(name)
                elif end == len(words):
                    self.short.setdefault(state, {}).setdefault(end, set()).add(name)
        self.shortest = min((len(words) for _, words in listed), default=window)
        self.run = re.compile(b"\x01{%d,}" % min(window, self.shortest))

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None
        if known is None:
            new = self._state(self.length[last] + 1, {})
            while last >= 0 and word not in self.next[last]:
                self.next[last][word] = new
                last = self.link[last]
            if last < 0:
                self.link[new] = 0
                return new
            known = self.next[last][word]
            if self.length[known] == self.length[last] + 1:
                self.link[new] = known
                return new
        copy = self._state(self.length[last] + 1, dict(self.next[known]))
        self.link[copy], self.link[known] = self.link[known], copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        if new is None:
            return copy
        self.link[new] = copy
        return new

    def _state(self, length: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(-1)
        self.length.append(length)
        return len(self.next) - 1

    def _walk(self, words: Iterable[bytes]) -> Iterator[tuple[int, int]]:
        """State and length of the longest item passage that ends at each word."""
        state = matched = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            yield state, matched

    def _cut(self, state: int) -> int:
        """The state of the last ``window`` words of a match at ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def find(self, words: list[bytes]) -> tuple[list[Span], set[str]]:
        """Spans of words inside item passages, in order and apart, and the items."""
        spans: list[list[int]] = []
        items: set[str] = set()
        # A passage lies within a run of words that items use.
        for run in self.run.finditer(bytes(map(self.words.__contains__, words))):
            for at, (state, matched) in enumerate(self._walk(words[run.start():run.end()]), run.start() + 1):
                size = 0
                if matched >= self.window:
                    size = self.window
                    items |= self.full[self._cut(state)]
                if self.short:
                    part = state
                    while part > 0:
                        for length, names in self.short.get(part, {}).items():
                            if length <= matched:
                                size = max(size, length)
                                items |= names
                        part = self.link[part]
                if size:
                    start = at - size
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append([start, at])
        return [(a, b) for a, b in spans], items


def _automata(items: DataFrame, item_id: str, text: str, window: int, block_words: int) -> Iterator[Broadcast]:
    """Broadcast automata that together hold every item, each of about ``block_words`` words."""
    spark = items.sparkSession
    rows = items.select(F.col(item_id).cast("string").alias("name"), F.col(text).cast("binary").alias("text"))
    # At least every second byte of a text is a word's.
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // (2 * block_words)
    for block in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        yield spark.sparkContext.broadcast(PassageAutomaton(
            (("" if row.name is None else row.name, normal_words(row.text)) for row in part.toLocalIterator()), window))


_FOUND = "struct<n_words:long,spans:array<struct<start:int,end:int>>,items:array<string>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_ARROW_FOUND = pa.struct([("n_words", pa.int64()), ("spans", _SPANS), ("items", pa.list_(pa.string()))])


def _searched(rows: DataFrame, text: str, automaton: Broadcast) -> DataFrame:
    """Add ``found``: what one automaton finds in each text."""
    def search(texts: pa.Array) -> Iterator[dict]:
        for words in map(normal_words, texts.cast(pa.binary()).to_pylist()):
            spans, items = automaton.value.find(words)
            yield {"n_words": len(words), "spans": _written(spans), "items": sorted(items)}

    return with_result(rows, text, lambda texts: list(search(texts)), "found", _FOUND, _ARROW_FOUND)


def _contaminated(texts: DataFrame, text: str, automata: list[Broadcast]) -> DataFrame:
    """``digest``, ``spans`` and ``items`` of each distinct text in which any automaton finds a passage.

    The texts are read once for each automaton, one after the other, so a task holds
    one at a time. What is written is only what was found.
    """
    spark = texts.sparkSession
    path = scratch_path(spark, "passages")
    for automaton in automata:
        (_searched(texts.select(text), text, automaton).filter("size(found.spans) > 0")
         .select(F.md5(text).alias("digest"), "found.spans", "found.items").write.mode("append").parquet(path))
        automaton.unpersist()
    # A text has one row at most from each automaton, once its copies are set aside.
    found = (spark.read.schema("digest string, spans array<struct<start:int,end:int>>, items array<string>").parquet(path)
             .groupBy("digest").agg(F.flatten(F.collect_set("spans")).alias("all"), F.array_sort(F.array_distinct(
                 F.flatten(F.collect_set("items")))).alias("items")))
    return with_result(found, "all", lambda rows: [_written(_merge(_pairs(spans))) for spans in rows.to_pylist()],
                       "spans", "array<struct<start:int,end:int>>", _SPANS).drop("all")


def find_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = 10,
                  block_words: int = 200_000) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``spans`` and ``items``.

    ``spans`` holds the starts and ends (in words, ends excluded) of the passages
    shared with test items, ``items`` the sorted ids, as text, of items they
    are from. Missing and empty texts have no words. Items without words match
    nothing; items under one id count once, and a missing id is written as "".
    Every document row gives a row. Items of more than ``block_words`` words in
    all are searched block by block, each in a pass of its own over the documents,
    so memory and the number of Python workers stay the same.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    automata = list(_automata(items, item_id, item_text, window, block_words))
    if len(automata) == 1:
        return _searched(rows, "text", automata[0]).select("doc_id", "found.*")
    words = F.coalesce(F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")), F.lit(0)).cast("long")
    return (rows.select("doc_id", words.alias("n_words"), F.md5("text").alias("digest"))
            .join(_contaminated(rows, "text", automata), "digest", "left")
            .select("doc_id", "n_words", F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def _written(spans: list[Span]) -> list[dict[str, int]]:
    return [{"start": start, "end": end} for start, end in spans]


def _pairs(spans: Iterable[dict[str, int]]) -> list[Span]:
    return [(s["start"], s["end"]) for s in spans]


def _merge(spans: list[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def cut_spans(text: str | None, spans: list[Span], max_coverage: float) -> tuple[bool, str | None]:
    """Whether to keep a text, and the text without the words in ``spans`` and what stands between them.

    A text is not kept if the spans hold more than ``max_coverage`` of its words.
    """
    if not spans:
        return True, text
    raw = text.encode()
    places = [m.span() for m in _WORD.finditer(raw)]
    if sum(b - a for a, b in spans) > max_coverage * len(places):
        return False, None
    parts, at = [], 0
    for start, end in spans:
        parts.append(raw[at:places[start][0]])
        at = places[end - 1][1]
    return True, (b"".join(parts) + raw[at:]).decode()


def without_passages(text: str | None, automaton: PassageAutomaton, max_coverage: float) -> tuple[bool, str | None]:
    """Whether to keep a text, and the text without passages of the automaton's items."""
    kept = True
    while kept and (spans := automaton.find(normal_words(text and text.encode()))[0]):
        kept, text = cut_spans(text, spans, max_coverage)
        max_coverage = 1
    return kept, text


def remove_passages(docs: DataFrame, items: DataFrame, text: str = "text", length: str | None = "n_chars",
                    item_id: str = "item_id", item_text: str = "text", window: int = 10,
                    max_coverage: float = 0.5, block_words: int = 200_000) -> DataFrame:
    """Cut passages of ``window`` or more words shared with test items out of the documents.

    Documents of which passages hold more than ``max_coverage`` go whole. The
    cut is repeated until no passage is left, so joined ends cannot form one.
    Other documents and columns stay as they are; column ``length``, if there,
    becomes the cut text's number of characters.

    Items of more than ``block_words`` words in all are searched block by block. A
    text is judged and cut by what all blocks found in it, and then searched again.
    """
    rows, text = plain_columns(docs, text)
    size = f"c{docs.columns.index(length)}" if length in docs.columns else None
    automata = list(_automata(items, item_id, item_text, window, block_words))

    def rewritten(rows: DataFrame, read: str, cut: Callable[[pa.Array], list[tuple[bool, str | None]]]) -> DataFrame:
        """``rows`` that are kept, with their new texts."""
        result = with_result(rows, read, lambda column: [{"kept": kept, "text": new} for kept, new in cut(column)],
                             "result", "struct<kept:boolean,text:string>", pa.struct([("kept", pa.bool_()), ("text", pa.string())]))
        new = {text: F.col("result.text")}
        if size:
            changed = F.col("result.text") != F.col(text)
            new[size] = F.when(changed, F.length("result.text").cast(rows.schema[size].dataType)).otherwise(F.col(size))
        return result.filter("result.kept").withColumns(new).select(*names)

    names = rows.columns
    if len(automata) == 1:
        only = automata[0]
        return rewritten(rows, text, lambda texts: [without_passages(t, only.value, max_coverage) for t in texts.to_pylist()]) \
            .toDF(*docs.columns)
    ensure_checkpoint_dir(docs.sparkSession)
    done, left, most = [], rows, max_coverage
    while not done or not left.isEmpty():
        found = left.withColumn("digest", F.md5(text)).join(_contaminated(left, text, automata).drop("items"), "digest", "left")
        done.append(found.filter("spans IS NULL").select(*names))
        left = rewritten(found.filter("spans IS NOT NULL").withColumn("both", F.struct(F.col(text).alias("text"), "spans")), "both",
                         lambda both, most=most: [cut_spans(x["text"], _pairs(x["spans"]), most) for x in both.to_pylist()]).checkpoint()
        most = 1
    return reduce(DataFrame.union, done).toDF(*docs.columns)
