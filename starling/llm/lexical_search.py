"""Find the documents that share the most telling words with each of a set of items."""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from starling.llm.decontaminate import normal_words
from starling.session import ensure_checkpoint_dir, scratch_path

# Text bytes of the items searched in one pass over the documents.
BLOCK_BYTES = 1 << 18
# Documents of one tree, and of one of its leaves.
TREE = 4096
LEAF = 128
# Share of a sum by which rounding can change it, with room to spare: terms in a text times 2**-53 is far less.
ROUNDING = 1e-9


class Items:
    """The terms of a block of items, numbered, and how often each item has them."""

    def __init__(self, texts: Iterable[str | None]):
        self.number: dict[bytes, int] = {}
        self.terms: list[np.ndarray] = []
        self.times: list[np.ndarray] = []
        for text in texts:
            counts = Counter(normal_words(text and text.encode()))
            self.terms.append(np.array([self.number.setdefault(term, len(self.number)) for term in counts], np.int64))
            self.times.append(np.array(list(counts.values()), np.int64))

    def found(self, texts: Iterable[str | None]) -> Iterator[tuple[int, Counter]]:
        """Each text's number of terms, and the items' terms in it with their occurrences."""
        for text in texts:
            words = normal_words(text and text.encode())
            counts = Counter(map(self.number.get, words))
            del counts[None]
            yield len(words), counts


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class BallTree:
    """Sparse integer vectors, split again and again into two halves that lie apart.

    Each node knows the mean of its vectors and a radius around it that holds them
    all. Leaves are stretches of at most ``leaf`` rows.
    """

    def __init__(self, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int, leaf: int = LEAF):
        self.starts, self.terms, self.values = starts, terms, values
        self.rows = np.arange(len(starts) - 1)
        self.bounds = [(0, len(self.rows))]
        self.children: list[tuple[int, int] | None] = []
        centres, radii, level = [], [], [0]
        while level:
            order, following = np.arange(len(self.rows)), []
            for node in level:
                low, high = self.bounds[node]
                centre = np.bincount(self._terms(low, high), self._values(low, high), width) / (high - low)
                away = self._distances(low, high, centre)
                centres.append(centre)
                radii.append(away.max())
                if high - low <= leaf or not away.max():
                    self.children.append(None)
                    continue
                far = self._distances(low, high, self._vector(low + int(away.argmax()), width))
                near = self._distances(low, high, self._vector(low + int(far.argmax()), width))
                order[low:high] = low + np.argsort(near - far, kind="stable")
                middle = (low + high) // 2
                self.children.append((len(self.bounds), len(self.bounds) + 1))
                following += [len(self.bounds), len(self.bounds) + 1]
                self.bounds += [(low, middle), (middle, high)]
            level = following
            if level:
                self._reorder(order)
        self.centres, self.radii = np.array(centres), np.array(radii)

    def _terms(self, low: int, high: int) -> np.ndarray:
        return self.terms[self.starts[low]:self.starts[high]]

    def _values(self, low: int, high: int) -> np.ndarray:
        return self.values[self.starts[low]:self.starts[high]]

    def _vector(self, row: int, width: int) -> np.ndarray:
        vector = np.zeros(width)
        vector[self._terms(row, row + 1)] = self._values(row, row + 1)
        return vector

    def dots(self, low: int, high: int, vector: np.ndarray) -> np.ndarray:
        """Products of the rows with ``vector``, in its own type: exact for integers."""
        return np.add.reduceat(vector[self._terms(low, high)] * self._values(low, high), self.starts[low:high] - self.starts[low])

    def _distances(self, low: int, high: int, vector: np.ndarray) -> np.ndarray:
        """Distances of the rows from ``vector``, never less than they are."""
        own = np.add.reduceat(self._values(low, high).astype(float) ** 2, self.starts[low:high] - self.starts[low])
        lengths = own + vector @ vector
        return np.sqrt(np.maximum(lengths - 2 * self.dots(low, high, vector), 0) + ROUNDING * lengths)

    def _reorder(self, order: np.ndarray) -> None:
        sizes = np.diff(self.starts)[order]
        starts = np.append(0, np.cumsum(sizes))
        entries = np.repeat(self.starts[order] - starts[:-1], sizes) + np.arange(len(self.terms))
        self.starts, self.terms, self.values, self.rows = starts, self.terms[entries], self.values[entries], self.rows[order]

    def search(self, terms: np.ndarray, weights: np.ndarray, query: np.ndarray, least: Callable[[], int],
               offer: Callable[[np.ndarray, np.ndarray], None]) -> None:
        """Offer rows with their products, most promising nodes first.

        A node is passed over if even the largest product that its radius allows is
        below ``least()``. ``query`` holds the ``weights`` at their ``terms``, else 0.
        """
        reach = self.centres[:, terms] @ weights + np.sqrt(float(weights @ weights)) * self.radii
        reach = (reach * (1 + ROUNDING) + 1).tolist()
        open_ = [(-reach[0], 0)]
        while open_ and -open_[0][0] >= least():
            node = heapq.heappop(open_)[1]
            if self.children[node] is None:
                low, high = self.bounds[node]
                offer(self.rows[low:high], self.dots(low, high, query))
            else:
                for child in self.children[node]:
                    heapq.heappush(open_, (-reach[child], child))


class Best:
    """The ``k`` highest scores above 0 with their ids; of equal scores the smallest ids, missing ids last."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.scores, self.ids, self.missing = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)

    def add(self, scores: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids, missing = (np.concatenate(x) for x in ((self.scores, scores[good]), (self.ids, ids[good]),
                                                                (self.missing, missing[good])))
            first = np.lexsort((ids, missing, -scores))[:self.k]
            self.scores, self.ids, self.missing = scores[first], ids[first], missing[first]
            if len(first) == self.k:
                self.least = max(1, int(self.scores[-1]))


def _trees(batches: Iterator[pa.RecordBatch], items: Items, documents: int, all_terms: int, leaf: int) -> Iterator[tuple]:
    """Trees over the documents that have a term of the items, with the documents' ids."""
    ids, starts, terms, values = [], [0], [], []

    def tree() -> tuple:
        known = pa.array(ids, pa.int64())
        return (BallTree(np.array(starts), np.concatenate(terms), np.concatenate(values), len(items.number), leaf),
                known.fill_null(0).to_numpy(), known.is_null().to_numpy(zero_copy_only=False))

    for batch in batches:
        for doc_id, (n, counts) in zip(batch["doc_id"].to_pylist(), items.found(batch["text"].to_pylist())):
            if not counts:
                continue
            length = 100 - 25 + 25 * n * documents // all_terms
            times = np.fromiter(counts.values(), np.int64, len(counts))
            ids.append(doc_id)
            starts.append(starts[-1] + len(counts))
            terms.append(np.fromiter(counts.keys(), np.int64, len(counts)))
            values.append(1_000_000_000 * times // (1000 * times + 12 * length))
            if len(ids) == TREE:
                yield tree()
                ids, starts, terms, values = [], [0], [], []
    if ids:
        yield tree()


def _search_block(docs: DataFrame, block: pa.Table, k: int, leaf: int) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` for the items of one block."""
    shared = docs.sparkSession.sparkContext.broadcast((items := Items(block["text"].to_pylist()), block["item_id"].combine_chunks()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents that hold each term; under -1 those with any term at all, under -2 all terms with repeats."""
        for batch in batches:
            holding = Counter()
            for n, counts in shared.value[0].found(batch["text"].to_pylist()):
                holding.update(counts.keys())
                holding.update({-1: n > 0, -2: n})
            yield pa.RecordBatch.from_pydict({"term": pa.array(holding.keys(), pa.int64()), "n": pa.array(holding.values(), pa.int64())})

    # A row for each term of the block at most.
    totals = dict(docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    documents, all_terms = totals.get(-1, 0), totals.get(-2, 0)
    weight = np.array([term_weight(documents, totals.get(term, 0)) for term in range(len(items.number))], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, names = shared.value
        if not items.terms:
            return
        best = [Best(k) for _ in items.terms]
        query = np.zeros(len(items.number), np.int64)
        for tree, ids, missing in _trees(batches, items, documents, all_terms, leaf):
            for terms, times, found in zip(items.terms, items.times, best):
                if len(terms):
                    query[terms] = weights = times * weight[terms]
                    tree.search(terms, weights, query, lambda: found.least,
                                lambda rows, scores: found.add(scores, ids[rows], missing[rows]))
                    query[terms] = 0
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best]))),
             pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best])),
             pa.array(np.concatenate([b.ids for b in best]), mask=np.concatenate([b.missing for b in best])),
             pa.array(np.concatenate([b.scores for b in best]))], ["item_id", "item", "doc_id", "score"])

    kind = next(f for f in block.schema if f.name == "item_id").type
    name = "string" if pa.types.is_string(kind) or pa.types.is_large_string(kind) else "long"
    first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (docs.mapInArrow(search, f"item_id {name}, item long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES,
                   leaf: int = LEAF) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A score adds up, over an item's terms with repeats, the term's weight (the rarer,
    the higher) times how much of the document it makes up. Scores are whole
    numbers and exact. Of equal scores the smaller ``doc_id`` ranks first; a missing one comes last.

    All documents are compared with all items. Items are taken in blocks of about
    ``block_bytes``, each of which reads the documents twice: for the terms'
    counts, and to search trees of a few thousand documents within each task. A task
    returns its ``k`` best for each item. Repeated documents rank one after the other.
    Item rows that are equal count once; different texts under one id are
    ranked apart. Missing texts, and texts without a term, neither find nor are found.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).distinct()
    if not rows.schema["item_id"].dataType.typeName() == "string":
        rows = rows.withColumn("item_id", F.col("item_id").cast("long"))
    blocks = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    path = scratch_path(spark, "ranked-documents")
    for block in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        _search_block(docs, part, k, leaf).write.mode("append").parquet(path)
    return spark.read.parquet(path)
