"""Main text of web pages by a recurrent network that labels every text block.

A bidirectional LSTM reads a page's blocks in order, each as hashed vectors of
its tag path and its words, so every decision rests on the whole page.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from starling.llm.html_blocks import MARK, Block, made_up_page, read_blocks

PATH_SIZE, WORD_SIZE = 256, 24
INPUTS = PATH_SIZE + WORD_SIZE + 4
HIDDEN = 16
TRAINING_PAGES = 3000
PASSES = 6
BATCH = 25
# Blocks that the network reads at a time, counting the padding of shorter pages.
MOST_BLOCKS = 20_000


@lru_cache(maxsize=20_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Hashed elements of a path; the innermost ones also on their own."""
    vector = np.zeros(PATH_SIZE, np.float32)
    for part in path:
        vector[crc32(part.encode()) % PATH_SIZE] = 1
    for part in path[-1:]:
        vector[crc32(b"last " + part.encode()) % PATH_SIZE] = 1
    return vector


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: tag path, words, length, share of links, and place on the page."""
    rows = np.zeros((len(blocks), INPUTS), np.float32)
    for k, (row, block) in enumerate(zip(rows, blocks)):
        words = block.text.lower().split()
        distinct = set(words)
        row[:PATH_SIZE] = _path_vector(block.path)
        row[PATH_SIZE:-4] = (np.bincount([crc32(w.encode()) % WORD_SIZE for w in distinct], minlength=WORD_SIZE)
                                   / (len(distinct) + 4))
        row[-4:] = np.log1p(len(words)) / 4, block.linked / len(block.text), k / len(blocks), 1
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(x: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of an LSTM over ``x`` (steps, pages, inputs), and what its slopes need."""
    hidden = cell = np.zeros((x.shape[1], HIDDEN), np.float32)
    states, kept = [], []
    fed = x @ weights[:INPUTS]
    for step in range(len(x)):
        gates = fed[step] + hidden @ weights[INPUTS:]
        take, keep, show = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
        new = np.tanh(gates[:, 3 * HIDDEN:])
        before, cell = cell, take * new + keep * cell
        kept.append((hidden, before, take, keep, show, new, np.tanh(cell)))
        hidden = show * kept[-1][-1]
        states.append(hidden)
    return np.array(states), kept


def _slopes(x: np.ndarray, weights: np.ndarray, kept: list, wanted: np.ndarray) -> np.ndarray:
    """Slope of the loss in the weights, from its slope in the hidden states."""
    back_hidden = back_cell = np.zeros((x.shape[1], HIDDEN), np.float32)
    total = np.zeros_like(weights)
    for step in range(len(x) - 1, -1, -1):
        hidden, before, take, keep, show, new, shown = kept[step]
        back_hidden = back_hidden + wanted[step]
        back_cell = back_cell + back_hidden * show * (1 - shown ** 2)
        gates = np.concatenate([back_cell * new * take * (1 - take), back_cell * before * keep * (1 - keep),
                                back_hidden * shown * show * (1 - show), back_cell * take * (1 - new ** 2)], axis=1)
        total[:INPUTS] += x[step].T @ gates
        total[INPUTS:] += hidden.T @ gates
        back_hidden, back_cell = gates @ weights[INPUTS:].T, back_cell * keep
    return total


class BlockLabeller:
    """Bidirectional LSTM with one output per block: the probability that it is main text."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.weights = [draw.normal(0, 0.15, shape).astype(np.float32) for shape in
                        ((INPUTS + HIDDEN, 4 * HIDDEN), (INPUTS + HIDDEN, 4 * HIDDEN), (2 * HIDDEN + 1,))]

    @staticmethod
    def _arrange(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pages side by side, padded at the end; each page's steps in reverse; which steps are real."""
        lengths = np.array([len(p) for p in pages])
        x = np.zeros((lengths.max(), len(pages), INPUTS), np.float32)
        for k, page in enumerate(pages):
            x[:len(page), k] = page
        step = np.arange(len(x))[:, None]
        real = step < lengths
        return x, np.where(real, lengths - 1 - step, step), real

    def _forward(self, x: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        across = np.arange(x.shape[1])
        ahead, kept_ahead = _read(x, self.weights[0])
        back, kept_back = _read(x[turned, across], self.weights[1])
        states = np.concatenate([ahead, back[turned, across]], axis=2)
        return _sigmoid(states @ self.weights[2][:-1] + self.weights[2][-1]), states, kept_ahead, kept_back

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Probabilities for the blocks of each page."""
        found = [np.zeros(0, np.float32)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        while order:
            # The longest page that is left, and as many shorter ones as the bound allows.
            some = order[-max(1, MOST_BLOCKS // len(pages[order[-1]])):]
            del order[-len(some):]
            x, turned, _ = self._arrange([pages[k] for k in some])
            out = self._forward(x, turned)[0]
            for at, k in enumerate(some):
                found[k] = out[:len(pages[k]), at]
        return found

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], passes: int = PASSES, seed: int = 4) -> None:
        """Adam on the mean log-loss of blocks."""
        draw = np.random.default_rng(seed)
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        steps = passes * -(-len(pages) // BATCH)
        done = 0
        for _ in range(passes):
            order = draw.permutation(len(pages))
            for at in range(0, len(order), BATCH):
                some = order[at:at + BATCH]
                x, turned, real = self._arrange([pages[k] for k in some])
                y = np.zeros(real.shape, np.float32)
                for column, k in enumerate(some):
                    y[:len(labels[k]), column] = labels[k]
                out, states, kept_ahead, kept_back = self._forward(x, turned)
                slope = np.where(real, out - y, 0) / real.sum()
                across = np.arange(len(some))
                wanted = slope[..., None] * self.weights[2][:-1]
                slopes = [_slopes(x, self.weights[0], kept_ahead, wanted[..., :HIDDEN]),
                          _slopes(x[turned, across], self.weights[1], kept_back, wanted[turned, across][..., HIDDEN:]),
                          np.append((states * slope[..., None]).sum((0, 1)), slope.sum()).astype(np.float32)]
                done += 1
                rate = 0.012 * (1 - done / (steps + 1))
                for w, g, a, b in zip(self.weights, slopes, first, second):
                    a += 0.1 * (g - a)
                    b += 0.01 * (g * g - b)
                    w -= rate * (a / (1 - 0.9 ** done)) / (np.sqrt(b / (1 - 0.99 ** done)) + 1e-8)


def labelled_pages(count: int, seed: int) -> tuple[list[list[Block]], list[np.ndarray]]:
    """Blocks of made-up pages, and 1 for each block of main text."""
    draw = random.Random(seed)
    pages = [blocks for blocks in (read_blocks(made_up_page(draw)) for _ in range(count)) if blocks]
    labels = [np.array([MARK in b.text for b in blocks], np.float32) for blocks in pages]
    for blocks in pages:
        for block in blocks:
            block.text = block.text.replace(MARK, "") or "."
    return pages, labels


@lru_cache(maxsize=1)
def trained_labeller() -> BlockLabeller:
    pages, labels = labelled_pages(TRAINING_PAGES, seed=11)
    labeller = BlockLabeller()
    labeller.train([block_vectors(p) for p in pages], labels)
    return labeller


def main_texts(labeller: BlockLabeller, htmls: list[str | None]) -> list[str]:
    """Blocks labelled as main text, in page order, joined by single spaces."""
    pages = [read_blocks(html) for html in htmls]
    labels = labeller.label([block_vectors(blocks) for blocks in pages])
    return [" ".join(b.text for b, p in zip(blocks, found) if p >= 0.5) for blocks, found in zip(pages, labels)]


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    A missing or empty page has an empty text, as has one without main text.
    Repeated rows each return a row; other columns are not read.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trained_labeller())

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                yield part[["page_id", "url"]].assign(text=main_texts(shared.value, part["html"].tolist()))

    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    schema = rows.select("page_id", "url", F.col("html").alias("text")).schema
    return rows.mapInPandas(extract, schema).withColumn("n_chars", F.length("text").cast("long"))
