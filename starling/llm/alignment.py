"""Align the tokens of two tokenizers over the same texts, and count which tokens go together."""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starling.session import ensure_checkpoint_dir, scratch_path

# Token ends merged in one piece, and text bytes that are aligned at a time.
PIECE = 1 << 16
SLICE_BYTES = 1 << 18
# Stretches of text whose tokens one worker remembers for each tokenizer.
CACHED = 200_000
# Neither tokenizer joins a space to what stands before it, so a text can be cut in front of a space that follows a word.
_STRETCH = re.compile(r"\s*+\S++(?:[^\S ]\s*+\S*+)*+|\s++")
# How the byte-level tokenizer cuts a text before it joins letters.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPACE = "▁"


class Tokens:
    """One tokenizer: the ids of texts, and the bytes of each id."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], pieces: list[bytes], cuts: bool):
        self.encode, self.pieces, self.cuts = encode, pieces, cuts
        self.size = np.array([len(p) for p in pieces], np.int64)
        self.known: dict[str, bytes] = {}

    def packed(self, text: str, ids: list[int]) -> bytes:
        """The ids as 32-bit integers, or one -1 if they don't give the text back."""
        same = b"".join(map(self.pieces.__getitem__, ids)) == text.encode()
        return array("i", ids if same else [-1]).tobytes()

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text. If texts can be cut, stretches that occur again are encoded once.

        Where a text is not given back unchanged, its ids hold a -1.
        """
        if not self.cuts:
            return [np.frombuffer(self.packed(text, ids), np.int32) for text, ids in zip(texts, self.encode(texts))]
        parts = [_STRETCH.findall(text) for text in texts]
        if len(self.known) > CACHED:
            self.known.clear()
        new = list({part for text in parts for part in text if part not in self.known})
        self.known.update(zip(new, map(self.packed, new, self.encode(new))))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, text)), np.int32) for text in parts]


def byte_level_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes, in order,
    for the characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level_tokens(vocabulary: bytes) -> Tokens:
    """Tokenizer of a byte-level BPE file in JSON. Special tokens are never produced: in a text they are text."""
    from tiktoken import Encoding

    file, letters = json.loads(vocabulary), byte_level_letters()
    special = {token["content"] for token in file["added_tokens"] if token["special"]}
    ranks = {bytes(letters[c] for c in name): i for name, i in file["model"]["vocab"].items() if name not in special}
    joined = [ranks[bytes(letters[c] for c in "".join(pair if isinstance(pair, list) else pair.split(" ")))]
              for pair in file["model"]["merges"]]
    if joined != sorted(joined):
        raise ValueError("the tokenizer's merges are not in the order of their ids")
    tokenizer = Encoding("a", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    return Tokens(lambda texts: map(tokenizer.encode_ordinary, texts), pieces, False)


@lru_cache(maxsize=2)
def piece_tokens(model: bytes) -> Tokens:
    """Tokenizer of a SentencePiece model that puts a space before each text. It is given texts with this space."""
    from sentencepiece import SentencePieceProcessor

    tokenizer = SentencePieceProcessor(model_proto=model)
    names = [tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size())]
    pieces = [bytes([int(name[3:-1], 16)]) if tokenizer.is_byte(i) else name.replace(_SPACE, " ").encode()
              for i, name in enumerate(names)]
    blank = [tokenizer.piece_to_id(_SPACE)]
    return Tokens(lambda texts: [ids if text != " " else blank for text, ids in
                                 zip(texts, tokenizer.encode([text[1:] for text in texts], num_threads=1))],
                  pieces, not any(_SPACE in name.lstrip(_SPACE) for name in names))


def merge_path(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> np.ndarray:
    """How many elements of sorted ``a`` are among the first 0, ``piece``, 2 * ``piece`` ... of both merged.

    Each cut is found by a binary search along its diagonal, without merging
    anything. Of equal elements, that of ``a`` comes first.
    """
    at = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(0, at - len(b)), np.minimum(at, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        # a[middle] belongs to the first part if it is no greater than the element of b that it would push out.
        first = np.zeros(len(at), bool)
        first[open_] = a[middle[open_]] <= b[at[open_] - middle[open_] - 1]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    return low


def shared_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the values that both hold; each is strictly increasing.

    The merge is cut into pieces of equal work, each of which finds its own. A
    value whose two places fall on both sides of a cut is found at the cut.
    """
    in_a = merge_path(a, b, piece)
    in_b = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b)) - in_a
    found_a, found_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for a0, a1, b0, b1 in zip(in_a, in_a[1:], in_b, in_b[1:]):
        if a0 and b0 < len(b) and a[a0 - 1] == b[b0]:
            found_a.append([a0 - 1])
            found_b.append([b0])
        if a1 > a0 and b1 > b0:
            place = np.minimum(np.searchsorted(b[b0:b1], a[a0:a1]), b1 - b0 - 1) + b0
            same = np.flatnonzero(b[place] == a[a0:a1])
            found_a.append(same + a0)
            found_b.append(place[same])
    return np.concatenate(found_a).astype(np.int64), np.concatenate(found_b).astype(np.int64)


def _digits(most: int) -> np.ndarray:
    """The decimal digits of 0 to ``most`` as bytes, filled up with zero bytes, and one free byte at the end."""
    width = len(str(most))
    return np.array([str(i).encode() for i in range(most + 1)], f"S{width + 1}").view(np.uint8).reshape(-1, width + 1)


class Aligner:
    """Groups of tokens of two tokenizers that cover the same bytes."""

    def __init__(self, a: Tokens, b: Tokens):
        self.a, self.b = a, b
        self.digits = _digits(max(len(a.pieces), len(b.pieces)))

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, bytes]]:
        """For each text: tokens of A, of B, groups, the groups' digest, and the ids of A and B that end together.

        All texts are laid end to end and merged as one. Both tokenizers end
        a token where a text ends, so no group reaches over two texts.
        """
        spaced = [" " + text if text else "" for text in texts]
        ids_a, ids_b = self.a.ids(spaced), self.b.ids(spaced)
        for k, (one, other) in enumerate(zip(ids_a, ids_b)):
            if min(one.min(initial=0), other.min(initial=0)) < 0:
                ids_a[k] = ids_b[k] = one[:0]
        a, b = np.concatenate(ids_a), np.concatenate(ids_b)
        last_a, last_b = shared_ends(np.cumsum(self.a.size[a]), np.cumsum(self.b.size[b]))
        written, places = self._write(a, b, last_a, last_b)
        links = np.column_stack([a[last_a], b[last_b]]).astype("<i4")
        ends_a, ends_b = np.cumsum([0, *map(len, ids_a)]), np.cumsum([0, *map(len, ids_b)])
        groups = np.searchsorted(last_a, ends_a)
        for k in range(len(texts)):
            n_a, n_b = int(ends_a[k + 1] - ends_a[k]), int(ends_b[k + 1] - ends_b[k])
            start, end = places[ends_a[k] + ends_b[k]], places[ends_a[k + 1] + ends_b[k + 1]]
            yield (n_a, n_b, int(groups[k + 1] - groups[k]), hashlib.sha256(written[start:end - 1]).hexdigest() if n_a else "",
                   links[groups[k]:groups[k + 1]].tobytes())

    def _write(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The groups as text, like ``1,2|3;4|5,6;``, and where each token starts in it."""
        before_b, upto_a = np.append(0, last_b + 1)[:-1], last_a + 1
        group_a = np.repeat(np.arange(len(last_a)), np.diff(last_a, prepend=-1))
        group_b = np.repeat(np.arange(len(last_b)), np.diff(last_b, prepend=-1))
        place_a, place_b = np.arange(len(a)) + before_b[group_a], np.arange(len(b)) + upto_a[group_b]
        cells = np.empty((len(a) + len(b), self.digits.shape[1]), np.uint8)
        cells[place_a], cells[place_b] = self.digits[a], self.digits[b]
        cells[:, -1] = ord(",")
        cells[place_a[last_a], -1], cells[place_b[last_b], -1] = ord("|"), ord(";")
        return cells[cells > 0], np.append(0, np.cumsum(np.count_nonzero(cells, axis=1)))


def _slices(texts: list[str | None]) -> Iterator[list[str]]:
    """Consecutive texts of about ``SLICE_BYTES`` together; a longer one is alone."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text or "") > SLICE_BYTES:
            yield part
            part, size = [], 0
        part.append(text or "")
        size += len(text or "")
    if part:
        yield part


def token_groups(docs: DataFrame, a_file: str, b_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` and ``links``.

    ``a_file`` is a byte-level BPE tokenizer in JSON, ``b_file`` a SentencePiece
    model. Both are read here and sent to the workers, so only this process
    needs the files. A group is the shortest stretch at whose end a token of A
    and one of B end. ``links`` packs the ids of these two tokens as 32-bit
    integers, A first. A text that is missing, empty, or that one tokenizer
    does not give back unchanged has no tokens and an empty digest.
    """
    with open(a_file, "rb") as a, open(b_file, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level_tokens(shared.value[0]), piece_tokens(shared.value[1]))
        for batch in batches:
            at = 0
            for part in _slices(batch["text"].to_pylist()):
                columns = zip(*aligner.align(part))
                kinds = pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(part)), *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])
                at += len(part)

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    added = "n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
    return rows.mapInArrow(align, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {added}")


def _codes(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each link as one number, A's id above B's, and how many links each row has."""
    packed = np.frombuffer(b"".join(links.to_pylist()), "<i4").reshape(-1, 2).astype(np.int64)
    return packed[:, 0] << 32 | packed[:, 1], np.array([len(x.as_buffer()) // 8 for x in links], np.int64)


def link_counts(groups: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``count``: how often two ids end together in the whole corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, n = np.unique(_codes(batch["links"])[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"a": (codes >> 32).astype(np.int32), "b": codes.astype(np.int32), "count": n})

    return (groups.select("links").mapInArrow(count, "a int, b int, count long")
            .groupBy("a", "b").agg(F.sum("count").alias("count")))


def align_tokenizers(docs: DataFrame, a_file: str | None = None, b_file: str | None = None, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Per document: the groups of ``token_groups`` and how common its links are.

    ``n_links`` links are in the text; ``n_best`` of them have the highest count
    that their token of B has with any token of A; ``count_sum`` adds up their
    counts. The files default to ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``.

    Two tokens that end together end in the same bytes, so one is an ending of
    the other. The table of counts therefore has no more rows than both
    vocabularies have bytes, at any size of the corpus, and is sent to all workers.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = os.environ.get("TOKENIZER_DIR", "")
    path = scratch_path(spark, "token-groups")
    token_groups(docs, a_file or os.path.join(folder, "byte_bpe_50k.json"), b_file or os.path.join(folder, "piece_bpe_32k.model"),
                 doc_id, text).write.option("compression", "zstd").parquet(path)
    groups = spark.read.parquet(path)
    table = link_counts(groups).toArrow()
    codes = table["a"].to_numpy().astype(np.int64) << 32 | table["b"].to_numpy()
    order, counts, b = np.argsort(codes), table["count"].to_numpy(), table["b"].to_numpy()
    best = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(best, b, counts)
    shared = spark.sparkContext.broadcast((codes[order], counts[order], (counts == best[b])[order]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = shared.value
        for batch in batches:
            codes, sizes = _codes(batch["links"])
            place = np.searchsorted(known, codes)
            ends = np.append(0, np.cumsum(sizes))
            totals = [np.append(0, np.cumsum(x[place], dtype=np.int64))[ends] for x in (best, counts)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sizes), *(pa.array(np.diff(t)) for t in totals)],
                [*batch.schema.names[:-1], "n_links", "n_best", "count_sum"])

    kept = groups.select("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")
    empty = F.lit(0).cast("long")
    schema = kept.withColumns({"n_links": empty, "n_best": empty, "count_sum": empty}).schema
    return groups.select(*kept.columns, "links").mapInArrow(judge, schema)
