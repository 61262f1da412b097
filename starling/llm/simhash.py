"""Near-duplicate texts by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh64_intdigest

from starling.llm.components import connected_components
from starling.llm.text import plain_columns, with_result, words_of
from starling.session import ensure_checkpoint_dir

BITS = 64
HASH_SEED = 42
# Shingles hashed at a time, and fingerprints compared at a time in one task.
HASH_BLOCK = 1 << 16
COMPARE_BLOCK = 1000


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text over its word shingles, repeats included.

    A bit is set if more than half of the shingle hashes have it. A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = words_of(text)
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, total, HASH_BLOCK):
        block = words[at:at + HASH_BLOCK + shingle - 1]
        spans = zip(*(block[k:] for k in range(shingle))) if len(words) >= shingle else [words]
        hashes = np.fromiter((xxh64_intdigest(b" ".join(span), HASH_SEED) for span in spans), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, text: str = "text", out: str = "fingerprint",
                 shingle: int = 3) -> DataFrame:
    """``docs`` with the fingerprint of each whole text as a long in column ``out``.

    An existing column ``out`` is replaced. Texts pass through unchanged.
    """
    kept = docs.drop(out)
    rows, text = plain_columns(kept, text)
    return with_result(rows, text, lambda texts: [fingerprint(t, shingle) for t in texts.cast(pa.binary()).to_pylist()],
                       "fingerprint", "long", pa.int64()).toDF(*kept.columns, out)


def _wildcard_keys(value: Column, max_distance: int) -> Column:
    """Index keys of a fingerprint: each segment with each one of its bits left out.

    With ``max_distance // 2 + 1`` segments, two fingerprints that differ in at
    most ``max_distance`` bits have a segment where they differ in at most one,
    so they share the key that leaves this bit out.
    """
    segments = max_distance // 2 + 1
    edges = [BITS * k // segments for k in range(segments + 1)]
    keys = []
    for part, (low, high) in enumerate(zip(edges, edges[1:])):
        segment = F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << (high - low)) - 1 if high - low < 64 else -1))
        for bit in range(high - low):
            hole = ~(1 << bit) if bit < 63 else (1 << 63) - 1
            keys.append(F.struct(F.lit(part * BITS + bit).cast("short").alias("hole"),
                                 segment.bitwiseAND(F.lit(hole)).alias("rest")))
    return F.inline(F.array(*keys))


def _forest(values: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect what ``max_distance`` connects, one less than members at most."""
    left, links = np.unique(values).view(np.uint64), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            here = queue.pop()
            near = np.bitwise_count(left ^ here) <= max_distance
            found = left[near]
            links += [(int(here.view(np.int64)), int(x)) for x in found.view(np.int64)]
            queue += list(found)
            left = left[~near]
    return links


def near_links(values: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that join distinct fingerprints (column ``fingerprint``)
    into the same components as all pairs at ``max_distance`` bits or fewer.

    Keys shared by two fingerprints are checked where they are counted. Keys
    shared by more are cut into blocks, every pair of blocks is compared in a
    task of its own, and only a spanning forest of the true pairs is written,
    so a crowd of near copies never becomes a crowd of pairs.
    """
    keyed = values.select("fingerprint", _wildcard_keys(F.col("fingerprint"), max_distance))
    shared = (keyed.groupBy("hole", "rest")
              .agg(F.count(F.lit(1)).alias("members"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
              .filter("members > 1").checkpoint())
    pairs = shared.filter((F.col("members") == 2)
                          & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)).select("a", "b")

    blocks = F.ceil(F.col("members") / COMPARE_BLOCK).cast("int")
    crowded = (keyed.join(shared.filter("members > 2").select("hole", "rest", "members"), ["hole", "rest"])
               .withColumn("block", F.pmod(F.xxhash64("fingerprint"), blocks).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    groups = (crowded.groupBy("hole", "rest", F.least("block", "other").alias("low"),
                              F.greatest("block", "other").alias("high"))
              .agg(F.collect_list("fingerprint").alias("members")).select("members"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = {link for members in batch["members"] for link in _forest(np.asarray(members), max_distance)}
            yield pd.DataFrame(sorted(links), columns=["a", "b"], dtype="int64")

    return pairs.union(groups.mapInPandas(compare, "a long, b long")).distinct()


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle: int, max_distance: int) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` and ``component``, a fingerprint that names its group."""
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                          shingle=shingle).select("doc_id", "fingerprint").checkpoint()
    # A fingerprint becomes 64 index rows, so few bytes here must still be many tasks.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = marked.select("fingerprint").distinct().repartition(tasks, "fingerprint").checkpoint()
    linked = connected_components(near_links(values, max_distance))
    return (marked.join(linked, marked.fingerprint == linked.node, "left")
            .select("doc_id", "fingerprint", F.coalesce("component", "fingerprint").alias("component")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_distance: int = 3) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (long), ``component_id`` per document.

    ``component_id`` is the smallest id that links of ``max_distance`` bits or
    fewer reach, the document's own included. Missing and blank texts have
    fingerprint 0 and are linked like others. Missing ids are passed over when
    the smallest is sought. Repeated rows each return a row. An empty table
    gives an empty result; other columns are not read.
    """
    groups = _grouped(docs, doc_id, text, shingle, max_distance)
    least = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return groups.join(least, "component").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                         max_distance: int = 3) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Rows that repeat this id and fingerprint count as the same document, so one
    of them stays. Missing ids come last; a group without any id keeps one row.
    Columns and their order stay as they are.
    """
    def name(column) -> Column:
        return F.coalesce(column.cast("string"), F.lit(""))

    rows, doc_id, text = plain_columns(docs, doc_id, text)
    keepers = (_grouped(rows, doc_id, text, shingle, max_distance).groupBy("component")
               .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint")).alias("first"))
               .select(F.col("first.fingerprint").alias("_print"), name(F.col("first.doc_id")).alias("_name")))
    marked = fingerprints(rows, text, "_print", shingle).withColumn("_name", name(F.col(doc_id)))
    return (marked.join(keepers, ["_print", "_name"]).dropDuplicates(["_print", "_name"])
            .select(*rows.columns).toDF(*docs.columns))
