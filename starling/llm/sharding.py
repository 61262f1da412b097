"""Cut a corpus into shards of near-equal bytes without parting equal texts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, functions as F

from starling.llm.text import plain_columns, position_in_group

ROW_BYTES = 16
# Groups are put in order by the leading bits of their text's hash; groups that
# share them are kept together. The driver holds one number for each value.
ORDER_BITS = 16


def _fits(ends: list[int], shards: int, capacity: int) -> bool:
    """Whether greedy filling needs no more than ``shards`` shards of ``capacity``."""
    at = filled = 0
    while at < len(ends) and shards:
        at = bisect_right(ends, filled + capacity, at)
        filled = ends[at - 1] if at else 0
        shards -= 1
    return at == len(ends)


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """Starts of shards 1, 2 ... in a list of ordered sizes that stay whole.

    The largest shard is as small as it can be: the smallest feasible capacity
    is found by binary search with a greedy check. Within this capacity each
    cut is set where the remaining bytes are shared most evenly.
    """
    ends = list(accumulate(sizes))
    if not ends:
        return [0] * (shards - 1)
    low, high = max(max(sizes), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _fits(ends, shards, middle) else (middle + 1, high)
    # latest[k]: the first start from which k shards of this capacity hold the rest
    earliest = [len(ends)]
    for _ in range(shards):
        end = earliest[-1]
        before = ends[end - 1] - low if end else 0
        earliest.append(0 if before <= 0 else bisect_left(ends, before) + 1)
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        filled = ends[at - 1] if at else 0
        even = filled + (ends[-1] - filled) / (left + 1)
        best = bisect_left(ends, even) + 1
        if best > 1 and even - ends[best - 2] <= ends[min(best, len(ends)) - 1] - even:
            best -= 1
        at = max(at, earliest[left], min(best, bisect_right(ends, filled + low)))
        cuts.append(at)
    return cuts


def _place(text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - ORDER_BITS).cast("int")


def row_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text (none if missing) and a fixed share for the row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within a shard).

    Equal texts share a shard, missing ones too. Existing columns of these names
    are replaced; all others stay. If one text's copies outweigh an even share,
    their shard is larger and the others share the rest. An empty table stays
    empty. Repeated rows each get a slot.
    """
    docs = docs.drop("shard", "slot")
    rows, doc_id, text = plain_columns(docs, doc_id, text)
    found = (rows.groupBy(_place(F.col(text)).alias("place")).agg(F.sum(row_bytes(F.col(text))).alias("bytes"))
             .sort("place").collect())
    cuts = cut_points([row["bytes"] for row in found], shards)
    starts = [found[cut]["place"] if cut < len(found) else 1 << ORDER_BITS for cut in cuts]
    shard = sum(((F.col("_place") >= start).cast("int") for start in starts), F.lit(0))
    placed = rows.withColumn("_place", _place(F.col(text))).withColumn("shard", shard)
    placed = placed.withColumn("_crc", F.crc32(F.col(text).cast("binary")))
    return (position_in_group(placed, ["shard"], [doc_id, "_crc"], "slot", cells=1024)
            .select(*rows.columns, "shard", "slot").toDF(*docs.columns, "shard", "slot"))
