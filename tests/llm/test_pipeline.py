"""All stages in a row on invented documents."""

from __future__ import annotations

import datetime as dt
import random

import corpus_pipeline
from starling.llm import decontaminate, mixing, sharding, simhash, toxicity


def test_pipeline_keeps_clean_documents_only_once_per_text(spark, tmp_path):
    draw = random.Random(1)
    text = lambda n: " ".join("".join(draw.choices(["ka", "lo", "mi", "ter", "an", "st"], k=3)) for _ in range(n))
    item = text(30)
    rows = [(k, text(80), "en", f"s{k % 3}") for k in range(300)]
    toxic = {k for k in range(0, 300, 6)}
    # Made-up insults.
    rows = [(k, t.replace(" ", " grubolo ", 2) if k in toxic else t, *r) for k, t, *r in rows]
    rows += [(1000 + k, rows[k][1] + "\n", "en", "s0") for k in range(1, 5)] + [(2000, text(60) + " " + item + " " + text(60), "en", "s1"),
                                                                                (None, None, None, None)]
    tables = {"documents": (rows, "doc_id long, text string, lang string, source string"),
              "labels": ([(k, 1, int(k in toxic)) for k in range(300)], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, item)], "item_id long, text string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
    found = {r.doc_id: r.text for r in result.collect()}
    assert not set(found) & (toxic | {1001, 1002, 1003, 1004})
    assert item not in found.get(2000, "")
    assert len(found) > 150


def test_stages_leave_other_columns_as_they_are(spark):
    """Numbers beside missing ones, far dates, nested values and names that the stages use themselves."""
    far, big = dt.datetime(9999, 12, 31, 23, 59, 59), 1152921504606846977
    names = ["_name", "big", "doc_id", "text", "meta.url", "source", "_rank", "_crc", "score", "when", "tags", "c0", "result", "digest", "size"]
    schema = ", ".join(f"`{n}` {kind}" for n, kind in zip(names, (
        "string", "long", "long", "string", "string", "string", "int", "long", "string", "timestamp_ntz", "map<string,array<long>>",
        "string", "binary", "string", "decimal(20,3)")))
    words = [" ".join(random.Random(k).choices("red blue green one two three four five six seven eight nine ten".split(), k=40)) for k in range(8)]
    rows = [(f"n{k}", big if k % 2 else None, big + k if k else None, words[k], "u", "s", k, k, "x", far if k % 3 else None,
             {"a": [1, None, big]} if k % 2 else None, None, b"\xff", "d", None) for k in range(8)]
    docs = spark.createDataFrame(rows, schema).coalesce(2)
    before = {r["_name"]: tuple(r) for r in docs.collect()}
    items = spark.createDataFrame([(1, "quite other words"), (2, "that no text has")], "item_id long, text string")
    labels = spark.createDataFrame([(big + k, k % 2) for k in range(1, 8)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    for result in (toxicity.drop_toxic(docs, model, 1.1), simhash.drop_near_duplicates(docs, max_distance=0),
                   decontaminate.remove_passages(docs, items), decontaminate.remove_passages(docs, items, block_words=1),
                   mixing.mixed_documents(docs, budget=1.0), sharding.assign_shards(docs, 3)):
        assert result.columns[:len(names)] == names
        assert {r["_name"]: tuple(r)[:len(names)] for r in result.collect()} == before
