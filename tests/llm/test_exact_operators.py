"""Operators with one right answer, against plain versions of their rules."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starling.llm import decontaminate, mixing, sharding, simhash, url_filter
from starling.llm.components import connected_components
from starling.llm.text import position_in_group, word_count

DOCS = "doc_id long, text string, lang string, source string, n_chars long, spans string, size string, component_id string"


def documents(spark, rows):
    """Documents (id, text, source) with extra columns whose names operators also use."""
    return spark.createDataFrame([(i, t, None, s, len(t) if t else 0, "x", "y", "z") for i, t, s in rows], DOCS)


# --- passages shared with test items ---------------------------------------

def plain_passages(text, items, window=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, names = split(text), set(), set()
    for name, item in items:
        item = split(item)
        size = min(window, len(item))
        for k in range(len(item) - size + 1) if size else []:
            for at in range(len(words) - size + 1):
                if words[at:at + size] == item[k:k + size]:
                    hit.update(range(at, at + size))
                    names.add(str(name))
    return len(words), hit, sorted(names)


@pytest.mark.parametrize("seed", range(30))
def test_automaton_finds_what_a_scan_finds(seed):
    draw = random.Random(seed)
    make = lambda n: " ".join(draw.choice("a b c é".split()) for _ in range(n))
    items = [(k, make(draw.choice([0, 1, 3, 4, 6, 9]))) for k in range(6)]
    automaton = decontaminate.PassageAutomaton(
        [(str(k), decontaminate.normal_words(t.encode())) for k, t in items], 4)
    for _ in range(20):
        text = make(draw.randrange(25)) + draw.choice(["", " Z. ", "-A-b!C"])
        _, hit, names = plain_passages(text, items, 4)
        spans, found = automaton.find(decontaminate.normal_words(text.encode()))
        assert {w for a, b in spans for w in range(a, b)} == hit
        assert sorted(found) == names


def test_passages_of_odd_documents(spark):
    item = "One two three four five six seven eight nine ten eleven"
    docs = documents(spark, [(1, "So: " + item.upper() + "!", "a"), (1, None, None), (None, "", "a"), (3, "short ITEM", "a"),
                             (4, "one two three four five six seven eight nine", "a"), (5, "w " * 50_000 + item, "a")])
    items = spark.createDataFrame([(7, item), (10, item), (9, "Short item"), (8, None), (6, "...")], "item_id long, text string")
    expected = [(None, 0, 0, []), (1, 0, 0, []), (1, 12, 11, ["10", "7"]), (3, 2, 2, ["9"]), (4, 9, 0, []), (5, 50_011, 11, ["10", "7"])]
    for block_words in (200_000, 5):
        found = decontaminate.find_passages(docs, items, block_words=block_words).collect()
        got = [(r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) for r in found]
        assert sorted(got, key=str) == sorted(expected, key=str)
    assert decontaminate.find_passages(docs.limit(0), items).count() == 0
    assert decontaminate.find_passages(docs, items.limit(0)).filter("size(spans) > 0").count() == 0


def test_passages_are_cut_out_and_the_rest_stays(spark):
    item = " ".join(f"w{k}" for k in range(20))
    around = " ".join(f"x{k}" for k in range(30))
    joined = " ".join(f"w{k}" for k in range(5)) + " " + item + " " + " ".join(f"w{k}" for k in range(5, 10))
    docs = documents(spark, [(1, f"{around}, {item.upper()}! {around}", "a"), (2, item, "a"), (3, None, "a"),
                             (4, f"{around}\n {around}", "a"), (5, f"{around} {joined}", "a")])
    kept = {r.doc_id: r for r in decontaminate.remove_passages(
        docs, spark.createDataFrame([(1, item)], "item_id long, text string"), max_coverage=0.6).collect()}
    assert set(kept) == {1, 3, 4, 5}
    assert kept[1].text == f"{around}, ! {around}" and kept[1].n_chars == len(kept[1].text)
    assert kept[4].text == f"{around}\n {around}" and kept[3].text is None
    assert kept[5].text.split() == around.split()


def test_items_in_many_blocks_cut_as_items_in_one(spark):
    a, b, c, x = (" ".join(f"{name}{k}" for k in range(n)) for name, n in (("a", 12), ("b", 12), ("c", 20), ("x", 16)))
    first, last = c[:c.index(" c6")], c[c.index("c6"):c.index(" c12")]
    docs = documents(spark, [(1, f"{a} {x} {b}", "a"), (2, f"{x} {x} {a}", "a"), (3, None, "a"), (4, x, "a"),
                             (5, f"{x} {x} {first} {a} {last}", "a"), (6, f"{x} {x} {first} {b} {last}", "a")])
    items = spark.createDataFrame(list(enumerate([a, b, c])), "item_id long, text string")
    for block_words in (200_000, 1):
        kept = decontaminate.remove_passages(docs, items, block_words=block_words)
        assert kept.schema == docs.schema
        assert {r.doc_id: r.text and r.text.split() for r in kept.collect()} == {
            2: f"{x} {x}".split(), 3: None, 4: x.split(), 5: f"{x} {x}".split(), 6: f"{x} {x}".split()}
        assert kept.filter("text is not null and n_chars <> length(text)").isEmpty()


# --- near duplicates --------------------------------------------------------

def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    spans = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(s.encode(), 42) for s in spans]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(names, links):
    root = {n: n for n in names}
    find = lambda n: n if root[n] == n else find(root[n])
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in names}


def test_fingerprint_follows_its_rule():
    for text in [None, "", " \n", "One", "one TWO", "a b c d É é\u00a0x a b c", "to be or not to be " * 50]:
        assert simhash.fingerprint(text and text.encode()) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("crowd", [3, 1000])
def test_links_connect_exactly_what_close_fingerprints_connect(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "COMPARE_BLOCK", crowd)
    draw = random.Random(5)
    flip = lambda v, n: v ^ sum(1 << b for b in draw.sample(range(64), n))
    values = {0, 2**64 - 1}
    for _ in range(12):
        here = draw.getrandbits(64)
        for _ in range(12):
            values.add(here)
            here = flip(here, draw.randrange(1, 6))
    centre = draw.getrandbits(64)
    values |= {flip(centre, draw.randrange(3)) for _ in range(60)}
    signed = sorted(v - 2**64 * (v >> 63) for v in values)
    near = [(a, b) for a in signed for b in signed if a < b and bin((a ^ b) % 2**64).count("1") <= 3]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    expected = plain_components(signed, near)
    assert {v: found.get(v, v) for v in signed} == expected


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("(id * 11) % 301 as a", "((id + 1) * 11) % 301 as b").union(
        spark.sql("select 1000L as a, 1000L as b union all select 2000L, 2001L"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {k: 0 for k in range(1, 301)} | {2001: 2000}


def test_near_duplicates_and_their_removal(spark):
    long = " ".join(f"word{k}" for k in range(400))
    rows = [(5, long, "a"), (3, long.upper(), "a"), (9, long + " more", "a"), (3, long.upper(), "a"), (7, None, "a"),
            (8, " ", "a"), (2, "something else", "a"), (None, "no id here", "a"), (None, "no id here", "b"), (2, "same id, other text", "a")]
    docs = documents(spark, rows)
    got = Counter((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == Counter([(5, 3), (3, 3), (9, 3), (3, 3), (7, 7), (8, 7), (2, 2), (2, 2), (None, None), (None, None)])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(3, long.upper()), (7, None), (2, "something else"), (2, "same id, other text"), (None, "no id here")])
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


# --- shards and mixtures ----------------------------------------------------

def test_cut_points_give_the_smallest_largest_shard():
    draw = random.Random(2)
    for _ in range(200):
        sizes = [draw.randrange(1, 30) for _ in range(draw.randrange(1, 12))]
        shards = draw.randrange(1, 6)
        cuts = [0, *sharding.cut_points(sizes, shards), len(sizes)]
        assert cuts == sorted(cuts) and len(cuts) == shards + 1

        def best(start, left):
            if left == 1:
                return sum(sizes[start:])
            return min(max(sum(sizes[start:end]), best(end, left - 1)) for end in range(start, len(sizes) + 1))

        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best(0, shards)
    assert sharding.cut_points([], 3) == [0, 0]


def test_shards_keep_equal_texts_together(spark):
    draw = random.Random(3)
    texts = ["é" * draw.randrange(400) + str(k) for k in range(600)] + [None, ""]
    docs = documents(spark, [(k, t, "a") for k, t in enumerate(texts)] + [(k, texts[k % 5], "b") for k in range(50)])
    rows = sharding.assign_shards(docs.withColumn("slot", F.lit("old")), 7).collect()
    assert len(rows) == len(texts) + 50
    where, slots, sizes = defaultdict(set), defaultdict(list), Counter()
    for r in rows:
        where[r.text].add(r.shard)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += len((r.text or "").encode()) + 16
    assert all(len(s) == 1 for s in where.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) == set(range(7)) and max(sizes.values()) < 1.1 * min(sizes.values())
    assert sharding.assign_shards(docs.limit(0), 7).count() == 0


def test_positions_are_gapless_in_a_hot_group(spark):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, null, id % 2) as g", "id % 900 as v")
    found = defaultdict(list)
    for r in position_in_group(rows, ["g"], ["v"], "at", cells=5).collect():
        found[r.g].append(r["at"])
    assert {g: sorted(p) for g, p in found.items()} == {g: list(range(1000)) for g in (None, 0, 1)}


def test_budget_fit_reaches_every_reachable_budget():
    draw = random.Random(4)
    for _ in range(100):
        counts = {draw.randrange(1, 12): draw.randrange(1, 4) for _ in range(4)}
        sums = {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        budget = draw.randrange(max(sums) + 5)
        taken = mixing.fit_budget(counts, budget, fit_words=10**6)
        got = sum(length * n for length, n in taken.items())
        assert got <= budget and all(0 <= n <= counts[length] for length, n in taken.items())
        # The even first share may leave a little that no length fills.
        assert budget - got < min(counts) or got == max(s for s in sums if s <= budget) or budget - got <= 2


def test_mixture_meets_targets(spark):
    draw = random.Random(6)
    rows = [(k, "w " * draw.randrange(60), source) for source, n in (("a", 300), ("b", 900), ("é", 20), (None, 300))
            for k in range(n)]
    rows += [(1, None, "a"), (None, "one two", "a"), (5, "x " * 30_000, "b")]
    docs = documents(spark, rows).drop("size")
    mixed = mixing.mix_sources(docs, word_count(F.col("text"))).collect()
    assert len(mixed) == len(rows)
    size, taken, target = Counter(), Counter(), {}
    for r in mixed:
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert target["é"] == 2 * size["é"] and target["a"] == 2 * size["a"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert target[None] == pytest.approx(3 * target["b"]) or target[None] == 2 * size[None]
    assert all(abs(taken[s] - target[s]) <= 1 for s in size)
    again = mixing.mix_sources(docs.repartition(5), word_count(F.col("text"))).collect()
    assert Counter(map(str, again)) == Counter(map(str, mixed))
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns and out.count() == sum(r.copies for r in mixed)
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


# --- URL rules ---------------------------------------------------------------

def test_globs_match_as_expressions_do():
    draw = random.Random(8)
    globs = ["".join(draw.choice(["a", "b", "/", "*", "**", "é"]) for _ in range(draw.randrange(1, 14))) for _ in range(40)]
    globs = [re.sub(r"\*{3,}", "**", g) for g in globs]
    urls = ["".join(draw.choice("ab/é") for _ in range(draw.randrange(0, 12))) for _ in range(300)] + ["a" * 5000]
    found = url_filter.GlobAutomaton(globs).match([u.encode() for u in urls])
    for g, glob in enumerate(globs):
        plain = re.compile("".join({"**": ".*", "*": "[^/]*"}.get(p, re.escape(p)) for p in re.findall(r"\*\*|\*|[^*]", glob)))
        assert [bool(plain.fullmatch(u)) for u in urls] == list(found[:, g])


def test_url_verdicts(spark):
    cases = {"https://Example.NET/en/5?x": ("example.net", "/en/5", "example.net/en/", "allow"),
             "http://a.b.example.net/EN/5": ("a.b.example.net", "/EN/5", "net/", "block"),
             "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
             "http://net#/": ("net", "", None, "allow"), "//x.net/": ("", "", None, "allow"), None: ("", "", None, "allow"),
             "x://m.org/fr/\n://b": ("m.org", "/fr/\n://b", "org/fr/", "allow"),
             "https://evil.com/a.example.net/en/": ("evil.com", "/a.example.net/en/", None, "allow"),
             "http://my-casino.com/x": ("my-casino.com", "/x", None, "block"), "http://é.com/" + "y" * 9000: ("é.com", "/" + "y" * 9000, None, "allow")}
    pages = spark.createDataFrame([(k, u, "h") for k, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages).collect()}
    assert got == dict(enumerate(cases.values()))
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_unwanted_hosts_are_blocked_by_category_with_or_without_a_path(spark):
    """Made-up hosts."""
    blocked = ["my-casino.example.com", "free-bets.example.com", "bets.example.com", "top-poker.example.com", "adult-x.example.com",
               "cheap-pills.example.com", "m.ads-track.example.com", "a.xxx"]
    allowed = ["alphabets.example.com", "better.example.com", "adult-education.example.com", "roads.example.com", "essex.example.com"]
    hosts = [(host + path, host in blocked) for host in blocked + allowed for path in ("", "/", "?q", "/en/1")]
    pages = spark.createDataFrame([(k, f"http://{u}") for k, (u, _) in enumerate(hosts)], "page_id long, url string")
    got = {hosts[r.page_id][0]: r.verdict == "block" for r in url_filter.judge_urls(pages).collect()}
    assert got == dict(hosts)
