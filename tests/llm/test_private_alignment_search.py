"""Personal data, token alignment and ranked search, against plain versions of their rules."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starling.llm import alignment, jobs, lexical_search, private_data

ODD_TEXTS = [None, "", " ", "\n\t ", "a", "  two  spaces  ", "x\n \ny", "é ß 漢字 İ", "NUL\x00 and \x1c here", "▁ low line ▁a",
             "<|endoftext|> <s> <0x41>", "it's 's  'll", "long" * 3000, "word " * 3000, "a　b c"]


@pytest.fixture()
def folder(spark, tmp_root):
    """Lands documents (with columns whose names the operators also use) and benchmark items."""
    def land(texts, items=()):
        rows = [(k, text, "score", 1, "spans") for k, text in enumerate(texts)]
        spark.createDataFrame(rows, "doc_id long, text string, score string, rank int, links string") \
            .repartition(3).write.mode("overwrite").parquet(os.path.join(tmp_root, "documents.parquet"))
        spark.createDataFrame(list(items), "item_id long, text string").write.mode("overwrite") \
            .parquet(os.path.join(tmp_root, "benchmark.parquet"))
        return tmp_root
    return land


# --- personal data -----------------------------------------------------------

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    found = [(m.start(), list(PATTERNS).index(kind), m.end(), kind) for kind, pattern in PATTERNS.items()
             for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_patterns_match_their_plain_form():
    draw = random.Random(3)
    for _ in range(20_000):
        letters = draw.choice(["a@.b-_ 1", "0123.", "0123456789 -", "+12 ().-3", "ab@.1+ -(2)"])
        text = "".join(draw.choice(letters) for _ in range(draw.randrange(45)))
        assert private_data.pattern_spans(text) == plain_spans(text), text


# Made-up people, numbers and secrets.
PRIVATE = ["mail jo.doe@mail.example.com or +1 (212) 555-0143 now", "card 4539 1488 0343 6467 from 10.0.0.255, not 10.0.0.256",
           'say token = "0b5c7d184ff2e2aa0f2e9ad0c3f8e14cbb1fae01" twice', "her phone is 415-555-0182 at home",
           "version 3.2.1 of 2021-04-05 costs 19.99"]


def test_private_spans_report(spark, folder):
    texts = ODD_TEXTS + PRIVATE + PRIVATE[:1]
    rows = {r.doc_id: r for r in jobs.private_spans(spark, folder(texts)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        fixed = plain_spans(text)
        counts = Counter(kind for _, _, kind in fixed)
        assert [rows[k][f"n_{kind}"] for kind in PATTERNS] == [counts[kind] for kind in PATTERNS]
        written = [f"{kind}:{start}:{end}" for start, end, kind in fixed]
        assert rows[k].base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(rows[k].spans.split(",") if rows[k].spans else [])
    at = len(ODD_TEXTS)
    assert rows[at].spans == "email:5:28,phone:32:49"
    assert rows[at + 1].spans == "card:5:24,ip:30:40"
    assert rows[at + 2].spans == "secret:13:53"
    assert rows[at + 3].spans == "phone:13:25"
    assert rows[at + 4].spans == ""


def test_field_decodes_the_likeliest_labels():
    """Viterbi over a batch equals trying every labelling of each chain."""
    field = private_data.Field.learn([e for e in private_data.EXAMPLES.splitlines() if e], rounds=30)
    text = "tel 030 5550 1234 and 12 34 then token 4f5a6b7c8d"
    chains = [[private_data._features(text, *word) for word in chain] for chain in private_data._chains(text, [])]
    steps, first = field._allowed(), field._first()

    def total(chain, labels):
        given = [sum(field.weights[field.known.get(f, 0)][label] for f in word) for word, label in zip(chain, labels)]
        return first[labels[0]] + sum(given) + sum(steps[a, b] for a, b in zip(labels, labels[1:]))

    for chain, found in zip(chains, field.decode(chains)):
        every = np.ndindex(*[len(steps)] * len(chain))
        assert total(chain, found.tolist()) == pytest.approx(max(total(chain, labels) for labels in every))


def test_field_finds_forms_it_has_not_seen():
    """Learned without every fifth example, it labels most words of those right."""
    lines = [e for e in private_data.EXAMPLES.splitlines() if e]
    field = private_data.Field.learn([e for k, e in enumerate(lines) if k % 5])
    right = 0
    for line in lines[::5]:
        text = private_data._MARKED.sub(lambda m: m[2], line)
        right += [(kind, text[a:b]) for a, b, kind in field.spans([text], [[]])[0]] == private_data._MARKED.findall(line)
    assert right >= 0.7 * len(lines[::5])


# --- tokens of two tokenizers --------------------------------------------------

def plain_tokens(texts):
    """Tokens of both tokenizers for each whole text, as (id, bytes); none if a text is not given back."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters, names = alignment.byte_level_letters(), {i: name for name, i in a.get_vocab().items()}
    for text in texts:
        both = [[(i, bytes(letters[c] for c in names[i])) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids],
                [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                 for i in b.encode(text or "")]]
        same = text and all(b"".join(piece for _, piece in side) == (" " + text).encode() for side in both)
        yield both if same else [[], []]


def test_token_alignment_report(spark, folder):
    texts = ODD_TEXTS + ["the cat sat on the mat, unbelievably", "the dog sat"] * 2
    groups, links = [], []
    for a, b in plain_tokens(texts):
        ends = [dict(zip(np.cumsum([len(p) for _, p in side]).tolist(), range(1, len(side) + 1))) for side in (a, b)]
        parts, last = [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            cut = ends[0][end], ends[1][end]
            parts.append("|".join(",".join(str(i) for i, _ in side[x:y]) for side, x, y in zip((a, b), last, cut)))
            last = cut
        groups.append((len(a), len(b), parts))
        links.append([(a[ends[0][e] - 1][0], b[ends[1][e] - 1][0]) for e in sorted(ends[0].keys() & ends[1].keys())])
    counts, best = Counter(link for row in links for link in row), defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows = {r.doc_id: r for r in jobs.token_alignment(spark, folder(texts)).collect()}
    assert len(rows) == len(texts)
    for k, (n_a, n_b, parts) in enumerate(groups):
        assert (rows[k].n_a, rows[k].n_b, rows[k].n_groups, rows[k].n_links) == (n_a, n_b, len(parts), len(links[k]))
        assert rows[k].groups_sha256 == (hashlib.sha256(";".join(parts).encode()).hexdigest() if parts else "")
        assert rows[k].n_best == sum(counts[link] == best[link[1]] for link in links[k])
        assert rows[k].count_sum == sum(counts[link] for link in links[k])


def test_pieces_of_any_size_find_the_same_ends():
    draw = np.random.default_rng(5)
    for _ in range(300):
        a, b = (np.unique(draw.integers(0, 60, draw.integers(0, 40))) for _ in range(2))
        for piece in (1, 2, 7, 100):
            in_a, in_b = alignment.shared_ends(a, b, piece)
            assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()


# --- ranked search -------------------------------------------------------------

def plain_ranking(texts, items, k=20):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    terms = list(map(split, texts))
    documents, every = sum(map(bool, terms)), sum(map(len, terms))
    holding = Counter(term for row in terms for term in set(row))
    for item, text in items:
        scored = []
        for doc_id, row in enumerate(terms):
            length, times = 75 + 25 * len(row) * documents // every if every else 0, Counter(row)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * times[t] // (1000 * times[t] + 12 * length)) for t in split(text) if times[t])
            if score:
                scored.append((-score, doc_id))
        yield from ((item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1))


@pytest.mark.parametrize("block_bytes,leaf", [(1 << 18, 128), (200, 2)])
def test_item_rankings(spark, folder, block_bytes, leaf):
    draw = random.Random(9)
    words = [chr(97 + k % 26) * (1 + k // 26) for k in range(120)] + ["É", "漢", "A1"]
    texts = [" ".join(draw.choices(words, k=draw.randrange(1, 60))) for _ in range(300)]
    texts += ODD_TEXTS + texts[:1] * 40  # more equal copies than ranks
    items = [(k, " ".join(draw.choices(words, k=draw.randrange(1, 12)))) for k in range(30)] \
        + [(30, texts[0]), (31, None), (32, "..."), (33, "unknownterm")]
    root = folder(texts, items + items[:1])
    found = lexical_search.rank_documents(jobs.read_table(spark, root, "documents"), jobs.read_table(spark, root, "benchmark"),
                                          block_bytes=block_bytes, leaf=leaf)
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranking(texts, items))
    if leaf == 128:
        assert sorted(map(tuple, jobs.item_rankings(spark, root).collect())) == sorted(map(tuple, found.collect()))


def test_empty_tables(spark, folder):
    root = folder([], [])
    for job in (jobs.private_spans, jobs.token_alignment, jobs.item_rankings):
        assert job(spark, root).collect() == []
