"""Find personal data in texts: by fixed patterns, and by a conditional random field for what has no fixed form."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# Kinds that patterns find, and that the model adds; spans that start together stand in this order.
PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = PATTERN_KINDS + ("account", "identity", "secret")
Span = tuple[int, int, str]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Runs are taken whole and start only where a run does, so each character is read a few times at most.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield start, done, "email"
        at = text.find("@", found.end() if found else at + 1)


def _is_byte(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) <= 3 and int(number or 0) <= 255


def _is_card(number: str) -> bool:
    """Whether 14 to 19 digits pass the Luhn check."""
    digits = [int(c) for c in number if c not in " -"] if len(number) < 40 else []
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return 14 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Start, end and kind of what the patterns find, in order. Matches of one kind don't overlap."""
    found = list(_emails(text))
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
    found += [(*m.span(), "card") for m in _CARD.finditer(text) if m.end() - m.start() >= 14 and _is_card(m[0])]
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return _sorted(found)


def _sorted(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


# Texts with their personal data marked, to learn from. All of it is made up; numbers stand for any of the same form.
EXAMPLES = """
call me on [phone 555-0142] after six
her phone is [phone 212-555-0143] at work
phone [phone (212) 555-0143] or write
mobile [phone 212.555.0187] day and night
tel [phone 030 5550 1234] in the office
telefon [phone 0171 5550123] ab acht
tél [phone 06 55 50 12 34] le soir
teléfono [phone 91 555 01 23] por la tarde
fax [phone 020 7946 0123] is broken
ring [phone 020 7946 0958] and ask
numéro [phone 01 55 50 98 76] merci
handy [phone 0160-5550198] bitte
pay to account [account DE89370400440532013000] today
iban [account DE89 3704 0044 0532 0130 00] bank
konto [account DE12 5001 0517 0648 4898 90] danke
compte [account FR1420041010050500013M02606] urgent
iban [account GB29NWBK60161331926819] london
cuenta [account ES9121000418450200051332] banco
social security number [identity 078-05-1120] was lost
ssn [identity 219-09-9999] on file
ssn [identity 457-55-5462] and name
passport [identity C01X00T47] expired
passport number [identity 533380006] issued
token = "[secret 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b]" in the file
token = "[secret b5bb9d8014a0f9b1d61e21e796d78dccdf1352f2]" then
token [secret 0a4d55a8d778e5022fab701977c5d840bbc486d0] works
api key = [secret 7c211433f02071597741e6ff5a8ea34789abbf43] do not share
key = "[secret sk4f9a8b7c6d5e4f3a2b1c0d9e8f]" for the service
secret = "[secret 8d969eef6ecad3c29a3a629280e686cf0c3f5d5a]" keep it
password = "[secret hunter2x9]" for the site
password [secret tr0ub4dor3] changed
mot de passe [secret s0leil2nuit] ici
passwort [secret geh31mn1s] bitte
contraseña [secret cl4v3s3creta] aquí
my number is [phone 555-0177] at home
call [phone 415-555-0119] for help
call us at [phone (617) 555-0162] before noon
phone [phone 555-0108] or come by
tel [phone 040 5550 7788] bitte
telefon [phone 089 5550177] zu hause
rufen sie [phone 0151 5550133] an
tél [phone 07 55 50 44 10] merci
appelez le [phone 06 55 50 77 21] demain
teléfono [phone 93 555 02 47] por favor
llame al [phone 655 501 234] hoy
numéro [phone 04 55 50 31 62] ou
mobile [phone 07700 900123] is best
account number [account GB82WEST12345698765432] at the bank
iban [account NL91ABNA0417164300] is mine
konto [account DE02 1203 0000 0000 2020 51] bitte
compte [account FR7630006000011234567890189] merci
ssn [identity 123-45-6789] confirmed
social security number [identity 321-54-9876] given
passport number [identity 925076473] valid
passport [identity X12345678] lost
token [secret 3f2b8c1d9e7a6f5b4c3d2e1f0a9b8c7d6e5f4a3b] is valid
token: [secret e5fa44f2b31c1fb553b6021e7360d07d5d91ff5e] again
api key [secret a1b2c3d4e5f60718293a4b5c6d7e8f90] leaked
password [secret p4ssw0rd99] is weak
password: [secret blu3sky7] again
licensed under CC BY-NC 4.0. all rights reserved
the general public license, version 3. applies
version 2.10.4 was released on 2021-03-14 at noon
on 14.03.2021 at 10:45 we met
from 1914-1918 and 1939-1945 there was war
it costs $19.99 or 1,250,000 in all
see chapter 4.2 and page 212 of the book
isbn 978-3-16-148410-0 in print
room 214 on floor 3 is free
12 34 56 78 are the numbers
10 20 30 40 50 60 lots drawn
1 2 3 4 5 6 7 8 9
sales were 1200 1350 1410 1580 over four years
table 555 1234 771 rows of data
commit 9fceb02d0ae598e95dc970b74767f19372d61af8 fixed the bug
md5 d41d8cd98f00b204e9800998ecf8427e of the file
digest e3b0c44298fc1c149afbf4c8996fb92427ae41e4 matches
the mp3 and h2o and b2b words
order 4711 of 2020-11-02 was sent
score 3-2 after 90 minutes
about 25000000 people in 2019
call 3 times before 2020
token 5 of 12 was used
the key 3 factors are these 4 points
password must have 8 characters
account 3 of 7 was closed in 2015
tel aviv has 460000 people
@anna99 and @jo wrote 3 posts
part no. 4785-221-B fits 12 models
latitude 48.8566 longitude 2.3522 north
id 8841 in the list of 9000
version 1.4 and version 2.0.1 differ
on 2019-12-31 at 23:59 it ended
from 1999 to 2004 and in 2010
it costs 4.50 or 12 euros
commit 3b18e512dba79e4c8300dd08aeb37f8e728b8dad is old
checksum 5eb63bbbe01eeed093cb22bb8f5acdc3 was wrong
page 12 and page 345 are missing
isbn 0-306-40615-2 is older
phone 12 has 256 gb
"""
_MARKED = re.compile(r"\[(\w+) ([^\]]+)\]")

# Only words with a digit or an @ can be personal data here. All others are ordinary, which cuts a text into short chains.
_BREAK = r"\s=\"'<>|,;#*$%&!\[\]{}"
_WORD = re.compile(rf"(?<![^{_BREAK}])[^{_BREAK}0-9@]*+[0-9@][^{_BREAK}]*+")
_NAMES = re.compile(r"[^\W\d_]+")
_RUNS = re.compile(r"[0-9]+|[a-z]+|[A-Z]+|[^\W\d_]+")
_LETTERS = re.compile(r"[^\W\d_]")
_NEAR = 40


def _shape(word: str, exact: bool) -> str:
    """Letters and digits of a word as classes, with the lengths of its runs if ``exact``."""
    def run(found: re.Match) -> str:
        kind = "9" if found[0][0].isdigit() else "A" if found[0][0].isupper() else "a"
        return kind + (str(min(len(found[0]), 12)) if exact else "")
    return _RUNS.sub(run, word[:200])


def _features(text: str, start: int, end: int) -> tuple[str, ...]:
    """What the model knows of a word: its shape, its size and mixture, and the words around it."""
    word = text[start:end]
    before = _NAMES.findall(text[max(0, start - _NEAR):start].lower())
    after = _NAMES.search(text[end:end + _NEAR].lower())
    mixed = len(re.findall(r"[0-9][A-Za-z]|[A-Za-z][0-9]", word[:200]))
    size = min(len(word), 40) // 4
    mixture = f"{min(mixed, 8) // 2}:{size}"
    cue = before[-1] if before else ""
    return ("all", f"exact {_shape(word, True)}", f"shape {_shape(word, False)}" if len(word) < 20 else f"long {mixture}",
            f"size {size}", f"mixed {mixture}", f"before {cue}", f"before {cue} {mixture}",
            f"earlier {before[-2] if len(before) > 1 else ''}", f"after {after[0] if after else ''}")


def _chains(text: str, taken: list[Span]) -> list[list[tuple[int, int]]]:
    """Neighbouring words that may be personal data, without those that overlap a span of ``taken``."""
    chains, last, k, reach = [], -9, 0, 0
    for found in _WORD.finditer(text):
        start, end = found.start(), found.start() + len(found[0].rstrip(".:?"))
        while k < len(taken) and taken[k][0] < end:
            reach, k = max(reach, taken[k][1]), k + 1
        if reach > start or end <= start:
            continue
        if start - last > 1 or not text[last:start].isspace():
            chains.append([])
        chains[-1].append((start, end))
        last = end
    return chains


@dataclass
class Field:
    """A linear-chain conditional random field. Labels: ordinary, then first and further word of each kind."""
    kinds: list[str]
    known: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    @classmethod
    def learn(cls, examples: Iterable[str], rounds: int = 300, rate: float = 0.3, ridge: float = 0.02) -> Field:
        """Fit to texts with marked spans, by gradient steps on the likelihood of all of them."""
        words, labels, kinds = [], [], sorted({m[1] for e in examples for m in _MARKED.finditer(e)})
        for example in examples:
            text, spans, at = "", [], 0
            for m in _MARKED.finditer(example):
                text += example[at:m.start()]
                spans.append((len(text), len(text) + len(m[2]), m[1]))
                text, at = text + m[2], m.end()
            text += example[at:]
            for chain in _chains(text, []):
                words.append([_features(text, *word) for word in chain])
                labels.append([next((1 + 2 * kinds.index(kind) + (start > a) for a, b, kind in spans if a <= start < b), 0)
                               for start, _ in chain])
        known = {name: k for k, name in enumerate(dict.fromkeys(f for chain in words for word in chain for f in word), 1)}
        n = 1 + 2 * len(kinds)
        field = cls(kinds, known, np.zeros((len(known) + 1, n)), np.zeros((n, n)))
        cells, real = field._padded(words)
        gold = np.zeros((*real.shape, n))
        for k, chain in enumerate(labels):
            gold[k, np.arange(len(chain)), chain] = 1
        pairs = np.einsum("kti,ktj->ij", gold[:, :-1], gold[:, 1:])
        seen = [np.full_like(field.weights, 1e-6), np.full_like(field.steps, 1e-6)]
        for _ in range(rounds):
            own, both = field._expected(cells, real)
            slopes = [np.zeros_like(field.weights), pairs - both - ridge * field.steps]
            np.add.at(slopes[0], cells, ((gold - own) * real[..., None])[:, :, None, :])
            slopes[0] -= ridge * field.weights
            slopes[0][0] = 0
            for values, slope, past in zip((field.weights, field.steps), slopes, seen):
                past += slope ** 2
                values += rate * slope / np.sqrt(past)
        return field

    def _padded(self, chains: list[list[tuple[str, ...]]]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the features of each word (0: unknown), and where there are words."""
        real = np.zeros((len(chains), max(map(len, chains))), bool)
        cells = np.zeros((*real.shape, len(chains[0][0])), np.int32)
        for k, chain in enumerate(chains):
            real[k, :len(chain)] = True
            cells[k, :len(chain)] = [[self.known.get(f, 0) for f in word] for word in chain]
        return cells, real

    def _allowed(self) -> np.ndarray:
        """Weights of label pairs; a further word of a kind must follow a word of that kind."""
        steps = self.steps.copy()
        for k in range(len(self.kinds)):
            others = np.setdiff1d(np.arange(len(steps)), [1 + 2 * k, 2 + 2 * k])
            steps[others, 2 + 2 * k] = -1e4
        return steps

    def _first(self) -> np.ndarray:
        """No chain starts with a further word."""
        return np.array([0.0] + [0.0, -1e4] * len(self.kinds))

    def _expected(self, cells: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each label at each word, and the expected number of each pair of neighbours."""
        given, steps = self.weights[cells].sum(2), self._allowed()
        forth, back = np.zeros_like(given), np.zeros_like(given)
        forth[:, 0] = given[:, 0] + self._first()
        for t in range(1, real.shape[1]):
            forth[:, t] = np.where(real[:, t, None], np.logaddexp.reduce(forth[:, t - 1, :, None] + steps, axis=1) + given[:, t], forth[:, t - 1])
        for t in range(real.shape[1] - 2, -1, -1):
            back[:, t] = np.where(real[:, t + 1, None], np.logaddexp.reduce(steps + (given + back)[:, t + 1, None, :], axis=2), 0)
        total = np.logaddexp.reduce(forth[:, -1], axis=1)[:, None]
        pairs = np.zeros_like(steps)
        for t in range(1, real.shape[1]):
            joint = forth[:, t - 1, :, None] + steps + (given + back)[:, t, None, :] - total[..., None]
            pairs += np.exp(joint[real[:, t]]).sum(0)
        return np.exp(forth + back - total[..., None]), pairs

    def decode(self, chains: list[list[tuple[str, ...]]], cells: int = 1 << 16) -> list[np.ndarray]:
        """The likeliest labels of each chain, by the Viterbi algorithm over many chains of like length at once."""
        order, labels, at = sorted(range(len(chains)), key=lambda k: -len(chains[k])), [np.empty(0)] * len(chains), 0
        while at < len(order):
            part = order[at:at + max(1, cells // len(chains[order[at]]))]
            at += len(part)
            for k, found in zip(part, self._best([chains[k] for k in part])):
                labels[k] = found
        return labels

    def _best(self, chains: list[list[tuple[str, ...]]]) -> Iterator[np.ndarray]:
        (cells, real), steps = self._padded(chains), self._allowed()
        given = self.weights[cells].sum(2)
        from_ = np.zeros(given.shape, np.int8)
        score = given[:, 0] + self._first()
        for t in range(1, real.shape[1]):
            ways = score[:, :, None] + steps
            stay = ~real[:, t, None]
            from_[:, t] = np.where(stay, np.arange(len(steps)), ways.argmax(1))
            score = np.where(stay, score, ways.max(1) + given[:, t])
        label, every = score.argmax(1), np.arange(len(chains))
        path = np.zeros(real.shape, np.int8)
        for t in range(real.shape[1] - 1, -1, -1):
            path[:, t] = label
            label = from_[every, t, label]
        return (row[:n] for row, n in zip(path, real.sum(1)))

    def spans(self, texts: list[str], taken: list[list[Span]]) -> list[list[Span]]:
        """Personal data in each text besides the spans already ``taken``."""
        places = [(k, chain) for k, text in enumerate(texts) for chain in _chains(text, taken[k])]
        found: list[list[Span]] = [[] for _ in texts]
        for (k, chain), labels in zip(places, self.decode([[_features(texts[k], *word) for word in chain] for k, chain in places])):
            for (start, end), label in zip(chain, labels.tolist()):
                if label % 2:
                    found[k].append((start, end, self.kinds[label // 2]))
                elif label:
                    found[k][-1] = found[k][-1][0], end, found[k][-1][2]
        return found


def find_private_data(docs: DataFrame, examples: Iterable[str] | None = None, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` for every document: ``start``, ``end``, ``kind`` and ``by_pattern`` of each find, in order.

    Places are in code points, ends excluded. Patterns find e-mail and IP
    addresses, payment cards and international telephone numbers. The model adds
    national telephone numbers, bank accounts, identity numbers and secrets such
    as passwords, where no pattern has matched. It learns from ``examples``, texts
    with spans marked like ``[phone 555-0142]``, which default to those in this module.

    Missing and empty texts have no spans. Repeated rows each give a row, and no row needs another.
    """
    marked = [line for line in (EXAMPLES.splitlines() if examples is None else examples) if line]
    shared = docs.sparkSession.sparkContext.broadcast(Field.learn(marked))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("by_pattern", pa.bool_())]))
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            fixed = [pattern_spans(t) for t in texts]
            more = shared.value.spans(texts, fixed)
            spans = [[{"start": a, "end": b, "kind": name, "by_pattern": (a, b, name) in known} for a, b, name in _sorted([*one, *other])]
                     for one, other in zip(fixed, more) for known in [set(one)]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(find, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                 "spans array<struct<start:int,end:int,kind:string,by_pattern:boolean>>")
