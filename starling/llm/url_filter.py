"""Allow or block URLs by glob rules, all simulated at once in bit masks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from starling.llm.text import lower_ascii

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host, its subdomains and the paths that start with ``path``."""
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


# Verdicts by place.
HOST_RULES = (HostRule("net", "/", BLOCK), HostRule("example.net", "/en/", ALLOW),
              HostRule("example.com", "/de/", BLOCK), HostRule("org", "/fr/", ALLOW))

# What is blocked where no place rule fits. Stems tell a host anywhere in its name.
BLOCKED_STEMS = {
    "gambling": ("casino", "gambling", "sportsbook", "bet365", "jackpot", "freebets", "free-bets", "pokerstars", "onlinepoker",
                 "online-poker", "online-slots"),
    "adult": ("porn", "hentai", "xvideos", "xhamster", "camgirl", "sexcam", "sex-cam", "livesex", "adultfriend", "adult-x",
              "adult-cam", "adult-chat", "adult-dating", "adult-film", "adult-movie", "adult-sex", "adult-video"),
    "drugs": ("pills", "viagra", "cialis-", "-cialis", "buy-xanax", "buy-tramadol"),
    "spam": ("spam", "link-farm", "linkfarm", "get-rich-quick", "free-iphone", "replica-watches"),
    "malware": ("phishing", "malware-", "keygen", "warez", "cracked-software"),
    "adverts": ("doubleclick", "adserver", "ad-server", "popunder", "clickbank"),
}
# Names tell a host only as a whole part of it, between dots and hyphens.
BLOCKED_NAMES = {
    "gambling": ("bets", "betting", "bookmaker", "bookmakers", "poker", "roulette", "slots"),
    "adult": ("xxx", "nudes", "escorts", "milf"),
    "adverts": ("ads", "adclick"),
}
BLOCKED_PATHS = ("**/ads/**", "**.exe")
BLOCKED_GLOBS = (*(f"*{stem}*/**" for stems in BLOCKED_STEMS.values() for stem in stems),
                 *(f"*{before}{name}{after}/**" for names in BLOCKED_NAMES.values() for name in names
                   for before in ".-" for after in ("", ".*", "-*")), *BLOCKED_PATHS)


class GlobAutomaton:
    """Shift-And automaton over the bytes of a URL for many globs.

    ``*`` stands for any characters but ``/``, ``**`` for any. Each glob has one
    bit for every number of its literal bytes matched so far; the bits of all
    globs lie in one row of 64-bit words. A byte moves all of them with a shift,
    two masks and an or.
    """

    def __init__(self, globs: list[str]):
        sizes = [len(glob.encode().replace(b"*", b"")) + 1 for glob in globs]
        words = -(-sum(sizes) // 64) or 1
        step = np.zeros((256, words * 64), bool)
        stay = np.zeros((256, words * 64), bool)
        start = np.zeros(words * 64, bool)
        self.last, at = [], 0
        for glob, size in zip(globs, sizes):
            start[at] = True
            pattern = glob.encode()
            k = 0
            while k < len(pattern):
                if pattern[k:k + 1] == b"*":
                    wide = pattern[k:k + 2] == b"**"
                    stay[:, at] = True
                    stay[ord("/"), at] = wide
                    k += 1 + wide
                else:
                    at += 1
                    step[pattern[k], at] = True
                    k += 1
            self.last.append(at)
            at += 1
        self.step, self.stay, self.start = map(self._pack, (step, stay, start[None]))

    @staticmethod
    def _pack(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, axis=1, bitorder="little").view("<u8")

    def match(self, urls: list[bytes]) -> np.ndarray:
        """One row per URL, one column per glob: whether the whole URL fits."""
        # Longest first, so the URLs that still have bytes are always a prefix.
        order = sorted(range(len(urls)), key=lambda k: -len(urls[k]))
        lengths = np.array([len(urls[k]) for k in order], np.int64)
        data = np.frombuffer(b"".join(urls[k] for k in order), np.uint8)
        begins = np.cumsum(lengths) - lengths
        state = np.repeat(self.start, len(urls), axis=0)
        live = len(urls)
        for at in range(lengths[0] if live else 0):
            while lengths[live - 1] <= at:
                live -= 1
            byte, now = data[begins[:live] + at], state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = moved & self.step[byte] | now & self.stay[byte]
        last = np.array(self.last, np.int64)
        found = np.empty((len(urls), len(last)), bool)
        found[order] = state[:, last // 64] >> (last % 64).astype(np.uint64) & np.uint64(1)
        return found


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, page_id: str = "page_id", url: str = "url",
               rules: tuple[HostRule, ...] = HOST_RULES, blocked: tuple[str, ...] = BLOCKED_GLOBS) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` for every row.

    URLs are compared as ``.host/path``. The longest fitting host rule decides;
    of equally long ones, the first. Where none fits, ``rule`` is missing and a
    URL is blocked if one of ``blocked`` fits it, with an empty path read as ``/``.
    A missing URL, or one without ``://``, has an empty host and path and is
    allowed. Other columns are not read.
    """
    places, unwanted = GlobAutomaton([rule.glob for rule in rules]), GlobAutomaton(list(blocked))
    ranked = sorted(range(len(rules)), key=lambda k: -len(rules[k].name))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            urls = list(zip(batch["host"], batch["path"]))
            found = places.match([f".{h}{p}".encode() for h, p in urls])
            bad = unwanted.match([f".{h}{p or '/'}".encode() for h, p in urls]).any(axis=1)
            best = [next((k for k in ranked if row[k]), None) for row in found]
            yield batch.assign(
                rule=[None if k is None else rules[k].name for k in best],
                verdict=[rules[k].verdict if k is not None else BLOCK if b else ALLOW for k, b in zip(best, bad)])

    parts = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"),
                         url_path(F.col(url)).alias("path"))
    schema = parts.withColumn("rule", F.lit("").cast("string")).withColumn("verdict", F.lit("")).schema
    for field in schema:
        field.nullable = True
    return parts.mapInPandas(judge, schema)
