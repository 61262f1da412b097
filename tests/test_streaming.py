"""Streaming jobs over small delivered files: late files, repeats, restarts.

All events are made up for the tests.
"""

from __future__ import annotations

import gzip
import json
import os
from starling.sources.raw import read_raw
from starling.streaming import windows

from tests.helpers import land, ms, play, song

_T = 1_700_000_000


def _deliver(folder: str, name: str, rows: list[dict], order: int) -> None:
    """Write one delivered log file and stamp its arrival order."""
    d = os.path.join(folder, f"log_file={name.replace('/', '%2F')}")
    os.makedirs(d, exist_ok=True)
    path = os.path.join(d, f"part-{order:05d}.json")
    with open(path, "w", encoding="utf-8") as f:
        for r in rows:
            f.write(json.dumps({k: v for k, v in r.items() if k != "log_file" and v is not None}) + "\n")
    os.utime(path, (_T + order, _T + order))


def _day(n: int) -> str:
    return f"log_data/2022/11/2022-11-{n:02d}-events.json"


DAY1 = [play(1, ms(2022, 11, 1, 10, 0), item=0), play(2, ms(2022, 11, 1, 10, 20), item=0),
        play(1, ms(2022, 11, 1, 10, 40), item=1, level="paid")]
DAY2 = [play(1, ms(2022, 11, 2, 9, 0), item=2, level="paid"),
        play(3, ms(2022, 11, 1, 10, 55), item=0),                        # late: hour of day 1
        play(3, ms(2022, 11, 1, 11, 20), item=1, page="Home")]
DAY3 = [play(2, ms(2022, 11, 3, 8, 0), item=1, level="paid"),
        play(1, ms(2022, 10, 31, 23, 59), item=9, level="free")]        # late by over a day
END = [{"ts": ms(2100, 1, 1), "userId": "", "page": "EndOfInput"}]       # closes open windows


def _all_rows():
    return DAY1 + DAY2 + DAY3


def test_plays_per_hour_with_restart_late_rows_and_repeats(spark, tmp_root):
    landing, out, ckpt = (os.path.join(tmp_root, n) for n in ("landing", "out", "ckpt"))
    _deliver(landing, _day(1), DAY1, 1)
    windows.run_report(spark, "plays_per_hour", landing, out, ckpt, max_files_per_trigger=1)
    _deliver(landing, _day(2), DAY2, 2)
    _deliver(landing, _day(2), DAY2, 3)          # the same file delivered twice
    _deliver(landing, _day(3), DAY3, 4)
    _deliver(landing, "end", END, 5)
    got = windows.run_report(spark, "plays_per_hour", landing, out, ckpt, max_files_per_trigger=1)
    hours = {r.window_start.strftime("%m-%d %H"): (r.plays, r.users) for r in got.collect()}
    assert hours == {"11-01 10": (4, 3), "11-02 09": (1, 1), "11-03 08": (1, 1),
                     "10-31 23": (1, 1)}


def test_gap_sessions_merge_late_rows(spark, tmp_root):
    landing, out, ckpt = (os.path.join(tmp_root, n) for n in ("landing", "out", "ckpt"))
    _deliver(landing, _day(1), DAY1, 1)
    _deliver(landing, _day(2), DAY2, 2)
    _deliver(landing, "end", END, 3)
    got = windows.run_report(spark, "gap_sessions", landing, out, ckpt)
    sessions = sorted((r.user_id, r.events, r.plays) for r in got.collect())
    # user 1: 10:00, 10:40 (40 min apart -> split), then the next day
    assert sessions == [(1, 1, 1), (1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 2, 1)]


def _catalog(spark, folder):
    land(spark, folder, "song_catalog", [song("SO1")])
    return read_raw(spark, folder, "song_catalog")


def test_compressed_deliveries_are_read_too(spark, tmp_root):
    landing, out, ckpt = (os.path.join(tmp_root, n) for n in ("landing", "out", "ckpt"))
    _deliver(landing, _day(1), DAY1, 1)
    os.makedirs(os.path.join(landing, "packed"))
    with gzip.open(os.path.join(landing, "packed", "day2.json.gz"), "wt", encoding="utf-8") as f:
        f.writelines(json.dumps(r) + "\n" for r in DAY2 + END)
    got = windows.run_report(spark, "plays_per_hour", landing, out, ckpt)
    assert {r.window_start.strftime("%m-%d %H"): r.plays for r in got.collect()} == {"11-01 10": 4, "11-02 09": 1}


def _deliver_compressed(landing: str, rows: list[dict]) -> None:
    os.makedirs(landing)
    with gzip.open(os.path.join(landing, "events.json.gz"), "wt", encoding="utf-8") as f:
        f.writelines(json.dumps(r) + "\n" for r in rows)


def test_sessions_from_compressed_deliveries(spark, tmp_root):
    landing, out, ckpt = (os.path.join(tmp_root, n) for n in ("landing", "out", "ckpt"))
    _deliver_compressed(landing, DAY1 + END)
    got = windows.run_report(spark, "gap_sessions", landing, out, ckpt)
    assert sorted((r.user_id, r.events) for r in got.collect()) == [(1, 1), (1, 1), (2, 1)]


def test_active_users_from_compressed_deliveries(spark, tmp_root):
    landing, out, ckpt = (os.path.join(tmp_root, n) for n in ("landing", "out", "ckpt"))
    _deliver_compressed(landing, DAY1 + END)
    got = windows.run_report(spark, "daily_active_users", landing, out, ckpt)
    assert sorted((r.level, r.active_users, r.plays) for r in got.collect()) == [("free", 2, 2), ("paid", 1, 1)]
