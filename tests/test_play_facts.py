"""Reports that need few facts of a play hold only these."""

from __future__ import annotations

from starling.plans import music_jobs
from starling.plans.star import distinct_events
from starling.sources.raw import read_raw

from tests.helpers import columns_into, land, ms, play, song


def test_plays_by_location_hold_few_columns_and_count_repeats_once(spark, tmp_root):
    at = ms(2022, 11, 1)
    land(spark, tmp_root, "activity_log", [
        play(1, at, level="free"), play(1, at, level="free", log_file="again"), play(1, at + 1, level="paid"),
        play(2, at, level="paid", location=None), play(3, at, level="free")])
    land(spark, tmp_root, "song_catalog", [song("SO1")])
    report = music_jobs.paid_plays_by_location(spark, tmp_root)
    assert {tuple(r) for r in report.collect()} == {("Town, ST", 2, 1), (None, 1, 1)}
    assert not any("userAgent" in columns or "song" in columns for columns in columns_into(report, "Aggregate"))


def test_events_are_sorted_by_time_first(spark, tmp_root):
    land(spark, tmp_root, "activity_log", [play(1, 5, log_file=f"log_data/{name}.json") for name in "ba"])
    events = distinct_events(read_raw(spark, tmp_root, "activity_log"))
    assert [r.log_file for r in events.collect()] == ["log_data/a.json"]
    plan = events._jdf.queryExecution().sparkPlan().toString()
    assert "SortAggregate(key=[ts#" in plan
