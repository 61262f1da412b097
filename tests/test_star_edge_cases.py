"""Star-schema rules on small hand-built logs and catalogs (all rows made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starling.operators.quality import Check, QualityGateFailed, run_suite
from starling.plans import music_jobs, music_reports, serving, star, star_jobs
from starling.sources.raw import read_raw

from tests.helpers import land, ms, play, song


def _fact(spark, root):
    return star.fact_songplays(read_raw(spark, root, "activity_log"),
                               read_raw(spark, root, "song_catalog"))


def test_user_level_comes_from_newest_play_whatever_the_file_order(spark, tmp_root):
    land(spark, tmp_root, "activity_log", [
        play(1, ms(2022, 11, 3), level="free", log_file="log_data/2022/11/2022-11-05-events.json"),
        play(1, ms(2022, 11, 1), level="free", log_file="log_data/2022/11/2022-11-01-events.json"),
        play(1, ms(2022, 11, 2), level="paid", log_file="log_data/2022/11/2022-11-02-events.json"),
        play(2, ms(2022, 11, 3), level="paid"),  # shares user 1's newest ts
    ])
    users = {r.user_id: r.level for r in music_jobs.dim_users(spark, tmp_root).collect()}
    assert users == {1: "free", 2: "paid"}
    changes = music_jobs.level_change_events(spark, tmp_root).orderBy("change_time").collect()
    assert [(c.from_level, c.to_level) for c in changes] == [("free", "paid"), ("paid", "free")]


def test_time_rows_keep_milliseconds_and_number_sunday_one(spark, tmp_root):
    land(spark, tmp_root, "activity_log", [
        play(1, ms(2018, 11, 25, 10, 0, 0, 1)), play(1, ms(2018, 11, 25, 10, 0, 0, 2), item=1),
        play(1, ms(2018, 12, 31, 23, 59, 59), item=2),
        play(1, None, item=3),
    ])
    t = music_jobs.dim_time(spark, tmp_root).orderBy("start_time").collect()
    assert len(t) == 3
    assert t[0].weekday == 1 and t[0].start_time == dt.datetime(2018, 11, 25, 10, 0, 0, 1000)
    assert t[2].week == 1 and t[2].year == 2018


def test_fact_matching_rules(spark, tmp_root):
    land(spark, tmp_root, "song_catalog", [
        song("SO2", title="T", artist_name="A", duration=200.1, artist_id="AR2"),
        song("SO1", title="T", artist_name="A", duration=200.1, artist_id="AR1"),
        song("SO3", title="U", artist_name="A", duration=100.0, artist_id="AR1"),
    ])
    land(spark, tmp_root, "activity_log", [
        play(1, ms(2022, 11, 1, 1), song="T", artist="A", length=200.1),          # two matches
        play(1, ms(2022, 11, 1, 1), item=1, song="T", artist="A", length=200.4),  # length off
        play(2, ms(2022, 11, 1, 2), song="t", artist="A", length=200.1),          # case differs
        play(3, ms(2022, 11, 1, 3), song="U", artist="A", length=100.0, userId=""),
        play(3, ms(2022, 11, 1, 3), song="U", artist="A", length=100.0, userId="",
             log_file="log_data/2022/11/2022-11-02-events.json"),                 # delivered twice
    ])
    fact = _fact(spark, tmp_root).collect()
    assert len(fact) == 4
    assert len({r.songplay_id for r in fact}) == 4
    by_song = {(r.song_id, r.artist_id) for r in fact}
    assert ("SO1", "AR1") in by_song and ("SO3", "AR1") in by_song and (None, None) in by_song
    assert [r.user_id for r in fact if r.song_id == "SO3"] == [None]
    again = {r.songplay_id for r in _fact(spark, tmp_root).collect()}
    assert again == {r.songplay_id for r in fact}


def test_artist_with_two_locations_is_one_row_and_does_not_inflate_counts(spark, tmp_root):
    land(spark, tmp_root, "song_catalog", [
        song("SO1", title="T", artist_id="AR1", artist_location="North"),
        song("SO2", title="V", artist_id="AR1", artist_location="South"),
    ])
    land(spark, tmp_root, "activity_log", [play(1, ms(2022, 11, 1), song="T")])
    artists = music_jobs.dim_artists(spark, tmp_root).collect()
    assert [(a.artist_id, a.location) for a in artists] == [("AR1", "North")]
    top = music_jobs.top_songs(spark, tmp_root).collect()
    assert [(r.song_id, r.number_of_plays) for r in top] == [("SO1", 1)]


def test_top_k_ties_go_to_smaller_id_and_paid_users_count_free_plays(spark, tmp_root):
    land(spark, tmp_root, "song_catalog", [song("SO1", title="A1"), song("SO2", title="A2"),
                                           song("SO3", title="A3")])
    land(spark, tmp_root, "activity_log", [
        play(1, ms(2022, 11, 1, 1), song="A2", level="free", location="X"),
        play(1, ms(2022, 11, 1, 2), item=1, song="A1", level="paid", location="Y"),
        play(2, ms(2022, 11, 1, 3), song="A3", level="free", location="X"),
        play(2, ms(2022, 11, 1, 4), item=1, song="nope", level="free", location="X"),
    ])
    fact = _fact(spark, tmp_root)
    catalog = read_raw(spark, tmp_root, "song_catalog")
    top2 = [r.song_id for r in music_reports.top_songs(fact, catalog, k=2).collect()]
    assert sorted(top2) == ["SO1", "SO2"]
    users = star.dim_users(read_raw(spark, tmp_root, "activity_log"))
    paid = {r.location: r.number_of_plays
            for r in music_reports.paid_plays_by_location(fact, users).collect()}
    assert paid == {"X": 1, "Y": 1}
    assert music_reports.matched_plays(fact).count() == 3
    assert music_reports.unmatched_plays(fact).count() == 1


def test_listens_are_per_play_and_listeners_per_user(spark, tmp_root):
    land(spark, tmp_root, "song_catalog", [song("SO1", title="T")])
    land(spark, tmp_root, "activity_log", [
        play(1, ms(2022, 11, 1, 1), song="T"), play(1, ms(2022, 11, 1, 2), item=1, song="T"),
        play(2, ms(2022, 11, 1, 3), song="T", firstName="F1", lastName="L1"),  # same name as user 1
    ])
    listens = music_jobs.song_listens(spark, tmp_root).collect()
    assert len(listens) == 3
    listeners = serving.run_song_listeners(spark, tmp_root).collect()
    assert sorted(r.user_id for r in listeners) == [1, 2]


def test_number_songplays_is_dense_and_ordered(spark, tmp_root):
    land(spark, tmp_root, "song_catalog", [song("SO1")])
    land(spark, tmp_root, "activity_log", [
        play(u, ms(2022, 11, 1, u % 24, u % 60), session=u, item=i)
        for u in range(1, 40) for i in range(3)] + [play(5, ms(2022, 11, 1, 5, 5), session=5,
                                                         item=0, userId="")])
    seq = star_jobs.number_songplays(spark, tmp_root, offset=100).collect()
    numbers = sorted(r.songplay_seq for r in seq)
    assert numbers == list(range(101, 101 + len(seq)))
    fact = {r.songplay_id: r for r in _fact(spark, tmp_root).collect()}
    ordered = sorted(seq, key=lambda r: r.songplay_seq)
    keys = [(fact[r.songplay_id].start_time, fact[r.songplay_id].session_id,
             fact[r.songplay_id].user_id is not None, fact[r.songplay_id].user_id or 0,
             r.songplay_id) for r in ordered]
    assert keys == sorted(keys)


def test_quality_gate_reports_every_failure_then_raises(spark):
    one = spark.range(1).select(F.lit(5).alias("n"))
    empty = spark.range(0).select(F.lit(1).alias("n"))
    checks = [Check("ok", one, 5), Check("bad_a", one, 4), Check("bad_b", one, 3),
              Check("no_row", empty, 1)]
    with pytest.raises(QualityGateFailed) as err:
        run_suite(spark, checks)
    failed = {r[0] for r in err.value.report if not r[3]}
    assert failed == {"bad_a", "bad_b", "no_row"}
    with pytest.raises(ValueError):
        run_suite(spark, [])


def test_quality_gate_checks_published_tables(spark, small_root, tmp_root):
    out = f"{tmp_root}/star"
    counts = {r.table_name: r.row_count for r in star_jobs.build_star_schema(spark, small_root, out).collect()}
    report = star_jobs.quality_gate_star(spark, small_root, warehouse=out).collect()
    assert all(r.passed for r in report) and len(report) == 5
    again = {r.table_name: r.row_count for r in star_jobs.build_star_schema(spark, small_root, out).collect()}
    assert again == counts
