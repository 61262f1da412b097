"""Months that lose their plays, and rows that once got lost."""

from __future__ import annotations

import os

import pytest

from starling import session
from starling.plans import checks, learning, music_jobs, serving, star, star_jobs, travel
from starling.sinks.files import read_quoted_csv, write_quoted_csv
from starling.sources.raw import read_raw
from tests.helpers import land, ms, play, song

OCTOBER = [play(1, ms(2022, 10, 1 + k), item=k, level="free", log_file=f"log_data/2022/10/2022-10-{1 + k:02d}-events.json")
           for k in range(3)]
NOVEMBER = [play(1 + k % 2, ms(2022, 11, 1 + k), item=k, level="paid",
                 log_file=f"log_data/2022/11/2022-11-{1 + k:02d}-events.json") for k in range(4)]
SONGS = [song("SO1"), song("SO2", title="Other")]


def test_ids_that_are_no_numbers_make_no_users(spark, tmp_root):
    land(spark, tmp_root, "activity_log", [play(1, ms(2022, 11, 1)), play("9" * 20, ms(2022, 11, 2)), play("12\n", ms(2022, 11, 3))])
    land(spark, tmp_root, "song_catalog", SONGS)
    assert [r.user_id for r in star.dim_users(read_raw(spark, tmp_root, "activity_log")).collect()] == [1]
    counts = {r.table_name: r.row_count for r in star_jobs.build_star_schema(spark, tmp_root, os.path.join(tmp_root, "w")).collect()}
    assert counts["songplays"] == 3 and counts["users"] == 1


def test_plays_of_nearly_equal_length_keep_their_own_keys(spark, tmp_root):
    lengths = [200.0, 200.00000000000003, 0.1, 0.10000000000000002, None]
    land(spark, tmp_root, "activity_log", [play(1, ms(2022, 11, 1), length=n) for n in lengths])
    land(spark, tmp_root, "song_catalog", SONGS)
    fact = star.fact_songplays(read_raw(spark, tmp_root, "activity_log"), read_raw(spark, tmp_root, "song_catalog"))
    assert fact.select("songplay_id").distinct().count() == len(lengths)


def test_artist_ids_of_digits_stay_text(spark, tmp_root):
    land(spark, tmp_root, "song_catalog", [song("SO1", artist_id="000123"), song("SO2", artist_id="000124")])
    assert {r.artist_id for r in music_jobs.dim_songs(spark, tmp_root).collect()} == {"000123", "000124"}


def test_repeated_keys_are_compared_column_by_column(spark, tmp_root):
    for table in ("song_catalog", "arrivals", "airport_codes", "city_temperatures"):
        land(spark, tmp_root, table, [])
    rows = [("a|b", "c", "x"), ("a", "b|c", "x"), ("d", "e", "x"), ("d", "e", "x")]
    land(spark, tmp_root, "city_demographics", [dict(zip(("city", "state_code", "race"), r)) for r in rows])
    assert [tuple(r) for r in checks.check_unique(spark, tmp_root).collect()] == [("city_demographics", "d|e|x", 2)]


def test_session_alone_gives_its_first_position(spark):
    rows = spark.createDataFrame([(1, 4, "A", "one", 1.0), (2, 7, "B", "late", 2.0), (2, 3, "B", "early", 3.0)],
                                 "session_id long, item_in_session int, artist string, song_title string, song_length double")
    title = lambda *key: [r.song_title for r in serving.session_item(rows, *key).collect()]
    assert (title(2), title(), title(2, 7), title(2, 9)) == (["early"], ["one"], ["late"], [])


def test_whole_numbers_with_decimals_are_numbers(spark, tmp_root):
    land(spark, tmp_root, "city_demographics", [{"city": "C", "state_code": "ST", "race": "R", "foreign_born": "12.0",
                                                 "male_population": "7.5", "total_population": "30"}])
    row = travel.dim_demographics(read_raw(spark, tmp_root, "city_demographics")).first()
    assert (row.foreign_born, row.male_population, row.total_population, row.veterans_count) == (12, None, 30, -999)


def test_csv_round_trip_of_text_like_its_null_mark(spark, tmp_root):
    texts = ["\\N", "\\\\N", "N", "", None, "a\\N", 'say "x"']
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    write_quoted_csv(rows, os.path.join(tmp_root, "f"))
    back = read_quoted_csv(spark, os.path.join(tmp_root, "f"), rows.schema)
    assert [r.t for r in back.orderBy("k").collect()] == texts


def test_churners_and_users_without_times_are_counted(spark, tmp_root):
    land(spark, tmp_root, "activity_log", [play(1, None, page=learning.CHURN_PAGE), play(1, ms(2022, 11, 1)), play(2, None)])
    rows = {r.user_id: r.churned for r in learning.churn_training_set(read_raw(spark, tmp_root, "activity_log")).collect()}
    assert rows == {1: True, 2: False}


def test_a_label_of_one_row_cannot_be_held_out(spark):
    rows = spark.createDataFrame([(1, True), (2, False), (3, False)], "user_id long, churned boolean")
    with pytest.raises(ValueError, match="churned = True"):
        learning.stratified_holdout(rows, "churned")


def test_shuffle_partitions_follow_the_input(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert session.size_shuffles(spark, 1000) == int(before)
        assert session.size_shuffles(spark, 1 << 40) == 4 * (1 << 13)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
