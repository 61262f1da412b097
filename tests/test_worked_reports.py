"""Reports and loads over a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import json
import os

import pytest

from starling.operators.quality import table_differences
from starling.plans import activity, music_jobs, star, travel_jobs
from starling.plans.arrivals_warehouse import ArrivalsWarehouse, monthly_arrivals_update
from starling.plans.landing import land_delivered_files
from starling.sources.raw import read_raw
from tests.helpers import columns_into, land, ms, play, song

LABELS = ["/* I94CIT & I94RES - countries */", " 101 = 'ALPHA'", " 102 = 'INVALID: BETA'", " 103 = 'No Country Code (103)'",
          "/* I94PORT - ports */", " 'AAA' = 'BIG TOWN, ST'", " 'BBB' = 'No PORT Code (BBB)'", " 'CCC' = 'LAKE, ST'",
          "/* I94ADDR - states */", " 'ST' = 'STATE'", " 'QQ' = 'QUIET'", " '99' = 'OTHER'"]


def arrival(number, month=1, year=2019, country=101.0, port="AAA", **extra):
    return {"cicid": float(number), "i94yr": float(year), "i94mon": float(month), "i94cit": country, "i94res": country, "i94port": port,
            "i94mode": 1.0, "i94visa": 2.0, "count": 1.0, "arrdate": 21550.0, "i94addr": "ST", **extra}


def land_labels(spark, folder):
    land(spark, folder, "label_lines", [{"file_name": "a.sas", "line_no": k, "text": text} for k, text in enumerate(LABELS)])


def rows_of(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_match_rules(spark, tmp_root):
    land(spark, tmp_root, "activity_log", [play(1, ms(2022, 11, 1), length=200.0), play(1, ms(2022, 11, 2), length=200.0),
                                           play(1, ms(2022, 11, 3), length=200.000001), play(1, ms(2022, 11, 4), length=200.4),
                                           play(1, ms(2022, 11, 5), length=None), play(1, ms(2022, 11, 6), song="s")])
    # Two songs match alike; one of them is listed twice, and a third one is half a second longer.
    land(spark, tmp_root, "song_catalog", [song("SO2", track_file="2"), song("SO1", track_file="1"), song("SO1", track_file="3"),
                                           song("SO3", duration=200.49)])
    assert rows_of(music_jobs.compare_match_rules(spark, tmp_root), "duration_rule") == [
        ("exact", 6, 2, 8), ("float32", 6, 3, 9), ("whole_seconds", 6, 4, 14)]
    log, catalog = read_raw(spark, tmp_root, "activity_log"), read_raw(spark, tmp_root, "song_catalog")
    for rule, matched, every in (("exact", 2, 8), ("float32", 3, 9), ("whole_seconds", 4, 14)):
        assert star.fact_songplays(log, catalog, rule=rule).filter("song_id = 'SO1'").count() == matched
        assert star.fact_songplays(log, catalog, rule=rule, every_match=True).count() == every


def test_thumbs_go_to_the_play_before_them(spark, tmp_root):
    def thumb(user, ts, up=True, **extra):
        return play(user, ts, page="Thumbs Up" if up else "Thumbs Down", song=None, artist=None, length=None, **extra)

    land(spark, tmp_root, "activity_log", [
        play(1, ms(2022, 11, 1, 1), song="One"), play(1, ms(2022, 11, 1, 2), song="Two"), play(1, ms(2022, 11, 1, 2), song="Three", item=1),
        thumb(1, ms(2022, 11, 1, 2)),                      # at the same time as the second play: credited to the first
        thumb(1, ms(2022, 11, 1, 3)), thumb(1, ms(2022, 11, 1, 4), up=False),
        thumb(1, ms(2022, 11, 1, 4), up=False, log_file="log_data/2022/11/2022-11-09-events.json"),  # delivered twice
        thumb(1, ms(2022, 11, 1, 5), session=2), thumb(2, ms(2022, 11, 1, 5)), thumb("", ms(2022, 11, 1, 5))])
    assert rows_of(music_jobs.song_approval(spark, tmp_root), "song") == [("One", "A", 1, 1, 0), ("Three", "A", 1, 1, 1), ("Two", "A", 1, 0, 0)]


def test_churn_drivers_ignore_what_follows_the_cancellation(spark, tmp_root):
    land(spark, tmp_root, "activity_log", [
        play(1, ms(2022, 11, 1), page="Help"), play(1, ms(2022, 11, 2), level="paid"), play(1, ms(2022, 11, 3), page="Cancel"),
        play(1, ms(2022, 11, 3), page="Cancellation Confirmation"), play(1, ms(2022, 11, 4), page="Home"),
        play(2, ms(2022, 11, 1)), play(2, ms(2022, 11, 2), session=2), play(3, ms(2022, 11, 1), page="Help")])
    assert rows_of(music_jobs.listener_churn_drivers(spark, tmp_root), "feature") == [
        ("events_per_session", 2.0, 1.0), ("page:Help", 0.5, 0.5), ("page:NextSong", 0.5, 0.5), ("paid_share", 0.5, 0.0)]


def test_placeholders_and_airfields(spark, tmp_root):
    land_labels(spark, tmp_root)
    land(spark, tmp_root, "arrivals", [arrival(1, country=102.0), arrival(2, port="BBB", i94mode=3.0), arrival(3, i94addr="QQ"), arrival(4, i94addr=None)])
    assert rows_of(travel_jobs.placeholder_codes(spark, tmp_root), "reference", "code") == [
        ("i94cit", "102", "INVALID: BETA", 1), ("i94cit", "103", "No Country Code (103)", 0), ("i94port", "BBB", "No PORT Code (BBB)", 1),
        ("i94res", "102", "INVALID: BETA", 1), ("i94res", "103", "No Country Code (103)", 0)]
    land(spark, tmp_root, "airport_codes", [{"ident": str(k), "type": kind, "iso_country": "US", "iso_region": region}
                                            for k, (kind, region) in enumerate([("heliport", "US-ST"), ("closed", "US-QQ"), ("small_airport", "US-st")])])
    assert rows_of(travel_jobs.airport_coverage_by_state(spark, tmp_root), "state_code") == [("QQ", "QUIET", 0, 1, None), ("ST", "STATE", 1, 1, 1.0)]


def test_port_cities(spark, tmp_root):
    land_labels(spark, tmp_root)
    land(spark, tmp_root, "arrivals", [arrival(1), arrival(2), arrival(3, port="CCC"), arrival(4, port="BBB"), arrival(5, port="ZZZ")])
    city = {"state_code": "ST", "total_population": "900", "foreign_born": None, "race": "R1"}
    land(spark, tmp_root, "city_demographics", [{**city, "city": "Big Town "}, {**city, "city": "Big Town ", "race": "R2", "foreign_born": "70"},
                                                {**city, "city": "Lake"}, {**city, "city": "Lake", "state_code": "QQ"}])
    reading = {"country": "United States", "average_temperature_uncertainty": "1"}
    land(spark, tmp_root, "city_temperatures", [{**reading, "dt": f"{year}-01-01", "city": name, "average_temperature": str(year - 2000)}
                                                for year in (2001, 2004) for name in ("Big Town", "Lake")])
    assert rows_of(travel_jobs.port_city_profile(spark, tmp_root), "i94port") == [
        ("AAA", 2019, 1, 2, "BIG TOWN", "ST", 900, 70, 2.5), ("BBB", 2019, 1, 1, None, None, None, None, None),
        ("CCC", 2019, 1, 1, "LAKE", "ST", 900, None, None), ("ZZZ", 2019, 1, 1, None, None, None, None, None)]


def test_months_of_arrivals_load_in_any_order(spark, tmp_root):
    land_labels(spark, tmp_root)
    land(spark, tmp_root, "arrivals", [arrival(1, 12, 2018), arrival(2, 12, 2018), arrival(3, 1), arrival(4, 1, country=109.0), arrival(5, 3),
                                       arrival(6, 3, i94mode=2.0)])
    expected = [(101, 2018, 12, "ALPHA", 2, None, None), (101, 2019, 1, "ALPHA", 1, 2, -1), (101, 2019, 3, "ALPHA", 1, None, None),
                (109, 2018, 12, None, 0, None, None), (109, 2019, 1, None, 1, 0, 1), (109, 2019, 3, None, 0, None, None)]
    order = "i94res", "i94yr", "i94mon"
    assert rows_of(monthly_arrivals_update(spark, tmp_root), *order) == expected
    out = os.path.join(tmp_root, "warehouse")
    for year, month in ((2019, 3), (2018, 12), (2019, 1), (2019, 3)):
        report = monthly_arrivals_update(spark, tmp_root, year, month, out)
    assert rows_of(report, *order) == expected
    # A corrected export without air arrivals empties its month and leaves the others.
    land(spark, tmp_root, "arrivals", [arrival(3, 1, i94mode=2.0)])
    assert rows_of(monthly_arrivals_update(spark, tmp_root, 2019, 1, out), *order) == [
        (101, 2018, 12, "ALPHA", 2, None, None), (101, 2019, 3, "ALPHA", 1, None, None)]
    assert ArrivalsWarehouse(spark, out).immigrants().count() == 3


def test_table_differences(spark):
    kind = "a int, b string, x string, y double"
    published = spark.createDataFrame([(1, "k", "same", 1.0), (1, "m", None, 2.0), (2, "k", "", None), (3, None, "only here", 0.0)], kind)
    source = spark.createDataFrame([(1.0, "same", "k", 1), (2.5, "", "m", 1), (None, None, "k", 2), (7.0, "only there", "z", 9)],
                                   "y double, x string, b string, a int")
    found = rows_of(table_differences(published, source, ["a", "b"]), "a", "b")
    assert found == [(1, "m", "changed", "x,y"), (2, "k", "changed", "x"), (3, None, "extra", None), (9, "z", "missing", None)]
    swap = {"extra": "missing", "missing": "extra", "changed": "changed"}
    assert rows_of(table_differences(source, published, ["a", "b"]), "a", "b") == [(a, b, swap[d], c) for a, b, d, c in found]
    with pytest.raises(Exception, match="repeated key"):
        table_differences(published, source, ["a"]).collect()
    with pytest.raises(ValueError, match="differ in columns"):
        table_differences(published, source.drop("y"), ["a"])


def write(folder, name, text):
    os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_delivered_files_become_tables_that_reports_read(spark, tmp_root):
    files, out = os.path.join(tmp_root, "files"), os.path.join(tmp_root, "raw")
    event = {k: v for k, v in play(1, ms(2022, 11, 1), song="S\u00e9 \"x\" ").items() if k != "log_file"}
    track = {k: v for k, v in song("SO1", title=event["song"]).items() if k != "track_file"}
    write(files, "log_data/2022/11/2022-11-01-events.json", json.dumps(event) + "\n{broken\n" + json.dumps(event | {"status": "two", "ts": 5}) + "\n")
    write(files, "song_data/A/B/one two.json", json.dumps(track))
    write(files, "city_demographics/all.csv", "City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;"
          "Foreign-born;Average Household Size;State Code;Race;Count\n\" A;\nB\";State;30.5;1;2;3;;;2.5;ST;R;9\n")
    write(files, "airport_codes/deep/a.csv", "ident,type,name,elevation_ft,continent,iso_country,iso_region,municipality,gps_code,iata_code,"
          "local_code,coordinates\n00A,heliport,\"The \"\"Pad\"\"\",11,NA,US,US-ST,,00A,,00A,\"-74, 40\"\n")
    write(files, "city_temperatures/t.csv", "dt,AverageTemperature,AverageTemperatureUncertainty,City,Country,Latitude,Longitude\n"
          "2001-01-01,1.5,,Aa,Land,1N,2W\n")
    profile = {(r.table_name, r.column_name): tuple(r)[2:] for r in land_delivered_files(spark, files, out).collect()}
    assert profile["activity_log", "log_file"] == (2, 2, *["log_data/2022/11/2022-11-01-events.json"] * 2)
    assert profile["activity_log", "status"] == (2, 1, None, None)
    assert profile["song_catalog", "track_file"] == (1, 1, *["song_data/A/B/one two.json"] * 2)
    assert profile["city_demographics", "city"] == (1, 1, *[" A;\nB"] * 2)
    assert profile["city_demographics", "foreign_born"] == (1, 0, None, None)
    assert profile["airport_codes", "name"] == (1, 1, *['The "Pad"'] * 2)
    assert sorted(map(str, spark.read.parquet(os.path.join(out, "faults")).collect())) == [
        "Row(table_name='activity_log', column_name='status', faults=1)", "Row(table_name='activity_log', column_name=None, faults=1)"]
    bad = spark.read.parquet(os.path.join(out, "unreadable/activity_log")).collect()
    assert [tuple(r) for r in bad] == [("log_data/2022/11/2022-11-01-events.json", "{broken")]
    assert [(r.song_id, r.number_of_plays) for r in music_jobs.top_songs(spark, out).collect()] == [("SO1", 2)]


@pytest.mark.parametrize("report", [activity.source_manifest, activity.song_approval])
def test_repeats_are_found_without_holding_whole_events(spark, tmp_root, report):
    land(spark, tmp_root, "activity_log", [play(1, ms(2022, 11, 2))])
    grouped = columns_into(report(read_raw(spark, tmp_root, "activity_log")), "Aggregate")
    assert grouped and not any({"userAgent", "location"} & set(columns) for columns in grouped)
