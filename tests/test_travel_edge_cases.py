"""Label parsing and travel cleaning on small hand-built inputs (all rows made up)."""

from __future__ import annotations

import datetime as dt

from starling.plans import travel, travel_jobs
from starling.sources.labels import extract_code_labels
from starling.sources.raw import read_raw

from tests.helpers import land

LABEL_TEXT = [
    "libname library 'x.sas7bdat' ;",
    "proc format a=b ;",
    "/* I94CIT & I94RES - countries */",
    "  value i94cntyl",
    "   101 =  'ALPHA'",
    "   102\t=\t'INVALID: BETA'",
    "   101 =  'ALPHA NEW' ;",
    "/* I94PORT - ports */",
    "   'AAA'\t=\t'TOWN, ST    '",
    "   'BBB'\t=\t'KING''S LANDING, ST'",
    "   'CCC'\t=\t'NEW (FORMERLY = OLD), ST'",
    ";",
    "/* ENTDEPA - flags */",
    "\t'G' = 'Admitted'",
    "/* I94VISA - visa codes:",
    "   1 = Business",
    "*/",
    "/* I94MODE - mode */",
    "\t1 = 'Air'",
    "\t9 = 'Not reported' ;",
]


def _labels(spark, root, files=("labels/a.sas",)):
    rows = []
    for name in files:
        rows += [{"file_name": name, "line_no": i + 1, "text": t} for i, t in enumerate(LABEL_TEXT)]
    land(spark, root, "label_lines", rows)


def test_label_rules(spark, tmp_root):
    _labels(spark, tmp_root)
    pairs = extract_code_labels(read_raw(spark, tmp_root, "label_lines"))
    got = {(r.section, r.code, r.label) for r in pairs.collect()}
    assert ("I94PORT", "AAA", "TOWN, ST") in got
    assert ("I94PORT", "BBB", "KING'S LANDING, ST") in got
    assert ("I94PORT", "CCC", "NEW (FORMERLY = OLD), ST") in got
    assert ("I94VISA", "1", "Business") in got
    assert ("I94MODE", "9", "Not reported") in got
    assert not any(section == "ENTDEPA" or code == "G" for section, code, _ in got)
    assert not any(code.startswith("proc") for _, code, _ in got)
    countries = {r.country_code: r.country_name for r in travel.dim_countries(pairs).collect()}
    assert countries == {101: "ALPHA NEW", 102: "INVALID: BETA"}


def test_two_label_files_keep_their_own_sections(spark, tmp_root):
    _labels(spark, tmp_root, files=("labels/a.sas", "labels/b.sas"))
    pairs = extract_code_labels(read_raw(spark, tmp_root, "label_lines"))
    assert pairs.filter("section = 'I94PORT'").count() == 6
    assert travel.dim_ports(pairs).count() == 3


def test_arrival_defaults_and_dates(spark, tmp_root):
    base = {"i94yr": 2019.0, "i94mon": 7.0, "i94cit": 101.0, "i94res": 101.0, "i94port": "AAA",
            "i94visa": 2.0, "count": 1.0, "dtadfile": "20190701", "entdepa": "G", "dtaddto": "D/S",
            "admnum": 1.0, "visatype": "B2"}
    land(spark, tmp_root, "arrivals", [
        dict(base, cicid=1.0, i94mode=1.0, arrdate=20545.0, depdate=None, gender=None,
             i94addr=None, biryear=None),
        dict(base, cicid=2.0, i94mode=1.0, arrdate=20545.0, depdate=0.0, gender="M", i94addr="ny",
             biryear=1980.0),
        dict(base, cicid=3.0, i94mode=1.0, arrdate=-1.0, depdate=20550.0, gender="F", i94addr="NY",
             biryear=1990.0),
        dict(base, cicid=4.0, i94mode=2.0, arrdate=20545.0, depdate=20546.0),
        dict(base, cicid=5.0, i94mode=None, arrdate=20545.0, depdate=20546.0),
    ])
    rows = {r.cicid: r for r in travel_jobs.fact_arrivals(spark, tmp_root).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1].gender == "NA" and rows[1].i94addr == "NO ADDR" and rows[1].biryear == -999999
    assert rows[1].departure_date == dt.date(9999, 9, 9) and rows[2].departure_date == dt.date(9999, 9, 9)
    assert rows[1].arrival_date == dt.date(2016, 4, 1) and rows[3].arrival_date == dt.date(1959, 12, 31)
    assert rows[2].i94addr == "ny"
    stays = {r.visatype: (r.travellers, r.usable, r.max_stay_days)
             for r in travel_jobs.stay_length_by_visa(spark, tmp_root).collect()}
    assert stays == {"B2": (3, 1, 20551)}
    modes = {r.i94mode: r.arrivals for r in travel.arrivals_by_mode(
        read_raw(spark, tmp_root, "arrivals"), spark.createDataFrame([], "mode_id int, mode_name string")
    ).collect()}
    assert modes == {1: 3, 2: 1, None: 1}


def test_temperatures_and_coverage(spark, tmp_root):
    us = "United States"
    land(spark, tmp_root, "city_temperatures", [
        {"dt": "2000-01-01", "average_temperature": "1.5", "average_temperature_uncertainty": "0.2",
         "city": "Alma", "country": us, "latitude": "1N", "longitude": "2W"},
        {"dt": "2000-02-01", "average_temperature": "2.5", "average_temperature_uncertainty": None,
         "city": "Alma", "country": us, "latitude": "1N", "longitude": "2W"},
        {"dt": "2000-03-01", "average_temperature": None, "average_temperature_uncertainty": None,
         "city": "Alma", "country": us, "latitude": "1N", "longitude": "2W"},
        {"dt": "2000-01-01", "average_temperature": "3.5", "average_temperature_uncertainty": "0.1",
         "city": "alma ", "country": us, "latitude": "5N", "longitude": "6W"},
        {"dt": "2000-01-01", "average_temperature": "9.0", "average_temperature_uncertainty": "0.1",
         "city": "Other", "country": "Elsewhere", "latitude": "1N", "longitude": "2W"},
    ])
    land(spark, tmp_root, "city_demographics", [
        {"city": "Alma", "state": "S1", "state_code": "AA", "race": r, "median_age": "30",
         "total_population": "10", "count": "1", "foreign_born": "5"} for r in ("X", "Y")] + [
        {"city": "ALMA", "state": "S2", "state_code": "BB", "race": "X", "median_age": "30",
         "total_population": "10", "count": "1", "foreign_born": None}])
    assert travel_jobs.dim_temperatures(spark, tmp_root).count() == 2
    cov = travel_jobs.temperature_coverage(spark, tmp_root).first()
    assert (cov.us_readings, cov.missing_both) == (4, 1)
    links = travel_jobs.link_geography(spark, tmp_root).collect()
    assert [(r.city, r.matched_states, r.state_code, r.ambiguous) for r in links] == \
        [("Alma", 2, None, True)]
    dem = {(r.state_code, r.race): (r.foreign_born, r.veterans_count)
           for r in travel_jobs.dim_demographics(spark, tmp_root).collect()}
    assert dem[("BB", "X")] == (-999, -999) and dem[("AA", "X")] == (5, -999)
