"""Every report with reference SQL equals DuckDB's answer on real and odd tables."""

from __future__ import annotations

import pytest

from starling.oracle import compare
from starling.plans import (activity, arrivals_warehouse, checks, music_jobs, music_reports, serving, star,
                            star_jobs, travel_jobs, travel_sql, user_loads)
from starling.sources import labels

CASES = [
    ("stage_activity_log", star_jobs.stage_activity_log, star.STAGE_ACTIVITY_LOG_SQL),
    ("stage_song_catalog", star_jobs.stage_song_catalog, star.STAGE_SONG_CATALOG_SQL),
    ("fact_songplays", music_jobs.fact_songplays, star.FACT_SONGPLAYS_SQL),
    ("dim_users", music_jobs.dim_users, star.DIM_USERS_SQL),
    ("dim_songs", music_jobs.dim_songs, star.DIM_SONGS_SQL),
    ("dim_artists", music_jobs.dim_artists, star.DIM_ARTISTS_SQL),
    ("dim_time", music_jobs.dim_time, star.DIM_TIME_SQL),
    ("build_star_schema", star_jobs.build_star_schema, star_jobs.BUILD_STAR_SCHEMA_SQL),
    ("quality_gate_star", star_jobs.quality_gate_star, star_jobs.QUALITY_GATE_STAR_SQL),
    ("number_songplays", star_jobs.number_songplays, star_jobs.NUMBER_SONGPLAYS_SQL),
    ("reload_month_partition", star_jobs.reload_month_partition,
     star_jobs.RELOAD_MONTH_PARTITION_SQL),
    ("delete_by_keys", star_jobs.delete_cancelled_users, star_jobs.DELETE_BY_KEYS_SQL),
    ("top_songs", music_jobs.top_songs, music_reports.TOP_SONGS_SQL),
    ("top_songs_in_year", music_jobs.top_songs_in_year, music_reports.TOP_SONGS_IN_YEAR_SQL),
    ("top_songs_in_month", music_jobs.top_songs_in_month, music_reports.TOP_SONGS_IN_MONTH_SQL),
    ("top_artists", music_jobs.top_artists, music_reports.TOP_ARTISTS_SQL),
    ("plays_by_level", music_jobs.plays_by_level, music_reports.PLAYS_BY_LEVEL_SQL),
    ("paid_plays_by_location", music_jobs.paid_plays_by_location,
     music_reports.PAID_PLAYS_BY_LOCATION_SQL),
    ("matched_plays", music_jobs.matched_plays, music_reports.MATCHED_PLAYS_SQL),
    ("unmatched_plays", music_jobs.unmatched_plays, music_reports.UNMATCHED_PLAYS_SQL),
    ("plays_by_song_artist", music_jobs.plays_by_song_artist, music_reports.PLAYS_BY_SONG_ARTIST_SQL),
    ("users_by_id", music_jobs.users_by_id, music_reports.USERS_BY_ID_SQL),
    ("session_songs", music_jobs.session_songs, music_reports.SESSION_SONGS_SQL),
    ("song_listens", music_jobs.song_listens, music_reports.SONG_LISTENS_SQL),
    ("changed_users", music_jobs.changed_users, music_reports.CHANGED_USERS_SQL),
    ("hourly_play_profile", music_jobs.hourly_play_profile, music_reports.HOURLY_PLAY_PROFILE_SQL),
    ("session_stats", music_jobs.session_stats, activity.SESSION_STATS_SQL),
    ("user_activity_summary", music_jobs.user_activity_summary, activity.USER_ACTIVITY_SUMMARY_SQL),
    ("level_change_events", music_jobs.level_change_events, activity.LEVEL_CHANGE_EVENTS_SQL),
    ("source_manifest", music_jobs.source_manifest, activity.SOURCE_MANIFEST_SQL),
    ("weekly_retention", music_jobs.weekly_retention, activity.WEEKLY_RETENTION_SQL),
    ("ad_exposure_before_upgrade", music_jobs.ad_exposure_before_upgrade,
     activity.AD_EXPOSURE_BEFORE_UPGRADE_SQL),
    ("flatten_events", serving.run_flatten_events, serving.FLATTEN_EVENTS_SQL),
    ("plays_by_session", serving.run_plays_by_session, serving.PLAYS_BY_SESSION_SQL),
    ("plays_by_user_session", serving.run_plays_by_user_session, serving.PLAYS_BY_USER_SESSION_SQL),
    ("listeners_by_song", serving.run_listeners_by_song, serving.LISTENERS_BY_SONG_SQL),
    ("session_item", serving.run_session_item, serving.SESSION_ITEM_SQL),
    ("user_session_playlist", serving.run_user_session_playlist, serving.USER_SESSION_PLAYLIST_SQL),
    ("song_listeners", serving.run_song_listeners, serving.SONG_LISTENERS_SQL),
    ("load_append", user_loads.load_append, user_loads.LOAD_APPEND_SQL),
    ("load_replace", user_loads.load_replace, user_loads.LOAD_REPLACE_SQL),
    ("load_delete_insert", user_loads.load_delete_insert, user_loads.LOAD_DELETE_INSERT_SQL),
    ("load_insert_ignore", user_loads.load_insert_ignore, user_loads.LOAD_INSERT_IGNORE_SQL),
    ("load_upsert_columns", user_loads.load_upsert_columns, user_loads.LOAD_UPSERT_COLUMNS_SQL),
    ("load_last_write_wins", user_loads.load_last_write_wins, user_loads.LOAD_LAST_WRITE_WINS_SQL),
    ("table_counts", checks.table_counts, checks.TABLE_COUNTS_SQL),
    ("check_unique", checks.check_unique, checks.CHECK_UNIQUE_SQL),
    ("check_not_null", checks.check_not_null, checks.CHECK_NOT_NULL_SQL),
    ("check_references", checks.check_references, checks.CHECK_REFERENCES_SQL),
    ("check_domain", checks.check_domain, checks.CHECK_DOMAIN_SQL),
    ("check_sentinels", checks.check_sentinels, checks.CHECK_SENTINELS_SQL),
    ("reconcile_counts", checks.reconcile_counts, checks.RECONCILE_COUNTS_SQL),
    ("extract_code_labels", travel_jobs.extract_code_labels, labels.EXTRACT_CODE_LABELS_SQL),
    ("code_labels_json", travel_jobs.code_labels_json, travel_sql.CODE_LABELS_JSON_SQL),
    ("dim_countries", travel_jobs.dim_countries, travel_sql.DIM_COUNTRIES_SQL),
    ("dim_ports", travel_jobs.dim_ports, travel_sql.DIM_PORTS_SQL),
    ("dim_states", travel_jobs.dim_states, travel_sql.DIM_STATES_SQL),
    ("dim_modes", travel_jobs.dim_modes, travel_sql.DIM_MODES_SQL),
    ("dim_visas", travel_jobs.dim_visas, travel_sql.DIM_VISAS_SQL),
    ("fact_arrivals", travel_jobs.fact_arrivals, travel_sql.FACT_ARRIVALS_SQL),
    ("land_air_arrivals", travel_jobs.land_air_arrivals, travel_sql.LAND_AIR_ARRIVALS_SQL),
    ("dim_demographics", travel_jobs.dim_demographics, travel_sql.DIM_DEMOGRAPHICS_SQL),
    ("dim_airports", travel_jobs.dim_airports, travel_sql.DIM_AIRPORTS_SQL),
    ("dim_temperatures", travel_jobs.dim_temperatures, travel_sql.DIM_TEMPERATURES_SQL),
    ("land_country_temperatures", travel_jobs.land_country_temperatures,
     travel_sql.LAND_COUNTRY_TEMPERATURES_SQL),
    ("build_travel_warehouse", travel_jobs.build_travel_warehouse,
     travel_sql.BUILD_TRAVEL_WAREHOUSE_SQL),
    ("arrivals_by_mode", travel_jobs.arrivals_by_mode, travel_sql.ARRIVALS_BY_MODE_SQL),
    ("arrivals_by_port_month", travel_jobs.arrivals_by_port_month,
     travel_sql.ARRIVALS_BY_PORT_MONTH_SQL),
    ("stay_length_by_visa", travel_jobs.stay_length_by_visa, travel_sql.STAY_LENGTH_BY_VISA_SQL),
    ("state_arrivals_vs_demographics", travel_jobs.state_arrivals_vs_demographics,
     travel_sql.STATE_ARRIVALS_VS_DEMOGRAPHICS_SQL),
    ("city_monthly_temperatures", travel_jobs.city_monthly_temperatures,
     travel_sql.CITY_MONTHLY_TEMPERATURES_SQL),
    ("airports_by_region", travel_jobs.airports_by_region, travel_sql.AIRPORTS_BY_REGION_SQL),
    ("airports_with_ports", travel_jobs.airports_with_ports, travel_sql.AIRPORTS_WITH_PORTS_SQL),
    ("temperature_coverage", travel_jobs.temperature_coverage, travel_sql.TEMPERATURE_COVERAGE_SQL),
    ("link_geography", travel_jobs.link_geography, travel_sql.LINK_GEOGRAPHY_SQL),
    ("decode_arrivals", travel_jobs.decode_arrivals, travel_sql.DECODE_ARRIVALS_SQL),
    ("compare_match_rules", music_jobs.compare_match_rules, music_reports.COMPARE_MATCH_RULES_SQL),
    ("song_approval", music_jobs.song_approval, activity.SONG_APPROVAL_SQL),
    ("listener_churn_drivers", music_jobs.listener_churn_drivers, activity.LISTENER_CHURN_DRIVERS_SQL),
    ("audit_published_table", checks.audit_published_table, checks.AUDIT_PUBLISHED_TABLE_SQL),
    ("placeholder_codes", travel_jobs.placeholder_codes, travel_sql.PLACEHOLDER_CODES_SQL),
    ("airport_coverage_by_state", travel_jobs.airport_coverage_by_state, travel_sql.AIRPORT_COVERAGE_BY_STATE_SQL),
    ("port_city_profile", travel_jobs.port_city_profile, travel_sql.PORT_CITY_PROFILE_SQL),
    ("monthly_arrivals_update", arrivals_warehouse.monthly_arrivals_update, travel_sql.MONTHLY_ARRIVALS_UPDATE_SQL),
    ("port_seasonality", travel_jobs.port_seasonality, travel_sql.PORT_SEASONALITY_SQL),
    ("visa_overstay_rate", travel_jobs.visa_overstay_rate, travel_sql.VISA_OVERSTAY_RATE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    ok, message = compare(job(spark, root), root, sql)
    assert ok, f"{name}: {message}"
