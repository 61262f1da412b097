"""Run one job from the command line.

    python -m starling JOB ROOT [--out PATH] [--param name=value ...] [--show N]

``ROOT`` is the folder of raw tables.  With ``--out`` the job's result is
written there as Parquet; otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import ast
import sys

from starling.plans import (arrivals_warehouse, checks, export, landing, learning, music_jobs, serving,
                            star_jobs, travel_jobs, user_loads)
from starling.session import build_session, size_shuffles
from starling.sinks import fs

JOBS = {
    "build_star_schema": star_jobs.build_star_schema,
    "build_travel_warehouse": travel_jobs.build_travel_warehouse,
    "stage_activity_log": star_jobs.stage_activity_log,
    "stage_song_catalog": star_jobs.stage_song_catalog,
    "quality_gate_star": star_jobs.quality_gate_star,
    "reload_month_partition": star_jobs.reload_month_partition,
    "number_songplays": star_jobs.number_songplays,
    "delete_cancelled_users": star_jobs.delete_cancelled_users,
    "top_songs": music_jobs.top_songs,
    "top_songs_in_year": music_jobs.top_songs_in_year,
    "top_songs_in_month": music_jobs.top_songs_in_month,
    "top_artists": music_jobs.top_artists,
    "session_stats": music_jobs.session_stats,
    "user_activity_summary": music_jobs.user_activity_summary,
    "level_change_events": music_jobs.level_change_events,
    "weekly_retention": music_jobs.weekly_retention,
    "compare_match_rules": music_jobs.compare_match_rules,
    "song_approval": music_jobs.song_approval,
    "listener_churn_drivers": music_jobs.listener_churn_drivers,
    "audit_published_table": checks.audit_published_table,
    "land_delivered_files": landing.land_delivered_files,
    "monthly_arrivals_update": arrivals_warehouse.monthly_arrivals_update,
    "placeholder_codes": travel_jobs.placeholder_codes,
    "airport_coverage_by_state": travel_jobs.airport_coverage_by_state,
    "port_city_profile": travel_jobs.port_city_profile,
    "source_manifest": music_jobs.source_manifest,
    "flatten_events": serving.run_flatten_events,
    "plays_by_session": serving.run_plays_by_session,
    "plays_by_user_session": serving.run_plays_by_user_session,
    "listeners_by_song": serving.run_listeners_by_song,
    "load_users": user_loads.run_user_load,
    "table_counts": checks.table_counts,
    "check_unique": checks.check_unique,
    "check_not_null": checks.check_not_null,
    "check_references": checks.check_references,
    "check_domain": checks.check_domain,
    "check_sentinels": checks.check_sentinels,
    "reconcile_counts": checks.reconcile_counts,
    "land_air_arrivals": travel_jobs.land_air_arrivals,
    "land_country_temperatures": travel_jobs.land_country_temperatures,
    "decode_arrivals": travel_jobs.decode_arrivals,
    "port_seasonality": travel_jobs.port_seasonality,
    "predict_churn": learning.predict_churn,
    "recommend_songs": learning.recommend_songs,
    "cluster_listeners": learning.cluster_listeners,
    "export_warehouse_jdbc": export.export_warehouse_jdbc,
}


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m starling", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding the raw tables as Parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--param", action="append", default=[], help="name=value job parameter")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, help="default: by the size of ROOT")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master, args.shuffle_partitions or 8)
    if not args.shuffle_partitions:
        size_shuffles(spark, fs.content_bytes(spark, args.root))
    result = JOBS[args.job](spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
