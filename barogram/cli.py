"""Command line: run one job over a folder of raw tables.

    spark-submit --py-files barogram.zip barogram/__main__.py yearly_means /data/weather --out /data/out/means

The result is written as Parquet to ``--out`` (or shown when no output is
given). The Spark session comes from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barogram.plans import analytics, cells, delivery, files, ingest, merged, models, offsets, publish, revisions, search, stats, streams, topic
from barogram.sinks.external import ConnectorTable

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "yearly_means": stats.yearly_means,
    "yearly_stats_to_table": stats.yearly_stats_to_table,
    "yearly_stats_to_documents": stats.yearly_stats_to_documents,
    "publish_yearly_stats": delivery.publish_yearly_stats,
    "yearly_stats_revisions": revisions.yearly_stats_revisions,
    "yearly_stats_incremental": stats.yearly_stats_incremental,
    "documents_upsert": stats.documents_upsert,
    "monthly_stats": analytics.monthly_stats,
    "monthly_anomalies": analytics.monthly_anomalies,
    "yearly_extremes": analytics.yearly_extremes,
    "yearly_stats_rollup": analytics.yearly_stats_rollup,
    "station_rankings": analytics.station_rankings,
    "year_over_year_change": analytics.year_over_year_change,
    "rolling_7day_means": analytics.rolling_7day_means,
    "station_date_gaps": analytics.station_date_gaps,
    "heatwaves": analytics.location_heatwaves,
    "sensor_shift_dates": analytics.sensor_shift_dates,
    "station_activity": analytics.station_activity_report,
    "fill_missing_measures": analytics.fill_missing_measures,
    "approx_max_temp_quantiles": analytics.approx_max_temp_quantiles,
    "approx_distinct_locations": analytics.approx_distinct_locations,
    "ingest_observations": ingest.ingest_observations,
    "ingest_observations_quarantine": ingest.ingest_observations_quarantine,
    "ingest_by_station_date": ingest.ingest_by_station_date,
    "ingest_resume_from_offsets": ingest.ingest_resume_from_offsets,
    "rekey_observation_table": delivery.rekey_observation_table,
    "repair_search_index": delivery.repair_search_index,
    "backfill_matches": revisions.backfill_matches,
    "station_silence_alerts": streams.station_silence_alerts,
    "streaming_yearly_stats": streams.streaming_yearly_stats,
    "archive_topic_records": streams.archive_topic_records,
    "stream_to_batch_input": streams.stream_to_batch_input,
    "topic_to_search_index": streams.topic_to_search_index,
    "ingest_to_column_store": streams.ingest_to_column_store,
    "merged_observations": merged.merged_observations,
    "reconcile_keyed_table": cells.reconcile_keyed_table,
    "stream_offset_lag_by_batch": offsets.stream_offset_lag_by_batch,
    "publish_csv_lines": publish.publish_csv_lines,
    "topic_replay": topic.replay_topic,
    "topic_counts": topic.count_topic_messages,
    "line_status_report": topic.line_status_report,
    "quarantine_malformed": topic.quarantine_records,
    "late_arrivals": topic.late_arrivals,
    "date_key_collisions": topic.date_key_collisions,
    "duplicate_lines": topic.duplicate_lines,
    "implausible_values": topic.implausible_values,
    "partition_skew": topic.topic_partition_skew,
    "offset_gaps": topic.topic_offset_gaps,
    "arrival_delay_quantiles": topic.arrival_delay_quantiles,
    "heavy_hitter_locations": topic.heavy_hitter_locations,
    "dialect_disagreements": files.dialect_disagreements,
    "file_validation_report": files.file_validation_report,
    "location_variants": files.location_variants,
    "missing_rates": files.missing_rates,
    "keyed_table_snapshot": cells.keyed_table_snapshot,
    "dedupe_documents": search.dedupe_index_documents,
    "reconcile_documents": search.reconcile_documents,
    "consumer_lag": offsets.consumer_group_lag,
    "resume_positions": offsets.group_resume_positions,
    "offset_commit_anomalies": offsets.offset_commit_anomalies,
    "rain_next_day_model": models.rain_next_day_model,
    "station_climate_clusters": models.station_climate_clusters,
}

#: Jobs that can read a folder of text files in place of the export-file table.
TEXT_JOBS = ("yearly_stats_to_table", "yearly_stats_to_documents", "publish_yearly_stats")
#: Jobs that can hand their rows to a column store or a search index outside Spark.
STORE_JOBS = ("publish_yearly_stats",)
SEARCH_JOBS = ("publish_yearly_stats", "yearly_stats_to_documents", "topic_to_search_index")


def connector(text: str) -> ConnectorTable:
    """A store written as its connector's format and options: ``format,key=value,...``."""
    name, *options = text.split(",")
    return ConnectorTable(name, dict(o.split("=", 1) for o in options))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="barogram", description="Run one weather-observation job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding the raw tables as Parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    parser.add_argument("--text", metavar="FOLDER", help=f"read export lines from the text files here ({', '.join(TEXT_JOBS)})")
    parser.add_argument("--store", type=connector, metavar="FORMAT,KEY=VALUE,...", help=f"column store to fill ({', '.join(STORE_JOBS)})")
    parser.add_argument("--search", type=connector, metavar="FORMAT,KEY=VALUE,...", help=f"search index to add to ({', '.join(SEARCH_JOBS)})")
    args = parser.parse_args(argv)
    extra = {}
    for name, value, jobs in (("text_folder", args.text, TEXT_JOBS), ("store", args.store, STORE_JOBS), ("search", args.search, SEARCH_JOBS)):
        if value and args.job not in jobs:
            parser.error(f"{args.job} doesn't take {name}")
        if value:
            extra[name] = value
    spark = SparkSession.builder.appName(f"barogram-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables, **extra)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
