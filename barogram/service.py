"""Command line of the long-running ingest from a message broker.

    spark-submit --packages ... barogram/service.py broker:9092 wx.obs.daily \\
        --checkpoint /shared/ingest-1 --format my.column.store --option table=weather

Reads the topic from its earliest record and hands new records' cells to the
store every two seconds, until it is stopped. Without ``--format`` the cells are
written as Parquet under the checkpoint folder. Started again, the command
empties the store and fills it from the topic's start.
"""

from __future__ import annotations

import argparse
import posixpath

from pyspark.sql import SparkSession

from barogram.sinks.external import ConnectorTable, ParquetStore
from barogram.sources.topic import kafka_stream
from barogram.streaming.column_store import start_cell_ingest

#: Records per micro-batch, so that a long backlog is worked off in bounded steps.
MAX_RECORDS = 10_000_000


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="barogram.service", description="Ingest a broker topic until stopped.")
    parser.add_argument("servers", help="broker addresses, host:port,...")
    parser.add_argument("topic", nargs="?", default="wx.obs.daily")
    parser.add_argument("--checkpoint", required=True, help="shared folder for progress and rejected records")
    parser.add_argument("--format", help="connector format of the column store")
    parser.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="connector option")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"barogram-ingest-{args.topic}").getOrCreate()
    options = dict(o.split("=", 1) for o in args.option)
    cells = ConnectorTable(args.format, options) if args.format else ParquetStore(posixpath.join(args.checkpoint, "cells"))
    rejected = ParquetStore(posixpath.join(args.checkpoint, "rejected"))
    records = kafka_stream(spark, args.servers, args.topic, max_offsets_per_trigger=MAX_RECORDS)
    start_cell_ingest(records, cells, rejected, posixpath.join(args.checkpoint, "progress")).awaitTermination()


if __name__ == "__main__":
    main()
