"""The observation ingest as a service that feeds a wide-column store."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barogram.operators.cells import OBSERVATION_QUALIFIERS, to_cells
from barogram.operators.cleaning import parse_records, quarantine
from barogram.functions.dialects import OK
from barogram.schemas import CELL
from barogram.sinks.external import Store
from barogram.streaming.jobs import once_per_position
from barogram.streaming.runner import start

POSITIONED_CELL = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), *CELL.fields])
REJECTED = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)


def start_cell_ingest(records: DataFrame, cells: Store, rejected: Store, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Empty both stores, then send every complete record's five cells to ``cells``.

    Each start keeps its progress in a new folder under ``checkpoint``, so the
    emptied stores are filled from the topic's start again. A partition's records arrive in offset order, which keeps the last write of a
    date the newest; the source's limits bound how many come at once. Records
    with a missing measure are skipped, unusable ones go to ``rejected``.
    """
    spark = records.sparkSession
    cells.replace(spark, POSITIONED_CELL)
    rejected.replace(spark, REJECTED)

    def hand_over(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_records(batch, keep=("partition", "offset", "value"), with_reason=True).persist()
        rejected.put(quarantine(parsed).select(*REJECTED.fieldNames()), batch_id)
        complete = parsed.filter((F.col("status") == OK) & (F.col("date") != "")).withColumn("row_key", F.col("date"))
        ordered = complete.repartition("partition").sortWithinPartitions("partition", "offset")
        cells.put(to_cells(ordered, "info", OBSERVATION_QUALIFIERS, keep=("partition", "offset")), batch_id)
        parsed.unpersist()

    progress = posixpath.join(checkpoint, uuid.uuid4().hex[:12])
    return start(once_per_position(records).writeStream.foreachBatch(hand_over), progress, trigger)
