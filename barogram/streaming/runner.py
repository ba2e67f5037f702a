"""Starting streaming queries with the jobs' triggers and checkpoints."""

from __future__ import annotations

from typing import Any

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# The stream job processes new records every two seconds until stopped.
MICRO_BATCH = {"processingTime": "2 seconds"}
# Process what is there now, in as many micro-batches as the source limits
# allow, then stop. Used for bounded runs and tests.
AVAILABLE_NOW = {"availableNow": True}


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict[str, Any] | None = None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or MICRO_BATCH)).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded (available-now) query and surface its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def stop_after(query: StreamingQuery, batches: int, timeout_s: float = 600.0) -> None:
    """Let ``query`` finish ``batches`` micro-batches, then stop it (a deliberate stop)."""
    import time

    deadline = time.monotonic() + timeout_s
    while time.monotonic() < deadline:
        error = query.exception()
        if error is not None:
            raise error
        done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
        if len(done) >= batches or not query.isActive:
            break
        time.sleep(0.2)
    query.stop()
