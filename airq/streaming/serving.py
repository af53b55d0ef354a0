"""The serving table kept up to date from the topic, without the lake between.

The table is a list of parts, each sorted by key, to which a micro-batch adds
its own rows. Every row carries the position of its message, and a key's row with the
greatest position counts, whichever micro-batch brought it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airq.operators.messages import POSITION, decode_payloads, to_lake_events
from airq.operators.serving import TABLE_COLUMNS, as_table_rows, next_load_time, serving_rows
from airq.sinks.files import write_sorted_table
from airq.streaming.epochs import PartWriter, epoch_writer, latest_folder, read_parts
from airq.streaming.ingest import triggered
from airq.streaming.positions import first_deliveries

ARRIVAL = ("timestamp", *POSITION)
ROWS = (
    "row_key string, sensor_id string, m struct<pm25 double, no2 double>, l struct<latitude double, longitude double>, "
    "t struct<date string, hour string>, loaded_at timestamp, position struct<timestamp timestamp, topic string, partition int, offset long>"
)
#: The table after a micro-batch: its parts, oldest first, the time of the load, and all messages so far and those without a row.
STATE = "parts array<struct<path string, rows long>>, loaded_at timestamp, messages long, skipped long"


def latest_rows(rows: DataFrame) -> DataFrame:
    """One row per key: that of the greatest position. Rows without a position come first."""
    rank = F.struct(*[F.col(f"position.{c}") for c in ARRIVAL])
    best = F.max_by(F.struct(*TABLE_COLUMNS[1:], "position"), rank)
    return rows.groupBy("row_key").agg(best.alias("r")).select("row_key", "r.*")


def _state(spark: SparkSession, out: str, before: int | None = None):
    folder = latest_folder(spark, out, before)
    return spark.read.schema(STATE).parquet(f"{folder}/state").first() if folder else None


def serving_writer(table: str, out: str) -> Callable[[DataFrame, int], None]:
    """For ``foreachBatch``: upserts a micro-batch of messages, each position once, into the table under ``out``."""
    writer = PartWriter(f"{out}/parts", lambda rows, path: write_sorted_table(rows, path, "row_key"), latest_rows)

    def load(batch: DataFrame, folder: str, earlier: str | None) -> None:
        spark = batch.sparkSession
        if earlier:
            before = spark.read.schema(STATE).parquet(f"{earlier}/state")
            parts, _, messages, skipped = before.first()
        else:
            before = spark.read.parquet(table)
            parts, messages, skipped = [(table, before.count())], 0, 0
        to_lake_events(decode_payloads(batch, keep=ARRIVAL), keep=ARRIVAL).write.parquet(f"{folder}/events")
        events = spark.read.parquet(f"{folder}/events")
        loaded_at = next_load_time(before)
        rows = as_table_rows(serving_rows(events.withColumn("raw_value", F.lit(None)), rank=ARRIVAL), loaded_at, rank=ARRIVAL)
        read, written = events.count(), rows.count()
        parts = writer.add(parts, rows.select(*TABLE_COLUMNS, F.struct(*ARRIVAL).alias("position")))
        state = [(parts, loaded_at, messages + read, skipped + read - written)]
        spark.createDataFrame(state, STATE).coalesce(1).write.parquet(f"{folder}/state")

    return epoch_writer(out, load)


def start_serving_load(
    messages: DataFrame, table: str, out: str, checkpoint: str, available_now: bool = False, interval: str | None = None
) -> StreamingQuery:
    """Upsert the messages' readings into the serving table that lies at ``table``, as they arrive.

    The table itself isn't changed: it is the first part of the one kept
    under ``out``. A micro-batch that runs again after a failure starts from
    the same parts, so it changes nothing but the load time. Messages without
    a sensor or a readable time give no row and are counted.
    """
    w = first_deliveries(messages).writeStream.queryName("serving_load").option("checkpointLocation", checkpoint)
    return triggered(w.foreachBatch(serving_writer(table, out)), available_now, interval).start()


def serving_table(spark: SparkSession, out: str) -> DataFrame:
    """The serving table after the last finished micro-batch, one row per key."""
    parts = _state(spark, out).parts
    rows = read_parts(spark, parts, ROWS)
    return (rows if len(parts) == 1 else latest_rows(rows)).select(*TABLE_COLUMNS)


def serving_counts(spark: SparkSession, out: str) -> tuple[int, int]:
    """Messages read so far, each position once, and those of them that gave no row."""
    state = _state(spark, out)
    return state.messages, state.skipped
