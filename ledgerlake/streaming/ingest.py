"""Structured Streaming jobs over the purchase topic.

The source is Kafka in production (``kafka_stream``). Any streaming DataFrame
with the Kafka columns (value, topic, partition, offset, timestamp) works, so
tests and replays feed a file stream of captured messages instead.

Exactly-once: the sink is a file table with a checkpoint; a restart resumes
from the committed offsets and never appends committed input again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import stored_lookup
from ..schemas import SOURCE_COLUMNS
from ..session import reclaimed_scratch
from ..sources import KeyedTable, overwrite_table, read_table
from .events import (EVENT_FIELDS, decode_purchase_events, decoded_fields, is_bad_message,
                     message_text, with_parsed)

_POSITION = SOURCE_COLUMNS["compra_eventos"]
_REGISTER = T.StructType([T.StructField("idcompra", T.LongType()), T.StructField("arrived", T.StructType(
    [T.StructField(c, _POSITION[c]) for c in ("timestamp", "partition", "offset")]))])


def kafka_stream(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to ``topic`` from the earliest offset (needs the Kafka package)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load())


def purchase_stream_to_bronze(messages: DataFrame, bronze_path: str, checkpoint: str,
                              fmt: str = "parquet", available_now: bool = False,
                              processing_time: str | None = None):
    """Decode every message and append each micro-batch to the bronze table.

    Returns the running :class:`StreamingQuery`. With ``available_now`` the
    query processes what is available and stops (a catch-up or replay run).
    """
    writer = (decode_purchase_events(messages).writeStream.format(fmt)
              .outputMode("append").option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(bronze_path)


def purchase_stream_with_quarantine(messages: DataFrame, bronze_path: str,
                                    quarantine_path: str, checkpoint_root: str,
                                    fmt: str = "parquet", available_now: bool = False):
    """Good messages decoded into bronze; bad ones, raw, into a quarantine table.

    Two streaming queries read the same source, each with its own checkpoint
    and a transactional file sink, so each table receives every message of
    its kind exactly once, also across restarts. Returns both queries.
    """
    marked = with_parsed(messages).withColumn("_bad", is_bad_message())
    good = marked.where(~F.col("_bad")).select(*decoded_fields())
    bad = marked.where(F.col("_bad")).select("topic", "partition", "offset", "timestamp",
                                             message_text(F.col("value")).alias("raw"))
    queries = []
    for name, df, path in (("bronze", good, bronze_path), ("quarantine", bad, quarantine_path)):
        writer = (df.writeStream.format(fmt).outputMode("append")
                  .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start(path))
    return queries


def read_streamed_bronze(spark: SparkSession, bronze_path: str, fmt: str = "parquet") -> DataFrame:
    """Batch read of the rows the stream has committed to its bronze table."""
    return read_table(spark, bronze_path, fmt)


def _hourly_counts(messages: DataFrame) -> DataFrame:
    decoded = with_parsed(messages).select("timestamp", *decoded_fields())
    return (decoded.groupBy(F.window("timestamp", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count("idcompra").alias("invoices"),
                 F.sum(F.coalesce("totalFact", F.lit(0.0))).alias("total_fact"))
            .select(F.col("w.start").alias("window_start"), "messages", "invoices",
                    "total_fact"))


def purchase_events_by_hour(messages: DataFrame, output_path: str, checkpoint: str,
                            fmt: str = "parquet", available_now: bool = True):
    """Messages, decoded invoices and invoiced total per arrival hour.

    A late message still counts in its own hour, so no watermark drops state:
    the state holds one row per hour seen, bounded by the time span. Each
    micro-batch rewrites the (small) complete table at ``output_path``.
    """
    def publish(batch: DataFrame, _batch_id: int) -> None:
        overwrite_table(batch, output_path, fmt)

    writer = (_hourly_counts(messages).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_purchase_messages(messages: DataFrame) -> DataFrame:
    """Latest decoded message per invoice id, with its arrival time, partition and
    offset as ``arrived``.

    ``max_by`` is a partial aggregate, so repeated ids combine map-side.
    """
    decoded = with_parsed(messages).select("timestamp", "partition", "offset", *decoded_fields())
    rest = [c for c in EVENT_FIELDS if c != "idcompra"]
    latest = (decoded.where(F.col("idcompra").isNotNull())
              .withColumn("arrived", F.struct("timestamp", "partition", "offset")).groupBy("idcompra")
              .agg(F.max_by(F.struct(*rest, "arrived"), "arrived").alias("m")))
    return latest.select("idcompra", "m.*")


def message_register(spark: SparkSession, path: str) -> KeyedTable:
    """Table of the latest message seen per invoice id; clear it before its first use."""
    return KeyedTable(spark, path, "idcompra", _REGISTER)


def unseen_messages(messages: DataFrame, register: KeyedTable) -> DataFrame:
    """The latest message per invoice id, without those older than one that an earlier
    batch brought. A message that the register holds already is returned again, so a
    batch interrupted half-way can be repeated."""
    latest = stored_lookup(latest_purchase_messages(messages), "purchase-messages")
    known = register.near(latest).select("idcompra", F.col("arrived").alias("_known"))
    newer = latest.join(known, "idcompra", "left").where("_known is null or arrived >= _known")
    return stored_lookup(newer.drop("_known"), "purchase-updates")


def register_messages(register: KeyedTable, updates: DataFrame) -> None:
    """Note ``updates`` as seen, once their effects are stored."""
    register.merge(updates.select("idcompra", "arrived"), lambda stored, new: stored.join(
        new.select("idcompra"), "idcompra", "left_anti").unionByName(new))


def silver_rows(updates: DataFrame) -> DataFrame:
    """Messages in silver form: a ``yyyy-MM-dd`` date text becomes a date (else null)
    and null amounts become 0.0."""
    return updates.select(
        "idcompra", "idPuntoVenta", "nitProv", "razonSocialProv", "numfact",
        F.try_to_date("fechaProv", "yyyy-MM-dd").alias("fechaProv"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c)
          for c in ["totalFact", "importeNeto", "creditoFiscal"]])


def merge_into_silver(silver: KeyedTable, register: KeyedTable, messages: DataFrame) -> None:
    """Merge a batch of messages into the stored silver purchases by invoice id: the
    latest message for an id replaces its row or adds one. Other rows, silver's row
    without an id included, stay. Merging a batch again changes nothing, and a message
    older than one merged before is passed over."""
    with reclaimed_scratch(silver.spark):
        updates = unseen_messages(messages, register)
        silver.merge(silver_rows(updates), lambda stored, new: stored.join(
            new.select("idcompra"), "idcompra", "left_anti").unionByName(new))
        register_messages(register, updates)


def purchase_stream_to_silver(messages: DataFrame, silver: KeyedTable, register: KeyedTable,
                              checkpoint: str, available_now: bool = False):
    """Keep silver purchases up to date with the message stream, batch by batch.

    A batch that a stop interrupts runs again after the restart, which is harmless.
    Returns the running query.
    """
    writer = (messages.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _: merge_into_silver(silver, register, batch)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
