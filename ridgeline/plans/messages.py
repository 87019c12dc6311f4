"""Message queries: packing and publishing slices, decoding and auditing message records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import messages as M
from ridgeline.operators.prepare import prepare_impressions
from ridgeline.plans.common import load_impressions
from ridgeline.session import materialize, spread, work_dir
from ridgeline.sources.messages import Topic, write_messages
from ridgeline.sources.tables import read_spec, read_table, slice_bounds, to_epoch_ms
from ridgeline.spec import EVENT_TIME, LABEL

ORIGIN = "2018-02-01 00:00:00"
TOPIC = "impression_slices"
BROKER_LIMIT_BYTES = 1_048_576


def _slice_key(origin_ms: int, step_ms: int):
    t = F.col("__t") - F.lit(origin_ms)
    return ((t - F.pmod(t, F.lit(step_ms))) / F.lit(step_ms)).cast("long")


def _message_rows(spark: SparkSession, table_dir: str, start_ms: int | None = None, stop_ms: int | None = None) -> DataFrame:
    raw, spec = load_impressions(spark, table_dir)
    raw = raw.where(F.col(EVENT_TIME).isNotNull())
    if start_ms is not None:
        raw = raw.where((F.col(EVENT_TIME) >= F.lit(start_ms)) & (F.col(EVENT_TIME) < F.lit(stop_ms)))
    return M.message_rows(prepare_impressions(raw, spec), spec)


def pack_messages(spark: SparkSession, table_dir: str, origin: str = ORIGIN, step_ms: int = 1000) -> DataFrame:
    """One time-ordered JSON array of prepared rows per non-empty slice ``floor((t - origin) / step)``."""
    origin_ms = to_epoch_ms(origin)
    msgs = M.pack_chunks(_message_rows(spark, table_dir), _slice_key(origin_ms, step_ms), None)
    return msgs.select(
        F.timestamp_millis(F.lit(origin_ms) + F.col("__slice") * F.lit(step_ms)).alias("slice_start"), "n_rows", "value"
    )


def pack_messages_capped(
    spark: SparkSession, table_dir: str, max_rows: int = 200, origin: str = ORIGIN, step_ms: int = 1000
) -> DataFrame:
    """Slices cut into messages of at most ``max_rows`` rows, keyed by the slice start text."""
    origin_ms = to_epoch_ms(origin)
    chunks = M.pack_chunks(_message_rows(spark, table_dir), _slice_key(origin_ms, step_ms), max_rows)
    start_ms = F.lit(origin_ms) + F.col("__slice") * F.lit(step_ms)
    return chunks.select(
        F.timestamp_millis(start_ms).alias("slice_start"),
        "chunk",
        "n_rows",
        M.slice_text(start_ms).alias("key"),
        "value",
    )


def publish_slices(
    spark: SparkSession,
    table_dir: str,
    start: str = "2018-02-01 03:00:00",
    end: str = "2018-02-01 03:05:00",
    step_ms: int = 1000,
    topic: Topic | None = None,
    key: str | None = None,
) -> DataFrame:
    """Export job: one JSON-array message per non-empty slice from ``start`` to ``end`` inclusive.

    Records are keyed by their slice start (``yyyy-MM-dd HH:mm:ss``) so slices
    spread over topic partitions; ``key`` sets one constant key instead.

    Slices count from ``start``; rows are taken by event time whatever day they
    are filed under.  Each message is published as a (key, value) record to
    ``topic`` (a Kafka topic, or a folder of record files under the session's
    shared folder by default); a failed write fails the job.  The published
    messages are returned with their slice start and row count.
    """
    s, stop, _ = slice_bounds(start, end, step_ms)
    msgs = M.pack_chunks(_message_rows(spark, table_dir, s, stop), _slice_key(s, step_ms), None)
    start_ms = F.lit(s) + F.col("__slice") * F.lit(step_ms)
    out = msgs.select(
        F.timestamp_millis(start_ms).alias("slice_start"),
        "n_rows",
        (M.slice_text(start_ms) if key is None else F.lit(key)).alias("key"),
        "value",
    )
    if topic is None:
        topic = Topic(TOPIC, path=os.path.join(work_dir(spark, "publish_slices"), "records"))
    # Built once; the (key, value) records are published from the same rows that are returned.
    out = materialize(out, durable=True)
    write_messages(out, topic, mode="error")
    return out


def _records(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "feed_messages")


def _records_to_parse(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records spread over the session's cores: JSON parsing dominates these queries."""
    return spread(_records(spark, table_dir), M.RECORDS_PER_TASK)


def unpack_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """One typed row per object of every usable record; rejected records yield no rows."""
    spec = read_spec(spark, table_dir)
    decoded = M.decode_records(_records(spark, table_dir), spec)
    return M.usable_rows(decoded, spec, ["topic", "partition", "offset"])


def quarantine_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every record the streaming fit cannot use, with the first reason."""
    spec = read_spec(spark, table_dir)
    decoded = M.decode_records(_records(spark, table_dir), spec)
    return decoded.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")


def recover_rejected_rows(spark: SparkSession, table_dir: str, topic: Topic | None = None) -> DataFrame:
    """The sound rows of message records that the streaming fit rejects whole, published again.

    Nothing is repaired: a row counts if it is an object with a label of 0 or 1
    and every exported field as a number.  Records that break off give their
    complete objects.  Each record's sound rows are published to ``topic`` as one new
    record with its key, place and time, so they join the window they were meant for.
    """
    spec = read_spec(spark, table_dir)
    place = ["topic", "partition", "offset"]
    rejected = M.decode_records(_records(spark, table_dir), spec).where(F.col("reason").isNotNull())
    rows = materialize(M.sound_objects(rejected, spec, [*place, "timestamp", "key"]), durable=True)
    fields = F.to_json(F.struct(LABEL, *[F.col(f"`{c}`") for c in spec.exported]))
    messages = rows.groupBy(*place, "timestamp", "key").agg(F.array_sort(F.collect_list(F.struct("position", fields.alias("json")))).alias("r"))
    value = F.concat(F.lit("["), F.array_join("r.json", ","), F.lit("]"))
    if topic is None:
        topic = Topic(TOPIC, path=os.path.join(work_dir(spark, "recover_rejected_rows"), "records"))
    write_messages(messages.select(*place, "timestamp", "key", value.alias("value")), topic)
    return rows.drop("timestamp", "key")


def infer_message_schema(spark: SparkSession, table_dir: str) -> DataFrame:
    """Field names seen in any message object with their narrowest type and fill counts."""
    elements = M.json_elements(_records_to_parse(spark, table_dir))
    objects = elements.select("kind", M.once(F.from_json("text", "map<string,string>"), "literals"))
    fields = objects.select(F.inline(M.field_kinds(F.col("kind"), F.col("literals"))))
    fields = fields.select("field", M.json_type(F.col("kind"), F.col("literal")).alias("t"))
    agg = fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.count_if(F.col("t") != "null").alias("n_nonnull"),
        F.max(F.when(F.col("t") == "string", 3).when(F.col("t") == "double", 2).when(F.col("t") == "bigint", 1).otherwise(0)).alias("rank"),
    )
    type_name = F.element_at(F.array(F.lit("null"), F.lit("bigint"), F.lit("double"), F.lit("string")), F.col("rank") + 1)
    return agg.select("field", type_name.alias("type"), "n_objects", "n_nonnull")


def _shape_columns():
    v = F.try_parse_json(F.col("value"))
    arr = F.try_variant_get(v, "$", "array<variant>")
    is_object = F.startswith(F.schema_of_variant(v), F.lit("OBJECT"))
    n_rows = F.when(arr.isNotNull(), F.size(arr)).when(is_object, F.lit(1))
    maps = M.object_fields(F.col("value"))
    n_fields = F.when(n_rows.isNotNull(), F.size(F.array_distinct(F.flatten(F.transform(maps, F.map_keys)))))
    return v, arr, n_rows, n_fields


def message_shapes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bytes, rows and distinct field names of every record."""
    _, _, n_rows, n_fields = _shape_columns()
    return _records_to_parse(spark, table_dir).select(
        "topic", "partition", "offset",
        F.octet_length("value").cast("long").alias("value_bytes"),
        n_rows.cast("int").alias("n_rows"),
        n_fields.cast("int").alias("n_fields"),
    )


def oversize_messages(spark: SparkSession, table_dir: str, limit_bytes: int = BROKER_LIMIT_BYTES) -> DataFrame:
    """Records whose value is longer than a broker's default message limit."""
    recs = _records(spark, table_dir).where(F.octet_length("value") > limit_bytes)
    arr = F.try_variant_get(F.try_parse_json(F.col("value")), "$", "array<variant>")
    return recs.select(
        "topic", "partition", "offset",
        F.octet_length("value").cast("long").alias("value_bytes"),
        F.size(arr).cast("int").alias("n_objects"),
    ).withColumn("n_objects", F.when(F.col("n_objects") >= 0, F.col("n_objects")))


def dedupe_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records that are not retries: the first of each (topic, partition, key, value)."""
    recs = _records(spark, table_dir)
    first = recs.groupBy("topic", "partition", "key", "value").agg(F.min("offset").alias("offset"))
    return first.select("topic", "partition", "offset", "key", "value")


def message_sink(spark: SparkSession, table_dir: str, topic: Topic | None = None) -> DataFrame:
    """Write every record's key and value to a topic (or folder) and read them back, each source partition in order."""
    recs = _records(spark, table_dir)
    if topic is None:
        topic = Topic(TOPIC, path=os.path.join(work_dir(spark, "message_sink"), "records"))
    write_messages(recs, topic, mode="error")
    if topic.is_kafka:
        from ridgeline.sources.messages import read_messages

        return read_messages(spark, topic).select("key", "value")
    return spark.read.parquet(topic.path).orderBy("partition", "offset").select("key", "value")


# Expected-result SQL (DuckDB, tables registered as views under their names).

DEDUPE_MESSAGES_SQL = """
SELECT topic, "partition", min("offset") AS "offset", key, value
FROM feed_messages GROUP BY topic, "partition", key, value
"""

OVERSIZE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", CAST(strlen(value) AS BIGINT) AS value_bytes,
       CASE WHEN json_valid(value) AND json_type(value) = 'ARRAY'
            THEN CAST(json_array_length(value) AS INTEGER) END AS n_objects
FROM feed_messages WHERE strlen(value) > 1048576
"""
