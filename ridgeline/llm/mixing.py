"""Mixing sources to target weights by weighted random order, in DataFrame operations only.

Every document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis); the smallest keys of a source are a weighted sample
without replacement.  A source whose target exceeds its size first passes
whole; the rest of its target is filled from its documents in key order.

No source is sorted in one task.  Keys are first cut into buckets of rising
value; the buckets' sizes say how many words come before each bucket, and only
within a bucket are documents ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 1024


def source_targets(
    sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Add each source's ``target`` in words to a table of ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words.  None gets more than ``most`` times its size; what
    is above goes to the others by weight.  One row per source, so the ordered
    passes here are small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    weighed = weighed.withColumn("most", F.col("source_size") * most).withColumn("full_at", F.col("most") / F.col("weight"))
    # Words per unit of weight rise alike for all sources, so sources fill up in the order of full_at.
    by_level, everything = Window.orderBy("full_at", F.col("source").asc_nulls_last()), Window.partitionBy()
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    spent = F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - spent) / weight_left
    levelled = weighed.withColumn("level", level).withColumn("open", F.col("level") < F.col("full_at"))
    # The level only falls after the first source that stays open, so that one has the highest.
    final = F.max(F.when(F.col("open"), F.col("level"))).over(everything)
    return levelled.select(
        "source", "source_size", F.when(F.col("open"), F.col("weight") * final).otherwise(F.col("most")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    quality: DataFrame | None = None,
    seed: int = 17,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
) -> DataFrame:
    """How often each document enters a mix that meets every source's target.

    ``quality`` holds ``doc_id`` and ``weight``, the documents' weights in the
    fractional pass, held between 0.1 and 10 (missing or null: 1; of several the
    highest).  Returns ``doc_id``,
    ``row_key`` (a hash of id and text), ``size`` (words of the text), ``source_size``,
    ``target`` and ``copies``.  A source's last document is taken if at least half
    of it lies within the target, so the total is off by half a document at most.

    A null text has no words and is taken only in whole passes; a null source is
    a source of its own; repeated rows draw the same key and are told apart by
    their order only; an empty table gives no rows.  Reruns agree.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("doc_id", "text").alias("row_key"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    weight = F.lit(1.0)
    if quality is not None:
        known = quality.groupBy(F.col("doc_id").alias("weighed_id")).agg(F.max("weight").alias("weight"))
        rows = rows.join(known, F.col("doc_id") == F.col("weighed_id"), "left")
        weight = F.greatest(F.lit(0.1), F.least(F.lit(10.0), F.coalesce("weight", F.lit(1.0))))
    rows = rows.select("doc_id", "row_key", "source", "size", (-F.log(uniform) / weight).alias("key"))
    rows = rows.withColumn("bucket", F.floor(F.col("key") / (1 + F.col("key")) * BUCKETS).cast("int"))
    rows = written(rows, "mixing_sizes")

    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    sources = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    targets = source_targets(sources, weights, share, most)
    # At most BUCKETS rows per source are ordered here.
    rising = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("before_bucket", F.coalesce(F.sum("bucket_size").over(rising), F.lit(0)))
    same_source = buckets["source"].eqNullSafe(targets["source"])
    buckets = buckets.join(targets, same_source).select(buckets["source"], "bucket", "before_bucket", "source_size", "target")

    within = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "row_key")
    ordered = rows.withColumn("up_to", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    same_bucket = ordered["source"].eqNullSafe(buckets["source"]) & (ordered["bucket"] == buckets["bucket"])
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    middle = F.col("before_bucket") + F.col("up_to") - F.col("size") / 2
    part = (F.col("size") > 0) & (middle <= F.col("target") - whole * F.col("source_size"))
    return ordered.join(buckets, same_bucket).select(
        "doc_id", "row_key", "size", "source_size", "target", (whole + part.cast("int")).cast("int").alias("copies")
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents, all columns, each as often as the mix takes it; rows that repeat one another share a number."""
    taken = mix.where("copies > 0").groupBy(F.col("row_key").alias("taken key")).agg(F.max("copies").alias("taken copies"))
    joined = docs.join(taken, F.xxhash64(docs["doc_id"], docs["text"]) == F.col("taken key"))
    repeated = joined.withColumn("taken turn", F.explode(F.sequence(F.lit(1), F.col("taken copies"))))
    return repeated.drop("taken key", "taken copies", "taken turn")
