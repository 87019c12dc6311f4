"""Packing token ids into fixed windows that all hold the sources in the target proportions.

Every source is a queue of documents.  Windows are filled by deficit round
robin: each window credits every source with its share of the window, a source
is served while its credit reaches the smallest piece, and what it was not
served stays credited to it in the next window.

The queues are cut into parts that many tasks fill side by side.  A part begins
where the proportions say the queues should stand, with the fraction of a token
that each source is still owed, so credits carry over between parts as well.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.encoding import text_encoder
from ridgeline.llm.tables import written

WINDOWS_PER_PART = 512
SMALLEST_PIECE = 64
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string, ids binary"
)


def encode_queues(docs: DataFrame, vocabulary_file: str, end_id: int) -> DataFrame:
    """Encode every document and note its place in its source's queue.

    ``task`` and ``ahead`` say which task encoded it and how many ids of the same
    source that task had encoded before.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = text_encoder(vocabulary_file), TaskContext.get().partitionId()
        queued: dict[str | None, int] = {}
        for batch in batches:
            ids = encoder.encode(batch.column(2).to_pylist(), end_id)
            ahead, lengths = [], [len(i) // encoder.width for i in ids]
            for source, length in zip(batch.column(1).to_pylist(), lengths):
                ahead.append(queued.get(source, 0))
                queued[source] = ahead[-1] + length
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([task] * len(ids), pa.int32()),
                    pa.array(ahead, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array([encoder.width] * len(ids), pa.int32()),
                    pa.array(ids, pa.binary()),
                ],
                ["doc_id", "source", "task", "ahead", "doc_tokens", "width", "ids"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    schema = "doc_id long, source string, task int, ahead long, doc_tokens long, width int, ids binary"
    return written(rows.mapInArrow(encoded, schema), "packing_ids")


def fill_windows(lengths: list[int], owed: np.ndarray, window: int, smallest: int) -> Iterator[list[tuple[int, int]]]:
    """Deficit round robin over queues: for each window the ``(queue, tokens)`` served, in order.

    ``lengths`` are the queues' tokens and ``owed`` the credit each brings along.
    Every window but the last is full, and all queues end empty.
    """
    left = np.array(lengths, np.int64)
    share = left / max(1, left.sum())
    credit = np.array(owed, float)
    turn = 0
    while total := int(left.sum()):
        room = min(window, total)
        credit += share * room
        served = np.zeros(len(left), np.int64)
        due = np.minimum(np.floor(credit), left).astype(np.int64)
        ready = np.flatnonzero((due >= smallest) | ((due == left) & (due > 0)))
        order = np.concatenate([ready[ready >= turn], ready[ready < turn]])
        for queue in order:
            served[queue] = take = min(int(due[queue]), room)
            room -= take
            if not room:
                turn = int(queue) + 1
                break
        for queue in np.argsort(-(credit - served), kind="stable") if room else ():
            take = min(int(left[queue] - served[queue]), room)  # the most indebted sources fill what is left
            served[queue] += take
            room -= take
            if not room:
                break
        left -= served
        credit -= served
        yield [(int(q), int(served[q])) for q in np.flatnonzero(served)]


def _pack_part(
    part: int, rows: list[dict], window: int, smallest: int, owed: dict, windows_per_part: int, with_ids: bool
) -> Iterator[tuple]:
    """Fill the windows of one part from its rows, the slices of documents that fall into it."""
    queues: dict[str | None, list[dict]] = {}
    for row in sorted(rows, key=lambda r: (r["source"] is not None, r["source"] or "", r["queue_at"])):
        queues.setdefault(row["source"], []).append(row)
    names = list(queues)
    lengths = [sum(r["slice_tokens"] for r in queues[n]) for n in names]
    at = [[0, 0] for _ in names]  # document and token within it where each queue stands
    at_ids = [memoryview(b"")] * len(names)  # that document's ids as 32-bit numbers
    credit = np.array([owed.get(n, 0.0) for n in names])
    for number, served in enumerate(fill_windows(lengths, credit, window, smallest)):
        offset = 0
        for queue, tokens in served:
            docs, place = queues[names[queue]], at[queue]
            while tokens:
                row = docs[place[0]]
                take = min(tokens, row["slice_tokens"] - place[1])
                if not place[1]:
                    wide = at_ids[queue] = memoryview(np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")).cast("B")
                else:
                    wide = at_ids[queue]
                ids = wide[4 * place[1] : 4 * (place[1] + take)]
                sequence = part * (windows_per_part * 2) + number
                yield (
                    row["doc_id"], row["slice_start"] + place[1], take, zlib.crc32(ids), row["doc_tokens"], sequence, offset,
                    row["source"], bytes(ids) if with_ids else None,
                )
                offset += take
                tokens -= take
                place[1] += take
                if place[1] == row["slice_tokens"]:
                    place[0], place[1] = place[0] + 1, 0


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    end_id: int,
    window: int = 2048,
    smallest: int = SMALLEST_PIECE,
    windows_per_part: int = WINDOWS_PER_PART,
    with_ids: bool = True,
) -> DataFrame:
    """Pack every document's ids, ``end_id`` included, into sequences of at most ``window`` tokens.

    A source's target share is its share of all tokens, so every window mirrors
    the corpus and no document is left over.  Returns a row per piece:
    ``doc_id``, ``start`` and ``length`` within its document, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, ``source``
    and, unless switched off, ``ids`` (little-endian unsigned 32-bit).  Only the
    last window of each part can be short, so about one token in 1,000 is padding.

    A null text is empty and still ends with ``end_id``; a null source is a
    source of its own; repeated rows are all packed; an empty table gives no rows.
    """
    queue = encode_queues(docs, vocabulary_file, end_id)
    per_task = queue.groupBy("source", "task").agg(F.sum("doc_tokens").alias("tokens"))
    # One row per source and task that encoded some of it.
    by_task = Window.partitionBy("source").orderBy("task")
    per_task = per_task.select(
        F.col("source").alias("queue_source"),
        F.col("task").alias("queue_task"),
        (F.sum("tokens").over(by_task) - F.col("tokens")).alias("earlier"),
        F.sum("tokens").over(Window.partitionBy("source")).alias("source_tokens"),
    )
    total = queue.agg(F.coalesce(F.sum("doc_tokens"), F.lit(0))).first()[0]
    parts = max(1, -(-total // (window * windows_per_part)))

    # Part p takes tokens floor(p * source_tokens / parts) up to the next part's first from every queue.
    same = F.col("source").eqNullSafe(F.col("queue_source")) & (F.col("task") == F.col("queue_task"))
    placed = queue.join(per_task, same).select(
        "source", "doc_id", "doc_tokens", "width", "ids", "source_tokens", (F.col("earlier") + F.col("ahead")).alias("queue_at")
    )
    first_of = lambda part: F.expr(f"cast(({part} * cast(source_tokens as decimal(38,0))) div {parts} as bigint)")
    part_of = lambda token: F.expr(f"cast((({token} + 1) * cast({parts} as decimal(38,0)) - 1) div source_tokens as bigint)")
    cut = placed.withColumn("part", F.explode(F.sequence(part_of("queue_at"), part_of("(queue_at + doc_tokens - 1)"))))
    start = F.greatest(F.lit(0), first_of("part") - F.col("queue_at"))
    end = F.least(F.col("doc_tokens"), first_of("(part + 1)") - F.col("queue_at"))
    cut = cut.withColumn("slice_start", start).withColumn("slice_tokens", end - start).where("slice_tokens > 0")
    cut = cut.select(
        "part", "source", "doc_id", "doc_tokens", "width", "source_tokens", "slice_start", "slice_tokens",
        (F.col("queue_at") + F.col("slice_start")).alias("queue_at"),
        F.expr("substring(ids, cast(slice_start * width + 1 as int), cast(slice_tokens * width as int))").alias("ids"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts_of() -> Iterator[tuple[int, list[dict]]]:
            rows: list[dict] = []
            for batch in batches:
                for row in batch.to_pylist():
                    if rows and row["part"] != rows[0]["part"]:
                        yield rows[0]["part"], rows
                        rows = []
                    rows.append(row)
            if rows:
                yield rows[0]["part"], rows

        names = [f.split()[0] for f in PIECES.split(", ")]
        types = [pa.int64()] * 7 + [pa.string(), pa.binary()]
        for part, rows in parts_of():
            owed = {r["source"]: part * r["source_tokens"] % parts / parts for r in rows}
            pieces = list(_pack_part(part, rows, window, smallest, owed, windows_per_part, with_ids))
            columns = zip(*pieces)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    packed = cut.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(pack, PIECES)
    return packed if with_ids else packed.drop("ids")
