"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into equal cells.  Every shard owns many points on it, and a
document belongs to the first point clockwise of its cell.  No shard takes more
than its share: what a full shard cannot take continues clockwise to the next
one with room, so counts differ by at most one while most documents stay where
the ring puts them when a shard is added.
"""

from __future__ import annotations

import hashlib
from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 16
POINTS_PER_SHARD = 64


def ring_owners(n_shards: int, points: int = POINTS_PER_SHARD, cell_bits: int = CELL_BITS) -> list[int]:
    """The shard that owns each cell: the one whose point is the first at or after it."""
    cells = 1 << cell_bits
    if not 0 < n_shards * points <= cells:
        raise ValueError(f"{n_shards} shards with {points} points each do not fit a ring of {cells} cells")
    at: dict[int, int] = {}
    for shard in range(n_shards):
        for point in range(points):
            digest = hashlib.blake2b(f"{shard}/{point}".encode(), digest_size=8).digest()
            at.setdefault(int.from_bytes(digest, "big") % cells, shard)
    owners, owner = [0] * cells, at[min(at)]
    for cell in reversed(range(cells)):
        owners[cell] = owner = at.get(cell, owner)
    return owners


def bounded_loads(counts: dict[int, int], owners: list[int], n_shards: int) -> list[tuple[int, int, int, int, int]]:
    """Share out the cells' documents: ``(cell, from, to, shard, slot)`` for each run of a cell's documents.

    Documents ``from`` up to ``to`` of the cell go to the shard, the first of them
    to the given slot.  Each shard takes its even share exactly.
    """
    total = sum(counts.values())
    room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    filled = [0] * n_shards
    runs = []

    def place(cell: int, start: int, end: int, shard: int) -> int:
        taken = min(end - start, room[shard] - filled[shard])
        if taken:
            runs.append((cell, start, start + taken, shard, filled[shard]))
            filled[shard] += taken
        return start + taken

    waiting: deque[tuple[int, int, int]] = deque()
    left = {cell: place(cell, 0, counts[cell], owners[cell]) for cell in sorted(counts)}
    for lap in range(2):
        for cell, shard in enumerate(owners):
            if lap == 0 and left.get(cell, 0) < counts.get(cell, 0):
                waiting.append((cell, left[cell], counts[cell]))
            while waiting and filled[shard] < room[shard]:
                source, start, end = waiting.popleft()
                if (start := place(source, start, end, shard)) < end:
                    waiting.appendleft((source, start, end))
    return runs


def shard_documents(docs: DataFrame, n_shards: int = 24) -> DataFrame:
    """Per document its shard (0 up to ``n_shards``) and its slot there, counted from 0 without gaps.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8 for the id),
    ``text_crc32``, ``shard`` and ``slot``.  A null text has no bytes; null ids
    share a cell; repeated rows each get a slot of their own; an empty table
    gives no rows.  Other columns are not carried.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - CELL_BITS).cast("int").alias("cell"),
    )
    # At most one row per cell of the ring, whatever the number of documents.
    counts = dict(rows.groupBy("cell").count().collect())
    runs = bounded_loads(counts, ring_owners(n_shards), n_shards)
    runs = spark.createDataFrame(runs, "cell int, from_place long, to_place long, shard int, first_slot long")
    order = Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size")
    placed = rows.withColumn("place", F.row_number().over(order) - 1)
    inside = (placed.cell == runs.cell) & (placed.place >= runs.from_place) & (placed.place < runs.to_place)
    return placed.join(F.broadcast(runs), inside).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place") - F.col("from_place")).alias("slot")
    )
