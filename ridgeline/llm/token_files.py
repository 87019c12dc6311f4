"""Token ids of a corpus in seekable Zstandard files.

Each document is a frame of its own.  A file ends with a skippable frame that
lists the document ids and, last, the seek table of the public seekable format:
compressed size, plain size and checksum of every frame.  Readers find a
document's frame from the table and decompress nothing else; ordinary
Zstandard tools can still decompress the whole file.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.encoding import text_encoder
from ridgeline.llm.tables import open_store, written
from ridgeline.session import work_dir

SKIPPABLE_MAGIC = 0x184D2A50  # of the frame with the document ids
TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
FOOTER = "<IBI"  # number of frames, flags, magic number
FOOTER_SIZE = struct.calcsize(FOOTER)
HEADER = "<II"  # magic number and size of a skippable frame
IDS_HEADER = "<II"  # bytes per token id, number of documents
HEADER_SIZE = struct.calcsize(HEADER)
BLOCK_BYTES = 8 << 20  # that a reader of a whole file asks for at once
NO_ID = np.iinfo(np.int64).min  # stands for a null document id


class TokenFileWriter:
    """Appends documents' ids to an output stream; ``close`` adds the document ids and the seek table."""

    def __init__(self, stream, width: int):
        self.stream, self.width = stream, width
        self.compressor = zstandard.ZstdCompressor(level=1, write_content_size=True)
        self.entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.stream.write(frame)
        self.entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)

    def close(self) -> None:
        listed = struct.pack(IDS_HEADER, self.width, len(self.doc_ids)) + np.array(self.doc_ids, "<i8").tobytes()
        self.stream.write(struct.pack(HEADER, SKIPPABLE_MAGIC, len(listed)) + listed)
        table = np.array(self.entries, ENTRY).tobytes()
        self.stream.write(struct.pack(HEADER, TABLE_MAGIC, len(table) + FOOTER_SIZE) + table)
        self.stream.write(struct.pack(FOOTER, len(self.entries), HAS_CHECKSUMS, FOOTER_MAGIC))
        self.stream.close()


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        store, inner = open_store(path)
        self.file = store.open_input_file(inner)
        size = self.file.size()
        count, flags, magic = struct.unpack(FOOTER, self.file.read_at(FOOTER_SIZE, size - FOOTER_SIZE))
        if magic != FOOTER_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError(f"{path} does not end with a seek table")
        table_at = size - FOOTER_SIZE - count * ENTRY.itemsize
        self.entries = np.frombuffer(self.file.read_at(count * ENTRY.itemsize, table_at), ENTRY)
        listed_at = table_at - HEADER_SIZE - 8 * count
        self.doc_ids = np.frombuffer(self.file.read_at(8 * count, listed_at), "<i8")
        self.width, _ = struct.unpack(IDS_HEADER, self.file.read_at(HEADER_SIZE, listed_at - HEADER_SIZE))
        self.frame_at = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.lengths = self.entries["plain"].astype(np.int64) // self.width
        self.decompressor = zstandard.ZstdDecompressor()

    def ids(self, position: int) -> np.ndarray:
        """Token ids of the document at a position in the file; a damaged frame is an error."""
        return self._decoded(position, self.file.read_at(int(self.entries["packed"][position]), int(self.frame_at[position])))

    def all_ids(self) -> Iterator[np.ndarray]:
        """Token ids of all documents in order, read in blocks of whole frames."""
        first = 0
        while first < len(self.entries):
            begin = int(self.frame_at[first])
            end = max(first + 1, int(np.searchsorted(self.frame_at, begin + BLOCK_BYTES, "right")) - 1)
            block = memoryview(self.file.read_at(int(self.frame_at[end]) - begin, begin))
            for position in range(first, end):
                yield self._decoded(position, block[self.frame_at[position] - begin : self.frame_at[position + 1] - begin])
            first = end

    def _decoded(self, position: int, frame: bytes | memoryview) -> np.ndarray:
        plain = self.decompressor.decompress(frame)
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self.entries["checksum"][position]:
            raise ValueError(f"document {self.doc_ids[position]}: checksum differs")
        return np.frombuffer(plain, f"<u{self.width}")

    def find(self, doc_id: int) -> np.ndarray | None:
        """Token ids of a document by its id, or None if the file does not hold it."""
        at = int(np.searchsorted(self.doc_ids, doc_id))
        return self.ids(at) if at < len(self.doc_ids) and self.doc_ids[at] == doc_id else None


def write_token_files(docs: DataFrame, vocabulary_file: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode every text, add ``end_id`` and write the ids to files in ascending ``doc_id`` order.

    Returns the index, a row per file: ``file_no`` (in document order), ``path``,
    ``n_docs``, ``n_ids``.  Files of failed attempts are not in the index.  A
    null text counts as empty; null document ids come first; repeated rows are
    all written; other columns are left out.  An empty table gives no files.
    """
    folder = folder or work_dir(docs.sparkSession, "token_files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, total = text_encoder(vocabulary_file), None, 0
        number = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{number:06d}-{uuid.uuid4().hex}.zst"
        for batch in batches:
            if writer is None:
                store, inner = open_store(path)
                store.create_dir(inner.rpartition("/")[0], recursive=True)
                writer = TokenFileWriter(store.open_output_stream(inner, compression=None), encoder.width)
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist(), end_id)):
                writer.add(doc_id, ids)
                total += len(ids) // encoder.width
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict(
                {"file_no": pa.array([number], pa.int32()), "path": [path], "n_docs": [len(writer.doc_ids)], "n_ids": [total]}
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return written(ordered.mapInArrow(write, "file_no int, path string, n_docs long, n_ids long"), "token_file_index")


def read_token_files(index: DataFrame) -> DataFrame:
    """Read the files of an index back: per document ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum covers the
    ids as little-endian unsigned 32-bit integers.
    """
    # One row per file: small enough for a single ordered pass.
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = index.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                file = TokenFile(path)
                starts = start + np.cumsum(file.lengths) - file.lengths
                sums = [zlib.crc32(ids.astype("<u4").tobytes()) for ids in file.all_ids()]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(file.doc_ids, mask=file.doc_ids == NO_ID),
                        pa.array(starts, pa.int64()),
                        pa.array(file.lengths, pa.int64()),
                        pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = files.repartition(max(1, index.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
