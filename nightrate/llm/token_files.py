"""Token ids of documents in compressed files that can be read document by document.

A file is a series of independent Zstandard frames, one for each document, in
the published seekable format: a table at its end gives each frame's compressed
size, size and checksum. So any Zstandard program can unpack a whole file, and a
reader that wants single documents finds and unpacks only theirs. A frame holds
ids as little-endian unsigned 32-bit integers. The frame before the table is one
that Zstandard skips; it names the documents and the file's place in the order.

Files are written by Spark's text writer, which takes bytes as they are: it
reaches every store that Spark reaches, and what a lost or repeated task has
written never counts. A file is one row; the writer's line end is the mark that
closes the format's table.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from io import BytesIO
from struct import calcsize, pack, unpack
from typing import BinaryIO
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nightrate.llm.bpe import tokenizer_definition
from nightrate.llm.tables import map_batches, read_documents, stored
from nightrate.session import output_root

#: Compressed bytes after which the next file begins.
FILE_BYTES = 16_000_000
BATCH_BYTES = 4_000_000
END_ID = 1

#: The seekable format's numbers.
NAMES_MAGIC, TABLE_MAGIC, CLOSING_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY, FOOTER, SKIPPABLE = "<III", "<IBI", "<II"


#: Where signs follow a letter, a word ends for vocabularies that take words and signs apart.
WORD_ENDS = re.compile(rb"(?<=[a-z])(?=[.,;:!?])")


class WordIds(dict):
    """Ids of words, by the tokenizers library; the first ones seen, most of them frequent, are kept."""

    LIMIT = 500_000

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def whole(self, text: bytes) -> bytes:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        ids = self.whole(word)
        if len(self) < self.LIMIT and len(word) < 64:
            self[word] = ids
        return ids

    def words(self, text: bytes) -> bytes:
        if b"<" not in text:  # in capitals, special tokens are ordinary text
            text = text.lower()
        return b"".join(map(self.__getitem__, WORD_ENDS.sub(b" ", text).split()))


@lru_cache(maxsize=2)
def _word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FileWriter:
    """Collects documents for one file after the other."""

    def __init__(self, part: int):
        self.part, self.number = part, 0
        self.packer = zstandard.ZstdCompressor(write_content_size=True)
        self._begin()

    def _begin(self) -> None:
        self.frames, self.entries, self.names, self.size = [], [], [], 0

    def add(self, doc_id: int, ids: bytes) -> None:
        frame = self.packer.compress(ids)
        self.frames.append(frame)
        self.entries.append(pack(ENTRY, len(frame), len(ids), checksum(ids)))
        self.names.append(doc_id)
        self.size += len(frame)

    def finish(self) -> bytes:
        """The file but for the closing mark."""
        names = pack("<II", self.part, self.number) + self.packer.compress(np.array(self.names, "<i8").tobytes())
        entries = [*self.entries, pack(ENTRY, calcsize(SKIPPABLE) + len(names), 0, checksum(b""))]
        footer = pack(FOOTER, len(entries), HAS_CHECKSUMS, CLOSING_MAGIC)
        content = b"".join([*self.frames, pack(SKIPPABLE, NAMES_MAGIC, len(names)), names,
                            pack(SKIPPABLE, TABLE_MAGIC, len(entries) * calcsize(ENTRY) + len(footer)), *entries, footer[:-4]])
        self.number += 1
        self._begin()
        return content


class TokenFile:
    """One file's documents; reads and unpacks only what is asked for, and checks it."""

    def __init__(self, file: BinaryIO):
        self.file, self.unpacker = file, zstandard.ZstdDecompressor()
        end = file.seek(0, 2)
        count, _, magic = unpack(FOOTER, self._read(end - calcsize(FOOTER), calcsize(FOOTER)))
        if magic != CLOSING_MAGIC:
            raise ValueError("not a complete token file")
        size = count * calcsize(ENTRY)
        self.table = np.frombuffer(self._read(end - calcsize(FOOTER) - size, size), "<u4").reshape(-1, 3)
        self.starts = np.concatenate(([0], np.cumsum(self.table[:, 0], dtype=np.int64)))
        names = self._read(int(self.starts[-2]), int(self.table[-1, 0]))[calcsize(SKIPPABLE):]
        self.place = unpack("<II", names[:8])
        self.doc_ids = np.frombuffer(self.unpacker.decompress(names[8:]), "<i8")
        self.n_tokens = self.table[:-1, 1].astype(np.int64) // 4

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def ids(self, k: int) -> bytes:
        """The ids of the file's document number ``k``."""
        data = self.unpacker.decompress(self._read(int(self.starts[k]), int(self.table[k, 0])))
        if checksum(data) != self.table[k, 2]:
            raise ValueError(f"document {self.doc_ids[k]} is damaged")
        return data


def _write(encode: Callable[[bytes], bytes], end: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = FileWriter(TaskContext.get().partitionId())
        row = lambda: pa.RecordBatch.from_arrays([pa.array([writer.finish()], pa.binary())], ["value"])
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
                writer.add(doc_id, encode(text.as_py() or b"") + end)
                if writer.size >= FILE_BYTES:
                    yield row()
        if writer.names:
            yield row()
    return run


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int | None = END_ID, by_words: bool = True) -> None:
    """Write all documents' token ids to a new folder ``path``, in ascending order of doc_id.

    ``definition`` is the text of a vocabulary file of the tokenizers library, and
    ``end_id`` closes each document. ``by_words`` is for vocabularies that
    lower-case texts, drop spaces and take words and signs apart, so that a text's
    tokens are those of its words; turn it off for others.

    A null text counts as empty. Repeated rows are written each. Rows without a
    doc_id are left out. Other columns than doc_id and text aren't read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary, whatever the data's size
    end = b"" if end_id is None else pack("<I", end_id)

    def run(batches):
        own = _word_ids(shared.value)
        return _write(own.words if by_words else own.whole, end)(batches)

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = map_batches(ordered, run, "value binary").select(F.col("value").cast("string"))
    mark = pack("<I", CLOSING_MAGIC).decode("latin-1")
    files.write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", mark).text(path)


def _documents(wanted: Iterable[int] | None):
    wanted = None if wanted is None else np.array(sorted(wanted), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = TokenFile(BytesIO(content.as_py()))
                before = np.cumsum(file.n_tokens) - file.n_tokens
                chosen = np.arange(len(before)) if wanted is None else np.flatnonzero(np.isin(file.doc_ids, wanted))
                # Never more than about BATCH_BYTES of ids at once, or one document.
                parts = np.cumsum(file.n_tokens[chosen] * 4) // BATCH_BYTES
                for own in np.split(chosen, np.flatnonzero(np.diff(parts)) + 1):
                    part, number = (np.full(len(own), x, np.int64) for x in file.place)
                    yield pa.RecordBatch.from_arrays(
                        [*map(pa.array, (file.doc_ids[own], part, number, before[own], file.n_tokens[own])), pa.array([file.ids(k) for k in own], pa.binary())],
                        ["doc_id", "part", "number", "before", "n_tokens", "ids"])
    return run


def read_token_files(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """The documents in a folder of token files, or those in ``doc_ids``; others aren't unpacked.

    Returns doc_id, part and number (the file's place in the order of all), before
    (ids before the document in its file), n_tokens and ids. A damaged document
    that is asked for raises an error.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return map_batches(files, _documents(doc_ids), "doc_id long, part long, number long, before long, n_tokens long, ids binary")


def with_starts(documents: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids in front of a document in all files.

    One task adds up the files' totals, of which there is one for each
    ``FILE_BYTES`` or each partition written.
    """
    files = documents.groupBy("part", "number").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("part", "number", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    return documents.join(offsets, ["part", "number"]).withColumn("start", F.col("offset") + F.col("before")).drop("offset")


def token_files_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids to files, and return what the files hold: each document's place, length and a digest."""
    path = f"{output_root(spark)}/token_files/{uuid4().hex}"
    write_token_files(read_documents(spark, sf_dir), path, tokenizer_definition())
    found = stored(read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-file-documents")
    return with_starts(found).select("doc_id", "start", "n_tokens", "ids_crc32")
