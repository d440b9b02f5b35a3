"""Token-id files with random access to single documents.

A file holds the ids of many documents, each as little-endian unsigned 32-bit
integers in a zstandard frame of its own, in ascending document id. Then come two
skippable frames: the documents' ids (64-bit integers), and the seek table of the
zstandard seekable format, with every frame's compressed size, plain size and
checksum. Any zstandard tool can unpack a whole file; :class:`TokenFile` reads the
tables at the end and unpacks only the documents that are asked for.

Tasks write their files under names of their own and report them in a manifest
table. A task that runs twice leaves an extra file, but only the one in the
manifest is ever read.
"""

from __future__ import annotations

import io
import os
import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm.tokenizer_files import tokenizer_file
from kestrel.llm.word_cache import WordCache
from kestrel.session import materialize, new_run_dir
from kestrel.sources.tables import read_table
from kestrel.workers import ship_package

SKIPPABLE = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
TEXTS_AT_ONCE = 1024
WORDS_AT_ONCE = 256
WORDS_KEPT = 600_000

_FOOTER = struct.Struct("<IBI")  # frames, descriptor, magic number
_FRAME_HEADER = struct.Struct("<II")  # magic number, size
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


def _checksum(plain: bytes) -> int:
    return xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents one after the other to a binary stream."""

    def __init__(self, out):
        self.out = out
        self.compressor = zstandard.ZstdCompressor(level=3, write_content_size=True)
        self.ids = array("q")
        self.entries: list[tuple[int, int, int]] = []

    def add(self, doc_id: int, tokens: bytes) -> None:
        frame = self.compressor.compress(tokens)
        self.out.write(frame)
        self.ids.append(doc_id)
        self.entries.append((len(frame), len(tokens), _checksum(tokens)))

    def finish(self) -> None:
        ids = np.array(self.ids, dtype="<i8").tobytes()
        self.out.write(_FRAME_HEADER.pack(SKIPPABLE, len(ids)) + ids)
        table = np.array(self.entries, dtype=_ENTRY).tobytes()
        footer = _FOOTER.pack(len(self.entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.out.write(_FRAME_HEADER.pack(SKIPPABLE, len(table) + len(footer)) + table + footer)


class TokenFile:
    """Reads single documents of a file; ``source`` is a seekable binary stream."""

    def __init__(self, source):
        self.source = source
        source.seek(-_FOOTER.size, io.SEEK_END)
        end = source.tell()
        n, _, magic = _FOOTER.unpack(source.read(_FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("not a token file: the seek table is missing")
        table = end - n * _ENTRY.itemsize
        source.seek(table)
        self.entries = np.frombuffer(source.read(n * _ENTRY.itemsize), dtype=_ENTRY)
        source.seek(table - _FRAME_HEADER.size - n * 8)
        self.ids = np.frombuffer(source.read(n * 8), dtype="<i8")
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.ids)

    def tokens(self, i: int) -> bytes:
        """Ids of the file's i-th document; fails if they don't match their checksum."""
        self.source.seek(int(self.starts[i]))
        plain = self.decompressor.decompress(self.source.read(int(self.entries["packed"][i])))
        if _checksum(plain) != self.entries["checksum"][i]:
            raise ValueError(f"damaged frame of document {self.ids[i]}")
        return plain


@cache
def _words(tokenizer_json: str) -> WordCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

    def encode_each(texts: list[str]) -> Iterator[bytes]:
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield array("I", encoding.ids).tobytes()

    space = tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][0]
    opens_word = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    opens_word[[i for token, i in tokenizer.get_vocab().items() if token.startswith(space)]] = True

    def encode_words(words: list[str]) -> Iterator[bytes]:
        """In a row of words without inner spaces, every token that begins with a space opens a word."""
        for lo in range(0, len(words), WORDS_AT_ONCE):
            some = words[lo : lo + WORDS_AT_ONCE]
            if any(" " in word for word in some):
                yield from encode_each([" " + word for word in some])
                continue
            (row,) = encode_each([" " + " ".join(some)])
            starts = 4 * np.flatnonzero(opens_word[np.frombuffer(row, dtype="<u4")])
            yield from map(row.__getitem__, map(slice, starts.tolist(), [*starts[1:].tolist(), len(row)]))

    return WordCache(encode_each, encode_words, WORDS_KEPT)


def write_token_files(
    docs: DataFrame, folder: str, vocabulary_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode ``docs`` into token files under ``folder``; returns the manifest.

    Every document gets ``end_id`` appended, so a NULL or empty text has one id.
    The manifest has a row per file: ``file, part, n_docs, n_tokens``; files in the
    order of ``part`` hold the documents in ascending id. ``folder`` may be on any
    file system that Arrow opens, and must be shared by all executors.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, writer, n_tokens = _words(vocabulary.value), None, 0
        part = TaskContext.get().partitionId()
        store, path = fs.FileSystem.from_uri(f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.tokens")
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                ids, texts = (column.to_pylist() for column in batch.slice(at, TEXTS_AT_ONCE).columns)
                if writer is None and ids:
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    writer = TokenFileWriter(store.open_output_stream(path))
                for doc_id, tokens in zip(ids, words.encode(texts)):
                    writer.add(doc_id, tokens + end)
                    n_tokens += len(tokens) // 4 + 1
        if writer is not None:
            writer.finish()
            writer.out.close()
            row = {"file": path.rpartition("/")[2], "part": part, "n_docs": len(writer.ids), "n_tokens": n_tokens}
            yield pa.RecordBatch.from_pylist([row])

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", "text")
    return materialize(ordered.mapInArrow(run, "file string, part long, n_docs long, n_tokens long"), f"{folder}/manifest")


def read_token_files(manifest: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """``<id_col>, start, n_tokens, tokens``: every document of the files in ``manifest``.

    ``start`` counts the ids of all documents before it; ``tokens`` holds its ids
    as little-endian unsigned 32-bit integers.
    """
    # One row per file, so the running total over all files is a small sort.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(f"{folder}/{row['file']}")
                with store.open_input_file(path) as source:
                    file = TokenFile(source)
                    sizes = file.entries["plain"].astype(np.int64) // 4
                    starts = row["start"] + np.cumsum(sizes) - sizes
                    for lo in range(0, len(file), TEXTS_AT_ONCE):
                        hi = min(lo + TEXTS_AT_ONCE, len(file))
                        tokens = pa.array([file.tokens(i) for i in range(lo, hi)], pa.binary())
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(file.ids[lo:hi]), pa.array(starts[lo:hi]), pa.array(sizes[lo:hi]), tokens],
                            [id_col, "start", "n_tokens", "tokens"],
                        )

    spread = files.repartition(max(1, manifest.count()))
    return spread.mapInArrow(run, f"`{id_col}` long, start long, n_tokens long, tokens binary")


def token_file_contents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and report what the files hold."""
    folder = new_run_dir(spark, "token-files")
    docs = read_table(spark, tables_dir, "documents")
    manifest = write_token_files(docs, folder, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=2)
    return read_token_files(manifest, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )
