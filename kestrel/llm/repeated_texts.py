"""Exact deduplication of texts through a minimal perfect hash index.

The index covers the distinct digests of texts seen before. Digests are dealt into
shards; each shard has a minimal perfect hash function, which gives each of its n digests
a slot of its own among n. A slot holds the whole digest, the row that stays, and the
number of rows with that text. Any other digest also falls on some slot, so a look-up
counts only if all 32 bytes agree. Texts that the index doesn't know are grouped by
themselves.

Tasks receive a shard's index once, followed by the digests to look up, as a stream. A
shard that holds more than its share of rows, for instance all copies of a very common
text, is dealt to several tasks, each with the shard's index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.bytewords import mix
from kestrel.session import materialize, new_run_dir
from kestrel.sources.tables import read_table
from kestrel.workers import ship_package

WHITE_SPACE = r"[\x20\x09-\x0D]+"
TEXTS_PER_SHARD = 20_000
LARGEST_SHARE = 256  # a shard with more than one in so many rows is dealt to several tasks
KEYS_PER_BUCKET = 4

_INDEX = "shard long, n_keys long, shifts binary, digests binary, keep_ids binary, keep_rows binary, sizes binary"


# ------------------------------------------------ minimal perfect hashing ----


def _words(digests: np.ndarray) -> np.ndarray:
    """SHA-256 digests (rows of 32 bytes) as four 64-bit numbers each."""
    return np.ascontiguousarray(digests).view("<u8")


def _slots(words: np.ndarray, shifts: np.ndarray, n: int) -> np.ndarray:
    """Slot of each digest: its bucket's shift moves it, or names the slot outright (as -1 - slot)."""
    shift = shifts[(words[:, 1] % np.uint64(len(shifts))).astype(np.int64)]
    moved = mix(words[:, 2] + shift.astype(np.uint64) * words[:, 3]) % np.uint64(n)
    return np.where(shift < 0, -1 - shift, moved.astype(np.int64))


def perfect_hash(digests: np.ndarray) -> np.ndarray:
    """Shifts under which :func:`_slots` gives n distinct digests the slots 0 to n - 1, each once.

    Buckets of several digests, largest first, try one shift after the other until all
    their digests fall on free slots; buckets of one digest then take the slots left.
    """
    n = len(digests)
    words = _words(digests)
    n_buckets = n // KEYS_PER_BUCKET + 1
    bucket = (words[:, 1] % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=n_buckets))
    members = np.split(order, ends[:-1])
    shifts, taken = np.zeros(n_buckets, dtype=np.int64), np.zeros(n, dtype=bool)
    trial = np.arange(64, dtype=np.uint64)[:, None]
    for b in sorted(range(n_buckets), key=lambda b: -len(members[b])):
        own = members[b]
        if len(own) < 2:
            break
        base, step, found = words[own, 2], words[own, 3], []
        start = 0
        while not len(found):
            slots = (mix(base + (trial + np.uint64(start)) * step) % np.uint64(n)).astype(np.int64)
            ordered = np.sort(slots, axis=1)
            free = ~taken[slots].any(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
            found = np.flatnonzero(free)
            start += len(trial)
        shifts[b] = start - len(trial) + found[0]
        taken[slots[found[0]]] = True
    single = [b for b in range(n_buckets) if len(members[b]) == 1]
    shifts[single] = -1 - np.flatnonzero(~taken)
    return shifts


class ShardIndex:
    """One shard's index, as stored in a row of the index table."""

    def __init__(self, row: dict):
        self.shard, self.n = row["shard"], row["n_keys"]
        self.shifts = np.frombuffer(row["shifts"], dtype="<i8")
        self.digests = np.frombuffer(row["digests"], dtype=np.uint8).reshape(-1, 32)
        self.slots = {name: np.frombuffer(row[name], dtype="<i8") for name in ("keep_ids", "keep_rows", "sizes")}

    def look_up(self, digests: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Whether each digest is known, and what its slot holds."""
        slot = _slots(_words(digests), self.shifts, self.n)
        return (self.digests[slot] == digests).all(axis=1), {name: held[slot] for name, held in self.slots.items()}


def _index_of_shard(groups: pa.Table) -> pa.Table:
    """The index row of one shard from its distinct texts."""
    digests = _digest_rows(groups["digest"].combine_chunks())
    shifts = perfect_hash(digests)
    slot = np.argsort(_slots(_words(digests), shifts, len(digests)))
    held = {name: groups[name].to_numpy()[slot].astype("<i8").tobytes() for name in ("keep_ids", "keep_rows", "sizes")}
    row = {"shard": groups["shard"][0].as_py(), "n_keys": len(digests), "shifts": shifts.astype("<i8").tobytes(),
           "digests": digests[slot].tobytes(), **held}
    return pa.Table.from_pylist([row])


def _digest_rows(column: pa.Array) -> np.ndarray:
    """A column of digests as rows of 32 bytes."""
    column = column.cast(pa.binary(32))
    return np.frombuffer(column.buffers()[1], dtype=np.uint8).reshape(-1, 32)[column.offset : column.offset + len(column)]


# ------------------------------------------------------------------ tables ----


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """``id, row, n_chars, digest``: SHA-256 of every text without its white space; NULL counts as empty.

    ``row`` numbers the rows, so that it tells repeated ids apart. The result must be
    written before it is used twice.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).cast("long").alias("id"),
        (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"),
        F.length(text).cast("long").alias("n_chars"),
        F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest"),
    )


def text_groups(digests: DataFrame) -> DataFrame:
    """``digest, keep_ids, keep_rows, sizes``: for each distinct text, the row that stays and its number of rows.

    The row with the most characters stays, then the one with the smallest id (none comes
    last), then the first row. Tasks reduce their own rows first, so a text held by a
    third of all rows is no more work than another.
    """
    order = F.struct((-F.col("n_chars")).alias("less"), F.col("id").isNull().alias("no_id"), "id", "row")
    return (
        digests.groupBy("digest")
        .agg(F.min(order).alias("best"), F.count("*").alias("sizes"))
        .select("digest", F.col("best.id").alias("keep_ids"), F.col("best.row").alias("keep_rows"), "sizes")
    )


def _shard(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(n_shards)).alias("shard")


def build_index(groups: DataFrame, n_shards: int, folder: str) -> DataFrame:
    """Write the index of ``groups`` (see :func:`text_groups`) to ``folder``: a row per shard with a text.

    A missing ``keep_ids`` is stored as the smallest 64-bit integer.
    """
    known = groups.select(_shard(n_shards), "digest", F.coalesce("keep_ids", F.lit(-(1 << 63))).alias("keep_ids"), "keep_rows", "sizes")
    return materialize(known.groupBy("shard").applyInArrow(_index_of_shard, _INDEX), folder)


def _look_up_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests in the stream are looked up in the index row that came last, if it is of their shard."""
    index = None
    for batch in batches:
        is_index = np.flatnonzero(batch.column("index").is_valid().to_numpy(zero_copy_only=False))
        for lo, hi in zip([-1, *is_index.tolist()], [*is_index.tolist(), batch.num_rows]):
            if lo >= 0:
                index = ShardIndex(batch.column("index")[lo].as_py())
            part = batch.slice(lo + 1, hi - lo - 1)
            if not part.num_rows:
                continue
            known = part.column("shard").to_numpy() == (index.shard if index else -1)
            held = {name: np.zeros(part.num_rows, dtype=np.int64) for name in ("keep_ids", "keep_rows", "sizes")}
            rows = np.flatnonzero(known)
            if len(rows):
                same, slots = index.look_up(_digest_rows(part.column("digest"))[rows])
                known[rows] = same
                for name, values in slots.items():
                    held[name][rows] = values
            names = ["id", "row", "n_chars", "digest"]
            found = [pa.array(values, mask=~known) for values in held.values()]
            yield pa.RecordBatch.from_arrays([part.column(c) for c in names] + found, [*names, *held])


def look_up(digests: DataFrame, index: DataFrame, n_shards: int) -> DataFrame:
    """``digests`` with ``keep_ids``, ``keep_rows`` and ``sizes`` of its text; NULL where ``index`` doesn't know it."""
    dealt = digests.select("*", _shard(n_shards))
    per_shard = dealt.groupBy("shard").agg(F.count("*").alias("n"))
    n = per_shard.agg(F.sum("n")).first()[0] or 0
    # At most LARGEST_SHARE shards can hold more than one in LARGEST_SHARE rows.
    large = F.broadcast(
        per_shard.where(F.col("n") * LARGEST_SHARE > n).select("shard", F.ceil(F.col("n") * LARGEST_SHARE / n).cast("int").alias("pieces"))
    )
    pieces = F.coalesce("pieces", F.lit(1))
    columns = digests.columns
    rows = dealt.join(large, "shard", "left").select("shard", F.pmod(F.xxhash64("row"), pieces).cast("int").alias("piece"), *columns)
    copies = index.select("shard", F.struct("*").alias("index")).join(large, "shard", "left")
    copies = copies.select("shard", F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"), "index")
    stream = copies.unionByName(rows, allowMissingColumns=True).repartition("shard", "piece")
    stream = stream.sortWithinPartitions("shard", "piece", F.col("index").isNull())
    return stream.mapInArrow(
        _look_up_stream, "id long, row long, n_chars long, digest binary, keep_ids long, keep_rows long, sizes long"
    )


def find_repeats(
    docs: DataFrame, history: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None
) -> DataFrame:
    """For every row, which row of equal text stays.

    Texts are equal if they are identical without white space (space and the control
    characters 9 to 13); NULL counts as empty. Columns: the id, ``row`` (its number),
    ``keep_id``, ``group_size`` (rows with the text), ``kept`` and ``text_sha256``.
    :func:`text_groups` says which row stays; exactly one does, also among rows that share
    an id or have none.

    With ``history`` (the id and text columns of documents published before), a text
    found there repeats one of those: its ``keep_id`` is theirs, ``kept`` is false, and
    ``group_size`` counts their rows alone. The others are compared among themselves.
    """
    ship_package(docs.sparkSession)
    folder = new_run_dir(docs.sparkSession, "repeated-texts")
    rest = materialize(text_digests(docs, id_col, text_col, row_col), f"{folder}/digests")
    n_shards = 1 + rest.count() // TEXTS_PER_SHARD
    results = []
    if history is not None:
        old = materialize(text_groups(text_digests(history, id_col, text_col)), f"{folder}/history")
        n_old = 1 + old.count() // TEXTS_PER_SHARD
        looked = materialize(look_up(rest, build_index(old, n_old, f"{folder}/history-index"), n_old), f"{folder}/looked-up")
        results.append(looked.where("sizes IS NOT NULL").withColumn("kept", F.lit(False)))
        rest = looked.where("sizes IS NULL").select(rest.columns)
    # Only texts with copies need an index: each of the others is a group of its own.
    index = build_index(text_groups(rest).where("sizes > 1"), n_shards, f"{folder}/index")
    looked = look_up(rest, index, n_shards)
    alone = F.col("sizes").isNull()
    results.append(
        looked.withColumn("kept", alone | (F.col("row") == F.col("keep_rows")))
        .withColumn("keep_ids", F.when(alone, F.col("id")).otherwise(F.col("keep_ids")))
        .withColumn("sizes", F.coalesce("sizes", F.lit(1)))
    )
    every = results[0] if len(results) == 1 else results[0].unionByName(results[1])
    return every.select(
        F.col("id").alias(id_col),
        "row",
        F.nullif("keep_ids", F.lit(-(1 << 63))).alias("keep_id"),
        F.col("sizes").alias("group_size"),
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_repeats(docs: DataFrame, history: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text, and none of the texts in ``history``."""
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    numbered = materialize(numbered, new_run_dir(docs.sparkSession, "numbered-texts"))
    kept = find_repeats(numbered, history, id_col, text_col, row_col="_row").where("kept").select(F.col("row").alias("_row"))
    return numbered.join(kept, "_row", "left_semi").drop("_row")


def repeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every row of ``documents``, which document of equal text stays."""
    return find_repeats(read_table(spark, tables_dir, "documents")).drop("row")
