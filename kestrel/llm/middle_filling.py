"""Fill-in-the-middle training texts: a document cut in three, its middle part last.

Cuts fall between units: runs of the letters A to Z in either case, and every other
character by itself. A text is seen as blocks of equal length in bytes. A Fenwick tree
over the blocks holds how many units and characters start in each, so the block of any
unit is found in a logarithmic number of steps; only that block is then searched for the
cut. The tree also takes changes, for texts that are edited between cuts.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.bytewords import text_blocks
from kestrel.sources.tables import read_table
from kestrel.workers import ship_package

BLOCK = 512  # bytes
SEED = 1
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_CHARACTER = np.ones(256, dtype=bool)
_CHARACTER[0x80:0xC0] = False  # later bytes of a character


class FenwickTree:
    """Running sums over blocks, for several counts at once.

    ``counts`` has a row per block. Node i covers the blocks up to i, as many as the
    lowest set bit of i says.
    """

    def __init__(self, counts: np.ndarray):
        self.size = len(counts)
        totals = np.zeros((self.size + 1, counts.shape[1]), dtype=np.int64)
        np.cumsum(counts, axis=0, out=totals[1:])
        nodes = np.arange(self.size + 1)
        self.nodes = totals - totals[nodes - (nodes & -nodes)]

    def add(self, block: int, change: np.ndarray) -> None:
        """Change the counts of one block."""
        node = block + 1
        while node <= self.size:
            self.nodes[node] += change
            node += node & -node

    def find(self, rank: int, column: int = 0) -> tuple[int, np.ndarray]:
        """The block that holds item ``rank`` (from 0) of a column, and all counts before that block.

        A rank beyond the last item gives the number of blocks and all totals.
        """
        at, before = 0, np.zeros(self.nodes.shape[1], dtype=np.int64)
        step = 1 << self.size.bit_length()
        while step:
            if at + step <= self.size and before[column] + self.nodes[at + step, column] <= rank:
                at += step
                before = before + self.nodes[at]
            step >>= 1
        return at, before


class UnitCuts:
    """Where the units of one text start, by way of its blocks."""

    def __init__(self, data: np.ndarray):
        self.letters, self.characters = _LETTER[data], _CHARACTER[data]
        self.units = self.characters.copy()
        self.units[1:] &= ~(self.letters[1:] & self.letters[:-1])
        starts = np.arange(0, len(data), BLOCK)
        flags = (self.units, self.characters)
        counts = [np.add.reduceat(f, starts, dtype=np.int64) if len(data) else np.zeros(0, np.int64) for f in flags]
        self.tree = FenwickTree(np.stack(counts, axis=1))
        self.n_units = int(sum(counts[0]))

    def after(self, n_units: int) -> tuple[int, int]:
        """Length of the first ``n_units`` units, in bytes and in characters."""
        block, (units, characters) = self.tree.find(n_units)
        lo = block * BLOCK
        if lo >= len(self.units):
            return len(self.units), int(characters)
        inside = int(np.flatnonzero(self.units[lo : lo + BLOCK])[n_units - units])
        return lo + inside, int(characters + np.count_nonzero(self.characters[lo : lo + inside]))


def _draws(seed: int, doc_id) -> tuple[int, int, int, int]:
    """Four 32-bit numbers from the SHA-256 of ``seed:id``."""
    key = f"{seed}:{'' if doc_id is None else doc_id}"
    return struct.unpack(">4I", hashlib.sha256(key.encode()).digest()[:16])


def fill_in_middle(
    docs: DataFrame,
    seed: int = SEED,
    plain_percent: int = PLAIN_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Rearrange texts for fill-in-the-middle training.

    Columns: the id, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``. Forms: ``psm`` (prefix, suffix, middle, each behind its marker), ``spm``
    (suffix, prefix, middle) and ``plain`` (the text as it is, lengths NULL).
    ``plain_percent`` of the texts stay plain, and of the others ``suffix_first_percent``
    become ``spm``. Empty and NULL texts, and those that contain a marker, are always
    plain. All choices follow from the seed and the id, so rows that share an id or have
    none are cut by the same numbers.
    """
    ship_package(docs.sparkSession)
    markers = tuple(m.encode() for m in (PREFIX, SUFFIX, MIDDLE))

    def rearrange(doc_id, data: np.ndarray) -> tuple:
        cuts, text = UnitCuts(data), data.tobytes()
        n = cuts.n_units
        first, second, keep, order = _draws(seed, doc_id)
        if not text or any(m in text for m in markers) or keep % 100 >= 100 - plain_percent:
            return n, "plain", None, None, text
        (lo, lo_chars), (hi, hi_chars) = map(cuts.after, sorted((first % (n + 1), second % (n + 1))))
        prefix, suffix, middle = (m + part for m, part in zip(markers, (text[:lo], text[hi:], text[lo:hi])))
        spm = order % 100 < suffix_first_percent
        parts = (suffix, prefix, middle) if spm else (prefix, suffix, middle)
        return n, "spm" if spm else "psm", lo_chars, hi_chars - lo_chars, b"".join(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for lo, hi, data, offsets in text_blocks(batch.column(1)):
                keys = ids.slice(lo, hi - lo)
                rows = [rearrange(k, data[a:b]) for k, a, b in zip(keys.to_pylist(), offsets, offsets[1:])]
                n, form, prefix, middle, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                    [id_col, "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that was rearranged, from its output and form."""
    parts = F.split(F.col(output), f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    part = lambda i: F.get(parts, F.lit(i))
    return (
        F.when(F.col(form) == "psm", F.concat(part(1), part(3), part(2)))
        .when(F.col(form) == "spm", F.concat(part(2), part(3), part(1)))
        .otherwise(F.col(output))
    )


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange every document; digests of the outputs and of the texts restored from them."""
    return fill_in_middle(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(), 256).alias("restored_sha256"),
    )
