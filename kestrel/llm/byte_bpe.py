"""Byte-level BPE encoding by prefix dynamic programming, and decoding.

For every prefix of a piece of text exactly one token can be the last one of the
prefix's encoding: a token ``t`` that ends there, and whose predecessor (the last
token of the prefix before ``t``) would not have been merged with it. Storing this
token per prefix gives the whole encoding by walking back from the end. Appending
bytes only adds entries, and after an edit entries are recomputed only until they
agree with the old ones again.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tokenizer_files import tokenizer_file
from kestrel.llm.word_cache import WordCache
from kestrel.sources.tables import read_table
from kestrel.workers import ship_package

# The vocabulary's split pattern; each match is encoded on its own.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
MAX_PAIRS = 300_000
TEXTS_AT_ONCE = 1024


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from lines of a base64 token and its rank."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def bytes_of_tokens(ranks: dict[bytes, int]) -> np.ndarray:
    """The bytes of each token, by its rank."""
    table = np.empty(max(ranks.values()) + 1, dtype=object)
    for token, rank in ranks.items():
        table[rank] = token
    return table


class ByteBpe:
    """Encoder for a table of token bytes to ranks (a rank is the token's id)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.token_bytes = bytes_of_tokens(ranks)
        self.merges: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.reachable: dict[bytes, int] = {}
        self._apart: dict[int, bool] = {}
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            self._add(token, rank)

    def _add(self, token: bytes, rank: int) -> None:
        """Learn which two tokens merge into ``token``, from the merges of lower rank."""
        if len(token) > 1:
            parts = self.encode_piece(token, whole=False)
            if len(parts) != 2:
                return  # no sequence of merges makes this token
            self.merges[parts[0], parts[1]] = rank
            self.halves[rank] = parts[0], parts[1]
            self._apart.clear()
        self.reachable[token] = rank

    def _stay_apart(self, left: int, right: int) -> bool:
        """True if BPE leaves ``left`` and ``right`` side by side.

        Merges are undone in the reverse of the order in which BPE does them. If at
        any step the two tokens that touch could have merged before the merge just
        undone, BPE would have joined them across the seam.
        """
        before = len(self.token_bytes)
        while True:
            merged = self.merges.get((left, right))
            if merged is not None and merged < before:
                return False
            undo_left = left in self.halves and (left > right or right not in self.halves)
            if undo_left:
                before, left = left, self.halves[left][1]
            elif right in self.halves:
                # Among equal ranks the leftmost merge comes first.
                before, right = right + 1, self.halves[right][0]
            else:
                return True

    def _valid(self, left: int, right: int) -> bool:
        key = left << 32 | right
        known = self._apart.get(key)
        if known is None:
            if len(self._apart) > MAX_PAIRS:
                self._apart.clear()
            known = self._apart[key] = self._stay_apart(left, right)
        return known

    def _extend(self, piece: bytes, last: list[int], end: int) -> None:
        """Append the last tokens of further prefixes of ``piece``, up to ``piece[:end]``."""
        get, apart, longest = self.reachable.get, self._apart.get, self.longest
        for at in range(len(last), end + 1):
            for start in range(max(0, at - longest), at):
                token = get(piece[start:at])
                if token is not None:
                    if not start:
                        break
                    left = last[start]
                    valid = apart(left << 32 | token)
                    if valid or valid is None and self._valid(left, token):
                        break
            else:
                raise ValueError(f"no token ends at byte {at} of {piece[:100]!r}")
            last.append(token)

    def prefixes(self, piece: bytes, last: list[int] | None = None) -> list[int]:
        """``last[i]``: the last token of ``piece[:i]``. A given list for a shorter prefix is continued."""
        last = [-1] if last is None else list(last)
        self._extend(piece, last, len(piece))
        return last

    def edit(self, piece: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``piece[start:end]`` by ``new``; recompute only the prefixes that the edit changes."""
        edited = piece[:start] + new + piece[end:]
        shift = len(new) - (end - start)
        out, agreed = list(last[: start + 1]), 0
        while len(out) <= len(edited):
            at = len(out)
            self._extend(edited, out, at)
            after = at - start - len(new)
            agreed = agreed + 1 if after > 0 and out[at] == last[at - shift] else 0
            if agreed >= self.longest:  # nothing further looks back past these
                out += last[at - shift + 1 :]
        return edited, out

    def tokens(self, last: list[int]) -> list[int]:
        """The encoding that a list of last tokens stands for."""
        out, at = [], len(last) - 1
        while at > 0:
            out.append(last[at])
            at -= len(self.token_bytes[last[at]])
        return out[::-1]

    def encode_piece(self, piece: bytes, whole: bool = True) -> list[int]:
        """Ids of one match of the split pattern. A piece that is a token itself is that token."""
        if whole and piece in self.ranks:
            return [self.ranks[piece]]
        return self.tokens(self.prefixes(piece))

    def encode_pieces(self, pieces: set[bytes]) -> dict[bytes, list[int]]:
        """Ids of many pieces. In sorted order each piece continues from the prefix it shares with the last."""
        out, previous, last = {}, b"", [-1]
        for piece in sorted(pieces):
            rank = self.ranks.get(piece)
            if rank is not None:
                out[piece] = [rank]
                continue
            shared, most = 0, min(len(previous), len(piece))
            while shared < most and previous[shared] == piece[shared]:
                shared += 1
            del last[shared + 1 :]
            self._extend(piece, last, len(piece))
            out[piece], previous = self.tokens(last), piece
        return out


class _Encoder:
    """One per Python worker: the tables, and the ids of words seen so far."""

    def __init__(self, rank_file: bytes):
        self.bpe = ByteBpe(read_ranks(rank_file))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.words = WordCache(self.encode_parts)

    def encode_parts(self, parts: list[str]) -> Iterator[bytes]:
        pieces = [[piece.encode() for piece in self.split(part)] for part in parts]
        ids = self.bpe.encode_pieces({piece for own in pieces for piece in own})
        for own in pieces:
            yield array("I", [i for piece in own for i in ids[piece]]).tobytes()


@cache
def _encoder(rank_file: bytes) -> _Encoder:
    return _Encoder(rank_file)


@cache
def _token_bytes(rank_file: bytes) -> np.ndarray:
    return bytes_of_tokens(read_ranks(rank_file))


def encode(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids array<int>`` instead of its text column.

    ``rank_file`` is a file of base64 tokens and ranks, read on Spark's driver. NULL
    and empty texts have no ids. An existing column ``token_ids`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(rank_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    others = [c for c in docs.columns if c not in (text_col, "token_ids")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _encoder(ranks.value).words
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids = words.encode(part.column(0).to_pylist())
                bounds = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.ListArray.from_arrays(pa.array(bounds), values)], [*others, "token_ids"]
                )

    source = docs.select(text_col, *others)
    schema = source.select(*others).withColumn("token_ids", F.lit(None).cast("array<int>")).schema
    return source.mapInArrow(run, schema)


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with a column ``decoded binary``: the bytes that ``token_ids`` stand for.

    NULL ids decode to no bytes.
    """
    spark = encoded.sparkSession
    ship_package(spark)
    with open(rank_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    others = [c for c in encoded.columns if c != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_bytes(ranks.value)
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("token_ids"))
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = lists.slice(at, TEXTS_AT_ONCE)
                texts = [b"".join(tokens[ids.values.to_numpy()].tolist()) if ids.is_valid else b"" for ids in part]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(at, TEXTS_AT_ONCE).columns, pa.array(texts, pa.binary())], [*others, "decoded"]
                )

    source = encoded.select(*others)
    return source.mapInArrow(run, source.withColumn("decoded", F.lit(None).cast("binary")).schema)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: token count, and digests of ids and decoded bytes."""
    rank_file = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decode(encode(docs, rank_file), rank_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
