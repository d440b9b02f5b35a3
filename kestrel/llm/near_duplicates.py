"""Near-duplicate detection on weighted MinHash signatures.

A text is the multiset of its runs of five words. Two texts are near-duplicates
when their weighted Jaccard similarity (sum of the smaller counts over sum of
the larger ones) is at least 0.8. Exact copies are grouped first; then:

1. **Signatures** (BagMinHash, Ertl 2018). The count axis of every shingle is cut
   into unit levels, grouped in blocks that double in length. A Poisson process
   runs over each block; a point falls on one level of the block and one slot of
   the signature, and counts only if the shingle occurs that often. A slot keeps
   its earliest point, so two texts agree in a slot with a probability equal to
   their weighted Jaccard similarity.
2. **Bands.** Texts that agree in all slots of a band meet in a bucket. Each
   member is compared with the bucket's most central one, never with all others.
3. **Verification** counts the true multiset overlap of every such pair.
4. **Second look.** Links between members that a bucket's central text left in
   different classes. If two texts are near-duplicates and one of them is not one of
   the central text's, both have more, or both have fewer, of some shingle than the
   central text: otherwise their distance would be the sum of their distances to it.
   So members meet again by the shingles in which they depart from the central text,
   and each such group is compared with one of its members in turn. Work stays linear
   in the size of a group, also where thousands of texts are just not similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.bytewords import SpanHasher, find_words, mix, shingles, text_blocks
from kestrel.operators.graph import connected_components
from kestrel.session import materialize, new_run_dir
from kestrel.sources.tables import read_table
from kestrel.workers import ship_package

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 28
ROWS = 6
SLOTS = BANDS * ROWS

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _bags(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingles and their counts, for each text of a block.

    A text of one to four words is one shingle of all its words; a text without
    words has none.
    """
    words = find_words(data, offsets)
    hashes = SpanHasher(data)(words.starts, words.ends)
    runs, at = shingles(hashes, words.text, SHINGLE)
    bounds = np.searchsorted(at, words.first)
    for i, n in enumerate(words.counts):
        if n >= SHINGLE:
            yield np.unique(runs[bounds[i] : bounds[i + 1]], return_counts=True)
        elif n:
            yield shingles(hashes[words.first[i] : words.first[i + 1]], np.zeros(n), int(n))[0], np.ones(1, np.int64)
        else:
            yield np.zeros(0, np.uint64), np.zeros(0, np.int64)


def _uniform(h: np.ndarray) -> np.ndarray:
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def _blocks(shingle: np.ndarray, count: np.ndarray, text: np.ndarray):
    """A row per shingle and level block it reaches: levels (0,1], (1,2], (2,4], (4,8] and so on."""
    out = []
    low, length, number = 0, 1, 0
    while len(shingle):
        seed = mix(shingle + np.uint64(number << 56))
        out.append((seed, np.full(len(seed), low), np.full(len(seed), length), count, text))
        low, length, number = low + length, max(1, low + length), number + 1
        deeper = count > low
        shingle, count, text = shingle[deeper], count[deeper], text[deeper]
    return [np.concatenate(column) for column in zip(*out)]


def signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """``len(bags) x SLOTS`` earliest points; a bag without shingles has infinity everywhere."""
    n = len(bags)
    best = np.full(n * SLOTS, np.inf)
    weights = np.array([counts.sum() for _, counts in bags], dtype=np.float64)
    horizon = SLOTS * (np.log(SLOTS) + 2.0) / np.maximum(weights, 1.0)
    todo = np.flatnonzero(weights > 0)
    while len(todo):
        seed, low, length, count, text = _blocks(
            np.concatenate([bags[i][0] for i in todo]),
            np.concatenate([bags[i][1] for i in todo]),
            np.repeat(todo, [len(bags[i][0]) for i in todo]),
        )
        time = np.zeros(len(seed))
        while len(seed):
            seed = mix(seed + _GOLDEN)
            time = time - np.log(_uniform(seed)) / length
            early = time <= horizon[text]
            seed, time, low, length, count, text = (x[early] for x in (seed, time, low, length, count, text))
            where = mix(seed ^ _GOLDEN)
            level = low + 1 + (_uniform(where) * length).astype(np.int64)
            slot = text * SLOTS + (mix(where) % np.uint64(SLOTS)).astype(np.int64)
            counts = level <= count
            np.minimum.at(best, slot[counts], time[counts])
        # A slot without a point so far needs a longer look at its text.
        todo = todo[np.isinf(best.reshape(n, SLOTS)[todo]).any(axis=1)]
        horizon[todo] *= 2.0
    return best.reshape(n, SLOTS)


def _band_keys(signature: np.ndarray) -> np.ndarray:
    bits = signature.view(np.uint64).reshape(-1, BANDS, ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * _GOLDEN, bits.shape[:2])
    for i in range(ROWS):
        key = mix(key + bits[:, :, i])
    return key


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, data, offsets in text_blocks(batch.column(2)):
            keys = _band_keys(signatures(list(_bags(data, offsets)))).view(np.int64)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(hi - lo + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(i)[lo:hi] for i in (0, 1, 3)), bands], ["id", "copy_key", "nameless", "bands"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each pair's multisets of shingles are similar enough, and where ``id`` departs from ``head``.

    ``departs`` has a number for every shingle that ``id`` has more often, and another for
    every one that it has less often.
    """
    for batch in batches:
        similar, departs = [], []
        for lo, hi, data, offsets in text_blocks(batch.column(2)):
            left = list(_bags(data, offsets))
            right = []
            for _, _, other, bounds in text_blocks(batch.column(3)[lo:hi]):
                right += _bags(other, bounds)
            for (a, m), (b, n) in zip(left, right):
                _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                shared = np.minimum(m[i], n[j]).sum()
                similar.append(shared >= SIMILARITY * (m.sum() + n.sum() - shared))
                m, n = m.copy(), n.copy()
                m[i], n[j] = m[i] - n[j], n[j] - m[i]
                departs.append(np.concatenate([a[m > 0], mix(b[n > 0] + _GOLDEN)]).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(similar, pa.bool_()), pa.array(departs, pa.list_(pa.int64()))],
            ["id", "head", "similar", "departs"],
        )


def _compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``id, head, similar, departs`` for candidate pairs ``id, head``."""
    one = texts.select("id", F.col("text").alias("one"))
    other = texts.select(F.col("id").alias("head"), F.col("text").alias("other"))
    joined = pairs.join(one, "id").join(other, "head").select("id", "head", "one", "other")
    return joined.mapInArrow(_compared, "id long, head long, similar boolean, departs array<long>")


def _links(compared: DataFrame) -> DataFrame:
    pair = F.least("id", "head").alias("src"), F.greatest("id", "head").alias("dst")
    return compared.where("similar").select(*pair).distinct()


def _known_as(id_col: str, text_col: str) -> Column:
    """A document's id, or a large number derived from its text if it has none."""
    of_text = F.xxhash64(F.coalesce(text_col, F.lit(""))).bitwiseAND((1 << 62) - 1) + F.lit(1 << 62)
    return F.coalesce(F.col(id_col).cast("long"), of_text)


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of every document: ``<id_col>, class_id, n_links``.

    ``class_id`` is the smallest id of a class; a document without copies is a
    class of its own. ``n_links`` counts the verified links of the document's
    text, plus one if the document is an exact copy of another. Documents whose
    texts are equal are always of one class, as are all texts without a word, NULL included. Ids must
    be integers; a repeated id is one document of several texts and links them.
    Other columns are ignored.

    A document without an id is compared like any other, and its id stays NULL. A class in
    which no document has an id has a number of 2**62 or more, derived from its texts.
    """
    return _classes(docs, id_col, text_col).select(F.when(~F.col("nameless"), F.col("id")).alias(id_col), "class_id", "n_links")


def _classes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, nameless, class_id, n_links`` of every row, with ids as in :func:`_known_as`."""
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "near-duplicates")
    texts = docs.select(
        _known_as(id_col, text_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.col(id_col).isNull().alias("nameless")
    )
    signed = materialize(
        texts.select("id", F.unhex(F.md5("text")).alias("copy_key"), "text", "nameless").mapInArrow(
            _signed, "id long, copy_key binary, nameless boolean, bands array<long>"
        ),
        f"{folder}/signatures",
    )
    copies = signed.groupBy("copy_key").agg(F.min("id").alias("first"))
    members = materialize(signed.select("id", "copy_key", "nameless").join(copies, "copy_key").select("id", "nameless", "first"), f"{folder}/copies")
    firsts = signed.join(members.where("id = first").select("id").distinct(), "id", "left_semi")
    banded = materialize(firsts.select("id", F.explode("bands").alias("bucket")), f"{folder}/bands")

    # The head of a bucket is the member that meets the most others over all its buckets:
    # of a text and its edited copies that is the original, which resembles each copy best.
    sizes = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = materialize(banded.join(sizes, "bucket"), f"{folder}/shared-buckets")
    crowds = shared.groupBy("id").agg(F.sum("n").alias("crowd"))
    # Ties go by a hash of the id.
    rank = F.shiftleft("crowd", 20) + F.xxhash64("id").bitwiseAND((1 << 20) - 1)
    heads = materialize(
        shared.join(crowds, "id").groupBy("bucket").agg(F.max_by("id", rank).alias("head")), f"{folder}/heads"
    )
    pairs = shared.join(heads, "bucket").where("id <> head").select("id", "head").distinct()
    compared = materialize(_compare(pairs, texts), f"{folder}/compared")
    links = materialize(_links(compared), f"{folder}/links")
    # Texts of one id belong together, also where one of them is known by a smaller id.
    spread = members.groupBy("id").agg(F.min("first").alias("src"), F.max("first").alias("last")).where("src < last")
    of_one_id = members.join(spread, "id").where("first > src").select("src", F.col("first").alias("dst")).distinct()
    of_one_id = materialize(of_one_id, f"{folder}/links-by-id")
    vertices = members.select(F.col("first").alias("account_id")).distinct()
    classes = materialize(connected_components(vertices, links.union(of_one_id), f"{folder}/classes-1"), f"{folder}/labels-1")

    # Only central texts that reject a member can hide a link between others.
    doubtful = compared.where(~F.col("similar")).select("head").distinct()
    labelled = compared.join(doubtful, "head", "left_semi").join(
        classes.select(F.col("account_id").alias("id"), "component"), "id"
    )
    departures = materialize(
        labelled.join(crowds, "id").select("id", "head", "component", rank.alias("rank"), F.explode("departs").alias("shingle")),
        f"{folder}/departures",
    )
    groups = (
        departures.groupBy("head", "shingle")
        .agg(F.min("component").alias("a"), F.max("component").alias("b"), F.max_by(F.struct("id", "component"), "rank").alias("centre"))
        .where("a < b").select("head", "shingle", "centre")
    )
    across = (
        departures.join(groups, ["head", "shingle"]).where("component <> centre.component")
        .select("id", F.col("centre.id").alias("head")).distinct()
        .join(compared.select("id", "head"), ["id", "head"], "left_anti")
    )
    across = materialize(across, f"{folder}/pairs-across")
    if not across.isEmpty():
        more = materialize(_links(_compare(across, texts)), f"{folder}/links-across")
        links = links.union(more).distinct()
        classes = connected_components(vertices, links.union(of_one_id), f"{folder}/classes-2")

    ends = links.select(F.col("src").alias("first")).union(links.select("dst"))
    degrees = ends.groupBy("first").agg(F.count(F.lit(1)).alias("n"))
    of_text = classes.select(F.col("account_id").alias("first"), F.col("component").alias("class_id")).join(degrees, "first", "left")
    return members.join(of_text, "first").select(
        "id",
        "nameless",
        "class_id",
        (F.coalesce("n", F.lit(0)) + (F.col("id") != F.col("first")).cast("int")).cast("long").alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of every class, all columns kept: the document of the smallest id.

    Of several rows with that id, the one with the smallest hash of all its columns stays.
    Documents without an id come after all others, and one of each class of them stays.
    """
    kept = _classes(docs, id_col, text_col).where("class_id = id").groupBy(F.col("id").alias("_known_as")).agg(F.count(F.lit(1)).alias("n"))
    kept = materialize(kept, new_run_dir(docs.sparkSession, "near-duplicates") + "/kept")
    known = docs.withColumn("_known_as", _known_as(id_col, text_col))
    single = known.join(kept.where("n = 1"), "_known_as", "left_semi").select(docs.columns)
    repeated = known.join(kept.where("n > 1"), "_known_as", "left_semi")
    columns = [F.col(f"`{name}`") for name, kind in docs.dtypes if "map<" not in kind]
    order = F.xxhash64(*columns, *(column.isNull() for column in columns))
    one = repeated.groupBy("_known_as").agg(F.min_by(F.struct(docs.columns), order).alias("row")).select("row.*")
    return single.unionByName(one)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of every row of ``documents``."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
