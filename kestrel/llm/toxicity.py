"""Toxicity by a support vector machine on a string-subsequence kernel.

The kernel of two strings sums, over all sequences of four characters that occur in
both, the product of their weights. The characters need not be adjacent: each step
may skip one character, which halves the sequence's weight. So ``idxiot`` still resembles
``idiot``. Skipping a sign between two single letters costs nothing: ``i.d.i.o.t`` and
``i d i o t`` count like ``idiot``.

**Nyström landmarks.** The machine sees a string only through its kernel values with a
few hundred landmark strings, whitened by the landmarks' own kernel matrix. The fitted
decision function is then a weighted sum of kernel values, which folds into one weight
per character sequence: scoring reads each text once, in linear time.

**Sentences.** Labels belong to documents, insults to a few words. All passages of a
clean document are clean. Of a toxic one, the passage that the current machine finds
most toxic stands for it. Fitting alternates between choosing passages and training on
them; a document's score comes from its most toxic passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.bytewords import BLOCK_BYTES, text_blocks
from kestrel.llm.labels import labelled_sample
from kestrel.sources.tables import read_table
from kestrel.workers import ship_package

LENGTH = 4
GAP_WEIGHT = 0.5
PASSAGE = 14  # characters per passage
SAMPLE_DOCS = 6000
SAMPLE_CHARS = 20_000
LANDMARKS = 400
ROUNDS = 4
THRESHOLD = 0.7

# Bytes fall into 32 classes: a to z whatever their case, digits, white space, other signs,
# and three for letters beyond ASCII, whose upper and lower case differ by 32.
_CLASS = np.full(256, 28, dtype=np.int32)
for _letter in range(26):
    _CLASS[[ord("a") + _letter, ord("A") + _letter]] = _letter
_CLASS[ord("0") : ord("9") + 1] = 26
_CLASS[[0x20, *range(0x09, 0x0E)]] = 27
_CLASS[0x80:0xC0] = 29 + np.arange(64) % 32 % 3

# By a character's first byte. Characters from 0xC2 and 0xE2 on are mostly punctuation, those from 0xF0 on emoji.
_IS_LETTER = _CLASS < 26
_IS_LETTER[0xC3:0xF0] = True
_IS_LETTER[0xE2] = False
ENTRIES_AT_ONCE = 1 << 13
SCORED_BYTES = 1 << 18  # a block takes some 50 times its size while it is scored
N_SEQUENCES = 32**LENGTH
_STEPS = [(a, b, c) for a in (1, 2) for b in (1, 2) for c in (1, 2)]


def _close_up(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts without the signs that stand between two single letters."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    letter = np.concatenate([[False], _IS_LETTER[data[starts]], [False]])
    # Whether a character and the one before it are of one text.
    joined = np.ones(len(starts) + 1, dtype=bool)
    joined[np.searchsorted(starts, offsets)] = False
    single = letter[1:-1] & ~(letter[:-2] & joined[:-1]) & ~(letter[2:] & joined[1:])
    between = np.zeros(len(starts), dtype=bool)
    between[1:-1] = ~letter[2:-2] & single[:-2] & single[2:] & joined[1:-2] & joined[2:-1]
    if not between.any():
        return data, offsets
    kept = ~np.repeat(between, np.diff(starts, append=len(data)))
    return data[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]


def _text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, _, data, offsets in text_blocks(texts, max_bytes):
        yield _close_up(data, offsets)


def _sequences(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, float, np.ndarray]]:
    """For each pattern of gaps: the sequence that starts at every byte, its weight, and the
    bytes at which it would run past the end of its text."""
    code = np.concatenate([_CLASS[data], np.zeros(6, dtype=np.int32)])
    n = len(data)
    pair = {step: code[: len(code) - step] * 32 + code[step:] for step in (1, 2)}
    near_end = [offsets[1:][np.diff(offsets) >= k] - k for k in range(1, 7)]
    for a, b, c in _STEPS:
        yield pair[a][:n] * 1024 + pair[c][a + b : a + b + n], GAP_WEIGHT ** (a + b + c - 3), np.concatenate(near_end[: a + b + c])


def _passage_scores(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Decision value, without the bias, of the passage that starts at every byte.

    Sequences and passages end where their text ends.
    """
    ends = offsets[1:]
    each = np.zeros(len(data))
    for sequence, weight, cut_off in _sequences(data, offsets):
        value = weight * weights[sequence]
        value[cut_off] = 0.0
        each += value
    total = np.concatenate([[0.0], np.cumsum(each)])
    scores = np.zeros(len(data))
    scores[: max(0, len(data) - PASSAGE)] = total[PASSAGE:-1] - total[: -1 - PASSAGE]
    for k in range(1, PASSAGE + 1):
        long_enough = np.diff(offsets) >= k
        at = ends[long_enough] - k
        scores[at] = total[ends[long_enough]] - total[at]
    return scores


def _best_scores(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of the most toxic passage of every text, at least 0."""
    best = np.zeros(len(offsets) - 1)
    filled = np.diff(offsets) > 0
    if filled.any():
        scores = _passage_scores(data, offsets, weights)
        best[filled] = np.maximum(0.0, np.maximum.reduceat(scores, offsets[:-1][filled]))
    return best


def _best_passages(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> list[bytes]:
    """The most toxic passage of every text."""
    scores = _passage_scores(data, offsets, weights)
    out = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        at = start + int(np.argmax(scores[start:end])) if end > start else start
        out.append(data[at : min(at + PASSAGE, end)].tobytes())
    return out


@dataclass
class ToxicityModel:
    """``weights`` of all character sequences, and the logistic curve from passage score to probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; an empty text scores as harmless as any passage can."""
        best = [_best_scores(data, offsets, self.weights) for data, offsets in _text_blocks(texts, SCORED_BYTES)]
        return _sigmoid(self.slope * np.concatenate([np.zeros(0), *best]) + self.offset)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class _Strings:
    """Character sequences of many strings: the string each belongs to, the sequence and its weight."""

    string: np.ndarray
    sequence: np.ndarray
    weight: np.ndarray
    n: int

    @classmethod
    def of(cls, passages: list[bytes]) -> _Strings:
        offsets = np.cumsum([0, *map(len, passages)])
        owner = np.repeat(np.arange(len(passages)), np.diff(offsets))
        parts = []
        for sequence, weight, cut_off in _sequences(np.frombuffer(b"".join(passages), dtype=np.uint8), offsets):
            whole = np.ones(len(owner), dtype=bool)
            whole[cut_off] = False
            parts.append((owner[whole], sequence[whole], np.full(whole.sum(), weight, dtype=np.float32)))
        return cls(*map(np.concatenate, zip(*parts)), len(passages))

    def pick(self, chosen: np.ndarray) -> _Strings:
        place = np.full(self.n, -1)
        place[chosen] = np.arange(len(chosen))
        at = place[self.string] >= 0
        return _Strings(place[self.string[at]], self.sequence[at], self.weight[at], len(chosen))

    def kernel(self, landmarks: _Strings) -> np.ndarray:
        """Kernel values of all strings with all ``landmarks``, over their shared sequences only."""
        order = np.argsort(landmarks.sequence, kind="stable")
        known = landmarks.sequence[order]
        out = np.zeros(self.n * landmarks.n, dtype=np.float32)
        for lo in range(0, len(self.sequence), ENTRIES_AT_ONCE):
            part = slice(lo, lo + ENTRIES_AT_ONCE)
            first = np.searchsorted(known, self.sequence[part], "left")
            matches = np.searchsorted(known, self.sequence[part], "right") - first
            mine = np.repeat(np.arange(len(first)), matches)
            theirs = order[np.arange(len(mine)) - np.repeat(np.cumsum(matches) - matches - first, matches)]
            cell = self.string[part][mine] * landmarks.n + landmarks.string[theirs]
            np.add.at(out, cell, self.weight[part][mine] * landmarks.weight[theirs])
        return out.reshape(self.n, landmarks.n)


def _train_svm(x: np.ndarray, y: np.ndarray, steps: int = 20, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Linear machine with squared hinge loss; both classes weigh the same. ``y`` is 1 or -1."""
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    z = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)])
    share = share.astype(x.dtype)
    ridge = np.full(z.shape[1], penalty)
    ridge[-1] = 1e-8
    w = np.zeros(z.shape[1])
    for _ in range(steps):  # Newton steps on the rows inside the margin
        active = y * (z @ w) < 1
        rows = z[active]
        new = np.linalg.solve(rows.T @ (share[active, None] * rows) + np.diag(ridge), rows.T @ (share * y)[active])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return w[:-1], float(w[-1])


def _first_weights(blocks: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray) -> np.ndarray:
    """Sequences that many toxic and hardly any clean texts contain, to choose the first passages by."""
    in_toxic, in_clean = np.zeros(N_SEQUENCES), np.zeros(N_SEQUENCES)
    texts = (data[start:end] for data, offsets in blocks for start, end in zip(offsets[:-1], offsets[1:]))
    for text, label in zip(texts, toxic):
        adjacent = next(_sequences(text, np.array([0, len(text)])))[0]
        (in_toxic if label else in_clean)[np.unique(adjacent)] += 1
    expected = (in_clean + 0.5) * toxic.sum() / (~toxic).sum()
    surprise = (in_toxic - expected) / np.sqrt(expected + 1)
    return np.where(surprise > 2, surprise, 0.0).astype(np.float32)


def train(texts: pa.Array, toxic: np.ndarray, landmarks: int = LANDMARKS, rounds: int = ROUNDS, seed: int = 12345) -> ToxicityModel:
    """Fit the machine on labelled texts. Without both labels every text scores 0."""
    if not toxic.any() or toxic.all():
        return ToxicityModel(np.zeros(N_SEQUENCES, dtype=np.float32), 0.0, -30.0)
    rng = np.random.default_rng(seed)
    blocks = list(_text_blocks(texts))
    weights = _first_weights(blocks, toxic)
    clean_passages, first = [], 0
    for data, offsets in blocks:
        for start in rng.integers(0, max(1, len(data) - PASSAGE), 2 * (len(offsets) - 1)):
            text = np.searchsorted(offsets, start, "right") - 1
            if text < len(offsets) - 1 and not toxic[first + text]:
                clean_passages.append(data[start : min(start + PASSAGE, offsets[text + 1])].tobytes())
        first += len(offsets) - 1
    blocks = list(_text_blocks(texts, SCORED_BYTES))
    for _ in range(rounds):
        best = [passage for block in blocks for passage in _best_passages(*block, weights)]
        positive = sorted({p for p, t in zip(best, toxic) if t and p})
        clean_passages += [p for p, t in zip(best, toxic) if p and not t]
        clean_passages = sorted(set(clean_passages))
        passages = positive + clean_passages
        y = np.concatenate([np.ones(len(positive)), -np.ones(len(clean_passages))])
        strings = _Strings.of(passages)
        half = landmarks // 2
        anchors = strings.pick(
            np.concatenate(
                [rng.permutation(len(positive))[:half], len(positive) + rng.permutation(len(clean_passages))[:half]]
            )
        )
        values, vectors = np.linalg.eigh(anchors.kernel(anchors))
        sound = values > 1e-6 * values.max()
        whiten = vectors[:, sound] / np.sqrt(values[sound])
        x = strings.kernel(anchors) @ whiten.astype(np.float32)
        w, bias = _train_svm(x, y)
        # Clean passages well outside the margin don't shape the machine any more.
        near = (x[len(positive) :] @ w + bias) > -1.2
        clean_passages = [passage for passage, keep in zip(clean_passages, near) if keep]
        folded = anchors.weight * (whiten @ w)[anchors.string]
        weights = np.bincount(anchors.sequence, weights=folded, minlength=N_SEQUENCES).astype(np.float32)
    slope, offset = _logistic(np.concatenate([_best_scores(*block, weights) for block in blocks]), toxic)
    return ToxicityModel(weights, slope, offset)


def _logistic(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits ``label`` best, slightly regularised."""
    z, w = np.column_stack([score, np.ones(len(score))]), np.zeros(2)
    target = np.where(label, (label.sum() + 1) / (label.sum() + 2), 1 / ((~label).sum() + 2))
    for _ in range(50):
        p = _sigmoid(z @ w)
        step = np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), z.T @ (target - p) - 1e-3 * w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_docs: int = SAMPLE_DOCS, max_chars: int = SAMPLE_CHARS) -> ToxicityModel:
    """Fit on a bounded sample of the rows of ``labels`` (``doc_id, toxic``) that ``usable`` admits.

    At most ``max_docs`` texts of ``max_chars`` characters are used, in one task; only the
    model reaches Spark's driver. Rows without a label of 0 or 1 are not used.
    """
    ship_package(docs.sparkSession)
    usable = F.lit(True) if usable is None else usable
    sample = labelled_sample(docs, labels, usable, "toxic", max_docs, max_chars)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if parts:
            rows = pa.Table.from_batches(parts).sort_by("doc_id")
            model = train(rows["text"], rows["label"].to_numpy() == 1)
            yield pa.RecordBatch.from_pylist([{"weights": model.weights.tobytes(), "slope": model.slope, "offset": model.offset}])

    fitted = sample.select("doc_id", "text", "label").repartition(1).mapInArrow(run, "weights binary, slope double, offset double").first()
    if fitted is None:
        return ToxicityModel(np.zeros(N_SEQUENCES, dtype=np.float32), 0.0, -30.0)
    return ToxicityModel(np.frombuffer(fitted["weights"], dtype=np.float32), fitted["slope"], fitted["offset"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``<id_col>, score, predicted`` of every document, read as a whole.

    NULL and empty texts score like a text without any toxic passage; equal texts
    score alike; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = shared.value.score(batch.column(1))
            predicted = pa.array((score >= threshold).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), predicted], [id_col, "score", "predicted"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.score(batch.column(at)) < threshold))

    return docs.mapInArrow(run, docs.schema)


def is_held_out() -> Column:
    """A third of all documents, by the checksum of their id, from which no label is learnt."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def fit_on_tables(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> ToxicityModel:
    """Fit on the labelled documents outside the held-out third."""
    docs = read_table(spark, tables_dir, "documents") if docs is None else docs
    return fit_toxicity(docs, read_table(spark, tables_dir, "labels"), ~is_held_out())


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_toxicity(docs, fit_on_tables(spark, tables_dir, docs))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
