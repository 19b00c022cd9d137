"""Text quality by a generalised additive model with pairwise interactions.

Every text becomes a few shares and lengths (``text_features``).  Boosting
visits the features in turn; each visit fits a shallow tree to the residuals of
one feature, or of one pair, and adds its leaves to that feature's lookup
table.  A score is a sum of table entries, one per feature and pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autovalue.llm.tables import table
from autovalue.llm.text_arrays import HASHED_BYTES, text_slices, word_hashes, word_spans

#: Labelled rows the model is fitted on at most.
MAX_TRAINING_ROWS = 20_000
#: Scores from here on count as good text.
THRESHOLD = 0.7

FEATURES = ("log_bytes", "upper", "digit", "symbol", "exclamation", "stop", "line", "word_bytes", "repeated",
            "symbol_words")


def _kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    kinds[list(range(65, 91))] = 1
    kinds[list(range(48, 58))] = 2
    kinds[list(b"#$%&*+/<=>@[\\]^_`{|}~")] = 3
    kinds[list(b"!?")] = 4
    kinds[list(b".,;:")] = 5
    kinds[10] = 6
    return kinds


def text_features(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of FEATURES per text of a slice (see ``text_slices``); empty texts are all zero."""
    n = len(ends) - 1
    size = np.diff(ends)
    kinds = _kinds()[data]
    counts = np.zeros((n, 7))
    for i, (start, stop) in enumerate(zip(ends.tolist(), ends[1:].tolist())):
        for at in range(start, stop, HASHED_BYTES):
            counts[i] += np.bincount(kinds[at : min(stop, at + HASHED_BYTES)], minlength=7)
    counts = counts[:, 1:]
    starts, stops, firsts = word_spans(data, ends)
    words = np.diff(firsts)
    names = word_hashes(data, starts, stops)
    of = np.repeat(np.arange(n), words)
    again = np.zeros(len(names), bool)
    again[1:] = (names[1:] == names[:-1]) & (of[1:] == of[:-1])
    odd = np.isin(kinds[stops - 1], (3, 4)) if len(stops) else np.zeros(0, bool)
    per_byte, per_word = 1 / np.maximum(size, 1), 1 / np.maximum(words, 1)
    return np.column_stack([
        np.log1p(size),
        counts * per_byte[:, None],
        size * per_word,
        np.bincount(of[again], minlength=n) * per_word,
        np.bincount(of[odd], minlength=n) * per_word,
    ])


@dataclass(frozen=True)
class AdditiveModel:
    """Lookup tables over binned features: ``single[f][bin]`` and ``pairs[(f, g)][bin_f, bin_g]``."""

    base: float
    edges: list[np.ndarray]
    single: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row."""
        total = np.full(len(features), self.base)
        for f, (edges, values) in enumerate(zip(self.edges, self.single)):
            total += values[np.searchsorted(edges, features[:, f], "right")]
        bins = [np.searchsorted(c, features[:, f], "right") for f, c in enumerate(self.coarse)]
        for (f, g), values in self.pairs.items():
            total += values[bins[f], bins[g]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int, penalty: float = 1.0) -> np.ndarray:
    """Leaf value per bin of a tree over ordered bins that minimises the second-order loss."""
    out = np.full(len(slope), slope.sum() / (weight.sum() + penalty))
    if depth == 0 or len(slope) < 2:
        return out
    s, w = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    gain = s**2 / (w + penalty) + (slope.sum() - s) ** 2 / (weight.sum() - w + penalty)
    cut = int(np.argmax(gain)) + 1
    if gain[cut - 1] <= slope.sum() ** 2 / (weight.sum() + penalty) + 1e-9:
        return out
    return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)])


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, bins: int = 64,
    pair_bins: int = 8, n_pairs: int = 6, depth: int = 2,
) -> AdditiveModel:
    """Boosted lookup tables for ``labels`` (0 or 1).

    Single features are fitted first; the ``n_pairs`` pairs that explain most of
    what is left then get tables of their own.  Without rows, or with one class
    only, the model is a constant leaning to that class (to 1 without rows).
    """
    n, k = features.shape
    good = float(labels.sum())
    base = float(np.log((good + 1) / (n - good + (1 if n else 1e-6))))
    cut = lambda x, m: np.unique(np.quantile(x, np.linspace(0, 1, m + 1)[1:-1])) if n else np.zeros(0)
    edges, coarse = ([cut(features[:, f], m) for f in range(k)] for m in (bins, pair_bins))
    single = [np.zeros(len(e) + 1) for e in edges]
    pairs: dict[tuple[int, int], np.ndarray] = {}
    if n == 0 or good in (0, n):
        return AdditiveModel(base, edges, single, coarse, pairs)
    fine = [np.searchsorted(e, features[:, f], "right") for f, e in enumerate(edges)]
    rough = [np.searchsorted(e, features[:, f], "right") for f, e in enumerate(coarse)]
    total = np.full(n, base)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for f in range(k):
            slope, weight = residual()
            m = len(single[f])
            step = rate * _tree(np.bincount(fine[f], slope, m), np.bincount(fine[f], weight, m), depth)
            single[f] += step
            total += step[fine[f]]

    def cells(f: int, g: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = (len(coarse[f]) + 1, len(coarse[g]) + 1)
        return rough[f] * shape[1] + rough[g], shape

    def gain(pair: tuple[int, int]) -> float:
        slope, weight = residual()
        at, shape = cells(*pair)
        m = shape[0] * shape[1]
        return float((np.bincount(at, slope, m) ** 2 / (np.bincount(at, weight, m) + 1)).sum())

    chosen = sorted(combinations(range(k), 2), key=gain, reverse=True)[:n_pairs]
    pairs = {p: np.zeros(cells(*p)[1]) for p in chosen}
    for _ in range(rounds // 3):
        for p in chosen:
            slope, weight = residual()
            at, (rows, cols) = cells(*p)
            s, w = (np.bincount(at, x, rows * cols).reshape(rows, cols) for x in (slope, weight))
            top = _tree(s.sum(1), w.sum(1), 1)  # one cut along the first feature, then a tree along the second on each side
            side = top == top[0]
            step = np.empty((rows, cols))
            for rows_of in (side, ~side):
                if rows_of.any():
                    step[rows_of] = rate * _tree(s[rows_of].sum(0), w[rows_of].sum(0), 1)
            pairs[p] += step
            total += step.ravel()[at]
    return AdditiveModel(base, edges, single, coarse, pairs)


def _labelled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for labels, data, ends in text_slices(batch.column("label"), batch.column("text")):
            features = pa.array(list(text_features(data, ends)), pa.list_(pa.float64()))
            yield pa.record_batch([pa.array(labels, pa.int32()), features], ["label", "features"])


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """A model of ``label`` (0 or 1, in ``labels`` with ``doc_id``) by the ``text`` of ``docs``.

    At most ``max_rows`` labels are used, chosen by a hash of their id; being so
    few they are sent to the documents, whose texts stay where they are.
    """
    known = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "label").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    got = sorted(tuple(r) for r in rows.mapInArrow(_labelled_features, "label int, features array<double>").collect())
    features = np.array([f for _, f in got], float).reshape(len(got), len(FEATURES))
    return fit_additive_model(features, np.array([label for label, _ in got], float))


def with_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 for every text; NULL is scored as empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(text_features(data, ends)) for _, data, ends in text_slices(pa.array(np.arange(len(texts))), texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(score_col, score(F.col(text_col)))


def held_out(id_col: Column) -> Column:
    """True for the quarter of ids never used to fit: crc32 of the id as text, modulo 4, is 2."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """The model learned from the labelled documents that are not held out."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return train_quality_model(docs, known)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score and verdict for every document, with the held-out ones marked."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model(docs, table(spark, data_dir, "labels"))
    return with_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
