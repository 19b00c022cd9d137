"""Passages repeated from earlier documents, found by doubling.

A window of words can only be repeated if its halves are.  Half windows are
compared first, thinned to the one with the smallest hash in each full window,
which is the same one wherever the window stands.  Only full windows around a
repeated half are then compared themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autovalue.llm.repeats import EARLIER, SHARED, bucket_count, repeated_positions, unpacked, with_positions
from autovalue.llm.tables import by_row, table
from autovalue.llm.text_arrays import prefix_sums, run_hash, span_hash, text_slices, word_spans

#: Words of a passage that count as repeated.
WINDOW = 13


def _windows(data: np.ndarray, ends: np.ndarray, window: int) -> tuple:
    """(words, first word of each text, window starts, their texts, chosen half window of each)."""
    starts, stops, firsts = word_spans(data, ends)
    names = span_hash(prefix_sums(data), starts, stops)
    counts = np.maximum(np.diff(firsts) - window + 1, 0)
    of = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + firsts[of]
    half = (window + 1) // 2
    halves = run_hash(names, half)
    if not len(at):
        return names, firsts, at, of, at, halves
    chosen = sliding_window_view(halves, window - half + 1).argmin(1)[at] + at
    return names, firsts, at, of, chosen, halves


def remove_repeats(docs: DataFrame, doc_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Every document without the passages that also start in one with a smaller id.

    Returns ``doc``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by one space.  A word goes if any ``window`` consecutive words
    around it are repeated; windows are judged on the input.  Words lie between
    ASCII white space and are compared as they are.  NULL text has no words.
    Ids are whole numbers.  Every row gives one: those without an id come last, and
    those that share one are taken in the order of their texts.
    """
    return by_row(docs, doc_col, text_col, lambda rows: _without_repeats(rows, window), "doc")


def _without_repeats(docs: DataFrame, window: int) -> DataFrame:
    buckets = bucket_count(docs)

    def halves_of(data: np.ndarray, ends: np.ndarray) -> tuple:
        _, firsts, _, of, chosen, halves = _windows(data, ends, window)
        new = np.ones(len(chosen), bool)
        new[1:] = (chosen[1:] != chosen[:-1]) | (of[1:] != of[:-1])
        return halves[chosen[new]], of[new], (chosen - firsts[of])[new]

    def windows_of(data: np.ndarray, ends: np.ndarray, marks: list) -> tuple:
        names, firsts, at, of, chosen, _ = _windows(data, ends, window)
        marked = np.zeros(len(names) + 1, bool)
        for i, parts in enumerate(marks):
            found = unpacked(parts) + firsts[i]
            marked[found[found < firsts[i + 1]]] = True
        open_ = marked[chosen]
        return run_hash(names, window)[at[open_]], of[open_], (at - firsts[of])[open_]

    dealt = docs.repartition("doc")
    shared = with_positions(dealt, repeated_positions(docs, halves_of, buckets, SHARED, exact=False), "marks")
    found = repeated_positions(shared.where("marks is not null"), windows_of, buckets, EARLIER, extra="marks")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, row = batch.column("marks").to_pylist(), 0
            for ids, data, ends in text_slices(batch.column("doc"), batch.column("text")):
                starts, stops, firsts = word_spans(data, ends)
                gone = np.zeros(len(starts) + 1, np.int64)
                for i in range(len(ids)):
                    at = unpacked(marks[row + i]) + firsts[i]
                    np.add.at(gone, at, 1)
                    np.add.at(gone, np.minimum(at + window, firsts[i + 1]), -1)
                gone = np.cumsum(gone)[:-1] > 0
                row += len(ids)
                raw, rows = data.tobytes(), []
                for i, doc in enumerate(ids.tolist()):
                    own = slice(firsts[i], firsts[i + 1])
                    left = ~gone[own]
                    spans = zip(starts[own][left].tolist(), stops[own][left].tolist())
                    rows.append((doc, len(left), int((~left).sum()), b" ".join(raw[a:b] for a, b in spans).decode()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                    names=["doc", "n_words", "n_removed", "kept"],
                )

    return with_positions(dealt, found, "marks").mapInArrow(cut, "doc long, n_words long, n_removed long, kept string")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with how many of its words repeat passages of earlier documents, and a digest of the rest."""
    return remove_repeats(table(spark, data_dir, "documents")).select(
        F.col("doc").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
