"""Repeated byte strings by blockwise suffix sorting with a difference cover.

Positions of every text whose remainder lies in a difference cover are sampled.
Wherever two equal strings stand, some sampled position falls at the same place
in both, so the samples, named by the bytes that follow them, tell which
suffixes can be repeated.  Only those are dealt to blocks, each holding all
suffixes whose beginning has the same smallest name, and one block at a time is
sorted.  Neighbouring suffixes travel as one piece of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autovalue.llm.repeats import (
    ANYWHERE, SENT, bucket_count, planes, repeated_positions, unpacked, unplanes, with_positions,
)
from autovalue.llm.tables import by_row, table
from autovalue.llm.text_arrays import SLICE_BYTES, prefix_sums, span_hash, text_slices

#: Length of a string that counts as repeated.
LENGTH = 200
#: A perfect difference set modulo 133: every remainder is the difference of two members.
PERIOD = 133
COVER = (1, 10, 11, 13, 27, 31, 68, 75, 83, 110, 115, 121)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _samples(length: int):
    """Keyer naming the cover samples of each text by the bytes every window around them holds."""
    size = length - PERIOD + 1

    def keys(data: np.ndarray, ends: np.ndarray) -> tuple:
        counts = np.diff(ends)
        place = np.arange(len(data)) - np.repeat(ends[:-1], counts)
        of = np.repeat(np.arange(len(counts)), counts)
        at = np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[place % PERIOD] & (place + size <= counts[of]) & (counts[of] >= length))
        return span_hash(prefix_sums(data), at, at + size), of[at], place[at]

    return keys


def _pieces(docs: DataFrame, buckets: int, length: int) -> DataFrame:
    """Runs of suffixes near a repeated sample, as pieces of text dealt to blocks."""
    size = length - PERIOD + 1
    schema = pa.schema([("bucket", pa.int32()), *((n, pa.binary()) for n in ("names", "docs", "runs", "positions"))])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for ids, data, ends in text_slices(batch.column("doc"), batch.column("text")):
                marks = batch.column("marks").slice(row, len(ids)).to_pylist()
                row += len(ids)
                if len(data) < length:
                    continue
                near = np.zeros(len(data) + 1, np.int32)
                for i, parts in enumerate(marks):
                    at = unpacked(parts) + ends[i]
                    stop = max(ends[i + 1] - length + 1, ends[i])
                    np.add.at(near, np.minimum(np.maximum(at - PERIOD + 1, ends[i]), stop), 1)
                    np.add.at(near, np.minimum(at + 1, stop), -1)
                starts = np.flatnonzero(np.cumsum(near[: len(data) - length + 1]) > 0)
                if not len(starts):
                    continue
                places = np.arange(len(data) - size + 1)
                least = sliding_least(span_hash(prefix_sums(data), places, places + size), PERIOD)[starts]
                of = np.searchsorted(ends, starts, "right") - 1
                new = np.append(True, (starts[1:] != starts[:-1] + 1) | (least[1:] != least[:-1]) | (of[1:] != of[:-1]))
                head = np.flatnonzero(new)
                last = np.append(head[1:], len(starts)) - 1
                raw = data.tobytes()
                block = (least[head] % np.uint64(buckets)).tolist()
                owner, place = ids[of[head]].tolist(), (starts[head] - ends[of[head]]).tolist()
                # A piece met again in this slice is sent once more at most, as one that belongs to no text.
                first: dict[bytes, int] = {}
                pieces = [raw[a:b] for a, b in zip(starts[head].tolist(), (starts[last] + length).tolist())]
                twice = {first[p] for i, p in enumerate(pieces) if first.setdefault(p, i) != i}
                known = [i for i, p in enumerate(pieces) if first[p] in twice]
                if known:
                    yield _row(schema, -1 - block[0], [b""] * len(known), [owner[i] for i in known], [place[i] for i in known],
                               [len(pieces[i]) for i in known])
                order = sorted((i for p, i in first.items()), key=block.__getitem__)
                at = 0
                while at < len(order):
                    stop = at
                    while stop < len(order) and block[order[stop]] == block[order[at]]:
                        stop += 1
                    part = order[at:stop]
                    yield _row(schema, block[part[0]], [pieces[i] for i in part], [-1 if i in twice else owner[i] for i in part],
                               [place[i] for i in part], [len(pieces[i]) for i in part])
                    at = stop

    return docs.mapInArrow(send, SENT)


def _row(schema: pa.Schema, bucket: int, pieces: list, docs: list, places: list, sizes: list) -> pa.RecordBatch:
    packed = [planes(np.array(v, t)) for v, t in ((docs, "<i8"), (sizes, "<u4"), (places, "<u4"))]
    return pa.RecordBatch.from_arrays(
        [pa.array([v], f.type) for v, f in zip((bucket, b"".join(pieces), *packed), schema)], schema=schema
    )


def _hashes(raw: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all ``length``-byte strings inside the pieces, in order."""
    out, i = [], 0
    while i < len(ends) - 1:
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + SLICE_BYTES, "right")) - 1)
        counts = np.diff(ends[i : j + 1]) - length + 1
        at = np.arange(counts.sum()) + np.repeat(ends[i:j] - ends[i] - (np.cumsum(counts) - counts), counts)
        out.append(span_hash(prefix_sums(raw[ends[i] : ends[j]]), at, at + length))
        i = j
    return np.concatenate(out)


def _sort_block(length: int):
    """Sort one block's suffixes by their first ``length`` bytes; spans ``start, stop`` covered by equal ones."""

    def settle(block: pa.Table) -> pa.Table:
        get = lambda name, kind: np.concatenate([unplanes(v, kind) for v in block.column(name).to_pylist()])
        docs, sizes, places = get("docs", "<i8"), get("runs", "<u4").astype(np.int64), get("positions", "<u4").astype(np.int64)
        starts, stops = places, places + sizes
        if block.column("bucket")[0].as_py() >= 0:
            raw = np.frombuffer(b"".join(block.column("names").to_pylist()), np.uint8)
            keys = _hashes(raw, np.append(0, np.cumsum(sizes)), length)
            counts = sizes - length + 1
            of = np.repeat(np.arange(len(sizes)), counts)
            order = np.argsort(keys)
            equal = keys[order[1:]] == keys[order[:-1]]
            flag = docs[of] < 0
            # An entry of no text stands for several, so whatever equals it is repeated too.
            pair = np.zeros(len(keys), bool)
            pair[order[1:][equal]] = True
            pair[order[:-1][equal]] = True
            flag = pair & ~flag
            at = np.flatnonzero(flag)
            offset = at - (np.cumsum(counts) - counts)[of[at]] + places[of[at]]
            new = np.append(True, (at[1:] != at[:-1] + 1) | (of[at][1:] != of[at][:-1])) if len(at) else np.zeros(0, bool)
            head = np.flatnonzero(new)
            last = np.append(head[1:], len(at)) - 1 if len(at) else head
            docs, starts, stops = docs[of[at[head]]], offset[head], offset[last] + length
        order = np.argsort(docs, kind="stable")
        docs, spans = docs[order], np.column_stack([starts, stops])[order].astype("<u4")
        cut = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else np.zeros(0, np.int64)
        parts = [p.tobytes() for p in np.split(spans, cut[1:])] if len(docs) else []
        return pa.table({"doc": pa.array(docs[cut], pa.int64()), "positions": pa.array(parts, pa.binary())})

    return settle


def remove_repeated_bytes(
    docs: DataFrame, doc_col: str = "doc_id", text_col: str = "text", length: int = LENGTH
) -> DataFrame:
    """Every document without the bytes covered by a string of ``length`` bytes that starts twice or more.

    Returns ``doc``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the remaining UTF-8 bytes.  All occurrences go, the first one
    included; strings are judged on the input and never cross documents.  NULL
    text is empty.  Every row gives one, whether its id, a whole number, is missing,
    repeated or neither.  ``length`` must exceed PERIOD by 8 or more.
    """
    return by_row(docs, doc_col, text_col, lambda rows: _without_repeats(rows, length), "doc")


def _without_repeats(docs: DataFrame, length: int) -> DataFrame:
    buckets = bucket_count(docs)
    dealt = docs.repartition("doc")
    sampled = with_positions(dealt, repeated_positions(docs, _samples(length), buckets, ANYWHERE, exact=False), "marks")
    blocks = _pieces(sampled.where("marks is not null"), buckets, length).groupBy("bucket")
    spans = blocks.applyInArrow(_sort_block(length), "doc long, positions binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, row = batch.column("marks"), 0
            for ids, data, ends in text_slices(batch.column("doc"), batch.column("text")):
                rows = []
                for i, doc in enumerate(ids.tolist()):
                    own = data[ends[i] : ends[i + 1]]
                    gone = np.zeros(len(own) + 1, np.int64)
                    at = unpacked(marks[row + i].as_py())
                    np.add.at(gone, at[::2], 1)
                    np.add.at(gone, at[1::2], -1)
                    gone = np.cumsum(gone)[:-1] > 0
                    runs = int((gone[1:] & ~gone[:-1]).sum()) + int(gone[:1].sum())
                    rows.append((doc, len(own), int(gone.sum()), runs, own[~gone].tobytes()))
                row += len(ids)
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                    names=["doc", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return with_positions(dealt, spans, "marks").mapInArrow(
        cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def document_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with how many of its bytes lie in repeated strings, and a digest of the rest."""
    return remove_repeated_bytes(table(spark, data_dir, "documents")).select(
        F.col("doc").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
