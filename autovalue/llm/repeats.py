"""Finding keys that occur more than once across a corpus.

Each task turns its texts into (key, text, position) entries, settles what it
can see itself, and sends one packed row per bucket of keys.  A key held by many
texts therefore leaves a task once, however many copies the task has read.
Buckets are then sorted one at a time, and the positions of repeated keys go
back to their texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autovalue.llm.text_arrays import text_slices

#: Bytes of text whose entries share a bucket on average.
BUCKET_BYTES = 12 << 20

#: What counts as repeated: a second occurrence anywhere, one in another text, or one in a text with a smaller id.
ANYWHERE, SHARED, EARLIER = "anywhere", "shared", "earlier"

#: Keys of one slice of texts: (key, index of the text in the slice, position in the text), ordered by text.
Keyer = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

SENT = "bucket int, names binary, docs binary, runs binary, positions binary"


def bucket_count(docs: DataFrame) -> int:
    """Buckets so that each holds the entries of about BUCKET_BYTES of text, whatever the size of the corpus."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(size // BUCKET_BYTES) + 8


def planes(values: np.ndarray) -> bytes:
    """Little-endian bytes of ``values`` grouped by significance, which compresses well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unplanes(data: bytes, kind: str) -> np.ndarray:
    """The values packed by ``planes``."""
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _repeated(keys: np.ndarray, docs: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, group, flag) with entries sorted by key: each entry's group and whether it is repeated by ``rule``."""
    order = np.argsort(keys, kind="stable")
    k, d = keys[order], docs[order]
    first = np.ones(len(k), bool)
    first[1:] = k[1:] != k[:-1]
    heads = np.flatnonzero(first)
    group = np.cumsum(first) - 1
    if rule == ANYWHERE:
        return order, group, (np.diff(np.append(heads, len(k))) > 1)[group]
    least = np.minimum.reduceat(d, heads) if len(k) else d
    if rule == EARLIER:
        return order, group, d > least[group]
    return order, group, (np.maximum.reduceat(d, heads) != least)[group] if len(k) else np.zeros(0, bool)


def _pack(bucket: int, names: np.ndarray, docs: np.ndarray, positions: np.ndarray) -> tuple:
    """A row of SENT; consecutive entries of one text share one id."""
    cut = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else np.zeros(0, np.int64)
    runs = np.diff(np.append(cut, len(docs))).astype("<u4")
    return bucket, planes(names), planes(docs[cut].astype("<i8")), planes(runs), planes(positions.astype("<u4"))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _send(ids: np.ndarray, entries: tuple, buckets: int, rule: str, exact: bool) -> Iterator[tuple]:
    keys, of, positions = entries
    if not len(keys):
        return
    docs = ids[of].astype(np.int64)
    order, group, flag = _repeated(keys, docs, rule)
    keys, docs, positions = keys[order], docs[order], positions[order]
    if flag.any():
        back = np.lexsort((positions[flag], docs[flag]))
        yield _pack(-1 - int(keys[0] % np.uint64(buckets)), np.zeros(0, "<u4"), docs[flag][back], positions[flag][back])
        if rule != EARLIER:  # others only need to know that such a key exists: two entries that belong to no text
            once = flag & np.append(True, group[1:] != group[:-1])
            twice = np.repeat(keys[once], 2)
            keys = np.concatenate([keys[~flag], twice])
            docs = np.concatenate([docs[~flag], np.tile(np.array([-2, -1]), len(twice) // 2)])
            positions = np.concatenate([positions[~flag], np.zeros(len(twice), positions.dtype)])
        else:
            keys, docs, positions = keys[~flag], docs[~flag], positions[~flag]
    bucket = ((keys >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((positions, docs, bucket))
    keys, docs, positions, bucket = keys[order], docs[order], positions[order], bucket[order]
    names = keys.astype("<u8") if exact else keys.astype("<u4")
    ends = np.searchsorted(bucket, np.arange(buckets + 1))
    for b in range(buckets):
        if ends[b] < ends[b + 1]:
            part = slice(ends[b], ends[b + 1])
            yield _pack(b, names[part], docs[part], positions[part])


def repeated_positions(
    docs: DataFrame, keyer: Keyer, buckets: int, rule: str, exact: bool = True, extra: str | None = None
) -> DataFrame:
    """Packed positions of the repeated keys of each text, as one row ``doc, positions`` each.

    ``docs`` has ``doc`` (a 64-bit id of 0 or more) and ``text``.  With ``exact`` false
    only 32 bits of a key are compared within its bucket: about one key in
    two thousand is then reported without being repeated.  ``extra`` names a
    binary column that ``keyer`` gets as a third argument, one value per text.
    """
    sent = pa.schema([("bucket", pa.int32()), *((n, pa.binary()) for n in ("names", "docs", "runs", "positions"))])
    out = pa.schema([("doc", pa.int64()), ("positions", pa.binary())])
    width = "<u8" if exact else "<u4"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for ids, data, ends in text_slices(batch.column("doc"), batch.column("text")):
                more = [batch.column(extra).slice(at, len(ids)).to_pylist()] if extra else []
                at += len(ids)
                rows = list(_send(ids, keyer(data, ends, *more), buckets, rule, exact))
                if rows:
                    yield _batch(rows, sent)

    def settle(bucket: pa.Table) -> pa.Table:
        columns = {n: bucket.column(n).to_pylist() for n in ("names", "docs", "runs", "positions")}
        docs = np.concatenate([
            np.repeat(unplanes(d, "<i8"), unplanes(r, "<u4")) for d, r in zip(columns["docs"], columns["runs"])
        ])
        positions = np.concatenate([unplanes(p, "<u4") for p in columns["positions"]])
        if bucket.column("bucket")[0].as_py() >= 0:
            names = np.concatenate([unplanes(n, width) for n in columns["names"]])
            order, _, flag = _repeated(names, docs, rule)
            hit = order[flag]
            hit = hit[docs[hit] >= 0]
            docs, positions = docs[hit], positions[hit]
        # Packed again by groups of texts, so that a text does not get a row from every bucket.
        share = docs % buckets
        order = np.lexsort((positions, docs, share))
        docs, positions, share = docs[order], positions[order], share[order]
        ends = np.flatnonzero(np.append(share[1:] != share[:-1], True)) + 1 if len(docs) else np.zeros(0, np.int64)
        parts = [slice(a, b) for a, b in zip(np.append(0, ends[:-1]), ends)]
        rows = [_pack(int(share[part.start]), np.zeros(0, "<u4"), docs[part], positions[part]) for part in parts]
        return pa.Table.from_batches([_batch(rows, sent)] if rows else [], schema=sent)

    def gather(share: pa.Table) -> pa.Table:
        columns = [share.column(n).to_pylist() for n in ("docs", "runs", "positions")]
        docs = np.concatenate([np.repeat(unplanes(d, "<i8"), unplanes(r, "<u4")) for d, r, _ in zip(*columns)])
        positions = np.concatenate([unplanes(p, "<u4") for p in columns[2]])
        order = np.lexsort((positions, docs))
        docs, positions = docs[order], positions[order]
        cut = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
        parts = [p.tobytes() for p in np.split(positions, cut[1:])]
        return pa.table([pa.array(docs[cut], pa.int64()), pa.array(parts, pa.binary())], schema=out)

    settled = docs.mapInArrow(send, SENT).groupBy("bucket").applyInArrow(settle, SENT)
    return settled.groupBy("bucket").applyInArrow(gather, "doc long, positions binary")


def with_positions(docs: DataFrame, found: DataFrame, name: str) -> DataFrame:
    """``docs`` with all packed positions of each text joined in the binary array column ``name``."""
    per_doc = found.groupBy(F.col("doc").alias("found")).agg(F.collect_list("positions").alias(name))
    return docs.join(per_doc, F.col("doc") == F.col("found"), "left").drop("found")


def unpacked(parts: list[bytes] | None) -> np.ndarray:
    """The positions in a value of a column made by ``with_positions``."""
    return np.frombuffer(b"".join(parts or ()), "<u4").astype(np.int64)
