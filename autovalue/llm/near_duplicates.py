"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Only documents most of whose shingles occur elsewhere can have a partner, and
documents with equal shingle sets are one class.  Similar classes are put in
groups of bounded size.  A matrix of groups and shingles tells which groups can
hold similar documents; the union of a group's shingles then bounds what any
member can share with a document from outside, and only for documents that can
reach the wanted similarity is the group opened and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autovalue.llm.components import components
from autovalue.llm.repeats import SHARED, bucket_count, repeated_positions
from autovalue.llm.tables import by_row, stored, table
from autovalue.llm.text_arrays import mixed, run_hash, text_slices, word_hashes, word_spans

#: Words of a shingle, and the least similarity of linked documents in hundredths.
SHINGLE, PERCENT = 5, 80
#: Rounds of linking groups by single documents before they are compared as wholes; more leave less to compare.
GATHERING_ROUNDS = 3
#: Shingles in a group of documents on average, so that two groups fit in a task many times over.
GROUP_SHINGLES = 1 << 16
#: Bits of the table that tells scans which texts to read: 16 MB at most, however many documents there are.
MARKS = 1 << 27


def shingle_sets(data: np.ndarray, ends: np.ndarray, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text; a text of fewer words is one shingle, one of none has none."""
    starts, stops, firsts = word_spans(data, ends)
    names = word_hashes(data, starts, stops)
    runs = run_hash(names, size)
    out = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        few = b - a < size
        out.append(mixed(run_hash(names[a:b], b - a) + np.uint64(b - a)) if few and b > a else np.unique(runs[a : b - size + 1]) if b > a else runs[:0])
    return out


def _entries(size: int):
    def keys(data: np.ndarray, ends: np.ndarray) -> tuple:
        sets = shingle_sets(data, ends, size)
        of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        return np.concatenate(sets), of, np.zeros(len(of), np.int64)

    return keys


def _sizes(docs: DataFrame, size: int) -> DataFrame:
    """``doc, n, sign, sign2``: the size of each shingle set and 128 bits that name the set."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, ends in text_slices(batch.column("doc"), batch.column("text")):
                sets = shingle_sets(data, ends, size)
                signs = [[int(f(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets] for f in (mixed, lambda s: mixed(~s))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), *(pa.array(s, pa.int64()) for s in signs)],
                    names=["doc", "n", "sign", "sign2"],
                )

    return docs.mapInArrow(measure, "doc long, n long, sign long, sign2 long")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc, shingles`` with the hashes of each set."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, ends in text_slices(batch.column("doc"), batch.column("text")):
                sets = shingle_sets(data, ends, size)
                offsets = np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), lists], names=["doc", "shingles"])

    return docs.mapInArrow(spell, "doc long, shingles array<long>")


def _marked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc`` is in ``wanted``, and a few others that share a bit with one.

    Texts are filtered where they are read, instead of being shuffled to meet the list.
    """
    slot = F.pmod(F.xxhash64("doc"), F.lit(MARKS))
    bucket, bit = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    marks = wanted.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    met = docs.join(F.broadcast(marks), bucket == F.col("bucket"))
    return met.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(docs.columns)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct pairs ``a, b`` whose sets are similar enough."""
    sides = stored(pairs).select("a", "b", F.explode(F.array("a", "b")).alias("doc")).join(sets, "doc")
    met = sides.groupBy("a", "b").agg(F.collect_list("shingles").alias("s"))
    one, two = F.col("s")[0], F.col("s")[1]
    both = F.size(F.array_intersect(one, two))
    return stored(
        met.withColumn("both", both).where(100 * F.col("both") >= percent * (F.size(one) + F.size(two) - F.col("both")))
        .select("a", "b")
    )


def _members(group: pa.ListScalar) -> list[np.ndarray]:
    """[documents, their components, sizes of their sets, shingles of all sets in turn] of one packed group."""
    docs, roots, sets = (group.values.field(i) for i in range(3))
    return [docs.to_numpy(), roots.to_numpy().copy(), np.diff(sets.offsets.to_numpy()), sets.flatten().to_numpy()]


def _meet(one: pa.ListScalar, two: pa.ListScalar, percent: int) -> list[tuple[int, int]]:
    """Links between documents of two groups: enough of them to join all components that have a link."""
    (docs, roots, sizes, shingles), (others, other_roots, other_sizes, held) = _members(one), _members(two)
    union, of = np.unique(held, return_inverse=True)
    at = np.minimum(np.searchsorted(union, shingles), len(union) - 1)
    known = union[at] == shingles
    ends, firsts = np.append(0, np.cumsum(sizes)), np.append(0, np.cumsum(other_sizes))[:-1]
    mark, links = np.zeros(len(union), np.int32), []
    for i, n in enumerate(sizes.tolist()):
        own = at[ends[i] : ends[i + 1]][known[ends[i] : ends[i + 1]]]
        if 100 * len(own) < percent * n or (other_roots == roots[i]).all():
            continue
        mark[own] = 1
        both = np.add.reduceat(mark[of], firsts)
        mark[own] = 0
        for j in np.flatnonzero(100 * both >= percent * (n + other_sizes - both)).tolist():
            new, old = roots[i], other_roots[j]
            if new != old:
                links.append((int(docs[i]), int(others[j])))
                roots[roots == old] = other_roots[other_roots == old] = new
    return links


def _compared(groups: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between the packed groups in the first and the last column of each row."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for one, two in zip(batch.column(0), batch.column(-1)) for link in _meet(one, two, percent)]
            yield pa.RecordBatch.from_arrays([pa.array([l[k] for l in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return stored(groups.mapInArrow(compare, "a long, b long"))


def _packed(sets: DataFrame, homes: DataFrame) -> DataFrame:
    """``grp, members``: the documents of each group with their components and shingles."""
    return sets.join(homes, "doc").groupBy("grp").agg(F.collect_list(F.struct("doc", "root", "shingles")).alias("members"))


def _homes(rare: DataFrame) -> DataFrame:
    """``doc, grp``: groups of similar documents, split at random where they would exceed ``GROUP_SHINGLES``.

    Documents go by one of the most frequent of their rare shingles, the least of
    those.  Copies with different changes mostly agree on it.
    """
    frequent = F.filter("rare", lambda s: 2 * s.df >= F.element_at("rare", -1).df)
    keyed = rare.select("doc", "n", F.array_min(F.transform(frequent, lambda s: s.shingle)).alias("key"))
    parts = keyed.groupBy("key").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).alias("parts"))
    return keyed.join(parts, "key").select("doc", F.xxhash64("key", F.pmod(F.xxhash64("doc"), F.col("parts"))).alias("grp"))


def _rooted(docs: DataFrame, links: DataFrame) -> DataFrame:
    """``docs`` with the component ``root`` that ``links`` put each in."""
    return docs.join(components(links), F.col("doc") == F.col("node"), "left").select(docs["*"], F.coalesce("root", "doc").alias("root"))


def _links(rare: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect whatever similar documents connect.

    ``rare`` has ``doc``, ``n`` and an array ``rare`` of (df, shingle) by rising
    df, of which similar documents share one.  Groups are compared within, then
    each document with a member of the lowest component it shares a rare shingle
    with, another one each time, and last the groups that still may have links.
    """
    homes = stored(_homes(rare))
    links = _compared(_packed(sets, homes.withColumn("root", F.col("doc"))).select("members"), percent)
    spread = rare.select("doc", "n", F.explode("rare.shingle").alias("shingle"))
    for turn in range(GATHERING_ROUNDS):
        placed = spread.join(stored(_rooted(homes, links)), "doc")
        order = F.struct("root", F.xxhash64("doc", F.lit(turn)))
        leads = placed.groupBy("shingle").agg(F.min_by("doc", order).alias("b"), F.min("root").alias("low"), F.max("n").alias("n_b"))
        fits = (F.col("low") < F.col("root")) & (100 * F.col("n_b") >= percent * F.col("n"))
        met = placed.join(leads, "shingle").where(fits).groupBy("doc").agg(F.min_by("b", F.xxhash64("b", "doc", F.lit(turn))).alias("b"))
        new = _linked(met.select(F.col("doc").alias("a"), "b"), sets, percent)
        if new.isEmpty():
            break
        links = stored(links.union(new))
    homes = stored(_rooted(homes, links))
    pairs = _open_groups(spread.join(homes, "doc"), percent)
    open_ = pairs.select(F.explode(F.array("one", "two")).alias("grp")).distinct()
    packed = _packed(sets, stored(homes.join(open_, "grp", "left_semi")))
    one = packed.select(F.col("grp").alias("one"), F.col("members").alias("left"))
    two = packed.select(F.col("grp").alias("two"), F.col("members").alias("right"))
    return links.union(_compared(pairs.join(one, "one").join(two, "two").select("left", "right"), percent))


def _open_groups(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``one, two`` of groups that share a rare shingle, fit in size and are not yet one component."""
    matrix = placed.groupBy("shingle", "grp").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.min("root").alias("low"), F.max("root").alias("high")
    )
    several = matrix.groupBy("shingle").agg(F.min("low").alias("l"), F.max("high").alias("h")).where("l < h").select("shingle")
    matrix = stored(matrix.join(several, "shingle", "left_semi"))
    other = matrix.select("shingle", *(F.col(c).alias(f"{c}_2") for c in matrix.columns[1:]))
    return stored(
        matrix.join(other, "shingle").where(
            (F.col("grp") < F.col("grp_2")) & (F.least("low", "low_2") < F.greatest("high", "high_2"))
            & (100 * F.col("most") >= percent * F.col("least_2")) & (100 * F.col("most_2") >= percent * F.col("least"))
        ).select(F.col("grp").alias("one"), F.col("grp_2").alias("two")).distinct()
    )


def near_duplicates(
    docs: DataFrame, doc_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE, percent: int = PERCENT
) -> DataFrame:
    """``doc, n_shingles, component`` for every document; ``component`` is the smallest id reachable by links.

    Two documents are linked when their shingle sets share ``percent`` hundredths
    of their union.  Words lie between ASCII white space, A-Z in lower case.
    Texts that are NULL or have no words have no shingles and no links.  Ids are
    whole numbers.  Every row gives one, repeated ids included; ``component`` is
    NULL only where no row of the group has an id.
    """
    return by_row(docs, doc_col, text_col, lambda rows: _groups(rows, size, percent), "doc", "component")


def _groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    sizes = stored(_sizes(docs, size))
    seen = repeated_positions(docs, _entries(size), bucket_count(docs), SHARED, exact=False)
    shared = seen.groupBy("doc").agg(F.sum(F.octet_length("positions") / 4).alias("shared"))
    able = stored(sizes.join(shared, "doc").where(100 * F.col("shared") >= percent * F.col("n")).select(sizes["*"]))
    classes = stored(able.groupBy("sign", "sign2", "n").agg(F.min("doc").alias("first")))

    # A text read without need is one more node with true links, so it changes no component.
    sets = stored(_sets(_marked(docs, classes.select(F.col("first").alias("doc"))), size).where(F.size("shingles") > 0))
    held = sets.select("doc", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    ranked = held.join(common, "shingle").groupBy("doc", "n").agg(
        F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("r")
    )
    # Similar sets share one of their rarest shingles: all but the number both must have in common, plus one.
    reach = F.size("r") - F.ceil(F.col("n") * percent / 100) + 1
    rare = stored(ranked.where(reach > 0).select("doc", "n", F.slice("r", 1, reach.cast("int")).alias("rare")))
    roots = components(_links(rare, sets, percent))

    classed = able.join(classes, ["sign", "sign2", "n"]).select(F.col("doc").alias("member"), "first")
    found = classed.join(roots, F.col("first") == F.col("node"), "left").select("member", F.coalesce("root", "first").alias("component"))
    return sizes.join(found, F.col("doc") == F.col("member"), "left").select(
        "doc", F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and the first document of its near-duplicate group."""
    return near_duplicates(table(spark, data_dir, "documents")).select(
        F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id")
    )
