"""A Merkle manifest: one root hash for a data set, and for each row the witness that ties it to the root.

Rows are leaves in a fixed order, every three consecutive nodes become their
hash, and so on until one is left.  The leaves of a group are dealt into blocks
aligned with the tree.  Each block is built by appending its leaves in turn: a
node that closes its run of siblings gives all leaves below them one more step of
their witnesses.  The roots of the blocks are then appended in the same way as
leaves of a smaller tree, whose witnesses go on where those of the blocks end.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from autovalue.llm.tables import stored, table
from autovalue.operators.joins import null_safe_join

#: Nodes that become one, and levels of the tree that are built inside one task.
ARITY, BLOCK_LEVELS = 3, 7

WITNESS = ArrayType(StructType().add("before", "string").add("after", "string"))


class OpenTree:
    """A tree that leaves are appended to, with the witness of every leaf as far as it is known."""

    def __init__(self, levels: int):
        self.levels = levels
        self.open: list[list[tuple[str, range]]] = [[] for _ in range(levels + 1)]
        self.witnesses: list[list[dict]] = []

    def append(self, digest: str) -> None:
        at = len(self.witnesses)
        self.witnesses.append([])
        self._add(0, digest, range(at, at + 1))

    def _add(self, level: int, digest: str, leaves: range) -> None:
        self.open[level].append((digest, leaves))
        if level < self.levels and len(self.open[level]) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Close a run of siblings: each one's leaves learn of the others."""
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        for i, (_, leaves) in enumerate(run):
            step = {"before": "".join(digests[:i]), "after": "".join(digests[i + 1 :])}
            for leaf in leaves:
                self.witnesses[leaf].append(step)
        self._add(level + 1, sha256("".join(digests).encode()).hexdigest(), range(run[0][1].start, run[-1][1].stop))

    def close(self) -> str:
        """Complete what is open with the siblings there are; returns the root."""
        for level in range(self.levels):
            if self.open[level]:
                self._complete(level)
        return self.open[self.levels][0][0]


def _grow_block(rows: pa.Table, block_levels: int) -> pa.Table:
    """One block's rows with their witnesses within the block and the block's root."""
    rows = rows.sort_by("__at")
    count, levels = rows["__count"][0].as_py(), 0
    while levels < block_levels and ARITY**levels < count:
        levels += 1
    tree = OpenTree(levels)
    for digest in rows["__node"].to_pylist():
        tree.append(digest)
    root = tree.close()
    step = pa.struct([("before", pa.string()), ("after", pa.string())])
    return rows.append_column("witness", pa.array(tree.witnesses, pa.list_(step))).append_column(
        "root", pa.array([root] * len(rows), pa.string())
    )


def _witnessed(nodes: DataFrame, group: list[str], block_levels: int) -> DataFrame:
    """``nodes`` with their ``witness`` up to the ``root`` of their group.

    A node has its digest ``__node``, its position ``__at`` in its group and the
    group's number of nodes ``__count``.
    """
    schema = StructType([*nodes.schema.fields]).add("witness", WITNESS).add("root", "string")
    size = ARITY**block_levels
    block = F.floor(F.col("__at") / size).cast("long")
    grow = lambda rows: _grow_block(rows, block_levels)
    grown = stored(nodes.groupBy(*group, block.alias("__block")).applyInArrow(grow, schema))
    if grown.where(F.col("__count") > size).isEmpty():
        return grown
    tops = grown.where(F.col("__at") % size == 0).select(
        *group, F.col("root").alias("__node"), block.alias("__at"), F.ceil(F.col("__count") / size).alias("__count")
    )
    upper = _witnessed(tops, group, block_levels).select(
        *group, F.col("__at").alias("__block"), F.col("witness").alias("__upper"), F.col("root").alias("__top")
    )
    joined = null_safe_join(grown.withColumn("__block", block), upper, [*group, "__block"])
    return joined.withColumns({"witness": F.concat("witness", "__upper"), "root": F.col("__top")}).select(grown.columns)


def _placed(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with their position ``__at`` in their group and its size ``__count``.

    Rows are sorted in ranges spread over the cluster, and only the ranges' row
    counts are brought together, so no group is ever sorted in one task.
    """
    sort = [*group, *order]
    dealt = rows.repartitionByRange(*sort).sortWithinPartitions(*sort)
    dealt = stored(dealt.withColumn("__row", F.monotonically_increasing_id()))
    part = F.shiftright("__row", 33)
    parts = dealt.groupBy(*group, part.alias("__part")).agg(F.min("__row").alias("__first"), F.count("*").alias("__n"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.select(
        *group, "__part", (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first")).alias("__shift"),
        F.sum("__n").over(whole).alias("__count"),
    ))
    met = null_safe_join(dealt.withColumn("__part", part), parts, [*group, "__part"])
    return met.withColumn("__at", F.col("__row") + F.col("__shift")).drop("__part", "__row", "__shift")


def manifest(leaves: DataFrame, group: str, order: str, leaf: str = "leaf", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``witness``.

    Column ``leaf`` holds each row's digest.  The rows of a ``group`` stand in the
    order of column ``order``, equal ones in that of their digests, and give the
    group's ``subroot``; the subroots in the order of ``group`` give ``root``.
    NULL comes first in both and is a group of its own.  ``witness`` lists, from
    the leaf to the root, the digests before and after each node on the way.
    Repeated rows are leaves of their own, and other columns with the name of a
    new one are replaced.  Of an empty table nothing is returned.
    ``block_levels`` levels of the tree at a time are built inside one task.
    """
    leaves = leaves.drop(*{"subroot", "root", "witness"}.difference((group, order, leaf)))
    placed = _placed(leaves.withColumn("__node", F.col(leaf)), [group], [order, leaf])
    inner = _witnessed(placed, [group], block_levels).withColumnsRenamed({"root": "subroot", "witness": "__inner"})
    inner = inner.drop("__node", "__count")
    subroots = _placed(inner.where("__at = 0").select(group, F.col("subroot").alias("__node")), [], [group])
    upper = _witnessed(subroots, [], block_levels).select(group, "root", "witness")
    joined = null_safe_join(inner, upper, [group])
    return joined.withColumn("witness", F.concat("__inner", "witness")).drop("__inner", "__at")


def folded(leaf: Column, witness: Column) -> Column:
    """The root that ``leaf`` and its ``witness`` lead to; any change of the leaf gives another one."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def siblings_digest(witness: Column) -> Column:
    """One digest for all the digests of a ``witness``, in order."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step.before, step.after)), ""), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values: each as its length in UTF-8 bytes, a colon and the value, or ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    )), 256)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the manifest, and whether its text still leads to the root.

    To show that changes are found, every other document (by a checksum of its
    id) is checked without its line feeds.
    """
    docs = table(spark, data_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.lit(False))
    text = F.when(changed, F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", row_digest(*fields, F.col("text")).alias("leaf"), row_digest(*fields, text).alias("now"))
    return manifest(leaves, "source", "doc_id").select(
        "doc_id", "leaf", "subroot", "root", siblings_digest(F.col("witness")).alias("proof_sha256"),
        folded(F.col("now"), F.col("witness")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
