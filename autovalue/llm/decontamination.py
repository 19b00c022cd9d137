"""Benchmark texts found in training documents through a positional inverted index.

Every benchmark text is cut into windows of consecutive words.  The index
stores, for the two terms of each window that are rarest in the training
documents, every position they occur at.  A window is looked up by intersecting
the two lists after shifting each by its term's offset in the window; the words
stored around the rarer term then settle whether the whole phrase is there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from autovalue.llm.tables import stored, table

#: Runs of ASCII characters that are neither letters nor digits separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words of a benchmark text that count as one phrase.
WINDOW = 10


def words(text: Column) -> Column:
    """The words of ``text`` in their own case; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def folded(phrase: Column) -> Column:
    """``phrase`` with A-Z in lower case and all other letters as they are."""
    return F.translate(phrase, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_windows(tests: DataFrame, window: int) -> DataFrame:
    """``item``, ``start`` and the words of every window; a shorter text is one window, an empty one none."""
    items = tests.select("item", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - window, F.lit(0)))
    return items.select("item", "w", F.explode(starts).alias("start")).select(
        "item", "start", F.slice("w", F.col("start") + 1, window).alias("phrase")
    )


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of ``terms`` occurs in the documents."""
    seen = docs.select(F.explode(words(F.col("text"))).alias("word")).select(F.lower("word").alias("term"))
    return seen.join(terms, "term").groupBy("term").agg(F.count("*").alias("n"))


def build_index(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Postings ``term, doc, pos, near`` of ``terms``.

    ``near`` holds the words from ``reach`` before to ``reach`` after the
    posting, where the term's ``context`` asks for them.  The end of every text
    is posted as the empty term, so its position is the number of words.
    """
    ended = F.concat(words(F.col("text")), F.array(F.lit("")))
    placed = docs.select("doc", ended.alias("w")).select("doc", "w", F.posexplode("w").alias("pos", "word"))
    first = F.greatest(F.col("pos") - reach, F.lit(0))
    near = F.slice("w", first + 1, F.col("pos") - first + reach + 1)
    return placed.withColumn("term", F.lower("word")).join(terms, "term").select(
        "term", "doc", "pos", F.when(F.col("context"), near).alias("near")
    )


def phrase_matches(
    docs: DataFrame, tests: DataFrame, doc_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text",
    window: int = WINDOW, slack: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """(texts, matches): every document's word count, and where benchmark windows occur.

    ``texts`` has ``doc`` and ``n_words``.  ``matches`` has ``doc``, ``item``,
    ``start`` and ``length`` in document words, and ``exact``.  With ``slack``
    above 0, windows whose words all stand within that many words of their
    places are returned too, with ``exact`` false.  NULL and empty texts match
    nothing; repeated benchmark texts match under each of their ids; a repeated
    document id reports the matches of all its rows.
    """
    docs = docs.select(F.col(doc_col).alias("doc"), F.col(text_col).alias("text"))
    tests = tests.select(F.col(item_col).alias("item"), F.col(text_col).alias("text"))
    windows = stored(test_windows(tests, window).withColumn("id", F.monotonically_increasing_id()))
    placed = windows.select("id", F.posexplode("phrase").alias("offset", "word")).withColumn("term", F.lower("word"))
    counts = stored(term_counts(docs, stored(placed.select("term").distinct())))
    by_rarity = Window.partitionBy("id").orderBy("n", "term", "offset")
    ranked = placed.join(counts, "term").withColumn("rank", F.row_number().over(by_rarity)).where("rank <= 2")
    rarest = ranked.groupBy("id").agg(
        F.max(F.when(F.col("rank") == 1, F.struct("term", "offset"))).alias("one"),
        F.max(F.struct("rank", "term", "offset")).alias("two"),
    )
    lookups = stored(
        windows.join(rarest, "id").select(
            "id", "item", "phrase", F.col("one.term").alias("term"), F.col("one.offset").alias("offset"),
            F.col("two.term").alias("other"), F.col("two.offset").alias("other_offset"),
        )
    )
    context = F.max("context").alias("context")
    terms = (
        lookups.select("term", F.lit(True).alias("context"))
        .union(lookups.select("other", F.lit(False)))
        .union(docs.sparkSession.range(1).select(F.lit(""), F.lit(False)))
        .groupBy("term").agg(context)
    )
    index = stored(build_index(docs, stored(terms), window - 1 + slack))

    start = F.col("pos") - F.col("offset")
    first = index.where("near is not null").join(lookups, "term").withColumn("start", start)
    second = index.where("term != ''").select(
        F.col("doc").alias("doc2"), F.col("term").alias("term2"), F.col("pos").alias("pos2")
    )
    shift = F.col("pos2") - F.col("start") - F.col("other_offset")
    met = (F.col("doc").eqNullSafe(F.col("doc2"))) & (F.col("other") == F.col("term2"))
    met &= F.abs(shift) <= slack if slack else F.col("pos2") == F.col("start") + F.col("other_offset")
    hits = first.join(second, met, "left_semi")

    length = F.size("phrase")
    before = F.least(F.col("pos"), F.lit(window - 1 + slack))
    at = before - F.col("offset")
    same = (at >= 0) & (
        folded(F.array_join(F.slice("near", F.greatest(at, F.lit(0)) + 1, length), " "))
        == folded(F.array_join("phrase", " "))
    )
    spell = lambda a: F.split(folded(F.array_join(a, " ")), " ")
    close = F.size(F.array_except(spell("phrase"), spell("near"))) == 0
    found = hits.withColumn("exact", same).where(F.col("exact") | close if slack else F.col("exact"))
    matches = found.select("doc", "item", "start", length.alias("length"), "exact")
    return index.where("term = ''").select("doc", F.col("pos").cast("long").alias("n_words")), matches


def contamination(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Per document: words, words inside an exact match, and the sorted ids of the matching items."""
    exact = matches.where("exact")
    spans = exact.select("doc", "start", (F.col("start") + F.col("length")).alias("stop")).distinct()
    earlier = Window.partitionBy("doc").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("stop") - F.greatest("start", F.coalesce(F.max("stop").over(earlier), F.lit(0))))
    hit = spans.withColumn("covered", covered).groupBy("doc").agg(F.sum("covered").alias("n_hit"))
    items = exact.select("doc", "item").distinct().groupBy("doc").agg(
        F.sort_array(F.collect_list(F.col("item").cast("string"))).alias("items")
    )
    per_doc = hit.join(items, hit.doc.eqNullSafe(items.doc)).select(hit.doc.alias("found"), "n_hit", "items")
    return texts.join(per_doc, F.col("doc").eqNullSafe(F.col("found")), "left").select(
        "doc", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of its words that also stand in a benchmark text."""
    found = phrase_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return contamination(*found).select(
        F.col("doc").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
