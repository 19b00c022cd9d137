"""Suggestions for fleet vehicle types that no configured type matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autovalue.sources.workspace import stored

#: Distances up to which similar names are found by a shared part.
MAX_SHARED_PART_DISTANCE = 3


def _bounds(names: DataFrame, known: DataFrame) -> DataFrame:
    """``names`` with ``most``, the distance to some configured name of the project: the closest is no further.

    That is one that differs in blanks, separators and case only, else the one
    closest in length.  NULL for a project without configured names.
    """
    bare = F.lower(F.regexp_replace("type_name", r"[\s\p{Punct}\p{IsPunctuation}]+", ""))
    alike = known.groupBy("belong_project", F.lower(F.regexp_replace("suggested_type", r"[\s\p{Punct}\p{IsPunctuation}]+", "")).alias("_bare"))
    alike = alike.agg(F.min("suggested_type").alias("_alike"))
    sized = known.groupBy("belong_project", F.char_length("suggested_type").alias("_size")).agg(F.min("suggested_type").alias("_name"))
    by_size = sized.groupBy("belong_project").agg(F.collect_list(F.struct("_size", "_name")).alias("_sizes"))
    gap = F.transform("_sizes", lambda s: F.struct(F.abs(s._size - F.char_length("type_name")).alias("gap"), s._name.alias("name")))
    near = names.join(by_size, "belong_project", "left").withColumn("_near", F.array_min(gap).getField("name")).drop("_sizes")
    met = near.withColumn("_bare", bare).join(alike, ["belong_project", "_bare"], "left")
    most = F.least(F.levenshtein("type_name", "_alike"), F.levenshtein("type_name", "_near"))
    return met.withColumn("most", most).drop("_bare", "_alike", "_near")


def _by_shared_part(names: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of names that can be within ``most`` of each other, for small ``most``.

    Cut into one part more than the changes allowed, a configured name keeps at
    least one part as it is, moved by no more places than there are changes.
    """
    cuts = "floor(part * size / (most + 1))", "floor((part + 1) * size / (most + 1))"
    sizes = known.select("belong_project", "suggested_type", F.char_length("suggested_type").alias("size"))
    parts = (
        sizes.withColumn("most", F.explode(F.sequence(F.lit(0), F.lit(MAX_SHARED_PART_DISTANCE))))
        .withColumn("part", F.explode(F.expr("sequence(0, most)")))
        .selectExpr("*", f"substring(suggested_type, int({cuts[0]}) + 1, int({cuts[1]} - {cuts[0]})) AS text")
    )
    wanted = (
        names.selectExpr("*", "char_length(type_name) AS own")
        .withColumn("size", F.explode(F.expr("sequence(greatest(own - most, 0), own + most)")))
        .withColumn("part", F.explode(F.expr("sequence(0, most)")))
        .withColumn("at", F.explode(F.expr(f"sequence(greatest(int({cuts[0]}) - most, 0), int({cuts[0]}) + most)")))
        .selectExpr("type_name", "belong_project", "cars", "most", "size", "part", f"substring(type_name, at + 1, int({cuts[1]} - {cuts[0]})) AS text")
    )
    keys = ["belong_project", "most", "size", "part", "text"]
    return wanted.distinct().join(parts, keys).select("type_name", "belong_project", "cars", "suggested_type").distinct()


def _by_length(names: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of names whose lengths differ by ``most`` at most."""
    sizes = known.withColumn("size", F.char_length("suggested_type"))
    own = F.char_length("type_name")
    wanted = names.withColumn("size", F.explode(F.sequence(F.greatest(own - F.col("most"), F.lit(0)), own + F.col("most"))))
    return wanted.join(sizes, ["belong_project", "size"]).select("type_name", "belong_project", "cars", "suggested_type")


def suggest_types(unmapped: DataFrame, config: DataFrame) -> DataFrame:
    """The configured types closest to each type of ``unmapped`` cars in the same project, ties included.

    Distances count inserted, deleted and replaced characters.  Each distinct
    name is looked at once, however many cars have it.  One configured name
    gives a bound for the distance, and only names that can be as close are
    compared.  A type whose project has no configured one gets a row without a
    suggestion.
    """
    names = unmapped.groupBy("type_name", "belong_project").agg(F.count("*").alias("cars"))
    known = stored(config.select("belong_project", F.col("type_name").alias("suggested_type")).distinct())
    bounded = stored(_bounds(names, known))
    close = F.col("most") <= MAX_SHARED_PART_DISTANCE
    pairs = _by_shared_part(bounded.where(close), known).unionByName(_by_length(bounded.where(~close), known))
    measured = stored(pairs.withColumn("distance", F.levenshtein("type_name", "suggested_type")))
    least = measured.groupBy("type_name", "belong_project").agg(F.min("distance").alias("distance"))
    best = measured.join(least, ["type_name", "belong_project", "distance"])
    none = bounded.where("most IS NULL").select(
        "type_name", "belong_project", F.lit(None).cast("string").alias("suggested_type"), F.lit(None).cast("int").alias("distance"), "cars"
    )
    return best.select(none.columns).unionByName(none)
