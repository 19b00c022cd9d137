"""Which pages to fetch, by explicit rules and by the reputation of their host.

Labelled pages vote on their host.  Hosts with few votes lean on their
registered domain, domains on their public suffix, and suffixes on all pages: each
level is the beta prior of the one below, as strong as the votes of that level
agree and as the prior itself is sure.  A host is blocked when even the lower bound of its share of bad pages
is too high.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autovalue.llm.tables import stored, table

#: Rules (verdict, host, path): they hold for the host, its subdomains, and paths with that beginning.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: Largest tolerated lower bound of a host's share of bad pages, and the bound's distance in standard deviations.
MOST_BAD, DEVIATIONS = 0.3, 1.64


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path) of a url, A-Z of the host in lower case; both empty for NULL or text without ``://``."""
    url = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """``name, verdict`` of the longest rule that fits, else NULL.  Meant for short, hand-written lists."""
    fits = [
        F.when(
            ((host == h) | host.endswith("." + h)) & path.startswith(p),
            F.struct(F.lit(h + p).alias("name"), F.lit(verdict).alias("verdict")),
        )
        for verdict, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<name:string,verdict:string>")


def public_suffixes(spark: SparkSession) -> DataFrame:
    """``ending, more``: host names with this ending have a public suffix of ``more`` labels more than it.

    ``more`` is 0, 1 for rules that hold for any label before the ending, and -1 for exceptions from those.
    """
    lines = (resources("autovalue.llm") / "public_suffix_list.dat").read_text("utf-8").splitlines()
    rules = {line.split()[0] for line in lines if line.strip() and not line.startswith("//")}
    rules |= {".".join(p if p.isascii() else "xn--" + p.encode("punycode").decode() for p in rule.split(".")) for rule in rules}
    rule = F.col("rule")
    more = F.when(rule.startswith("!"), -1).when(rule.startswith("*."), 1).otherwise(0)
    listed = spark.range(1).select(F.explode(F.split(F.lit(" ".join(sorted(rules))), " ")).alias("rule"))
    return listed.select(F.regexp_replace(rule, r"^(!|\*\.)", "").alias("ending"), more.alias("more"))


def with_domain(hosts: DataFrame) -> DataFrame:
    """``hosts`` (key, n, bad; one row each) with their registered domain ``parent`` and its public ``suffix``.

    The domain has one label more than the suffix.  Hosts under no listed suffix
    have their last label as suffix; numeric addresses are domains of their own.
    """
    name = F.regexp_replace("key", r"^.*@|\.?(:[0-9]*)?$", "")
    labels = F.split("name", r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n, F.lit(0)) + 1, F.size(labels)), ".")
    endings = hosts.withColumn("name", name).withColumn("i", F.explode(F.sequence(F.lit(1), F.size(labels))))
    met = endings.withColumn("at", last(F.col("i"))).join(stored(public_suffixes(hosts.sparkSession)), F.col("at") == F.col("ending"), "left")
    length = F.col("i") + F.col("more")
    rule = F.when(length <= F.size(labels), F.struct((F.col("more") < 0).alias("exception"), length.alias("length")))
    found = met.groupBy("key", "name", "n", "bad").agg(F.coalesce(F.max(rule)["length"], F.lit(1)).alias("length"))
    address = F.col("name").rlike(r"^([0-9.]+|\[.*)$")
    return found.select(
        "key", "n", "bad", F.when(address, F.col("name")).otherwise(last(F.col("length") + 1)).alias("parent"),
        F.when(address, F.lit("")).otherwise(last(F.col("length"))).alias("suffix"),
    )


def _with_posterior(votes: DataFrame, parents: DataFrame | None, key: str, parent: str | None) -> DataFrame:
    """``votes`` (key, bad, n) with the posterior beta parameters ``a`` and ``b``, given those of their parents."""
    mean = F.col("pa") / (F.col("pa") + F.col("pb"))
    if parents is None:
        total = votes.agg(F.sum("bad").alias("x"), F.sum("n").alias("m")).first()
        prior = ((total.x or 0) + 1) / ((total.m or 0) + 2)
        joined = votes.withColumns({"pa": F.lit(float(prior)), "pb": F.lit(float(1 - prior))})
    else:
        up = parents.select(F.col("key").alias("up"), F.col("a").alias("pa"), F.col("b").alias("pb"))
        joined = votes.join(up, F.col("parent") == F.col("up"), "left").drop("up")
    # Moments: votes of one group agree more than chance by the share rho, which sets the prior's weight.
    spread = F.col("n") * (F.col("bad") / F.col("n") - mean) ** 2 / (mean * (1 - mean)) - 1
    agree = joined.where("n > 1").agg((F.sum(spread) / F.sum(F.col("n") - 1)).alias("rho")).first().rho
    rho = min(max(agree or 0.0, 0.005), 0.5)
    weight = F.lit((1 - rho) / rho)
    if parents is not None:  # how unsure the parent's own share is adds to the spread around it
        unsure = 1 / (F.col("pa") + F.col("pb") + 1)
        weight = 1 / (unsure + (1 - unsure) * rho) - 1
    return joined.select(
        "key", *(["parent"] if "parent" in votes.columns else []),
        (mean * weight + F.col("bad")).alias("a"), ((1 - mean) * weight + F.col("n") - F.col("bad")).alias("b"),
    )


def host_reputation(votes: DataFrame) -> DataFrame:
    """``host, bad_share, bad_bound`` from ``votes`` (host, bad): the expected share of bad pages and its lower bound.

    ``bad`` is true, false or NULL (no vote); every host given gets a row.  An
    empty host has no reputation and no row.
    """
    n, bad = F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("int")), F.lit(0)).alias("bad")
    hosts = stored(with_domain(votes.where("host != ''").groupBy(F.col("host").alias("key")).agg(n, bad)))
    domains = hosts.groupBy(F.col("parent").alias("key"), F.col("suffix").alias("parent")).agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad")
    )
    suffixes = domains.groupBy(F.col("parent").alias("key")).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    top = stored(_with_posterior(suffixes, None, "key", None))
    middle = stored(_with_posterior(domains, top, "key", "parent"))
    found = _with_posterior(hosts, middle, "key", "parent")
    a, b = F.col("a"), F.col("b")
    mean = a / (a + b)
    deviation = F.sqrt(mean * (1 - mean) / (a + b + 1))
    return found.select(F.col("key").alias("host"), mean.alias("bad_share"), (mean - DEVIATIONS * deviation).alias("bad_bound"))


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, url_col: str = "url", rules: Sequence[tuple[str, str, str]] = RULES,
    most_bad: float = MOST_BAD,
) -> DataFrame:
    """``pages`` with ``host, path, rule, bad_bound, verdict`` (replacing columns of these names).

    ``outcomes`` has ``url`` and ``bad``.  The longest fitting rule decides;
    without one the host's reputation does, and a page without a host is allowed.
    """
    host, path = split_url(F.col(url_col))
    votes = outcomes.select(split_url(F.col("url"))[0].alias("host"), "bad")
    known = stored(host_reputation(votes).select(F.col("host").alias("__host"), F.col("bad_bound").alias("__bound")))
    parts = pages.withColumns({"host": host, "path": path})
    joined = parts.join(known, F.col("host") == F.col("__host"), "left")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("__bound") > most_bad, "block").otherwise("allow")
    return joined.withColumns(
        {"rule": rule["name"], "bad_bound": F.col("__bound"), "verdict": F.coalesce(rule["verdict"], own)}
    ).drop("__host", "__bound")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict.

    The number in a page's path is the document it was made from; documents
    labelled toxic or of low quality are its bad outcomes.
    """
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labels = table(spark, data_dir, "labels").select("doc_id", F.coalesce(bad, F.lit(False)).alias("bad"))
    number = F.expr("try_cast(regexp_extract(url, '://[^/?#]*/(?:[^/?#]*/)*([0-9]+)', 1) as long)")
    outcomes = pages.withColumn("made_from", number).join(labels, F.col("made_from") == F.col("doc_id"), "left")
    return judge_urls(pages, outcomes.select("url", "bad")).select("page_id", "host", "path", "rule", "verdict", "bad_bound")
