"""Allow and block rules for URLs, resolved by a sorted sweep.

A rule names a host, with its subdomains, and the beginning of a path. Written
backwards (``com.example.``), all hosts under a rule lie next to each other, so the
rule is an interval of keys, and intervals nest or are apart. Hosts and interval
ends are sorted together and swept once: an interval's start makes its rule the
active one, its end brings back the rule around it, and a host takes the rule that
is active where it stands.

The sweep runs over distinct hosts, cut into ranges of keys that are swept side by
side; a rule that reaches over several ranges is given to each. Everything is
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowline.llm.stored import stored

#: What becomes of a page, the host (with its subdomains) and the start of the path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (A-Z) and the path; both empty without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def _key(host: Column) -> Column:
    """The host's labels from the last to the first, each closed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _edges(rules: DataFrame) -> DataFrame:
    """Where each rule's interval begins and ends, and which rule is active from there on."""
    own = (rules.groupBy("start", "host").agg(F.min("verdict").alias("verdict")).withColumn("low", _key(F.col("host")))
           .withColumn("rule", F.struct("start", "host", "verdict")))
    # The stack: the rule around one has the longest key that begins its own.
    labels = F.reverse(F.split("host", r"\."))
    shorter = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))
    around = (own.where(F.size(labels) > 1).select("start", "low", F.explode(shorter).alias("around"))
              .join(own.select("start", F.col("low").alias("around"), F.col("rule").alias("outer")), ["start", "around"])
              .groupBy("start", "low").agg(F.max_by("outer", F.length("around")).alias("outer")))
    nested = own.join(around, ["start", "low"], "left")
    # A slash follows the dot in order, so this lies right after all keys that begin with ``low``.
    high = F.expr("concat(substring(low, 1, length(low) - 1), '/')")
    return nested.select("start", F.col("low").alias("key"), F.struct("start", "rule").alias("active")).union(
        nested.select("start", high.alias("key"), F.struct("start", F.col("outer").alias("rule")).alias("active")))


def _sweep(sites: DataFrame, edges: DataFrame) -> DataFrame:
    """``sites`` (``start``, ``host``) with the innermost rule around each, where there is one."""
    line = (sites.select("start", _key(F.col("host")).alias("key"), F.lit(None).cast(edges.schema["active"].dataType).alias("active"), "host")
            .unionByName(edges.withColumn("host", F.lit(None).cast("string"))))
    line = stored(line.repartitionByRange("start", "key").withColumn("range", F.spark_partition_id()), "url-sweep")
    order = F.struct("start", "key", F.col("host").isNotNull())  # an interval begins before a host that is its first key
    # What is active when a range begins: the last edge in the ranges before it. One row a range.
    last = line.where("active is not null").groupBy("range").agg(F.max_by("active", order).alias("last"))
    ranges = line.select("range").distinct().join(last, "range", "left")
    before = F.last("last", ignorenulls=True).over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("range", before.alias("before"))
    inside = F.last("active", ignorenulls=True).over(Window.partitionBy("range").orderBy(order))
    swept = line.withColumn("inside", inside).join(ranges, "range").withColumn("now", F.coalesce("inside", "before"))
    return swept.where("host is not null and now.start = start and now.rule is not null").select("host", "now.rule")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has ``verdict``, ``host`` and ``start`` (of the path). Of the rules that
    fit, the longest wins, then the one with the longer host. Where none fits, ``rule``
    is NULL and ``verdict`` is ``default``. A NULL url has an empty host and path.
    Columns already named like the new ones are replaced.
    """
    host, path = host_and_path(F.col("url"))
    own = pages.drop("host", "path", "rule", "verdict")
    rows = own.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    lengths = [r[0] for r in rules.select(F.length("start")).distinct().collect()]
    starts = F.array(*(F.when(F.length("path") >= n, F.expr(f"left(path, {n})")) for n in lengths)) if lengths else F.array().cast("array<string>")
    sites = rows.select("host", F.explode(starts).alias("start")).distinct()
    sites = sites.join(rules.select("start").distinct(), "start", "left_semi")
    by_host = _sweep(sites, _edges(rules)).groupBy(F.col("host").alias("site")).agg(F.collect_list("rule").alias("rules"))
    fits = F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"]))
    ranked = F.transform(fits, lambda r: F.struct((F.length(r["host"]) + F.length(r["start"])).alias("size"), F.length(r["host"]).alias("own"),
                                                  F.concat(r["host"], r["start"]).alias("rule"), r["verdict"].alias("verdict")))
    judged = rows.join(by_host, F.col("host") == F.col("site"), "left").withColumn("best", F.array_max(ranked))
    return judged.select("row.*", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
