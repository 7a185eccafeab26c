"""URL filters: which block or allow rule holds for each address.

A rule names a host and the beginning of a path, and fits that host and all its
subdomains. Written backwards, label by label, the host of a rule is a prefix of
the hosts it fits, so in sorted order they are one interval, and the intervals
of two rules are nested or apart. Addresses and rules are sorted together in
ranges, and a sweep over each range keeps a stack: for each number of labels the
last rule host that it passed. An entry is active as long as the address starts
with it. No address meets rules of other hosts, and no host is confined to a
single range, however many pages it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.sources.raw import table_path
from orderlens.sources.store import scratch_table

RULE_SCHEMA = "host string, path string, verdict string"

#: host and its subdomains, beginning of the path, verdict
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

#: What the rules above say about the table ``pages``, for tests.
URL_VERDICTS_SQL = r"""
with parts as (
  select page_id, coalesce(translate(regexp_extract(url, '^(?s:.*?)://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') host,
         coalesce(regexp_extract(url, '^(?s:.*?)://[^/?#]*([^?#]*)', 1), '') path
  from pages),
rules(rule_host, rule_path, verdict) as (values ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
best as (
  select page_id, arg_max(rule_host || rule_path, length(rule_host || rule_path)) rule, arg_max(verdict, length(rule_host || rule_path)) verdict
  from parts join rules on ends_with('.' || host, '.' || rule_host) and starts_with(path, rule_path)
  group by page_id)
select page_id, host, path, rule, coalesce(verdict, 'allow') verdict from parts left join best using (page_id)
"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, with A-Z
    in lower case; empty without ``://`` and for a null address."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty like :func:`url_host`."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of a host backwards, each followed by a dot: ``org.example.www.``.
    It starts with the keys of all its parent domains. An empty host has an empty key."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _rule_hosts(rules: DataFrame) -> DataFrame:
    """One row per host with rules: ``key``, ``depth`` (its labels) and ``rules``."""
    host = F.lower(F.coalesce("host", F.lit("")))
    path = F.coalesce("path", F.lit(""))
    rule = F.struct(F.char_length(F.concat(host, path)).alias("size"), F.char_length(host).alias("host_size"),
                    F.col("verdict").alias("verdict"), path.alias("path"), F.concat(host, path).alias("rule"))
    return (rules.where(F.col("verdict").isNotNull()).select(host_key(host).alias("key"), rule.alias("rule"))
            .groupBy("key").agg(F.collect_set("rule").alias("rules"))
            .withColumn("depth", F.size(F.split("key", r"\.")) - 1))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of their ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. Of the rules that fit, the one with
    the longest host and path together holds, then the one with the longer host,
    then the verdict that is greater by letter (block before allow). Without one, ``rule``
    is null and ``verdict`` is ``default``. An empty or null host in a rule fits every
    address; rules without verdict count for nothing. Rows of ``pages`` come back
    as often as they occur, with all their columns; columns of theirs with the
    names of new ones are replaced. All rules of one host must fit in a row.
    """
    spark = pages.sparkSession
    hosts = scratch_table(_rule_hosts(rules), "rule-hosts")
    depths = sorted(row.depth for row in hosts.select("depth").distinct().collect())  # a host has 127 labels at most
    entry = F.struct("key", "rules")
    addresses = pages.select(F.struct(*[pages[f"`{c}`"] for c in pages.columns]).alias("page")).select(
        "page", url_host(F.col("page.url")).alias("host"), url_path(F.col("page.url")).alias("path"))
    rows = addresses.withColumns({"key": host_key(F.col("host")), "spread": F.xxhash64("page")}).unionByName(
        hosts.select("key", "depth", entry.alias("entry")), allowMissingColumns=True)

    # Ranges of sorted rows. A host with many pages goes on into the next ranges;
    # rules stand before the addresses with their key.
    order = ["key", F.col("entry").isNull(), "spread"]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = scratch_table(rows.repartitionByRange(n, *order).withColumn("part", F.spark_partition_id()), "url-ranges")

    # The stack at the start of a range is what the ranges before have left, one row a range.
    stack = [f"at_{d}" for d in depths]
    left = rows.where("entry is not null").groupBy("part").agg(
        F.lit(True).alias("has_rules"), *[F.max_by("entry", F.when(F.col("depth") == d, F.col("key"))).alias(f"at_{d}") for d in depths])
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.select("part").distinct().join(left, "part", "left").select(
        "part", F.lit(True).alias("carried"), *[F.last(s, True).over(before).alias(s) for s in stack])
    rows = rows.withColumns({f"at_{d}": F.when(F.col("depth") == d, F.col("entry")) for d in depths})
    rows = rows.unionByName(carried, allowMissingColumns=True)
    sweep = Window.partitionBy("part").orderBy(F.col("carried").isNull(), *order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("page", "host", "path", "key", *[F.last(s, True).over(sweep).alias(s) for s in stack]).where("page is not null")

    fitting = [F.when(F.startswith("key", F.col(s)["key"]), F.filter(F.col(s)["rules"], lambda r: F.startswith(F.col("path"), r.path)))
               for s in stack]
    none = F.array().cast("array<struct<size:int,host_size:int,verdict:string,path:string,rule:string>>")
    best = reduce(lambda a, b: F.concat(a, F.coalesce(b, none)), fitting, none)
    found = rows.withColumn("best", F.array_max(best))
    return found.select(*[F.col("page")[c].alias(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
                        "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges the address of every page by :data:`RULES`."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(RULES, RULE_SCHEMA)).select("page_id", "host", "path", "rule", "verdict")
