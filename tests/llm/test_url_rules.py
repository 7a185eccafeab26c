"""Address rules against every rule tried on every address."""

import random

import duckdb

from orderlens.llm import url_rules
from tests.compare import diff

SCHEMA = "page_id long, url string"


def expected(url, rules, default="allow"):
    if url is None or "://" not in url:
        host = path = ""
    else:
        rest = url.split("://", 1)[1]
        end = min([i for i, c in enumerate(rest) if c in "/?#"], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if (f".{host}".endswith(f".{h}") or h == "") and path.startswith(p)]
    best = max(fits, default=(0, 0, default, None))
    return host, path, best[3], best[2]


def test_rules_equal_brute_force(spark):
    draw = random.Random(3)
    name = lambda: ".".join(draw.choice(["a", "b", "a-b", "net"]) for _ in range(draw.randint(1, 4)))
    paths = ["", "/", "/x", "/x/", "/xy/z", "/y"]
    rules = sorted({(name(), draw.choice(paths)) for _ in range(40)} | {("", "/y")})
    rules = [(host, path, draw.choice(["allow", "block"])) for host, path in rules]
    urls = [f"http://{name()}{draw.choice(paths)}{draw.choice(['', '?q=/x', '#/y'])}" for _ in range(500)]
    urls += ["http://hot.a.net/x/"] * 300 + [None, "", "no address", "://", "HTTP://A.Net", "http://a?u=http://b/", "http://a.\nb/x\ny", "http://" + "a." * 90 + "a/" + "x" * 100_000]
    rows = list(enumerate(urls)) + [(None, "http://a.b/x")] * 2
    for slices in ("8", "50"):
        spark.conf.set("spark.sql.shuffle.partitions", slices)
        found = url_rules.judge_urls(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(rules, url_rules.RULE_SCHEMA)).collect()
        assert sorted(map(repr, (tuple(r) for r in found))) == sorted(repr((n, url, *expected(url, rules))) for n, url in rows)
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_empty_tables_and_clashing_columns(spark):
    none, no_rules = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], url_rules.RULE_SCHEMA)
    some = spark.createDataFrame(url_rules.RULES + [(None, None, None)], url_rules.RULE_SCHEMA)
    assert url_rules.judge_urls(none, some).count() == 0
    page = spark.createDataFrame([("http://x.net/", "old", 7, 8)], "url string, verdict string, key int, part int")
    assert [tuple(r) for r in url_rules.judge_urls(page, some).collect()] == [("http://x.net/", 7, 8, "x.net", "/", "net/", "block")]
    assert [r.verdict for r in url_rules.judge_urls(page, no_rules, "block").collect()] == ["block"]


def test_page_verdicts_equal_sql(spark, odd_dir):
    with duckdb.connect() as db:
        db.execute(f"create view pages as from '{odd_dir}/pages.parquet'")
        assert diff(url_rules.page_verdicts(spark, odd_dir).collect(), db.execute(url_rules.URL_VERDICTS_SQL).fetchall()) == ""
