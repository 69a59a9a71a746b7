"""Judge URLs by host and path rules with a sorted range join.

A rule covers its host, all subdomains and every path that starts with the rule's.
Each URL is looked up once per parent domain under a key of that domain, written
backwards, and the path; a rule's keys then form one interval.  URLs and rules are
sorted together, and a sweep keeps the stack of rules that are open at the current
key, the innermost on top.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: (host, path, verdict)
Rule = tuple[str, str, str]
DEFAULT_VERDICT = "allow"
_SAMPLED_KEYS = 20_000
_AFTER_ALL = "\U0010ffff"


def split_urls(urls: DataFrame) -> DataFrame:
    """``url, host, path`` of distinct URLs; without ``://`` both parts are empty."""
    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.char_length(host) + 1, F.lit(2 ** 31 - 1)), r"^[^?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return urls.select("url").where("url is not null").distinct().select(
        "url", F.translate(host, upper, upper.lower()).alias("host"), path.alias("path"))


def _key(host: str, path: str) -> str:
    return "\0".join(reversed(host.split("."))) + "\1" + path


def match_rules(parts: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, rule, verdict`` for each row of ``parts(url, host, path)`` that a rule fits.

    The longest fitting rule wins: the one with the longest host and path together,
    then the longest host, then the first verdict in the alphabet.  Ranges of keys
    are cut at a sample's quantiles; a rule goes to every range that it reaches, and
    a key that fills several ranges is spread over them.
    """
    labels = F.split("host", r"\.")
    domain = F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.reverse(F.slice(labels, -i, i)), "\0")))
    probes = parts.select("url", "path", domain.alias("_domain")).select(
        "url", F.concat("_domain", F.lit("\1"), "path").alias("key"))
    spark = parts.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = sorted(r[0] for r in probes.select("key").orderBy(
        F.xxhash64("key", "url")).limit(_SAMPLED_KEYS).collect())
    cuts = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []

    def to_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            low = [bisect_left(cuts, k) for k in rows["key"]]
            high = [bisect_right(cuts, k) for k in rows["key"]]
            spread = pd.util.hash_array(rows["url"].to_numpy(object))
            yield pd.DataFrame({"range": [a + int(h % (b - a + 1)) for a, b, h in zip(low, high, spread)],
                                "key": rows["key"], "kind": 1, "url": rows["url"],
                                "rule": None, "verdict": None, "length": 0})

    def rule_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for host, path, verdict in zip(rows["host"], rows["path"], rows["verdict"]):
                key = _key(host, path)
                for part in range(bisect_left(cuts, key), bisect_right(cuts, key + _AFTER_ALL) + 1):
                    out.append((part, key, 0, None, host + path, verdict, len(host)))
            yield pd.DataFrame(out, columns=["range", "key", "kind", "url", "rule", "verdict", "length"])

    schema = "range int, key string, kind int, url string, rule string, verdict string, length int"
    both = probes.mapInPandas(to_ranges, schema).union(
        rules.select("host", "path", "verdict").where("host is not null").fillna("")
        .mapInPandas(rule_ranges, schema))

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, open_rules = None, []
        for rows in batches:
            out = []
            for part, key, kind, url, rule, verdict, length in rows.itertuples(index=False):
                if part != at:
                    at, open_rules = part, []
                while open_rules and not key.startswith(open_rules[-1][0]):
                    open_rules.pop()
                if kind == 0:
                    if not open_rules or open_rules[-1][0] != key:
                        open_rules.append((key, rule, verdict, length))
                elif open_rules:
                    out.append((url, *open_rules[-1][1:]))
            yield pd.DataFrame(out, columns=["url", "rule", "verdict", "length"])

    found = both.repartition(ranges, "range").sortWithinPartitions(
        "range", "key", "kind", "verdict").mapInPandas(
            sweep, "url string, rule string, verdict string, length int")
    return found.groupBy("url").agg(F.max(F.struct(
        F.char_length("rule").alias("size"), "length", "rule", "verdict")).alias("best")).select(
            "url", "best.rule", "best.verdict")


def judge_pages(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url)``.

    A URL that no rule fits is allowed and has a null rule.  A null URL has an empty
    host and path.  Repeated rows are judged alike; other columns are ignored.
    """
    parts = split_urls(pages)
    table = pages.sparkSession.createDataFrame(list(rules), "host string, path string, verdict string")
    judged = parts.join(match_rules(parts, table), "url", "left")
    return pages.select("page_id", "url").join(judged, "url", "left").select(
        "page_id", F.coalesce("host", F.lit("")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"), "rule",
        F.coalesce("verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))
