"""Allow or block pages by rules on their host and path, trying only the rules a URL could match.

A rule such as ``example.org/es/`` fits the host, all its subdomains and every path that starts so. Each rule is
filed under the rarest of its literal tokens. A URL looks up its own tokens, and only the rules found there run
their regular expressions, so thousands of rules cost a URL little more than a few.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = "[A-Za-z0-9]+"


class UrlRule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains and a path prefix, where ``*`` fits anything."""

    verdict: str
    pattern: str

    def expression(self) -> str:
        return r"(?:[^/]*\.)?" + ".*".join(re.escape(part) for part in self.pattern.split("*"))

    def tokens(self) -> list[str]:
        """Tokens that any matching URL holds whole: not the last one if the path may go on, nor one beside ``*``."""
        return re.findall(rf"(?<![A-Za-z0-9*]){TOKEN}(?=[^A-Za-z0-9*])", self.pattern)


RULES = (
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _token_counts(places: DataFrame, rules: Iterable[UrlRule]) -> Counter:
    """How often each token of the rules occurs over all URLs. Bounded by the rules, not by the URLs."""
    tokens = sorted({t for rule in rules for t in rule.tokens()})
    if not tokens:
        return Counter()
    wanted = places.sparkSession.createDataFrame([(t,) for t in tokens], "token string")
    found = places.select(F.explode(F.regexp_extract_all("place", F.lit(TOKEN), 0)).alias("token"))
    return Counter({r["token"]: r["count"] for r in found.join(F.broadcast(wanted), "token").groupBy("token").count().collect()})


def index_rules(rules: Iterable[UrlRule], counts: Counter) -> dict[str | None, list]:
    """Rules by their rarest token, the longest first; those without a token, under None, are tried on every URL."""
    index = defaultdict(list)
    for rule in sorted(rules, key=lambda r: -len(r.pattern)):
        token = min(rule.tokens(), key=lambda t: (counts[t], -len(t), t), default=None)
        index[token].append((rule, re.compile(rule.expression(), re.DOTALL)))
    return dict(index)


def judge(place: str, index: dict[str | None, list]) -> UrlRule | None:
    """The longest rule that fits host and path; of equally long ones, the first by pattern."""
    candidates = [c for token in {None, *re.findall(TOKEN, place)} for c in index.get(token, ())]
    fits = [rule for rule, expression in candidates if expression.match(place)]
    return min(fits, key=lambda r: (-len(r.pattern), r.pattern), default=None)


def filter_urls(pages: DataFrame, rules: Iterable[UrlRule] = RULES, otherwise: str = "allow",
                url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the pattern that decided, else NULL) and ``verdict`` to every row.

    The longest fitting rule decides; where none fits, the verdict is ``otherwise``. A NULL URL or one without
    ``://`` has an empty host and path. Columns of these four names are replaced.
    """
    rules = list(rules)
    placed = pages.withColumns({"host": host_of(F.col(url_column)), "path": path_of(F.col(url_column))})
    place = F.concat("host", "path")
    index = index_rules(rules, _token_counts(placed.select(place.alias("place")), rules))

    @F.pandas_udf("rule string, verdict string")
    def decide(places: pd.Series) -> pd.DataFrame:
        found = [judge(p, index) for p in places]
        return pd.DataFrame({"rule": [r.pattern if r else None for r in found],
                             "verdict": [r.verdict if r else otherwise for r in found]})

    judged = placed.withColumn("_judged", decide(place))
    return judged.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the URLs of all stored pages."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")
