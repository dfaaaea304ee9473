"""Judge URLs by allow and block rules, running only the rules whose rarest token a URL contains.

A rule such as ``example.org/es/`` covers its host, every subdomain of it and
every path that starts with the rule's path.  Trying each rule's regular
expression on each URL costs rules x URLs.  Instead each rule is filed under
the token of its text that fewest URLs contain; a URL's own tokens fetch its
candidate rules by an equi-join, and only those expressions run.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN_BREAK = r"[./]+"


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        return r"^([^/]*\.)?" + re.sub(r"([^\w/])", r"\\\1", self.text)

    @property
    def tokens(self) -> list[str]:
        """Tokens that every URL the rule fits has in full; a path's last token may be a mere beginning."""
        whole = self.text if self.path.endswith("/") else self.text.rpartition("/")[0]
        return [t for t in re.split(TOKEN_BREAK, whole) if t]


SITE_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = SITE_RULES, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    The longest rule that fits decides; without one ``rule`` is NULL and
    ``verdict`` is ``default``.  Repeated rows and NULL ids are kept as they
    are, and other columns are ignored.  Rules are judged once per distinct
    address, so a site that fills a third of the table costs no more than any.
    """
    if any(not rule.host or not rule.path.startswith("/") for rule in rules):
        raise ValueError("a rule needs a host and a path that starts with /")
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    addressed = pages.select("page_id", host.alias("host"), path.alias("path"))
    addresses = addressed.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"))
    words = addresses.select(
        "host", "path", "n", F.explode(F.array_distinct(F.split(F.concat("host", "path"), TOKEN_BREAK))).alias("token"))

    options = spark.createDataFrame(
        [(r.text, len(r.text), r.verdict, r.pattern, t) for r in rules for t in r.tokens],
        "rule string, length int, verdict string, pattern string, token string")
    known = options.select("token").distinct()
    usage = words.join(known, "token", "left_semi").groupBy("token").agg(F.sum("n").alias("urls"))
    rarest = F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token")
    index = options.join(usage, "token", "left").groupBy("rule", "length", "verdict", "pattern").agg(rarest)

    fitting = words.join(index, "token").where(F.regexp_like(F.concat("host", "path"), F.col("pattern")))
    decided = fitting.groupBy("host", "path").agg(
        F.max_by(F.struct("rule", "verdict"), F.struct("length", "rule")).alias("best"))
    return addressed.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce(F.col("best.verdict"), F.lit(default)).alias("verdict"))


URL_VERDICTS_SQL = r"""
WITH rules(rule, host, path, verdict) AS (VALUES
  ('org/', 'org', '/', 'allow'), ('example.org/es/', 'example.org', '/es/', 'block'),
  ('example.org/en/1', 'example.org', '/en/1', 'block'), ('com/fr/', 'com', '/fr/', 'allow'),
  ('com/de/', 'com', '/de/', 'block')),
parts AS (
  SELECT page_id, lower(coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1, 's'), '')) AS host,
         coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2, 's'), '') AS path
  FROM pages)
SELECT p.page_id, p.host, p.path, r.rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r
  ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.page_id ORDER BY length(r.rule) DESC NULLS LAST) = 1
"""


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of every page's URL under the site rules."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
