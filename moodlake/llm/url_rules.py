"""URL filtering by pattern rules, without testing every rule on every URL.

Each pattern rule is filed under the rarest of its literal tokens, counted over
all URLs.  A URL looks up the rules of its own tokens, and only those run their
regular expression.  Host-and-path prefix rules decide first; the longest that
fits wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.sources.tables import read_table


@dataclass(frozen=True)
class PrefixRule:
    """Decides for a host with all its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PatternRule:
    """Blocks URLs that ``regex`` finds; ``tokens`` are runs of a-z and 0-9 that every such URL holds as whole tokens."""

    regex: str
    tokens: tuple[str, ...]


PREFIX_RULES = (
    PrefixRule("allow", "com", "/"),
    PrefixRule("block", "example.com", "/en/"),
    PrefixRule("allow", "www.example.com", "/en/"),
    PrefixRule("block", "net", "/es/"),
    PrefixRule("block", "net", "/fr/"),
)

#: Spam, gambling, pharmacy, adult, login and tracking pages.
PATTERN_RULES = (
    PatternRule(r"[/.]free-bets\.", ("free", "bets")),
    PatternRule(r"[/.]cheap-pills\.", ("cheap", "pills")),
    PatternRule(r"[/.](online-)?casino[.-]", ("casino",)),
    PatternRule(r"[/.-]xxx[/.-]", ("xxx",)),
    PatternRule(r"[/.]porn\.", ("porn",)),
    PatternRule(r"[/.-]payday-loans?[/.-]", ("payday",)),
    PatternRule(r"/wp-login\.php", ("wp", "login", "php")),
    PatternRule(r"/cgi-bin/", ("cgi", "bin")),
    PatternRule(r"[?&]sessionid=", ("sessionid",)),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rarest_token_index(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """``rule, regex, token``: each rule under the literal token that the fewest URLs hold (``tokens``: one row per URL and token)."""
    literal = rules.select("rule", "regex", F.explode("tokens").alias("token"))
    seen = tokens.join(literal.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count("*").alias("n"))
    counted = literal.join(seen, "token", "left").fillna(0, ["n"])
    return counted.groupBy("rule", "regex").agg(F.min(F.struct("n", "token")).getField("token").alias("token"))


def judge_urls(
    pages: DataFrame,
    prefix_rules: tuple[PrefixRule, ...] = PREFIX_RULES,
    pattern_rules: tuple[PatternRule, ...] = PATTERN_RULES,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """One row per row of ``pages``: key, host, path, rule, verdict and the first matching pattern, if any.

    The longest prefix rule that fits decides (of equal lengths the one with
    the longer host).  Where none fits, the page is blocked if a pattern rule
    matches its URL, in any case of letters, and allowed otherwise.  A null or
    empty URL has an empty host and path and is allowed.  Repeated rows and
    null keys each keep their own row.  Patterns are matched per distinct URL,
    so a URL that fills a third of the table is looked up once.
    """
    spark = pages.sparkSession
    base = pages.select(F.col(key).alias(key), F.col(url).alias("url"))
    base = base.select(key, "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))

    fits = [
        F.when(
            ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path)),
            F.struct(F.lit(len(r.name)).alias("len"), F.lit(len(r.host)).alias("host_len"), F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in prefix_rules
    ]
    best = F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")
    base = base.withColumn("best", best)

    open_urls = base.filter(F.col("best").isNull() & F.col("url").isNotNull()).select("url").distinct()
    lowered = F.translate(F.col("url"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.array_distinct(F.split(lowered, "[^a-z0-9]+")), lambda t: t != "")
    tokens = open_urls.select("url", F.explode(words).alias("token"))
    rules = spark.createDataFrame([(i, r.regex, list(r.tokens)) for i, r in enumerate(pattern_rules)], "rule int, regex string, tokens array<string>")
    fetched = tokens.join(rarest_token_index(tokens, rules), "token")
    matched = fetched.filter(F.regexp_like(lowered, F.col("regex"))).groupBy("url").agg(F.min(F.struct("rule", "regex")).getField("regex").alias("pattern"))

    return base.join(matched, "url", "left").select(
        key,
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.when(F.col("pattern").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        "pattern",
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return judge_urls(read_table(spark, sf_dir, "pages"))
