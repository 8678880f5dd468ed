"""URL filters: listed rules, and rules mined from labelled URLs.

A listed rule names a host and the start of a path, and holds for the host and
all its subdomains. URLs that no listed rule fits are judged by association
rules: combinations of URL tokens, mined by FP-growth from labelled URLs, that
often enough and mostly go with one verdict.

The mined rules lie in an inverted index, each under the rarest of its tokens.
A URL looks up its own tokens and checks the rules found there. The rule with
the highest confidence decides (then the one with more support, then the one
with fewer tokens, then the first by its text). A URL that no rule fits, such
as a null, empty or unlabelled one, is allowed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.spelling import lower_ascii
from demandcast.llm.work import saved

ALLOW, BLOCK = "allow", "block"
_RULES = "tokens array<string>, verdict string, confidence double, support double, token string"


def _part(url: Column, group: int) -> Column:
    """Host (1), path (2) or the rest (3) of a URL; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)$", group), F.lit(""))


def host(url: Column) -> Column:
    return lower_ascii(_part(url, 1))


def path(url: Column) -> Column:
    return _part(url, 2)


def tokens(url: Column) -> Column:
    """What a URL is made of: labels of its host, segments of its path with numbers as 0, names in its query."""

    def named(kind: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(f"{kind} "), x))

    segments = F.split(F.regexp_replace(lower_ascii(path(url)), "[0-9]+", "0"), "/")
    names = F.regexp_extract_all(lower_ascii(_part(url, 3)), F.lit("[?&]([^=&#]+)"), F.lit(1))
    return F.array_sort(F.array_distinct(F.concat(named("host", F.split(host(url), r"\.")), named("path", segments), named("query", names))))


def listed_rule(url: Column, rules: Iterable[str]) -> Column:
    """The longest of ``rules``, such as ``example.com/en/``, that fits a URL, or null."""

    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        of_host = (host(url) == domain) | host(url).endswith(f".{domain}")
        return of_host & path(url).startswith(slash + start)

    longest_first = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in longest_first], F.lit(None).cast("string"))


def _frequent_tokens(labelled: DataFrame, least: float) -> DataFrame:
    """Tokens in at least ``least`` URLs, with their count ``n`` and the ``first`` of those that occur in the very same URLs."""
    sets = labelled.groupBy("tokens").agg(F.count("*").alias("n"))
    marks = [F.xxhash64("tokens").cast("decimal(20,0)").alias("a"), F.xxhash64(F.lit(1), "tokens").cast("decimal(20,0)").alias("b")]
    each = sets.select("n", *marks, F.explode("tokens").alias("token"))
    places = each.groupBy("token").agg(F.sum("n").alias("n"), F.sum("a").alias("a"), F.sum("b").alias("b")).where(F.col("n") >= least)
    return places.select("token", "n", F.min("token").over(Window.partitionBy("n", "a", "b")).alias("first"))


def _frequent_items(labelled: DataFrame, counts: DataFrame) -> DataFrame:
    """All tokens of each labelled URL that are in ``counts``."""
    rows = labelled.select("tokens", F.monotonically_increasing_id().alias("row"))
    each = rows.select("row", F.explode("tokens").alias("token")).join(counts, "token")
    return saved(each.groupBy("row").agg(F.collect_list("token").alias("items")))


def _matches(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Every row of ``sets`` with each of the ``rules`` whose tokens are all among its own ``of_url``."""
    found = sets.select("*", F.explode("of_url").alias("token")).join(rules, "token")
    return found.where(F.size(F.array_except("tokens", "of_url")) == 0)


def mine(labelled: DataFrame, least_support: float = 0.002, least_confidence: float = 0.8, most_tokens: int = 10) -> DataFrame:
    """Association rules from labelled URLs.

    ``labelled`` has ``url`` and ``verdict``. A rule is kept if its tokens and
    verdict occur together in ``least_support`` of the URLs, and if the
    verdict holds for ``least_confidence`` of the URLs with its tokens.
    ``token`` is the rarest token of a rule.

    All frequent tokens of a URL are combined. Each more doubles the
    combinations, so if a URL has over ``most_tokens`` of them, one token
    stands for all that occur in the very same URLs. It is the first by its
    text, whose rules would win over the others' anyway: no verdict changes.
    """
    labelled = saved(labelled.where("verdict IS NOT NULL").select("verdict", tokens(F.col("url")).alias("tokens")))
    blocks = F.count_if(F.col("verdict") == BLOCK).alias("blocked")
    n = labelled.count()
    if not n:
        return labelled.sparkSession.createDataFrame([], _RULES)
    counts = saved(_frequent_tokens(labelled, least_support * n))
    items = _frequent_items(labelled, counts)
    if items.where(F.size("items") > most_tokens).limit(1).count():
        counts = counts.where("token = first")
        items = _frequent_items(labelled, counts)
    least = min(1.0, least_support * n / max(1, items.count()))
    frequent = FPGrowth(itemsCol="items", minSupport=least).fit(items).freqItemsets.select(F.array_sort("items").alias("tokens"))
    rarest = frequent.select("tokens", F.explode("tokens").alias("token")).join(counts, "token")
    index = saved(rarest.groupBy("tokens").agg(F.min(F.struct("n", "token"))["token"].alias("token")))

    sets = labelled.groupBy(F.col("tokens").alias("of_url")).agg(F.count("*").alias("n"), blocks)
    rules = _matches(sets, index).groupBy("tokens", "token").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
    both = F.explode(F.create_map(F.lit(BLOCK), F.col("blocked"), F.lit(ALLOW), F.col("n") - F.col("blocked"))).alias("verdict", "together")
    rules = rules.select("tokens", "token", "n", both)
    confidence, support = F.col("together") / F.col("n"), F.col("together") / n
    rules = rules.select("tokens", "verdict", confidence.alias("confidence"), support.alias("support"), "token")
    return saved(rules.where((F.col("support") >= least_support) & (F.col("confidence") >= least_confidence)))


def judge(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` with the ``verdict`` of the mined rules on each ``url``. URLs of the same tokens are judged once."""
    asked = urls.withColumn("of_url", tokens(F.col("url")))
    rank = F.struct(-F.col("confidence"), -F.col("support"), F.size("tokens"), "tokens", "verdict")
    best = _matches(asked.select("of_url").distinct(), rules).groupBy("of_url").agg(F.min(rank)["verdict"].alias("best"))
    best = saved(best)  # so that Spark can split the URLs of a common set of tokens
    judged = asked.drop("best", "verdict").join(best, "of_url", "left")
    return judged.withColumn("verdict", F.coalesce("best", F.lit(ALLOW))).drop("best", "of_url")


def filter_urls(urls: DataFrame, listed: dict[str, str]) -> DataFrame:
    """``urls`` with ``host``, ``path``, the listed ``rule`` that fits, and the ``verdict``.

    ``listed`` has the verdict of each listed rule. The URLs that these rules
    judge are the labels from which the rules for all others are mined.
    """
    known = F.create_map(*[F.lit(x) for pair in listed.items() for x in pair]) if listed else F.lit(None).cast("map<string,string>")
    url = F.col("url")
    marked = saved(urls.withColumns({"host": host(url), "path": path(url), "rule": listed_rule(url, listed)}))
    verdict = known[F.col("rule")]
    rules = mine(marked.select("url", verdict.alias("verdict")))
    return judge(marked, rules).withColumn("verdict", F.coalesce(verdict, "verdict"))
