"""URL filtering by pattern rules, each found through its rarest word.

A rule is ``host/path``.  It fits that host and all its subdomains, for
addresses whose path starts with the rule's.  ``*`` stands for any characters
(within the host: other than ``/?#``); a rule that starts with ``/`` fits every
host.  Hosts ignore the case of ASCII letters, paths do not.

No address is tried against all rules.  Every rule has one key: of the words
that an address must hold to fit it, the one that the fewest addresses hold.
The words of an address fetch the rules with these keys, and only those run as
regular expressions.  Rules without such a word have the empty key, which every
address holds.

Site rules come before general ones; among equals the longest wins.  A null
address, or one without ``://``, has an empty host and path and fits no rule.
Repeated rows are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import written

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Addresses that hold no prose worth keeping, whatever the site: spam hosts,
#: accounts, shops, searches, feeds and files.
GENERAL_RULES = [
    "adult-*/", "xxx-*/", "porn-*/", "*-porn.*/", "casino-*/", "*-casino.*/",
    "cheap-pills*/", "*-pills.*/", "free-ringtones*/", "free-bets*/", "payday-loans*/", "spam-*/", "link-farm*/",
    "ads.*/", "ads-*/", "adserver.*/", "tracking.*/", "doubleclick.*/",
    "/wp-admin/", "/wp-login.php", "/xmlrpc.php", "/cgi-bin/", "/login/", "/signin/", "/signup/", "/register/",
    "/account/", "/cart/", "/basket/", "/checkout/", "/search/", "/search?", "/*/feed/", "/*?replytocom=",
    "/*.jpg", "/*.png", "/*.gif", "/*.zip", "/*.exe", "/*.mp4",
]


def rule_table(spark: SparkSession, site_rules: list[tuple[str, str]], general_rules: list[str] = GENERAL_RULES) -> DataFrame:
    """Rules as the table ``rule, verdict, is_site``.  Longer lists can come
    from any table with these columns."""
    rows = [(rule, verdict, True) for rule, verdict in site_rules] + [(rule, BLOCK, False) for rule in general_rules]
    return spark.createDataFrame(rows, "rule string, verdict string, is_site boolean")


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host(url: Column) -> Column:
    """The host with its port, ASCII letters in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _regex(rule: Column) -> Column:
    """The regular expression of a rule, for a host followed by the rest of
    its address.  All but ``*`` is quoted."""
    quoted = lambda part, star: F.concat(
        F.lit(r"\Q"), F.replace(F.replace(part, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit("*"), F.lit(r"\E" + star + r"\Q")), F.lit(r"\E")
    )
    slash = F.instr(rule, "/")
    of_host = quoted(F.substring(rule, F.lit(1), slash - 1), "[^/?#]*")
    of_path = quoted(F.substring(rule, slash, F.length(rule)), ".*")
    any_host = F.lit(r"(?s)^[^/?#]*")
    return F.when(slash == 1, F.concat(any_host, of_path)).otherwise(F.concat(F.lit(r"(?s)^(?:[^/?#]*\.)?"), of_host, of_path))


def _words(address: Column) -> Column:
    found = F.regexp_extract_all(F.translate(address, UPPER, LOWER), F.lit("[a-z0-9]+"), F.lit(0))
    return F.array_distinct(F.concat(F.array(F.lit("")), found))


def _whole_words(rule: Column) -> Column:
    """Words that an address must hold whole to fit the rule: neither ``*`` nor
    the open end may lengthen them."""
    return F.regexp_extract_all(F.translate(rule, UPPER, LOWER), F.lit(r"(?<![a-z0-9*])[a-z0-9]++(?![*]|$)"), F.lit(0))


def rule_index(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``rules`` with their ``regex`` and their ``key``, the rarest of their
    whole words among ``addresses`` (one column, ``words``)."""
    words = rules.select("rule", F.explode(_whole_words(F.col("rule"))).alias("word"))
    counts = (
        addresses.select(F.explode("words").alias("word"))
        .join(words.select("word").distinct(), "word", "left_semi")
        .groupBy("word")
        .count()
    )
    rarest = (
        words.join(counts, "word", "left")
        .groupBy("rule")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "word")).getField("word").alias("key"))
    )
    return rules.join(rarest, "rule", "left").select(
        "rule", "verdict", "is_site", F.coalesce("key", F.lit("")).alias("key"), _regex(F.col("rule")).alias("regex")
    )


def _address(url: Column) -> Column:
    return F.concat(host(url), F.regexp_extract(_after_scheme(url), r"(?s)^[^/?#]*(.*)", 1))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the site rule that decides,
    else null), ``general_rule`` (the general one, else null) and ``verdict``.
    Pass only the columns that the result needs, ``url`` among them; columns
    that already have one of these names are replaced."""
    # Written tables have a known size, by which Spark broadcasts them or not.
    addresses = pages.select(_words(_address(F.col("url"))).alias("words"))
    index = written(rule_index(addresses, written(rules, "url-rules")), "url-rule-index")
    rows = pages.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("page"), _address(F.col("url")).alias("address"))
    tried = rows.withColumn("word", F.explode(_words(F.col("address"))))
    rule = F.when(F.col("regex").isNotNull(), F.struct("is_site", F.length("rule").alias("length"), "rule", "verdict"))
    best = (
        tried.join(index, F.expr("word = key AND address RLIKE regex"), "left")
        .groupBy("row")
        .agg(F.first("page").alias("page"), F.max(rule).alias("best"))
    )
    url, by_site = F.col("page.url"), F.col("best.is_site")
    found = {
        "host": host(url),
        "path": path(url),
        "rule": F.when(by_site, F.col("best.rule")),
        "general_rule": F.when(~by_site, F.col("best.rule")),
        "verdict": F.coalesce("best.verdict", F.lit(ALLOW)),
    }
    kept = [F.col("page").getField(c).alias(c) for c in pages.columns if c not in found]
    return best.select(*kept, *[column.alias(name) for name, column in found.items()])
