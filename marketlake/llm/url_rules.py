"""URL filter: many pattern rules, few regular expressions run.

Every rule is a regular expression over ``host`` + ``path`` that can match only
where certain literal tokens occur. A rule is indexed under the rarest of its
tokens, counted over the tokens of the URLs at hand. A URL's own tokens then
fetch the rules that could match, by an equality join, and only those run their
expression. Judging happens once per distinct address, so a page fetched a
million times costs one look-up.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import stored

TOKEN_GAP = "[^a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``name`` is reported when the rule wins; the highest ``priority`` wins.

    ``tokens`` are lower-case runs of a-z and 0-9 that every matching address
    contains as whole tokens.
    """

    name: str | None
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    priority: int


def site_rule(verdict: str, host: str, path: str) -> UrlRule:
    """Rule for a host with its subdomains and the paths starting with ``path``.

    The last token of the path is left out of the index tokens, because the
    URL's token may go on where the rule's path ends. The longest rule wins.
    """
    complete = path if re.search("[^A-Za-z0-9]$", path) else re.sub("[A-Za-z0-9]+$", "", path)
    literal = "".join(re.sub(r"([^\w/])", r"\\\1", part) for part in host + path)
    tokens = tuple(t for t in re.split(TOKEN_GAP, host + complete.lower()) if t)
    return UrlRule(host + path, verdict, rf"^([^/]*\.)?{literal}", tokens, 1000 + len(host + path))


def word_rule(word: str) -> UrlRule:
    """Block any host that has ``word`` as a whole part between dots or dashes."""
    return UrlRule(None, "block", rf"^([^/]*[.\-])?{word}([.\-][^/]*)?(/|$)", (word,), 1)


#: Parts of host names that mark gambling, adult, pharmacy-spam and tracking sites.
SPAM_WORDS = ("adult", "ads", "bet", "bets", "casino", "escort", "jackpot", "pills", "poker", "porn",
              "sex", "slots", "track", "tracker", "viagra", "xxx")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def rule_index(tokens: DataFrame, rules: Iterable[UrlRule]) -> DataFrame:
    """Rules with the one token each is found by: its rarest in ``tokens``.

    ``tokens`` has a column ``token``, one row per address holding it. A rule
    with no token would have to run everywhere and is refused.
    """
    rules = list(rules)
    if without := [r.pattern for r in rules if not r.tokens]:
        raise ValueError(f"rules without a literal token: {without}")
    table = tokens.sparkSession.createDataFrame(
        [(i, r.name, r.verdict, r.pattern, list(r.tokens), r.priority) for i, r in enumerate(rules)],
        "rule_id int, rule string, verdict string, pattern string, tokens array<string>, priority int")
    listed = table.select("*", F.explode(F.array_distinct("tokens")).alias("token")).drop("tokens")
    used = listed.select("token").distinct()
    counts = tokens.groupBy("token").count().join(used, "token", "left_semi")
    rarest = Window.partitionBy("rule_id").orderBy(F.coalesce("count", F.lit(0)), "token")
    return (listed.join(counts, "token", "left").withColumn("place", F.row_number().over(rarest))
            .where("place = 1").drop("place", "count"))


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], default: str = "allow") -> DataFrame:
    """Host, path, winning rule and verdict of every row's ``url``.

    Rows keep their other columns and their number, also when repeated. A null
    or malformed URL has empty parts, matches nothing and gets ``default``.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select(*[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
                         host.alias("host"), path.alias("path"))
    addresses = stored(parts.select("host", "path").distinct(), "addresses")
    address = F.concat("host", "path")
    tokens = addresses.select("host", "path", F.explode(
        F.array_distinct(F.split(F.lower(address), TOKEN_GAP))).alias("token")).where("token <> ''")
    hits = (tokens.join(rule_index(tokens.select("token"), rules), "token")
            .where(F.expr("concat(host, path) rlike pattern"))
            .groupBy("host", "path")
            .agg(F.max_by(F.struct("rule", "verdict"), F.struct("priority", -F.col("rule_id"))).alias("hit")))
    return (parts.join(hits, ["host", "path"], "left")
            .select(*parts.columns, F.col("hit.rule").alias("rule"),
                    F.coalesce("hit.verdict", F.lit(default)).alias("verdict")))
