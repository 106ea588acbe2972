"""URL verdicts from rules, and from the link graph where no rule fits.

Trust walks along links from hosts whose pages are allowed; distrust walks against them from hosts
whose pages are blocked. Everything is DataFrame functions.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcount.llm.storage import stored


class Rule(NamedTuple):
    verdict: str  #: allow or block
    host: str  #: this host and its subdomains
    path: str  #: how the path starts


LINKED_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for a null url or one without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    parts = r"^([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(rest, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, parts, 2), F.lit(""))


def best_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """A struct of ``rule`` and ``verdict`` of the longest rule that fits; null where none does.

    The rules become one expression; it is meant for lists of up to some hundred.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def spread(hosts: DataFrame, links: DataFrame, follow: float, steps: int, tolerance: float) -> DataFrame:
    """``host, trust, distrust`` after personalised PageRank both ways.

    ``hosts`` has each host's own ``trust`` and ``distrust``, to which the walk returns; ``links``
    has ``source, target, links``. It ends when no score changes by more than ``tolerance``, or
    after ``steps`` rounds, when what is left to move is below ``follow ** steps``.
    """
    out_degree = links.groupBy("source").agg(F.sum("links").alias("out"))
    in_degree = links.groupBy("target").agg(F.sum("links").alias("in"))
    edges = stored(links.join(out_degree, "source").join(in_degree, "target").select("source", "target", (F.col("links") / F.col("out")).alias("forth"), (F.col("links") / F.col("in")).alias("back")))
    own = hosts.select("host", F.col("trust").alias("own_trust"), F.col("distrust").alias("own_distrust"))
    now = hosts
    if edges.isEmpty():
        return now
    for _ in range(steps):
        forth = edges.join(now, edges.source == now.host).select(F.col("target").alias("host"), (F.col("forth") * F.col("trust")).alias("t"), F.lit(0.0).alias("d"))
        back = edges.join(now, edges.target == now.host).select(F.col("source").alias("host"), F.lit(0.0).alias("t"), (F.col("back") * F.col("distrust")).alias("d"))
        moved = forth.unionByName(back).groupBy("host").agg(F.sum("t").alias("t"), F.sum("d").alias("d"))
        score = lambda own, came: (1 - follow) * F.coalesce(own, F.lit(0.0)) + follow * F.coalesce(came, F.lit(0.0))
        after = own.join(moved, "host", "left").select("host", score(F.col("own_trust"), F.col("t")).alias("trust"), score(F.col("own_distrust"), F.col("d")).alias("distrust"))
        after = stored(after)
        last = now.select("host", F.col("trust").alias("t"), F.col("distrust").alias("d"))
        change = after.join(last, "host").agg(F.max(F.greatest(F.abs(F.col("trust") - F.col("t")), F.abs(F.col("distrust") - F.col("d"))))).first()[0]
        now = after
        if (change or 0) <= tolerance:
            break
    return now


def judge_urls(pages: DataFrame, rules: list[Rule], follow: float = 0.85, most_distrust: float = 0.5, steps: int = 30, tolerance: float = 1e-6) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every row of ``pages``.

    Where no rule fits, a host is blocked if distrust makes up more than ``most_distrust`` of its
    trust and distrust together; a host that neither reaches is allowed. A host's own part is the
    share of its pages that rules allow or block. Links to the same host don't count. Null html has
    no links; repeated pages are judged each and count each.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("found", best_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))
    named = judged.groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    target = F.explode(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1)))
    links = pages.select(host.alias("source"), target.alias("target")).withColumn("target", F.lower("target")).where("source <> target").groupBy("source", "target").agg(F.count("*").alias("links"))
    links = stored(links)
    only_linked = links.select(F.col("target").alias("host")).distinct().join(named, "host", "left_anti")
    hosts = stored(named.unionByName(only_linked.select("host", F.lit(0.0).alias("trust"), F.lit(0.0).alias("distrust"))))
    scores = spread(hosts, links, follow, steps, tolerance)
    by_links = F.when(F.col("distrust") > most_distrust * (F.col("trust") + F.col("distrust")), "block").otherwise("allow")
    return judged.join(scores, "host", "left").select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_links).alias("verdict"), "trust", "distrust")
