"""Allow or block pages by their address: by rules where one fits, else by the company their host keeps.

Hosts that rules allow spread trust to those they link to, and hosts that rules block spread
distrust to those that link to them. Both are personalised PageRanks over links between hosts.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.session import materialize

#: (verdict, host, path): what the filter does with a host, its subdomains and the paths below.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
#: Share of a host's score that it hands on, and number of links over which scores travel.
DAMPING, STEPS = 0.85, 8
#: Parts into which the pages of each host are split when they are joined to what is known of it.
SHARES = 16
#: Share of distrust in a host's score above which its pages are blocked.
MOST_DISTRUST = 0.5
ADDRESS = r"^(?s).*?://([^/?#]*)([^?#]*)"
#: A host named in a link or a mail address; hosts have at most 253 characters.
NAMED_HOST = r"(?://|@)([A-Za-z0-9.-]{1,253})"


def _small(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (``A-Z`` made small) and path of an address; both empty for null or without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, ADDRESS, k), F.lit(""))
    return _small(part(1)), part(2)


def _rules_of_hosts(hosts: DataFrame, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Each host with the rules that fit it, the longest first.

    A host is looked up by as many of its last labels as the longest rule has, so the number of
    rules does not matter.
    """
    rules = list(rules)
    listed = hosts.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(h).alias("domain"), F.lit(-len(h + p)).alias("shorter"), F.lit(v).alias("verdict"), F.lit(p).alias("path"), F.lit(h + p).alias("rule"))
        for v, h, p in rules])))
    labels = max(h.count(".") + 1 for _, h, _ in rules)
    ends = F.array_distinct(F.array(*[F.substring_index("host", ".", -k) for k in range(1, labels + 1)]))
    return hosts.select("host", F.explode(ends).alias("domain")).join(listed, "domain").groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct("shorter", F.col("verdict") == "allow", "path", "rule", "verdict"))).alias("rules"))


def host_links(pages: DataFrame, html_col: str) -> DataFrame:
    """Links (a, b, n) between different hosts, from rows (host, html).

    A host links to the hosts that its pages name in links and mail addresses. A host and the domain
    above it belong together and link to each other. Links are counted before they are shuffled.
    """
    named = F.array_distinct(F.transform(F.regexp_extract_all(html_col, F.lit(NAMED_HOST), F.lit(1)), lambda h: F.rtrim(_small(h), F.lit("."))))
    cited = pages.select(F.col("host").alias("a"), F.explode(named).alias("b")).where("b like '%_._%' and a != '' and a != b").groupBy("a", "b").agg(F.count("*").alias("n"))
    cited = materialize(cited)
    hosts = pages.select("host").union(cited.select("b")).distinct().where("length(host) <= 253")
    labels = F.split("host", r"\.")
    at = lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    ups = F.transform(F.sequence(F.lit(1), F.size(labels) - 2), lambda k: F.struct(at(k).alias("a"), at(k + 1).alias("b")))
    up = hosts.where(F.size(labels) > 2).select(F.inline(ups)).distinct()
    return cited.union(up.selectExpr("a", "b", "1L")).union(up.selectExpr("b", "a", "1L")).groupBy("a", "b").agg(F.sum("n").alias("n"))


def spread_scores(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, steps: int = STEPS) -> DataFrame:
    """Rows (kind, host, score): the scores of ``seeds`` handed on over ``links`` (kind, a, b, n).

    In each step a host hands on its score in proportion to its links' counts. There is one row per
    kind and host, and scores are summed before they are shuffled.
    """
    total = links.groupBy("kind", "a").agg(F.sum("n").alias("total"))
    shares = materialize(links.join(total, ["kind", "a"]).select("kind", F.col("a").alias("host"), "b", (damping * F.col("n") / F.col("total")).alias("share")))
    base = materialize(seeds.select("kind", "host", ((1 - damping) * F.col("score")).alias("score")))
    scores = base
    for step in range(steps):
        moved = scores.join(shares, ["kind", "host"]).select("kind", F.col("b").alias("host"), (F.col("score") * F.col("share")).alias("score"))
        scores = moved.union(base).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if step % 4 == 3:
            scores = materialize(scores)
    return scores


def _with_host(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """``pages`` with the columns of ``hosts``, one row a host; the pages of a large host go to many tasks."""
    shares = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))
    return pages.join(hosts.withColumn("share", shares), ["host", "share"], "left")


def judge_pages(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, ``host``, ``path``, the ``rule`` that fits (or null) and the ``verdict``.

    Of several rules the longest counts, and of equally long ones one that blocks. Pages without a
    rule are blocked if their host has more distrust than trust; both are returned. A host that
    neither reaches is allowed, as are pages without an address. Null and empty pages name no hosts,
    long ones are read whole, repeated rows are judged each, and other columns are ignored.
    """
    host, path = host_and_path(F.col(url_col))
    share = F.pmod(F.xxhash64(id_col, url_col), F.lit(SHARES)).cast("int")
    pages = pages.select(F.col(id_col).alias("id"), share.alias("share"), host.alias("host"), path.alias("path"), F.col(html_col).alias("html"))
    ruled = materialize(_rules_of_hosts(pages.select("host").distinct(), rules))
    fitting = F.get(F.filter("rules", lambda r: F.col("path").startswith(r["path"])), F.lit(0))
    judged = _with_host(pages, ruled).select("id", "share", "host", "path", fitting.alias("rule"))
    votes_for = lambda verdict: F.avg(F.when(F.col("rule.verdict") == verdict, 1.0).otherwise(0.0))
    votes = materialize(judged.groupBy("host").agg(votes_for("allow").alias("allow"), votes_for("block").alias("block")))
    seed = lambda kind, verdict: votes.where(F.col(verdict) > 0).select(F.lit(kind).alias("kind"), "host", F.col(verdict).alias("score"))
    links = materialize(host_links(pages, "html"))
    forward = links.select(F.lit("trust").alias("kind"), "a", "b", "n")
    backward = links.select(F.lit("distrust").alias("kind"), F.col("b").alias("a"), F.col("a").alias("b"), "n")
    spread = spread_scores(forward.union(backward), seed("trust", "allow").union(seed("distrust", "block")))
    score = lambda kind: F.round(F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)), 12).alias(kind)
    hosts = materialize(spread.groupBy("host").agg(score("trust"), score("distrust")))
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    by_host = F.when(distrust > MOST_DISTRUST * (trust + distrust), "block").otherwise("allow")
    return _with_host(judged, hosts).select(
        F.col("id").alias(id_col), "host", "path", "rule.rule", F.coalesce("rule.verdict", by_host).alias("verdict"), trust.alias("trust"), distrust.alias("distrust"))
