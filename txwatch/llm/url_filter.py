"""URL filtering by rules and by the link graph between hosts.

Listed rules decide first.  Pages that no rule fits are judged by their host's
place in the link graph: trust flows along links from hosts with allowed pages
(personalised PageRank), and distrust flows against them, from hosts with
blocked pages to the hosts that link there.  A host that gathers clearly more
distrust than trust is blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm.common import stored
from txwatch.sources.tables import load_input

DAMPING = 0.85
ROUNDS = 20
#: A host is blocked when the distrust it receives exceeds the trust by more than this.
THRESHOLD = 0.0
#: Rounds between two writes of the ranks, which keep plans short.
_ROUNDS_PER_WRITE = 5


class Rule(NamedTuple):
    """A listed verdict for a host with its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def url_host(url: Column) -> Column:
    """The text between the first '://' and the next '/', '?' or '#', with A-Z in lower case; '' if there is none."""
    return F.translate(_part(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to '?' or '#'; '' if there is no host part."""
    return _part(url, 2)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, by host and path together; null if none does."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r))
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``share`` of the source's outside links, from columns ``host`` and ``html``."""
    address = F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:https?:)?//[^\s"'>]+)"""), F.lit(1)))
    links = pages.select(F.col("host").alias("source"), address.alias("address")).select(
        "source", url_host(F.regexp_replace("address", "^//", "http://")).alias("target"))
    counts = links.filter("source != '' AND target != '' AND source != target").groupBy("source", "target").count()
    totals = counts.groupBy("source").agg(F.sum("count").alias("total"))
    return counts.join(totals, "source").select("source", "target", (F.col("count") / F.col("total")).alias("share"))


def propagated(seeds: DataFrame, links: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """``host`` and ``received``: the rank that reaches it over links from the seeds' (``host``, ``seed``).

    What a host gives itself as a seed is not counted as received.
    """
    received = seeds.select("host", F.lit(0.0).alias("received")).limit(0)
    for done in range(1, rounds + 1):
        rank = seeds.select("host", (F.col("seed") * (1 - damping)).alias("rank")).unionByName(
            received.select("host", F.col("received").alias("rank"))).groupBy("host").agg(F.sum("rank").alias("rank"))
        received = rank.join(links, rank["host"] == links["source"]).groupBy(F.col("target").alias("host")).agg(
            F.sum(F.col("rank") * F.col("share") * damping).alias("received"))
        if done % _ROUNDS_PER_WRITE == 0:
            received = stored(received, "host-ranks")
    return received


def host_distrust(pages: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``host`` and ``distrust``: distrust less trust received over links.

    ``pages`` has ``host``, ``html`` and the listed ``verdict`` or null.  A
    host's weight as a seed is the share of its pages that rules allow or block.
    """
    links = stored(host_links(pages), "host-links")
    if links.isEmpty():
        return pages.select("host", F.lit(0.0).alias("distrust")).limit(0)
    shares = stored(pages.groupBy("host").agg(*(F.avg(F.when(F.col("verdict") == v, 1.0).otherwise(0.0)).alias(v)
                                               for v in ("allow", "block"))), "host-seeds")
    seeds = lambda v: shares.filter(F.col(v) > 0).select("host", F.col(v).alias("seed"))
    # Against the links, a host passes distrust on evenly to all that link to it, as PageRank does forwards.
    incoming = links.groupBy("target").agg(F.sum("share").alias("total"))
    back = links.join(incoming, "target").select(F.col("target").alias("source"), F.col("source").alias("target"),
                                                 (F.col("share") / F.col("total")).alias("share"))
    trust = propagated(seeds("allow"), links, rounds).select("host", (-F.col("received")).alias("distrust"))
    distrust = propagated(seeds("block"), stored(back, "host-back-links"), rounds).select("host", F.col("received").alias("distrust"))
    return trust.union(distrust).groupBy("host").agg(F.sum("distrust").alias("distrust"))


def judged_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, threshold: float = THRESHOLD, id_col: str = "page_id",
                 url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: id, host, path, the rule that fits (or null) and the verdict, ``allow`` or ``block``.

    Without a rule, a page is blocked when its host's distrust passes the
    threshold.  Hosts without outside links, pages without a host and null urls
    have no distrust and are allowed.
    """
    listed = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
                          F.col(html_col).alias("html"))
    listed = listed.withColumn("listed", matching_rule(F.col("host"), F.col("path"), rules))
    distrust = host_distrust(listed.select("host", "html", "listed.verdict"))
    linked = F.when(F.col("distrust") > threshold, "block").otherwise("allow")
    return listed.drop("html").join(distrust, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", "listed.rule", F.coalesce("listed.verdict", linked).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page of ``pages``."""
    return judged_pages(load_input(spark, data_dir, "pages"))


#: What the listed rules alone decide; other pages are allowed where no links tell otherwise.
LISTED_VERDICTS_SQL = """
WITH parts AS (
  SELECT page_id, coalesce(lower(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's')), '') AS host,
    coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path FROM pages),
rules(verdict, rule_host, rule_path) AS (VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
  ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/'))
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
  coalesce(arg_max(verdict, length(rule_host || rule_path)), 'allow') AS verdict
FROM parts LEFT JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY ALL
"""
