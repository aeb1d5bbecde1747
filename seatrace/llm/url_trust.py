"""URL filtering by host rules and by trust that spreads over links between hosts.

Rules name a host and a path prefix and decide what they fit.  Hosts that no
rule decides are judged by the link graph: trust starts at hosts with allowed
pages and follows links, distrust starts at hosts with blocked pages and follows
links backwards, since who links to bad pages is suspect.  Both are personalised
PageRanks.  A host is blocked if distrust makes up more than a set share of the two.

Edges are links to other hosts, found in the pages, and the ties between a host
and its parent domain.  Everything here is DataFrame operations; the graph has
one node per host, whatever the number of pages.

A null URL, or one without ``://``, has an empty host and path; no rule fits it
and nothing links to it, so it is allowed.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrace.session import stored

#: Share of the score that a step passes on along the edges.
DAMPING = 0.85
#: The walk ends when no host's score changes by more than this share of it in ``STEPS`` steps.
TOLERANCE = 1e-5
STEPS = 6
#: Edges per task of a walk; a small graph is not spread over many tasks.
EDGES_PER_TASK = 500_000
#: Most hosts that are sent to all tasks to judge their pages; more are joined by shuffle.
HOSTS_IN_MEMORY = 100_000
#: Share of distrust above which a host is blocked.
BLOCK_SHARE = 0.5


def _lower(column: F.Column) -> F.Column:
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: F.Column) -> F.Column:
    """Host in lower case (A-Z): after the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: F.Column) -> F.Column:
    """Path: from the end of the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _domains(host: F.Column) -> F.Column:
    """A host and all domains above it: a.b.c gives a.b.c, b.c and c."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Per host the rules for it or a domain above it, longest first.

    ``rules`` has ``rule`` (host and path prefix in one string, such as
    ``example.org/news/``) and ``verdict`` (``allow`` or ``block``).
    """
    split = rules.select("rule", "verdict", _lower(F.substring_index("rule", "/", 1)).alias("domain"),
                         F.regexp_extract("rule", r"^[^/]*(.*)$", 1).alias("prefix"))
    entry = F.struct((-F.length("rule")).alias("order"), "rule", "prefix", "verdict")
    return (hosts.select("host", F.explode(_domains(F.col("host"))).alias("domain"))
            .join(split, "domain").groupBy("host").agg(F.sort_array(F.collect_list(entry)).alias("rules")))


def host_edges(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Weighted edges ``src, dst, weight`` between hosts; weights from a host sum to 1."""
    target = F.regexp_extract_all(F.col("html"), F.lit(r"(?i)href\s*=\s*[\"']?[a-z]+://([^/?#\"'>\s]+)"), F.lit(1))
    links = (pages.select(url_host(F.col("url")).alias("src"), F.explode(target).alias("dst"))
             .select("src", _lower(F.col("dst")).alias("dst")).filter("src != dst and src != ''")
             .groupBy("src", "dst").agg(F.count("*").alias("n")))
    chain = _domains(F.col("host"))
    ties = (hosts.filter("host != ''").select(F.explode(F.arrays_zip(
        F.slice(chain, 1, F.size(chain) - 1).alias("low"), F.slice(chain, 2, F.size(chain)).alias("high"))).alias("t"))
        .select(F.col("t.low").alias("low"), F.col("t.high").alias("high")).distinct())
    up = ties.select(F.col("low").alias("src"), F.col("high").alias("dst"), F.lit(1).cast("long").alias("n"))
    down = ties.select(F.col("high").alias("src"), F.col("low").alias("dst"), F.lit(1).cast("long").alias("n"))
    edges = links.unionByName(up).unionByName(down)
    total = edges.groupBy("src").agg(F.sum("n").alias("total"))
    return edges.join(total, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("weight"))


def spread(edges: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank ``walk, host, score`` of every walk in ``seeds``, repeated until it is settled.

    ``edges`` has ``walk, src, dst, weight`` and ``seeds`` has ``walk, host,
    score``.  All walks advance in the same joins.  The change is measured
    against each host's own score, so a host that was just reached keeps the
    walk going, however far it is from the seeds and however small its score.
    """
    tasks = edges.count() // EDGES_PER_TASK + 1
    edges, seeds = stored(edges.coalesce(tasks)), stored(seeds.coalesce(tasks))
    start = seeds.select("walk", "host", (F.col("score") * (1 - damping)).alias("score"))
    state, change = seeds, 1.0
    while change > tolerance:
        before = state.withColumnRenamed("score", "before")
        for _ in range(STEPS):
            moved = (edges.join(state.withColumnRenamed("host", "src"), ["walk", "src"])
                     .select("walk", F.col("dst").alias("host"), (F.col("score") * F.col("weight") * damping).alias("score")))
            state = (moved.unionByName(start).coalesce(tasks).groupBy("walk", "host")
                     .agg(F.sum("score").alias("score")).coalesce(tasks))
        state = stored(state)
        share = F.abs(F.col("score") - F.coalesce("before", F.lit(0.0))) / F.col("score")
        change = state.join(before, ["walk", "host"], "left").agg(F.coalesce(F.max(share), F.lit(0.0))).first()[0]
    return state


def judge_urls(pages: DataFrame, rules: DataFrame, block_share: float = BLOCK_SHARE) -> DataFrame:
    """``page_id, host, path``, the deciding ``rule`` (or null) and the ``verdict`` of every page."""
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    hosts = stored(urls.groupBy("host").agg(F.count("*").alias("n_pages")))
    # A host may hold a large share of all pages: its pages stay where they are while hosts are few.
    spread_out = F.broadcast if hosts.count() <= HOSTS_IN_MEMORY else (lambda table: table)
    known = stored(hosts.join(rules_by_host(hosts, rules), "host", "left"))
    first = F.expr("get(filter(rules, r -> startswith(path, r.prefix)), 0)")

    # Seeds: hosts by their pages that a rule allows or blocks.
    ruled = (urls.join(spread_out(known), "host").select("host", first.alias("r")).filter("r is not null")
             .groupBy("host", "r.verdict").agg(F.count("*").cast("double").alias("score")))
    seeds = stored(ruled.select(F.col("verdict").alias("walk"), "host", "score"))
    totals = seeds.groupBy("walk").agg(F.sum("score").alias("total"))
    seeds = stored(seeds.join(totals, "walk").select("walk", "host", (F.col("score") / F.col("total")).alias("score")))
    forward = stored(host_edges(pages, hosts))
    back = forward.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    into = back.groupBy("src").agg(F.sum("weight").alias("total"))
    back = back.join(into, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("weight"))
    edges = (forward.withColumn("walk", F.lit("allow")).unionByName(back.withColumn("walk", F.lit("block"))))
    score = (spread(edges, seeds).groupBy("host")
             .agg(F.sum(F.when(F.col("walk") == "allow", F.col("score"))).alias("trust"),
                  F.sum(F.when(F.col("walk") == "block", F.col("score"))).alias("distrust")))

    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    judged = known.join(score, "host", "left").select(
        "host", "rules", trust.alias("trust"), distrust.alias("distrust"),
        F.when(distrust > block_share * (trust + distrust), "block").otherwise("allow").alias("by_links"))
    return (urls.join(spread_out(judged), "host").withColumn("r", first)
            .select("page_id", "host", "path", F.col("r.rule").alias("rule"),
                    F.coalesce("r.verdict", "by_links").alias("verdict"), "trust", "distrust"))
