"""Build the host link graph and propagate trust and distrust scores over it.

Trust is personalized PageRank seeded from trusted hosts (Gyöngyi et al., "Combating Web Spam with
TrustRank", 2004). Distrust is the same walk from blocked hosts over reversed edges, so it reaches
the hosts that link to them (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.columns import lower_ascii
from wattledger.operators.joins import salted_join
from wattledger.runtime.frames import create_small_dataframe
from wattledger.runtime.scratch import materialize, workspace

_HREF_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_CHECKPOINT_INTERVAL = 5
# The copy of the Public Suffix List bundled in Spark's jars.
_PUBLIC_SUFFIX_LIST_PATH = "mozilla/public-suffix-list.txt"


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return (`source`, `target`) edges from each page's `host` to the hosts linked in its `html`."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_HREF_HOST_PATTERN), 1)
    )
    edges = pages.select(
        F.col("host").alias("source"), F.explode(targets).alias("target")
    )
    return edges.withColumn("target", lower_ascii("target"))


def build_parent_domain_links(hosts: DataFrame) -> DataFrame:
    """Return bidirectional edges along each `host`'s parent chain, up to its registrable domain.

    A parent domain is a node even without pages, so scores flow through it between sibling hosts.
    Public suffixes such as `com`, `co.uk` or `github.io` are excluded. IP addresses have no parent.
    """
    hostname = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    non_ip_hosts = hosts.select("host", hostname.alias("name")).filter(
        ~hostname.rlike(r"^\[|\.\d+$")
    )
    num_labels = F.size(F.split("name", r"\."))
    num_parent_labels = F.explode(F.sequence(F.lit(2), num_labels - 1)).alias("kept")
    parent_links = (
        non_ip_hosts.filter(num_labels > 2)
        .select("*", num_labels.alias("labels"), num_parent_labels)
        .selectExpr(
            "host",
            "kept",
            "if(kept = labels - 1, host, substring_index(name, '.', -kept - 1)) AS child",
            "substring_index(name, '.', -kept) AS parent",
            "concat('*.', substring_index(name, '.', 1 - kept)) AS wildcard",
        )
    )
    rules = _load_suffix_rules(hosts.sparkSession)
    for key in ("parent", "wildcard"):
        parent_links = parent_links.join(
            F.broadcast(rules.toDF(key, f"{key}_is_public")), key, "left"
        )
    suffix_length_sql = (
        "max(if(coalesce(parent_is_public, wildcard_is_public), kept, 1))"
    )
    in_site = F.expr(f"kept > {suffix_length_sql} OVER (PARTITION BY host)")
    site_links = parent_links.withColumn("in_site", in_site).filter("in_site")
    return site_links.selectExpr(
        "stack(2, child, parent, parent, child) AS (source, target)"
    )


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    steps: int = 20,
    lane_edges: int = 100_000,
) -> DataFrame:
    """Compute `trust` and `distrust` for every `host` in the link graph or the seeds.

    `seeds` has the same three columns and holds the restart weights. In each iteration, a host
    retains `1 - damping` of its seed weight and distributes `damping` of its score evenly over its
    edges. Edges are deduplicated; self-loops and edges with a null or empty endpoint are ignored.
    To avoid join skew, a high-degree host's edges are salted into buckets of about `lane_edges`.
    """
    both_directions_sql = "stack(2, true, source, target, false, target, source) AS (forward, host, receiver)"
    edges = links.filter(
        "source <> target AND source <> '' AND target <> ''"
    ).selectExpr(both_directions_sql)
    weights = seeds.selectExpr(
        "host",
        "stack(2, true, double(trust), false, double(distrust)) AS (forward, score)",
    )
    num_salts = F.ceil(F.col("degree") / lane_edges)

    with workspace(links.sparkSession) as checkpoint:
        edges = checkpoint(edges.distinct())
        degrees = edges.groupBy("forward", "host").agg(F.count("*").alias("degree"))
        scores = initial_scores = checkpoint(_sum_by_host(weights, degrees))
        edges = salted_join(edges, initial_scores, ["forward", "host"], "receiver")
        salt = F.pmod(F.xxhash64("receiver"), num_salts).alias("lane")
        edges = checkpoint(edges.select("forward", "host", salt, "receiver"))

        restart_scores = initial_scores.withColumn(
            "score", (1 - damping) * F.col("score")
        )
        score_per_edge = (damping * F.col("score") / F.col("degree")).alias("score")
        for step in range(1, steps + 1):
            active_scores = scores.filter("score > 0 AND degree > 0")
            salted_scores = active_scores.withColumn(
                "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            scored_edges = salted_scores.join(edges, ["forward", "host", "lane"])
            contributions = scored_edges.select(
                "forward", F.col("receiver").alias("host"), score_per_edge
            )
            scores = _sum_by_host(contributions, restart_scores)
            if step % _CHECKPOINT_INTERVAL == 0:
                scores = checkpoint(scores)

        trust = F.expr("sum(if(forward, score, 0)) AS trust")
        distrust = F.expr("sum(if(forward, 0, score)) AS distrust")
        return materialize(scores.groupBy("host").agg(trust, distrust))


def _load_suffix_rules(spark: SparkSession) -> DataFrame:
    """Load each public suffix `rule` in Unicode and Punycode. `is_public` is false for exceptions."""
    jvm = spark.sparkContext._jvm
    resource_url = jvm.java.lang.ClassLoader.getSystemResource(_PUBLIC_SUFFIX_LIST_PATH)
    if resource_url is None:
        raise RuntimeError(f"{_PUBLIC_SUFFIX_LIST_PATH} must be on Spark's class path")
    rules = {}
    for line in jvm.org.apache.commons.io.IOUtils.toString(
        resource_url, "UTF-8"
    ).splitlines():
        if line.strip() and not line.startswith("//"):
            labels = line.split()[0].removeprefix("!").split(".")
            encoded = [
                x if x.isascii() else f"xn--{x.encode('punycode').decode()}"
                for x in labels
            ]
            rules[".".join(labels)] = rules[".".join(encoded)] = not line.startswith(
                "!"
            )
    return create_small_dataframe(
        spark, rules.items(), "rule string, is_public boolean"
    )


def _sum_by_host(left: DataFrame, right: DataFrame) -> DataFrame:
    grouped = left.unionByName(right, allowMissingColumns=True).groupBy(
        "forward", "host"
    )
    return grouped.agg(
        F.expr("coalesce(sum(score), 0) AS score"), F.max("degree").alias("degree")
    )
