"""Allow or block pages by URL rules, falling back to host reputation when no rule matches."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm import link_graph
from wattledger.llm.columns import lower_ascii, null_to_empty
from wattledger.operators.joins import salted_join
from wattledger.runtime.frames import create_small_dataframe
from wattledger.runtime.scratch import materialize, materialized

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULES_SCHEMA = "array<struct<length int, blocks boolean, path string, rule string>>"


def extract_url_host(url: Column | str) -> Column:
    """Extract the lowercased host, from the first `://` to `/`, `?` or `#`; empty if no `://`."""
    return lower_ascii(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to `?` or `#`; empty if there is no `://`."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def classify_pages(
    pages: DataFrame,
    rules: Mapping[str, str],
    max_distrust: float = 0.001,
    max_distrust_share: float = 0.5,
    damping: float = 0.85,
    steps: int = 20,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `trust` and `distrust` for each page.

    `pages` has `page_id`, `url` and `html`. `rules` maps a host and path, like `example.org/es/`,
    to `ALLOW` or `BLOCK`. A rule matches its host and all subdomains if its path is a prefix of
    the page's path. The longest matching rule takes precedence, and `BLOCK` wins ties.

    A host's trust and distrust are seeded with the fractions of its pages that the rules allow and
    block, then propagated over hyperlinks and between a site's hosts. A page with no matching rule
    is blocked if its host's distrust exceeds both `max_distrust` and `max_distrust_share` of the
    sum of the two scores, so a host far from all seeds is allowed. A page with a null or malformed
    URL has an empty host and is also allowed. Null HTML has no links. Duplicate rows and rows with
    null IDs are classified like any others.
    """
    parsed_df = pages.select(
        "page_id",
        extract_url_host("url").alias("host"),
        extract_url_path("url").alias("path"),
        "html",
    )
    pages_with_rules = materialize(_with_matching_rule(parsed_df.drop("html"), rules))
    seed_scores = (
        pages_with_rules.filter("host <> ''")
        .groupBy("host")
        .agg(
            F.expr("count_if(NOT blocks) / count(*) AS trust"),
            F.expr("count_if(blocks) / count(*) AS distrust"),
        )
    )
    with materialized(seed_scores) as hosts:
        links = link_graph.extract_host_links(parsed_df).unionByName(
            link_graph.build_parent_domain_links(hosts)
        )
        reputation = link_graph.propagate_trust(links, hosts, damping, steps)

    salt_key = F.struct("page_id", "path")
    scored_df = salted_join(pages_with_rules, reputation, ["host"], salt_key).fillna(
        0.0, ["trust", "distrust"]
    )
    relative_threshold = max_distrust_share * (F.col("trust") + F.col("distrust"))
    is_distrusted = F.col("distrust") > F.greatest(
        relative_threshold, F.lit(max_distrust)
    )
    verdict = (
        F.when(F.coalesce("blocks", is_distrusted), BLOCK)
        .otherwise(ALLOW)
        .alias("verdict")
    )
    return scored_df.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def _with_matching_rule(parsed_df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the best matching `rule` and its `blocks` flag, using one broadcast join per host depth.

    The rules are already in the caller's memory, so broadcast size does not depend on the pages.
    """
    df = parsed_df.withColumn("found", F.array().cast(_RULES_SCHEMA))
    for depth, rules_by_domain in _group_rules_by_depth_and_domain(rules).items():
        rules_df = create_small_dataframe(
            df.sparkSession,
            rules_by_domain.items(),
            f"domain string, own {_RULES_SCHEMA}",
        )
        df = (
            df.withColumn("domain", F.substring_index("host", ".", -depth))
            .join(F.broadcast(rules_df), "domain", "left")
            .withColumn("found", F.coalesce(F.concat("found", "own"), "found"))
            .drop("domain", "own")
        )
    best_match = F.array_max(
        F.filter("found", lambda rule: F.startswith("path", rule["path"]))
    )
    return df.select(
        *parsed_df.columns,
        *(best_match[name].alias(name) for name in ("rule", "blocks")),
    )


def _group_rules_by_depth_and_domain(
    rules: Mapping[str, str],
) -> dict[int, dict[str, list[dict]]]:
    grouped = defaultdict(lambda: defaultdict(list))
    for rule, verdict in rules.items():
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"the verdict of {rule} must be {ALLOW} or {BLOCK}, not {verdict}"
            )
        host, slash, path = rule.partition("/")
        domain = host.encode().lower().decode()
        grouped[domain.count(".") + 1][domain].append(
            {
                "length": len(rule),
                "blocks": verdict == BLOCK,
                "path": slash + path,
                "rule": rule,
            }
        )
    return grouped
