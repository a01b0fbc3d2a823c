"""Rule-based filtering of URLs and their aliases.

Redirects, canonical links and URL normalization define a graph whose connected components are alias
groups. Members without a rule of their own inherit one from their group, so a blocked page cannot
bypass the filter through a mirror or a link shortener.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    least,
    left,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from entityforge.llm import urls
from entityforge.operators.graph import connected_components
from entityforge.plans.joins import skew_join, union_all
from entityforge.plans.scratch import materialize

ALLOW, BLOCK = "allow", "block"


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked.

    Returns ``(page_id, host, path, rule, verdict, inherited_rule, alias_group, n_aliases)`` per row.

    ``pages`` has ``page_id``, ``url`` and ``html``. ``rules`` has ``host``, ``path`` and ``action``
    (``allow`` or ``block``). ``redirects`` has the ``(source, target)`` URLs recorded by a crawler.

    A URL's own ``rule`` takes precedence. Without one, the URL is allowed if any alias has an allow
    rule, else blocked if any has a block rule, else allowed. Aliases need not appear in ``pages``.
    ``alias_group`` is the lexicographically smallest of the group's ``n_aliases`` URLs.

    A null URL has an empty host and path and no aliases, and is allowed. Null HTML has no links.
    Duplicate pages each get a row. Rules and redirects containing nulls, rules with an unknown
    action, and other columns are ignored. Empty input returns no rows, and everything is allowed
    if there are no rules.
    """
    url = col("url")
    page_urls = pages.select("page_id", "url")
    edges = materialize(build_alias_edges(pages, redirects))
    endpoints = edges.select(explode(array("source", "target")).alias("url"))
    nodes = materialize(page_urls.select("url").union(endpoints).dropna().distinct())
    groups = connected_components(nodes.toDF("node"), edges).selectExpr(
        "node AS url", "component AS alias_group", "size AS n_aliases"
    )
    url_rules = materialize(groups.join(match_url_rules(nodes, rules), "url", "left"))

    # "allow" sorts before "block", which gives it precedence.
    group_rules = (
        url_rules.filter("rule IS NOT NULL")
        .groupBy("alias_group")
        .agg(F.min(struct("action", "rule")).alias("shared"))
    )
    combined_rules = skew_join(url_rules, group_rules, "alias_group", "left")
    return skew_join(page_urls, combined_rules, "url", "left").select(
        "page_id",
        urls.host(url).alias("host"),
        urls.path(url).alias("path"),
        "rule",
        coalesce("action", "shared.action", lit(ALLOW)).alias("verdict"),
        when(isnull("rule"), col("shared.rule")).alias("inherited_rule"),
        "alias_group",
        coalesce("n_aliases", lit(0)).alias("n_aliases"),
    )


def build_alias_edges(
    pages: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Build ``(source, target)`` edges from URL normalization, alias tags and redirects.

    Targets are normalized. Non-HTTP(S) targets such as ``about:blank`` are dropped because they
    would connect unrelated pages.
    """
    url = col("url")
    source = col("source")
    target = col("target")
    tags = pages.select(
        "url", explode(urls.extract_alias_tags(col("html"))).alias("tag")
    )
    edge_dfs = [
        pages.select(url, url),
        tags.select(url, urls.resolve_alias_target(url, col("tag"))),
    ]
    if redirects is not None:
        edge_dfs.append(redirects.select(urls.normalize_url(source), target))
    raw_edges = materialize(union_all(df.toDF("source", "target") for df in edge_dfs))
    return raw_edges.withColumn("target", urls.normalize_url(target)).filter(
        source != target
    )


def match_url_rules(url_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(url, rule, action)`` for each distinct URL that matches a rule.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    ``rule`` (host plus path) takes precedence, with ties going to ``allow``. Matching uses joins on
    host suffixes and path prefixes, so it scales to any number of rules.
    """
    domain = translate("host", string.ascii_uppercase, string.ascii_lowercase).alias(
        "domain"
    )
    valid_rules = rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != ""))
    valid_rules = materialize(
        valid_rules.select(domain, col("path").alias("prefix"), "action").dropna()
    )
    prefix_lengths = valid_rules.select(
        "domain", length("prefix").alias("length")
    ).distinct()
    max_labels = valid_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1

    url, labels = col("url"), col("labels")
    host_suffixes = transform(
        sequence(lit(1), least(size(labels), lit(max_labels))),
        lambda count: array_join(F.slice(labels, -count, count), "."),
    )
    candidates = url_df.select(
        url, split(urls.host(url), r"\.").alias("labels")
    ).select(url, explode(host_suffixes).alias("domain"))
    candidates = skew_join(candidates, prefix_lengths, "domain").withColumn(
        "prefix", left(urls.path(url), "length")
    )
    rule = concat("domain", "prefix")
    best_match = F.min(struct(-length(rule), "action", rule.alias("rule"))).alias(
        "best"
    )
    matches = skew_join(candidates, valid_rules.distinct(), ["domain", "prefix"])
    return (
        matches.groupBy("url").agg(best_match).select("url", "best.rule", "best.action")
    )
