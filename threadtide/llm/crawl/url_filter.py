"""Allow and block rules for URLs, with blocks propagated to a page's aliases.

Redirects and canonical links group URLs into connected components that serve the same content.
Blocking one URL would be ineffective if its mirrors and short links were still allowed.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    isnull,
    length,
    lit,
    size,
    split,
    struct,
    substring_index,
    when,
)

from threadtide.llm.common.union_find import connected_components, with_component
from threadtide.llm.crawl import links
from threadtide.scaling.checkpoints import Stored, store
from threadtide.scaling.joins import lookup_join
from threadtide.scaling.lookups import lookup_array_values

ALLOW, BLOCK = "allow", "block"


def parse_url_rules(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Parse lines such as `block example.com/de/` into a DataFrame of (action, host, path)."""
    rules = []
    for line in lines:
        action, _, host_and_path = line.partition(" ")
        host, slash, path = host_and_path.strip().partition("/")
        if action not in (ALLOW, BLOCK) or not host:
            raise ValueError(
                f"{line!r} is not 'allow' or 'block' followed by a host and a path"
            )
        rules.append({"action": action, "host": host.lower(), "path": slash + path})
    schema = pa.schema(dict.fromkeys(("action", "host", "path"), pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(rules, schema))


def _group_rules_by_host(rules: DataFrame) -> Stored:
    """Collect each host's rules as structs that compare by precedence: longest first, then allow over block."""
    rule_name = concat("host", "path")
    is_allow_rule = col("action") == ALLOW
    rule = struct(
        length(rule_name).alias("length"),
        is_allow_rule.alias("allows"),
        rule_name.alias("name"),
        "path",
    )
    depth = size(split("host", r"\."))
    return store(
        rules.groupBy("host").agg(collect_set(rule).alias("rules")), depth=F.max(depth)
    )


def _with_matching_rule(urls: DataFrame, rules_by_host: Stored) -> DataFrame:
    """Add `host`, `path` and `rule`, the highest-precedence matching rule struct or null if none matches."""
    depths = range(1, (rules_by_host.figures["depth"] or 1) + 1)
    parsed_urls = urls.withColumns(
        {"host": links.host(col("url")), "path": links.path(col("url"))}
    )
    with_domains = parsed_urls.withColumn(
        "domains", array(*(substring_index("host", ".", -depth) for depth in depths))
    )
    matching_rules = F.filter(
        flatten(array_compact("rules")),
        lambda rule: col("path").startswith(rule["path"]),
    )
    return lookup_array_values(with_domains, "domains", rules_by_host, "rules").select(
        *parsed_urls.columns, array_max(matching_rules).alias("rule")
    )


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, blocked_through) for each row of `pages` (page_id, url, html).

    A rule (action, host, path) matches URLs on its host or any subdomain whose path starts with
    the rule's path. The longest match takes precedence and is reported in `rule`. An unmatched URL
    is blocked if a rule blocks one of its aliases and no rule allows any; `blocked_through` then
    holds the lexicographically smallest blocked alias. Aliases are resolved transitively through
    canonical links, meta refresh redirects and the crawler's `redirects` (url, target), including
    through URLs that were not crawled.

    A null URL, or one without `://`, has an empty host and path and no aliases, and is allowed. Null
    `html` declares no aliases. Duplicate rows get the same verdict, and other columns are ignored.
    """
    url = col("url").cast("string")
    targets = links.extract_declared_aliases(url, col("html").cast("string"))
    crawled_pages = store(
        pages.select("page_id", url.alias("url"), targets.alias("targets"))
    ).frame
    alias_pairs = crawled_pages.select("url", explode("targets").alias("target"))
    if redirects is not None:
        alias_pairs = alias_pairs.union(redirects.select("url", "target"))
    edges = alias_pairs.select(
        links.address(col("url")).alias("a"), links.address(col("target")).alias("b")
    )
    components = connected_components(edges.where(col("a") != col("b")))

    alias_urls = alias_pairs.select(explode(array("url", "target")).alias("url"))
    all_urls = crawled_pages.select(
        "page_id", "url", lit(True).alias("is_page")
    ).unionByName(alias_urls, True)
    urls_with_rules = _with_matching_rule(
        all_urls, _group_rules_by_host(rules)
    ).withColumn("address", links.address(col("url")))
    members = store(with_component(urls_with_rules, "address", components)).frame

    is_allow_rule = col("rule.allows")
    blocked_components = (
        members.groupBy("component")
        .agg(
            F.min(when(~is_allow_rule, col("url"))).alias("blocked_alias"),
            bool_or(is_allow_rule).alias("has_allow"),
            bool_or(is_allow_rule.isNull()).alias("has_undecided"),
        )
        .where(~col("has_allow") & col("has_undecided"))
        .select("component", "blocked_alias")
    )
    return lookup_join(
        members.where("is_page"), blocked_components, "component", "left"
    ).select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        when(coalesce(is_allow_rule, isnull("blocked_alias")), ALLOW)
        .otherwise(BLOCK)
        .alias("verdict"),
        when(is_allow_rule.isNull(), col("blocked_alias")).alias("blocked_through"),
    )
