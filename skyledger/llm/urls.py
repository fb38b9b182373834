"""URL allowlist and blocklist filtering, with blocks propagated to a page's aliases.

Redirects and canonical links mark two URLs as aliases of the same page. Aliases are grouped into
connected components, and blocking any URL in a component blocks the whole component, except for
URLs that a rule explicitly allows. Allow rules do not propagate, because a page could otherwise
bypass a block by declaring an allowed URL as its canonical.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from skyledger.llm.components import connected_components
from skyledger.llm.frames import (
    join_results,
    checkpoint,
    checkpoint_lookup,
    checkpoint_narrow,
)
from skyledger.llm.page_links import extract_aliases
from skyledger.operators.joins import lookup_join
from skyledger.sources.scratch import measure, scratch_scope, stash_measured

ALLOW, BLOCK = "allow", "block"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `blocked_alias` to rows of `url` and `html`.

    `rules` has `host`, `path` and `action` ("allow" or "block"; other rows are ignored). A rule
    matches its host and all subdomains, by path prefix. The longest match takes precedence, and
    ties resolve to allow. `redirects` optionally adds `url`, `target` rows from a crawler; redirect
    chains may pass through URLs that were never fetched.

    A URL with no matching rule is blocked if any of its aliases is, and `blocked_alias` is then the
    lexicographically smallest blocked alias. Otherwise it is allowed. A URL that is null or lacks
    `://` is also allowed, with an empty host and path. Rows with the same URL get the same result,
    and null `html` contributes no aliases.
    """
    edges = extract_aliases(pages)
    if redirects is not None:
        edges = edges.union(redirects.select("url", "target"))
    with scratch_scope() as keep:
        verdicts = keep(
            checkpoint(_compute_verdicts(pages.select("url"), checkpoint(edges), rules))
        )
    url_parts = {"host": url_host(col("url")), "path": url_path(col("url"))}
    joined_df = join_results(
        pages.withColumns(url_parts), measure(verdicts), {"url": col("url")}
    )
    return joined_df.withColumn("verdict", coalesce("verdict", lit(ALLOW)))


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lower-casing ASCII letters."""
    return _ascii_lower(coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit("")))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def normalize_url(url: Column) -> Column:
    """Normalize URL variants that servers typically redirect between; null if there is no host.

    Strips the scheme, user info, default port, leading `www.`, trailing dot and slash, tracking
    parameters and fragment, and sorts the remaining query parameters.
    """
    host = substring_index(url_host(url), "@", -1)
    host = regexp_replace(host, r"^www\.|\.?(:80|:443)?\z", "")
    path = regexp_replace(url_path(url), r"/\z", "")
    params = split(regexp_extract(url, r"://[^?#]*\??([^#]*)", 1), "&")
    filtered_params = F.filter(
        params, lambda param: ~param.rlike(r"^(utm_\w*=|fbclid=|gclid=|\z)")
    )
    query = array_join(sort_array(filtered_params), "&")
    return when(url_host(url) != "", concat(host, path, lit("?"), query))


def _compute_verdicts(urls: DataFrame, edges: DataFrame, rules: DataFrame) -> DataFrame:
    """Return a verdict for each distinct URL that matches a rule or has a blocked alias."""
    edge_urls = edges.select(explode(array("url", "target")))
    urls = checkpoint_narrow(
        urls.union(edge_urls).filter(url_host(col("url")) != "").distinct()
    )
    components = connected_components(
        edges.select(normalize_url(col("url")), normalize_url(col("target")))
    )
    nodes = urls.withColumn("node", normalize_url(urls.url))
    with_component = lookup_join(nodes, measure(components), ["node"], "left")
    with_rule = checkpoint_narrow(
        with_component.select("url", coalesce("root", "node").alias("root")).join(
            _match_rules(urls, rules), "url", "left"
        )
    )
    blocked_roots = (
        with_rule.filter(col("action") == BLOCK)
        .groupBy("root")
        .agg(F.min("url").alias("cause"))
    )
    blocked_alias = when(col("rule").isNull(), col("cause")).alias("blocked_alias")
    verdict = coalesce("action", when(col("cause").isNotNull(), BLOCK)).alias("verdict")
    propagated = lookup_join(
        with_rule, checkpoint_lookup(blocked_roots), ["root"], "left"
    )
    return propagated.select("url", "rule", verdict, blocked_alias).filter(
        col("verdict").isNotNull()
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best `rule` and its `action` for each matched `url`, joining on host suffixes."""
    rules = rules.filter(col("action").isin(ALLOW, BLOCK)).select(
        _ascii_lower(col("host")).alias("domain"), col("path").alias("prefix"), "action"
    )
    rules = stash_measured(rules.dropna().distinct())
    max_dots = (
        rules.table.agg(F.max(regexp_count("domain", lit(r"\.")))).first()[0] or 0
    )
    label_counts = sequence(lit(1), lit(max_dots + 1))
    host_suffixes = transform(
        label_counts,
        lambda count: call_function("substring_index", "host", lit("."), -count),
    )
    parsed_urls = urls.select(
        "url", url_host(urls.url).alias("host"), url_path(urls.url).alias("path")
    )
    parsed_urls = parsed_urls.withColumn(
        "domain", explode(array_distinct(host_suffixes))
    )
    matches = lookup_join(
        parsed_urls, rules, ["domain"], where=startswith("path", "prefix")
    )
    rule = concat("domain", "prefix")
    precedence = struct(
        length(rule), col("action") == ALLOW, rule.alias("rule"), "action"
    )
    best_matches = matches.groupBy("url").agg(F.max(precedence).alias("winner"))
    return best_matches.select("url", "winner.rule", "winner.action")
