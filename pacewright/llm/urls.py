"""URL filtering that follows redirects and canonical links, using only DataFrame functions.

URLs are compared as normalised addresses: host, path and query, without the scheme or fragment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewright.llm import frames
from pacewright.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"

# Also match comments and scripts so that any tags inside them are skipped.
_LINK_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL_LINK_PATTERN = (
    r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*\shref\s*=\s*["']?\s*([^"'\s]+)"""
)
_META_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s]+)"""

# URL variants that sites conventionally redirect to the canonical address.
_MIRROR_HOST_PATTERN = r"^(?:www|m|amp)\.(?=.*\.)"
_INDEX_PAGE_PATTERN = r"(?<=/)index\.(?:html?|php)\z"
_TRACKING_PARAMETER_PATTERN = r"^(?:utm_\w+|ref|fbclid|gclid)="


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (verdict, host, path) rules. Load long lists from files."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def filter_urls(
    pages: DataFrame, rules: DataFrame, links: DataFrame | None = None
) -> DataFrame:
    """Mark each page's `url` as allowed or blocked by its own rule, falling back to its aliases' rules.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    rule takes precedence, and ties resolve to allow. Aliases are addresses in the same connected
    component of the undirected link graph, whether or not they appear in `pages`. A URL with no
    matching rule is blocked if at least one alias is blocked by a rule and none is allowed by one.

    Args:
        pages: Must contain `url`, and also `html` unless `links` is given.
        rules: Must contain `verdict` (allow or block), `host` and `path`. Rules with nulls are ignored.
        links: `source` and `target` URLs, such as crawler redirects. Defaults to `extract_page_links`.

    Adds `host` (after the first `://`, A-Z lowercased), `path`, `rule` (its host and path, or null),
    `verdict`, and `decided_by` (the alias whose rule set the verdict, if any). A URL that is null or has
    no `://` gets an empty host and path, has no aliases, and is allowed.
    """
    links = extract_page_links(pages) if links is None else links
    edges = links.select(
        _normalise_url(F.col("source")).alias("source"),
        _normalise_url(F.col("target")).alias("target"),
    )
    components = connected_components(
        edges.filter(
            (_extract_host(F.col("source")) != "")
            & (_extract_host(F.col("target")) != "")
        )
    )

    # Links can pass through addresses that are not in `pages`; those get no salt.
    address = _normalise_url(F.col("url"))
    salt = frames.salt("page_id" if "page_id" in pages.columns else "url")
    crawled = (
        pages.select(address.alias("node"), salt)
        .groupBy("node")
        .agg(frames.salt_bitmask())
    )
    addresses = frames.checkpoint(crawled.join(components, "node", "full"))
    nodes = frames.checkpoint(_with_best_rule(addresses, rules))

    def get_first_alias(verdict: str) -> Column:
        return F.min(F.when(F.col("verdict") == verdict, F.col("node"))).alias(verdict)

    grouped = frames.with_group_aggregates(
        nodes, "component", [get_first_alias(ALLOW), get_first_alias(BLOCK)], "node"
    )
    isolated_nodes = nodes.filter(F.col("component").isNull())
    inherited_verdict = F.when(
        F.col(BLOCK).isNotNull() & F.col(ALLOW).isNull(), BLOCK
    ).otherwise(ALLOW)
    verdicts = grouped.unionByName(isolated_nodes, allowMissingColumns=True).select(
        "node",
        "salts",
        _extract_host(F.col("node")).alias("host"),
        _extract_path(F.col("node")).alias("path"),
        "rule",
        F.coalesce("verdict", inherited_verdict).alias("verdict"),
        F.when(F.col("rule").isNull(), F.coalesce(ALLOW, BLOCK)).alias("decided_by"),
    )
    return frames.join_results(
        pages, frames.explode_salts(verdicts), node=address, salt=salt
    )


def extract_page_links(pages: DataFrame, infer_canonical: bool = True) -> DataFrame:
    """Extract the `source` and `target` URL of each canonical link and meta refresh in `html`.

    If `infer_canonical` is set, each URL also links to its canonical form, with any `www.`, `m.` or `amp.`
    prefix, index page and tracking parameters removed. A null `html` declares no links.
    """
    tags = F.regexp_extract_all("html", F.lit(_LINK_TAG_PATTERN))
    declared_targets = F.transform(
        tags,
        lambda tag: F.concat(
            F.regexp_extract(tag, _CANONICAL_LINK_PATTERN, 1),
            F.regexp_extract(tag, _META_REFRESH_PATTERN, 1),
        ),
    )
    targets = F.coalesce(F.array_remove(declared_targets, ""), F.array())
    if infer_canonical:
        targets = F.array_append(
            targets, frames.let(_normalise_url(F.col("url")), _canonicalise_url)
        )
    links = pages.select(F.col("url").alias("source"), F.explode(targets).alias("href"))
    href = F.replace("href", F.lit("&amp;"), F.lit("&"))
    return links.select(
        "source", _resolve(_normalise_url(F.col("source")), href).alias("target")
    )


def _with_best_rule(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best-matching `rule` and `verdict` for each `node` by joining on its host suffixes.

    The join is salted because addresses are skewed towards a few top-level domains. `nodes` is read twice.
    """
    valid_rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        frames.lower_ascii("host").alias("rule_host"),
        F.col("path").alias("rule_path"),
        "verdict",
    )
    suffixes = frames.let(
        _extract_host(F.col("node")),
        lambda host: F.transform(
            F.split(host, r"\."),
            lambda _, n: F.call_function("substring_index", host, F.lit("."), -n - 1),
        ),
    )
    salted_nodes = nodes.select(
        "*", F.explode(suffixes).alias("suffix"), frames.salt("node")
    )
    host_salts = salted_nodes.groupBy(F.col("suffix").alias("rule_host")).agg(
        frames.salt_bitmask()
    )
    salted_rules = frames.explode_salts(
        valid_rules.join(host_salts, "rule_host")
    ).withColumnRenamed("salt", "rule_salt")
    host_matches = (F.col("suffix") == F.col("rule_host")) & (
        F.col("salt") == F.col("rule_salt")
    )
    rule = F.concat("rule_host", "rule_path").alias("rule")
    priority = F.struct(F.length(rule), F.col("verdict") == ALLOW, rule, "verdict")
    return (
        salted_nodes.join(
            salted_rules,
            host_matches & _extract_path(F.col("node")).startswith(F.col("rule_path")),
            "left",
        )
        .groupBy(*nodes.columns)
        .agg(F.max(F.when(rule.isNotNull(), priority)).alias("best"))
        .select(*nodes.columns, "best.rule", "best.verdict")
    )


def _normalise_url(url: Column) -> Column:
    pattern = r"://([^/?#]*)([^#]*)"
    host = F.regexp_extract(url, pattern, 1)
    path_and_query = F.regexp_extract(url, pattern, 2)
    return F.concat_ws("", frames.lower_ascii(host), path_and_query)


def _extract_host(address: Column) -> Column:
    return F.regexp_extract(address, r"^[^/?]*", 0)


def _extract_path(address: Column) -> Column:
    return F.regexp_extract(address, r"^[^/?]*([^?]*)", 1)


def _canonicalise_url(address: Column) -> Column:
    path = F.regexp_replace(_extract_path(address), _INDEX_PAGE_PATTERN, "")
    parameters = F.split(F.regexp_extract(address, r"(?s)\?(.*)", 1), "&")
    query = F.array_join(
        F.filter(
            parameters, lambda parameter: ~parameter.rlike(_TRACKING_PARAMETER_PATTERN)
        ),
        "&",
    )
    return F.concat(
        F.lit("//"),
        F.regexp_replace(_extract_host(address), _MIRROR_HOST_PATTERN, ""),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)),
    )


def _resolve(address: Column, href: Column) -> Column:
    """Resolve `href` against the base `address` to an absolute URL, based on RFC 3986."""
    directory = F.coalesce(
        F.regexp_substr(_extract_path(address), F.lit(r"(?s)^.*/")), F.lit("/")
    )
    base = (
        F.when(href.startswith("/"), "")
        .when(href.startswith("?"), _extract_path(address))
        .otherwise(directory)
    )
    segments = F.split(
        F.concat(base, F.regexp_extract(href, r"^[^?#]*", 0)).substr(2, 2**31 - 1), "/"
    )

    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.regexp_replace(path, r"/[^/]*\z", "")
        child = F.concat(path, F.lit("/"), segment)
        return (
            F.when(segment == ".", path).when(segment == "..", parent).otherwise(child)
        )

    trailing_slash = F.when(
        href.rlike(r"^(?:[^?#]*/)?\.\.?(?:[?#]|\z)"), "/"
    ).otherwise("")
    path = F.concat(F.aggregate(segments, F.lit(""), apply_segment), trailing_slash)
    resolved_url = F.concat(
        F.lit("http://"),
        _extract_host(address),
        path,
        F.regexp_extract(href, r"[?#].*", 0),
    )
    return (
        F.when(href.rlike(r"(?i)^https?://"), href)
        .when(href.startswith("//"), F.concat(F.lit("http:"), href))
        .when(~href.rlike(r"^(?:#|[A-Za-z][A-Za-z0-9+.-]*:)"), resolved_url)
    )
