"""Allow or block pages by URL rules, falling back to the host's link-graph reputation when no rule matches.

Trust propagates along links from trusted seeds, as in TrustRank. Distrust propagates backwards from blocked seeds, as
in Anti-TrustRank: a host is penalized for its outbound links, not its inbound ones. Implemented entirely in Spark SQL.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    when,
)

from platemart.errors import InputError
from platemart.llm.corpus import ascii_lower, null_to_empty, url_host, url_path
from platemart.operators.lookups import Lookup
from platemart.sources.workspace import materialize

# Hostname keywords that indicate gambling, adult, pharmacy spam or tracking sites.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

# Maximum amount by which a score may be underestimated: 1/50 of the default distrust threshold for blocking a host.
TOLERANCE = 1e-3

# Captures the host of an absolute link. Comments, scripts and nofollow/ugc links yield no host.
_LINK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)(?![^<>]*\srel\s*+=\s*+["']?[\w ]*(?:nofollow|ugc))"""
    r"""[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+))"""
)


def _normalize_host(host: Column) -> Column:
    """Lowercase a host and strip its userinfo, port and trailing dot, which could disguise a link's target."""
    return regexp_replace(
        ascii_lower(substring_index(host, "@", -1)), r"(?:\.?:\d*+|\.)\z", ""
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct ``(source, target)`` links between normalized hosts, excluding self-links."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINK_PATTERN), 1))
    links = pages.select(
        url_host(col("url")).alias("source"), explode(targets).alias("target")
    )
    links = links.withColumns(
        {name: _normalize_host(col(name)) for name in links.columns}
    )
    return links.filter("source != '' AND target != '' AND source != target").distinct()


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from a seed, using personalized PageRank.

    Trust follows links forwards and distrust follows them backwards. ``seeds`` has ``host`` and ``trusted``, which is
    false for a blocked seed. Each seed has a restart mass of one, so scores do not shrink as the graph grows. A score
    is the total mass received over walks of any length, scaled by ``damping`` at each hop; dangling hosts propagate
    nothing. Iteration stops once the total mass that could still be received is within ``tolerance``, so no score is
    underestimated by more than that.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise InputError("the damping must lie below 1 and the tolerance above 0")
    node_keys = ["trusted", "host"]
    bidirectional_sql = "inline(array(struct(true, source AS a, target AS b), struct(false, target AS a, source AS b)))"
    edges = materialize(
        links.selectExpr(f"{bidirectional_sql} AS (trusted, host, next)")
    )
    degrees = edges.groupBy(*node_keys).agg(count("*").alias("degree"))
    seed_scores = (
        seeds.select(*node_keys)
        .dropna()
        .distinct()
        .selectExpr(*node_keys, "1D AS arriving", "1D AS score")
    )

    def union_and_sum(left: DataFrame, right: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("degree", "arriving", "score"))
        return materialize(
            left.unionByName(right, allowMissingColumns=True)
            .groupBy(*node_keys)
            .agg(*sums)
        )

    hosts = union_and_sum(seed_scores, degrees)
    residual_mass = expr("coalesce(sum(IF(degree > 0, arriving, 0)), 0)")
    while hosts.select(residual_mass).first()[0] * damping / (1 - damping) > tolerance:
        outgoing = hosts.selectExpr(
            *node_keys, f"{damping}D * arriving / degree AS mass"
        ).filter("mass > 0")
        # Both join inputs are materialized, which lets AQE split the skewed partitions of high-degree hosts.
        incoming = edges.join(outgoing, node_keys).selectExpr(
            "trusted", "next AS host", "mass AS arriving", "mass AS score"
        )
        hosts = union_and_sum(hosts.drop("arriving"), incoming)
    score_aggs = expr("sum(if(trusted, score, 0)) AS trust"), expr(
        "sum(if(trusted, 0, score)) AS distrust"
    )
    return hosts.filter("score > 0").groupBy("host").agg(*score_aggs)


def _match_rules_to_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains, highest precedence first."""
    rules = rules.filter(
        col("verdict").isin("allow", "block") & (col("host") != "")
    ).select(
        ascii_lower(col("host")).alias("domain"),
        null_to_empty("path").alias("prefix"),
        "verdict",
    )
    max_dots = rules.select(F.max(regexp_count("domain", lit(r"\.")))).first()[0] or 0
    domains = array_distinct(
        array(
            *(
                substring_index("host", ".", -1 - n_dots)
                for n_dots in range(max_dots + 1)
            )
        )
    )
    rule_name = concat("domain", "prefix")
    rule = struct(
        length(rule_name).alias("length"), "verdict", rule_name.alias("name"), "prefix"
    )
    return (
        hosts.select("host", explode(domains).alias("domain"))
        .join(rules, "domain")
        .groupBy("host")
        .agg(sort_array(collect_set(rule), asc=False).alias("rules"))
    )


def _derive_seed_hosts(pages: DataFrame, spam_words: Sequence[str]) -> DataFrame:
    """Block hosts with a spam word in the name or mostly rule-blocked pages; otherwise trust mostly allowed ones."""

    def is_majority(verdict: str) -> Column:
        return 2 * count_if(col("ruling") == verdict) > count("*")

    has_spam_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(spam_words)).cast("array<string>")
    )
    is_trusted = when(has_spam_word | is_majority("block"), False).when(
        is_majority("allow"), True
    )
    return pages.groupBy("host").agg(is_trusted.alias("trusted"))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    seeds: DataFrame | None = None,
    spam_words: Sequence[str] = SPAM_WORDS,
    min_distrust: float = 0.05,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host ``trust`` and ``distrust``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest match takes precedence, and ties resolve to block. If no rule
    matches, a page is blocked when its host's distrust is at least ``min_distrust`` and exceeds its trust. ``seeds``
    is as in :func:`propagate_trust`; it defaults to the hosts that the rules mostly allow or block, plus those whose
    name contains one of ``spam_words``.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Null or empty HTML has no links, and
    HTML is never truncated. Duplicate rows are preserved, with or without an id, while duplicate links count once.
    Rules without a host or a valid verdict are ignored, as are extra columns. Empty input gives an empty result.
    """
    parsed_urls = pages.select(
        "page_id",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    )
    best_rule = get(
        F.filter("rules", lambda rule: startswith("path", rule["prefix"])), 0
    )
    with_rules = parsed_urls.join(
        materialize(
            _match_rules_to_hosts(parsed_urls.select("host").distinct(), rules)
        ),
        "host",
        "left",
    )
    with_rules = with_rules.withColumn("winner", best_rule)
    with_rules = materialize(
        with_rules.selectExpr(
            *parsed_urls.columns, "winner.name AS rule", "winner.verdict AS ruling"
        )
    )

    host_key = _normalize_host(col("host"))
    seeds = (
        _derive_seed_hosts(with_rules.withColumn("host", host_key), spam_words)
        if seeds is None
        else seeds.withColumn("host", host_key)
    )
    host_scores = propagate_trust(extract_host_links(pages), seeds, tolerance=tolerance)
    with_scores = (
        Lookup(host_scores, "host")
        .attach(with_rules, host_key)
        .fillna(0.0, ["trust", "distrust"])
    )
    is_distrusted = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    verdict = coalesce("ruling", when(is_distrusted, "block").otherwise("allow"))
    return with_scores.select(
        *parsed_urls.columns, "rule", verdict.alias("verdict"), "trust", "distrust"
    )
