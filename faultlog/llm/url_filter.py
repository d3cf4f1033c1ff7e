"""URL filtering with explicit rules and a learned tree of path templates, in pure Spark SQL.

Each host's paths form a tree. Variable segments become wildcards: numbers and identifiers are
detected by regex, and other segments by low frequency. A branch is retained only if its labels, or
a descendant's, differ significantly from its siblings'; all others merge into one wildcard branch.
A template is blocked if its bad-page rate, smoothed towards its host's rate, is high.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlog.llm.frames import materialize
from faultlog.operators.lookup import join_lookup

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER = r"(?<![0-9A-Za-z])[0-9A-Fa-f][0-9A-Fa-f-]{11,}+(?![0-9A-Za-z])"

_MARKUP = r"<[^<>]*+>|&#?\w++;"
_JUNK_SYMBOL = "[!#$%&*|]"
_MAX_JUNK_SHARE = 0.05

# Keywords that indicate advertising, gambling, pharmacy and adult sites.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and classifying path templates.

    Attributes:
        min_support: Minimum page count, per host and depth, for a segment to stay literal.
        min_z: Minimum two-proportion z-score for a branch to differ from its siblings.
        prior_weight: Weight of the smoothing prior, as a pseudo-count of labels.
        min_purity: Minimum smoothed bad-page rate at which a template is blocked.
    """

    min_support: int = 5
    min_z: float = 3.0
    prior_weight: float = 5.0
    min_purity: float = 0.7


DEFAULT_SETTINGS = TreeSettings()


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Classify ``pages`` (``page_id``, ``url``), training on ``labels`` (``page_id``, ``is_bad``).

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule``, the ``verdict``, and
    the page's ``template`` with its ``purity``. Rules take precedence over templates; ties between
    rules of equal length are broken by list order.

    A URL that is null or lacks ``://`` has an empty host and path. Path depth is unlimited. Null
    labels are ignored, and a page with multiple labels is bad if any of them is true. Without
    labels nothing is learned, and only rules block. Every input row is returned, including
    duplicates and rows with a null id. Extra columns are ignored. Empty input gives empty output.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.regexp_extract(url, _HOST_AND_PATH, 1)
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
        "host"
    )
    parsed = pages.select(
        "page_id", host, F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path")
    )
    shape = F.regexp_replace(
        F.regexp_replace("path", _IDENTIFIER, "{id}"), "[0-9]+", "{n}"
    )
    parsed = materialize(parsed.withColumn("shape", shape))

    page_labels = labels.groupBy("page_id").agg(F.bool_or("is_bad").alias("is_bad"))
    labelled = parsed.join(page_labels, "page_id", "left")
    shapes = labelled.groupBy("host", "shape").agg(
        F.count("*").alias("pages"),
        F.count("is_bad").alias("n"),
        F.count_if("is_bad").alias("bad"),
    )
    templates = _compute_template_purity(
        _merge_branches(_generalize_segments(materialize(shapes), settings), settings),
        settings,
    )

    scored = join_lookup(parsed, templates, ["host", "shape"]).withColumn(
        "fit", _longest_matching_rule(rules)
    )
    learned_verdict = F.when(F.col("purity") >= settings.min_purity, "block").otherwise(
        "allow"
    )
    verdict = F.coalesce("fit.verdict", learned_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "fit.rule", verdict, "template", "purity"
    )


def generate_weak_labels(pages: DataFrame) -> DataFrame:
    """Label pages as bad if their visible text has many junk symbols or their URL has spam words.

    Individual labels are noisy; the tree only blocks a template when most of its labels agree. A
    page with null ``html`` gets a null label unless its URL contains a spam word.
    """
    visible_text = F.regexp_replace("html", _MARKUP, "")
    is_junk = F.regexp_count("shown", F.lit(_JUNK_SYMBOL)) > _MAX_JUNK_SHARE * F.length(
        "shown"
    )
    is_spam = F.col("url").rlike(rf"(?i)\b({'|'.join(SPAM_WORDS)})\b")
    text_df = pages.select("page_id", "url", visible_text.alias("shown"))
    return text_df.select("page_id", (is_junk | is_spam).alias("is_bad"))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        matches_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        rule_struct = F.struct(
            F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")
        )
        best_match = best_match.when(
            matches_host & F.col("path").startswith(path), rule_struct
        )
    return best_match


def _label_sums(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in ("n", "bad")]


def _generalize_segments(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Split each shape into ``segments``, replacing rare segments with wildcards."""
    segments = shapes.select(
        "*", F.posexplode(F.split("shape", "/")).alias("depth", "segment")
    )
    keys = ["host", "depth", "segment"]
    support_counts = segments.groupBy(keys).agg(F.sum("pages").alias("support"))
    frequent = support_counts.filter(F.col("support") >= settings.min_support)
    is_literal = F.col("support").isNotNull() | (F.col("depth") == 0)
    entry = F.struct(
        "depth", F.when(is_literal, F.col("segment")).otherwise("*").alias("segment")
    )
    by_shape = join_lookup(segments, frequent, keys, "left").groupBy(
        "host", "shape", "n", "bad"
    )
    return materialize(
        by_shape.agg(F.sort_array(F.collect_list(entry))["segment"].alias("segments"))
    )


def _merge_branches(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add each shape's ``template``, masking the segments below its deepest significant node."""

    def hash_prefix(depth: Column) -> Column:
        return F.xxhash64("host", depth, F.slice("segments", 1, depth))

    prefixes = paths.withColumn(
        "depth", F.explode(F.sequence(F.lit(1), F.size("segments")))
    )
    prefixes = prefixes.select(
        *("host", "shape", "n", "bad", "depth"),
        hash_prefix(F.col("depth")).alias("node"),
        hash_prefix(F.col("depth") - 1).alias("parent"),
    )
    nodes = prefixes.filter("n > 0").groupBy("parent", "node").agg(*_label_sums())
    nodes = join_lookup(
        nodes, nodes.groupBy("parent").agg(*_label_sums("all_")), ["parent"]
    )
    count_cols = ("n", "bad", "all_n", "all_bad")
    n, bad, all_n, all_bad = (F.col(name).cast("double") for name in count_cols)
    denominator = n * (all_n - n) * all_bad * (all_n - all_bad)
    z_squared = F.try_divide(all_n * (bad * all_n - n * all_bad) ** 2, denominator)
    significant_nodes = nodes.filter(z_squared >= settings.min_z**2).select("node")

    significant_prefixes = join_lookup(
        prefixes, significant_nodes, ["node"], "left_semi"
    )
    max_depths = significant_prefixes.groupBy("host", "shape").agg(
        F.max("depth").alias("depth")
    )
    depth = F.coalesce("depth", F.lit(1))
    suffix = F.array_repeat(F.lit("*"), F.size("segments") - depth)
    template = F.array_join(F.concat(F.slice("segments", 1, depth), suffix), "/").alias(
        "template"
    )
    paths_with_depth = paths.join(max_depths, ["host", "shape"], "left")
    return materialize(paths_with_depth.select("host", "shape", "n", "bad", template))


def _compute_template_purity(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return each shape's ``template`` and bad-page rate, smoothed with host and global priors."""

    def smooth_rate(prior: Column) -> Column:
        weight = settings.prior_weight
        return (F.col("bad") + weight * prior) / (F.col("n") + weight)

    n_labelled, n_bad = shapes.agg(*_label_sums()).first()
    global_rate = F.lit(n_bad / n_labelled if n_labelled else 0.0)
    hosts = shapes.groupBy("host").agg(*_label_sums())
    hosts = hosts.select("host", smooth_rate(global_rate).alias("prior"))
    templates = join_lookup(
        shapes.groupBy("host", "template").agg(*_label_sums()), hosts, ["host"]
    )
    purities = templates.select(
        "host", "template", smooth_rate(F.col("prior")).alias("purity")
    )
    return join_lookup(shapes.drop("n", "bad"), purities, ["host", "template"])
