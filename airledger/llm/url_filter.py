"""URL filtering with a learned per-host tree of path templates and explicit allow/block rules.

The tree is built one path segment at a time, with numbers and identifiers masked in each segment.
When a template has many sparse branches, such as article titles, they collapse into one wildcard.
Branches with statistically indistinguishable bad-page rates are merged to pool their labels.
A template is rejected if the smoothed bad-page rate of its labelled pages reaches a threshold.
Only Spark built-in functions are used.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.tasks import store
from airledger.operators.skew import lookup

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

# Number of bands used to bin branches by bad-page rate before merging.
_BANDS = 4
_SPARSE_BAND = -1
# Chi-square critical value for one degree of freedom at the 5% significance level.
_CHI_SQUARE_CRITICAL_VALUE = 3.841
# Matches a long run of hex characters and dashes with at least one digit and one letter.
_IDENTIFIER_PATTERN = (
    r"(?i)\b(?=[a-f-]{0,64}[0-9])(?=[0-9-]{0,64}[a-f])[0-9a-f-]{16,128}\b"
)
_PARENT_KEYS = ("host", "template")


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``; both empty if absent."""
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias(
        "path"
    )


@dataclass(frozen=True)
class TemplateTree:
    """A fitted tree whose ``branches`` map templates to their non-wildcard children at each level.

    ``templates`` has one row per ``host`` and ``template``, with the path counts ``n_labelled`` and
    ``n_bad``, the smoothed bad-page rate ``purity``, and a ``rejected`` flag.
    """

    branches: Sequence[DataFrame]
    templates: DataFrame
    max_depth: int

    def judge(self, pages: DataFrame, rules: Sequence[UrlRule] = ()) -> DataFrame:
        """Classify each row of ``pages`` (``page_id``, ``url``) as allowed or blocked.

        Returns one row per input row with ``page_id``, ``host``, ``path``, the longest matching
        ``rule`` (ties broken by list order), ``verdict``, ``template`` and ``purity``. Rules take
        precedence over the tree. An unknown template has null purity and is allowed. A null or
        malformed URL is evaluated with an empty host and path. Rows with null or duplicate IDs are
        processed normally. Extra columns are ignored, and empty input produces empty output.
        """
        df = _with_root_template(
            pages.select("page_id", *parse_host_and_path("url")), self.max_depth
        )
        for level, branches_df in enumerate(self.branches):
            df = _descend(df, branches_df, level)
        wildcard_suffix = F.repeat(
            F.lit(f"/{WILDCARD}"), F.size("segments") - len(self.branches)
        )
        df = df.withColumn("template", F.concat("template", wildcard_suffix)).drop(
            "segments"
        )
        matched_rule = _longest_matching_rule(rules)
        tree_verdict = F.when(F.col("rejected"), BLOCK).otherwise(ALLOW)
        return lookup(df, self.templates, _PARENT_KEYS, costly=True).select(
            "page_id",
            "host",
            "path",
            matched_rule["rule"].alias("rule"),
            F.coalesce(matched_rule["verdict"], tree_verdict).alias("verdict"),
            "template",
            "purity",
        )


def fit_template_tree(
    pages: DataFrame,
    *,
    min_purity: float = 0.7,
    smoothing: float = 5.0,
    min_paths: int = 3,
    min_fanout: int = 4,
    min_labelled: int = 5,
    max_depth: int = 6,
) -> TemplateTree:
    """Fit the tree on all ``pages`` (``url``, ``bad``), where ``bad`` is null for unlabelled pages.

    Pages are deduplicated by host and path, averaging their labels. If there are no labels, no
    template is rejected.

    Args:
        min_purity: Smoothed bad-page rate at or above which a template is rejected.
        smoothing: Weight of the prior (the global bad-page rate), as a pseudo-count of pages.
        min_paths: Branches with fewer paths than this are considered sparse.
        min_fanout: Minimum number of sparse sibling branches to collapse into a wildcard.
        min_labelled: Minimum number of labelled paths for a branch to be merged with similar ones.
        max_depth: Maximum tree depth. The last level treats the rest of the path as one segment.
    """
    mean_label = F.avg(F.col("bad").cast("int")).alias("bad")
    paths_df = store(
        _with_root_template(
            pages.groupBy(*parse_host_and_path("url")).agg(mean_label), max_depth
        ).drop("path")
    )
    depth, global_bad_rate = paths_df.agg(
        F.max(F.size("segments")), F.avg("bad")
    ).first()
    count_exprs = F.count("bad").alias("n_labelled"), F.coalesce(
        F.sum("bad"), F.lit(0.0)
    ).alias("n_bad")
    levels = []
    for level in range(depth or 0):
        branch_stats_df = (
            paths_df.filter(F.size("segments") > level)
            .groupBy(*_PARENT_KEYS, F.col("segments")[level].alias("segment"))
            .agg(F.count("*").alias("n_paths"), *count_exprs)
        )
        levels.append(
            store(
                _assign_branch_children(
                    branch_stats_df, min_paths, min_fanout, min_labelled
                )
            )
        )
        paths_df = store(_descend(paths_df, levels[-1], level))
    prior_bad_count = smoothing * (global_bad_rate or 0)
    purity = F.try_divide(
        F.col("n_bad") + prior_bad_count, F.col("n_labelled") + smoothing
    )
    templates_df = (
        paths_df.groupBy(*_PARENT_KEYS)
        .agg(*count_exprs)
        .withColumns(
            {
                "purity": purity,
                "rejected": (F.col("n_bad") > 0) & (purity >= min_purity),
            }
        )
    )
    return TemplateTree(levels, store(templates_df), max_depth)


def _with_root_template(df: DataFrame, max_depth: int) -> DataFrame:
    """Add the masked ``segments`` of each ``path`` and an empty root ``template``."""
    path = F.regexp_replace("path", "^/+|/+\\z", "")
    path = F.regexp_replace(path, _IDENTIFIER_PATTERN, "{id}")
    segments = F.split(F.regexp_replace(path, "[0-9]+", "{n}"), "/+", max_depth)
    return df.withColumns(
        {"segments": F.array_remove(segments, ""), "template": F.lit("")}
    )


def _descend(df: DataFrame, branches_df: DataFrame, level: int) -> DataFrame:
    """Extend each row's template by its next segment, using the wildcard if no branch matches."""
    df = df.withColumn("segment", F.get("segments", level))
    df = lookup(df, branches_df, [*_PARENT_KEYS, "segment"], costly=True)
    child = F.when(F.col("segment").isNotNull(), F.coalesce("child", F.lit(WILDCARD)))
    return df.withColumn("template", F.concat_ws("/", "template", child)).drop(
        "segment", "child"
    )


def _assign_branch_children(
    branch_stats_df: DataFrame, min_paths: int, min_fanout: int, min_labelled: int
) -> DataFrame:
    """Map each branch to its ``child`` node, omitting branches that collapse into the wildcard."""
    n_labelled = F.col("n_labelled")
    n_bad = F.col("n_bad")
    band = F.col("band")
    branches_df = store(
        branch_stats_df.withColumn(
            "band",
            F.when(F.col("n_paths") < min_paths, _SPARSE_BAND).when(
                n_labelled >= max(min_labelled, 1),
                F.least(F.floor(_BANDS * n_bad / n_labelled), F.lit(_BANDS - 1)),
            ),
        )
    )
    band_stats_df = store(
        branches_df.filter(band.isNotNull())
        .groupBy(*_PARENT_KEYS, "band")
        .agg(
            F.count("*").alias("siblings"),
            F.try_divide(F.sum(n_bad), F.sum(n_labelled)).alias("pooled"),
            F.format_string("(%s|...)", F.min("segment")).alias("merged"),
        )
    )
    n_siblings = F.col("siblings")
    expected_bad = n_labelled * F.col("pooled")
    matches_pooled_rate = (
        n_bad - expected_bad
    ) ** 2 <= _CHI_SQUARE_CRITICAL_VALUE * expected_bad * (1 - F.col("pooled"))
    is_wildcard = band.eqNullSafe(_SPARSE_BAND) & (n_siblings >= min_fanout)
    should_merge = (band != _SPARSE_BAND) & (n_siblings > 1) & matches_pooled_rate
    child = F.when(should_merge, F.col("merged")).otherwise(F.col("segment"))
    non_wildcard_df = lookup(
        branches_df, band_stats_df, [*_PARENT_KEYS, "band"]
    ).filter(~is_wildcard)
    return non_wildcard_df.select(*_PARENT_KEYS, "segment", child.alias("child"))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = F.col("host"), F.col("path")
    case_expr = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(str(rule))):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = F.struct(
            F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        case_expr = case_expr.when(is_match, rule_struct)
    return case_expr
