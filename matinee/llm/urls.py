"""URL filtering with explicit rules and learned path templates, implemented in pure Spark SQL.

Each host has a tree of path segments, which is generalised top-down:

- Digits and hexadecimal ids within a segment are masked as ``{n}`` and ``{id}``.
- A segment with too few labelled pages is replaced by the wildcard ``{*}``.
- Siblings whose bad-page rate does not differ significantly from the largest sibling's are merged with it into
  ``{~largest}``. Their subtrees are pooled, so the next level is learned from all of them.

A template is blocked if its bad-page rate, smoothed towards the host and global rates, is too high.
Pages are aggregated before the tree is built, and no step collects all of a host's pages into one partition.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from matinee.llm.columns import ascii_lower, sanitize_text
from matinee.llm.quality import LabelModel, text_signals
from matinee.operators.skew import lookup_join
from matinee.sources.workspace import materialize

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
HEX_ID = r"(?<![0-9a-zA-Z-])(?=[a-fA-F-]*+[0-9])(?=[0-9-]*+[a-fA-F])[0-9a-fA-F-]{8,}+(?![0-9a-zA-Z])"
VARIABLE, DEEPER = "{*}", "{**}"

# A tree node is identified by its host and template prefix.
TEMPLATE_KEY = ("host", "template")

# Patterns for HTML boilerplate, line-breaking tags, and all other tags.
BOILERPLATE = (
    r"<(?is:!--.*?(?:-->|\z)|(head|script|style|nav|footer)\b.*?(?:</\1\s*>|\z))"
)
LINE_TAG = r"(?i)</?(?:p|br|div|li|tr|h[1-6])\b[^<>]*+>"
TAG = r"<[^<>]*+>"


class UrlRule(NamedTuple):
    """A rule matching the URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @classmethod
    def parse(cls, verdict: Literal["allow", "block"], rule: str) -> "UrlRule":
        """Parse a rule from a host and path prefix, such as ``example.com/ads/``."""
        host, slash, path = rule.strip().partition("/")
        return cls(verdict, host, slash + path)


def label_by_content(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``is_bad``: whether the ``html`` text fails the quality rules (null if empty)."""
    text = regexp_replace(
        regexp_replace(sanitize_text("html"), BOILERPLATE, ""), LINE_TAG, "\n"
    )
    signals = text_signals(
        replace(regexp_replace(text, TAG, ""), lit("&amp;"), lit("&"))
    )
    page_signals = materialize(pages.select("page_id", "url", signals.alias("signals")))
    has_text = col("signals.n_words") > 0
    is_good = LabelModel.fit(page_signals.filter(has_text), col("signals")).keeps(
        col("signals"), 0.5
    )
    return page_signals.select(
        "page_id", "url", when(has_text, ~is_good).alias("is_bad")
    )


@dataclass(frozen=True)
class UrlFilter:
    """Classifies a URL by the longest matching rule in ``rules``, falling back to its learned template.

    Ties between rules go to the longer host, then to the blocking rule. A segment stays literal if it has at least
    ``min_labelled`` labelled pages and either differs from its largest sibling by ``min_z`` standard errors or has no
    sibling. Segments beyond ``depth`` collapse into one ``{**}``. The host and global priors each have a weight of
    ``prior_pages`` pages, and a template is blocked if its smoothed bad-page rate is at least ``max_bad_share``.
    """

    rules: Sequence[UrlRule] = ()
    depth: int = 6
    min_labelled: int = 5
    min_z: float = 2.58
    prior_pages: float = 5.0
    max_bad_share: float = 0.6

    def judge(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``bad_share`` for each row.

        The tree is fitted on rows with a non-null ``is_bad`` label and applied to all rows. The host is parsed after
        the first ``://`` and ASCII-lowercased; if the URL is null or has no ``://``, host and path are empty. Without
        labels, only explicit rules can block. Duplicate rows are counted and preserved, other columns are ignored, and
        empty input returns no rows.
        """
        host, path = (
            regexp_extract(sanitize_text("url"), HOST_AND_PATH, group)
            for group in (1, 2)
        )
        pages = pages.select(
            "page_id", "is_bad", ascii_lower(host).alias("host"), path.alias("path")
        )
        pages = pages.withColumn("segments", self._segments(col("path")))
        label_counts = count("is_bad").alias("labelled"), count_if("is_bad").alias(
            "bad"
        )
        patterns = pages.groupBy("host", "segments").agg(*label_counts)
        templates = self._with_bad_share(
            self._generalised(materialize(patterns.withColumn("template", lit(""))))
        )

        rule = self._rule(col("host"), col("path"))
        template_verdict = when(
            col("bad_share") >= self.max_bad_share, "block"
        ).otherwise("allow")
        scored = lookup_join(
            pages, templates, "host", "segments", skewed_like=pages
        ).withColumn("fitting", rule)
        verdict = coalesce("fitting.verdict", template_verdict).alias("verdict")
        return scored.select(
            "page_id", "host", "path", "fitting.rule", verdict, "template", "bad_share"
        )

    def _rule(self, host: Column, path: Column) -> Column:
        def match_rule(rule: UrlRule) -> Column:
            is_match = concat(lit("."), host).endswith(
                f".{rule.host.lower()}"
            ) & path.startswith(rule.path)
            name = lit(rule.host + rule.path).alias("rule")
            return when(is_match, struct(name, lit(rule.verdict).alias("verdict")))

        ranked = sorted(
            self.rules,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        )
        return coalesce(
            *map(match_rule, reversed(ranked)),
            lit(None).cast("struct<rule: string, verdict: string>"),
        )

    def _segments(self, path: Column) -> Column:
        masked = regexp_replace(regexp_replace(path, HEX_ID, "{id}"), "[0-9]+", "{n}")
        segments = F.slice(split(masked, "/", self.depth + 2), 2, self.depth + 1)
        return transform(
            segments,
            lambda segment, level: when(level < self.depth, segment).otherwise(DEEPER),
        )

    def _generalised(self, patterns: DataFrame) -> DataFrame:
        """Build each path pattern's ``template``, one tree level at a time."""
        for level in range(patterns.agg(F.max(size("segments"))).first()[0] or 0):
            patterns = patterns.withColumn("segment", get("segments", level))
            joined = lookup_join(
                patterns,
                self._branches(patterns),
                *TEMPLATE_KEY,
                "segment",
                skewed_like=patterns,
            )
            fallback = when(~col("segment").isin("", DEEPER), VARIABLE).otherwise(
                col("segment")
            )
            extended_template = concat_ws("/", "template", coalesce("branch", fallback))
            patterns = materialize(
                joined.withColumn("template", extended_template).drop(
                    "segment", "branch"
                )
            )
        return patterns

    def _branches(self, patterns: DataFrame) -> DataFrame:
        """Return the ``branch`` for each child segment that has enough labelled pages."""
        children = _sum_label_counts(
            patterns.filter(col("segment").isNotNull()), *TEMPLATE_KEY, "segment"
        )
        children = materialize(children.filter(col("labelled") >= self.min_labelled))
        largest = children.groupBy(*TEMPLATE_KEY).agg(
            F.max(struct("labelled", "segment", "bad")).alias("largest")
        )
        children = lookup_join(children, largest, *TEMPLATE_KEY).withColumn(
            "is_alike", ~self._differs(col("largest"))
        )
        children = lookup_join(
            children,
            children.groupBy(*TEMPLATE_KEY).agg(count_if("is_alike").alias("alike")),
            *TEMPLATE_KEY,
        )
        merged = when(
            col("is_alike") & (col("alike") > 1),
            format_string("{~%s}", "largest.segment"),
        )
        return children.select(
            *TEMPLATE_KEY, "segment", coalesce(merged, "segment").alias("branch")
        )

    def _differs(self, other: Column) -> Column:
        """Return whether a child's bad-page rate differs from that of ``other``, using a two-proportion z-test."""
        pooled = (col("bad") + other["bad"]) / (col("labelled") + other["labelled"])
        diff = col("bad") / col("labelled") - other["bad"] / other["labelled"]
        return diff * diff > self.min_z**2 * pooled * (1 - pooled) * (
            1 / col("labelled") + 1 / other["labelled"]
        )

    def _with_bad_share(self, patterns: DataFrame) -> DataFrame:
        def smooth_rate(prior: Column) -> Column:
            return (col("bad") + self.prior_pages * prior) / (
                col("labelled") + self.prior_pages
            )

        global_rate = (
            patterns.agg(try_divide(F.sum("bad"), F.sum("labelled"))).first()[0] or 0.0
        )
        hosts = _sum_label_counts(patterns, "host").select(
            "host", smooth_rate(lit(global_rate)).alias("host_share")
        )
        templates = lookup_join(
            _sum_label_counts(patterns, "host", "template"), hosts, "host"
        )
        templates = templates.select(
            "host", "template", smooth_rate(col("host_share")).alias("bad_share")
        )
        return lookup_join(
            patterns.drop("labelled", "bad"),
            templates,
            "host",
            "template",
            skewed_like=patterns,
        )


def _sum_label_counts(patterns: DataFrame, *keys: str) -> DataFrame:
    return patterns.groupBy(*keys).agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
    )
