"""Allow or block pages by URL rules, falling back to their host's link graph scores."""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from tidyroll.llm.common.columns import select_with_barrier, coalesce_empty
from tidyroll.llm.web.link_graph import DISTRUST, TRUST, propagate_trust
from tidyroll.operators.combine import summarise
from tidyroll.operators.lookups import look_up
from tidyroll.storage import materialise, temporary_scratch

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Captures the host of an outbound link, unless it is marked nofollow, ugc or sponsored.
_LINKED_HOST = (
    r"""(?i)<a(?![^<>]*?\srel\s*=\s*["']?[\w\s]*?\b(?:nofollow|ugc|sponsored)\b)"""
    r"""(?=\s)[^<>]*?\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlPolicy:
    """Rules and thresholds for URL filtering.

    A host is a trust seed if `rules` allow most of its pages. It is a distrust seed instead if they
    block most, or if its name contains one of `blocked_words` delimited by dots, hyphens or digits.
    A host is blocked if its distrust is at least `min_distrust` and exceeds its trust. For scale,
    a seed without links scores about 1.
    """

    rules: Sequence[Rule] = ()
    blocked_words: Sequence[str] = ()
    min_distrust: float = 0.05
    damping: float = 0.85
    tolerance: float = 1e-3


def evaluate_urls(
    pages: DataFrame, policy: UrlPolicy, extra_seeds: DataFrame | None = None
) -> DataFrame:
    """Evaluate each row's `url` against the policy, using a host link graph built from every page's full `html`.

    Returns `page_id`; `host` and `path`; the longest matching `rule`, or null; the `verdict`, taken
    from that rule or else from the host's scores; and the host's `trust` and `distrust`.
    `extra_seeds` may supply any number of additional seeds, with columns `host` and `signal`.

    A null URL, or one without `://`, has an empty host and path, is excluded from the graph and is
    allowed. Hosts unreachable from any seed also default to allowed. Null HTML has no links. Ties
    in rule length go to the first rule listed. Rows with null IDs and duplicate rows are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    url = coalesce_empty("url")
    host = _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1))
    parsed_urls = select_with_barrier(
        pages, "page_id", host=host, path=regexp_extract(url, _HOST_AND_PATH, 2)
    )
    urls_with_rule = select_with_barrier(
        parsed_urls, "*", fit=_longest_matching_rule(policy.rules)
    )
    targets = explode(
        array_distinct(regexp_extract_all(coalesce_empty("html"), lit(_LINKED_HOST)))
    )
    links = (
        pages.select(host.alias("host"), "html")
        .where("host != ''")
        .select("host", targets.alias("target"))
    )
    links = links.withColumn("target", _ascii_lower(col("target")))

    with temporary_scratch(pages.sparkSession) as materialise_result:
        count_exprs = {
            verdict: f"count_if(fit.verdict = '{verdict}')"
            for verdict in (ALLOW, BLOCK)
        }
        hosts = materialise(
            summarise(urls_with_rule, ["host"], pages="count(*)", **count_exprs),
            "hosts",
        )
        seeds = _select_seed_hosts(hosts.where("host != ''"), policy.blocked_words)
        if extra_seeds is not None:
            seeds = seeds.unionByName(extra_seeds.select("host", "signal"))
        scores = propagate_trust(links, seeds, policy.damping, policy.tolerance)
        scored_hosts = materialise_result(
            hosts.select("host", "pages").join(scores, "host", "left").fillna(0.0),
            "scores",
        )

    is_distrusted = (col(DISTRUST) >= policy.min_distrust) & (
        col(DISTRUST) > col(TRUST)
    )
    verdict = coalesce("fit.verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
    scored_urls = look_up(
        urls_with_rule, scored_hosts, ["host"], ["page_id", "path"], size="pages"
    )
    return scored_urls.select(
        "page_id", "host", "path", "fit.rule", verdict.alias("verdict"), TRUST, DISTRUST
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    host, path = col("host"), col("path")
    matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _select_seed_hosts(hosts: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    pattern = "|".join(map(re.escape, blocked_words))
    has_blocked_word = (
        col("host").rlike(rf"(?<![a-z])(?:{pattern})(?![a-z])")
        if blocked_words
        else lit(False)
    )
    signal = when(has_blocked_word | expr(f"2 * {BLOCK} > pages"), DISTRUST).when(
        expr(f"2 * {ALLOW} > pages"), TRUST
    )
    return hosts.select("host", signal.alias("signal")).where("signal IS NOT NULL")
