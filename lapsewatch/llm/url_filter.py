"""URL filtering with site rules and association rules mined from labelled URLs.

Hand-written site rules take precedence. For URLs that match none of them, FP-growth finds the
token combinations that reliably predict a verdict. The mined rules are stored in an inverted index
keyed by their rarest token, so each URL is checked only against rules it is likely to match.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    isnull,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from lapsewatch.llm.corpus import settle
from lapsewatch.operators.joins import lookup
from lapsewatch.sources.literals import create_dataframe

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


class SiteRule(NamedTuple):
    """A verdict for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


class TokenRule(NamedTuple):
    """A mined rule for URLs containing all of ``tokens`` (ordered rarest first) and ``context``."""

    tokens: tuple[str, ...]
    verdict: str
    confidence: float
    support: float
    context: tuple[str, ...] = ()


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds for association rule mining.

    A rule has at most ``max_rule_tokens`` tokens. It must correctly classify ``min_confidence`` of
    the labelled URLs it matches, ``min_support`` of all labelled URLs, and at least ``min_urls``.
    The number of frequent tokens and rules therefore depends on URL length, not on dataset size.

    URLs with at least ``wordy_from`` frequent tokens are mined separately, with identical results.
    """

    min_support: float = 0.01
    min_urls: int = 5
    min_confidence: float = 0.9
    max_rule_tokens: int = 3
    wordy_from: int = 13


def extract_host(url: Column) -> Column:
    """Return the text between the first ``://`` and the path, with ASCII letters lowercased."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the URL path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return distinct host, path and query tokens, prefixed by component. Numbers normalize to 0."""

    def tokenize_part(prefix: str, group_idx: int) -> Column:
        text = regexp_replace(lower(_extract_url_part(url, group_idx)), r"\d+", "0")
        words = regexp_extract_all(text, lit(r"[\p{L}0]+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def apply_site_rules(pages: DataFrame, rules: Sequence[SiteRule]) -> DataFrame:
    """Apply the longest matching site rule to each page, breaking ties by list order.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``. The last two are null
    if no rule matches.
    """
    url = col("url").cast("string")
    host = col("host")
    path = col("path")
    parsed = pages.select(
        "page_id", url, extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    outcomes = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    outcome = coalesce(*outcomes, lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": outcome[0], "verdict": outcome[1]})


def mine_rules(
    labelled_urls: DataFrame, settings: MiningSettings = MiningSettings()
) -> list[TokenRule]:
    """Mine association rules that predict ``verdict`` from ``url``, in order of precedence.

    Rules are sorted by confidence, then ``allow`` before ``block``, then by support. A rule is
    pruned if a subset of its tokens has at least the same confidence. Tokens that always co-occur
    are represented by the first one. A block rule also requires its ``context``, the tokens shared
    by all its labelled URLs, so labels for one section of a site do not block unlabelled sections.

    Rows without a verdict are ignored. Returns no rules if all labels are the same.
    """
    valid_urls = labelled_urls.filter(col("verdict").isin(ALLOW, BLOCK))
    examples = settle(
        valid_urls.select(tokenize_url(col("url")).alias("tokens"), "verdict")
    )
    block_rate_expr = avg((col("verdict") == BLOCK).cast("int"))
    n_urls, block_rate = examples.agg(count("*"), block_rate_expr).first()
    min_count = max(math.ceil(settings.min_support * n_urls), settings.min_urls)
    if n_urls < min_count or block_rate in (None, 0, 1):
        return []

    frequent_tokens, representatives = _find_frequent_tokens(examples, min_count)
    baskets = examples.select(
        array_append(_filter_to_vocabulary(representatives), col("verdict")).alias(
            "tokens"
        )
    )
    candidates = (
        _find_frequent_itemsets(baskets, min_count, settings)
        .select(
            _filter_to_vocabulary(representatives).alias("needs"),
            explode(_filter_to_vocabulary([ALLOW, BLOCK])).alias("outcome"),
        )
        .filter(F.size("needs").between(1, settings.max_rule_tokens))
        .distinct()
    )
    basket_counts = settle(
        examples.groupBy(
            _filter_to_vocabulary(frequent_tokens).alias("tokens"), "verdict"
        ).count()
    )
    n_correct = F.sum(when(col("verdict") == col("outcome"), col("count")))
    confident_rules = (
        _join_matching_rules(basket_counts, candidates)
        .filter("matches")
        .groupBy("needs", "outcome")
        .agg((n_correct / F.sum("count")).alias("confidence"), n_correct.alias("right"))
        .filter(
            (col("confidence") >= settings.min_confidence) & (col("right") >= min_count)
        )
    )
    rules = [
        TokenRule(tuple(row.needs), row.outcome, row.confidence, row.right / n_urls)
        for row in confident_rules.collect()
    ]
    return sorted(
        _add_rule_context(_prune_redundant_rules(rules, block_rate), basket_counts),
        key=lambda rule: (-rule.confidence, rule.verdict, -rule.support, rule.tokens),
    )


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], token_rules: Sequence[TokenRule]
) -> DataFrame:
    """Classify each page by site rule, then by first matching token rule, defaulting to ``allow``.

    Returns the columns of ``apply_site_rules`` plus ``mined_rule`` and ``confidence``, which are set
    when a token rule applies. A URL that is null or lacks ``://`` has an empty host and path, and is
    allowed. A null ``page_id`` is a valid id, duplicate rows count once, and extra columns are
    ignored. Long URLs are not truncated, and empty input produces empty output.
    """
    site_results = apply_site_rules(pages, site_rules)
    vocabulary = sorted(
        {token for rule in token_rules for token in rule.tokens + rule.context}
    )
    tokenized = site_results.withColumn(
        "tokens", when(isnull("rule"), tokenize_url(col("url")))
    )
    rules = _build_rule_table(pages.sparkSession, token_rules)
    rule_rank = when(col("matches"), col("place"))
    return (
        _join_matching_rules(
            tokenized.withColumn("tokens", _filter_to_vocabulary(vocabulary)), rules
        )
        .groupBy(*site_results.columns)
        .agg(min_by(struct("needs", "outcome", "confidence"), rule_rank).alias("mined"))
        .select(
            *site_results.columns[:-1],
            coalesce("verdict", "mined.outcome", lit(ALLOW)).alias("verdict"),
            array_join("mined.needs", " ").alias("mined_rule"),
            "mined.confidence",
        )
    )


def _find_frequent_tokens(
    examples: DataFrame, min_count: int
) -> tuple[list[str], list[str]]:
    """Return the tokens in at least ``min_count`` URLs, rarest first, and their representatives.

    Tokens that occur in exactly the same URLs are represented by the first one.
    """
    url_hash = xxhash64("tokens").cast("decimal(28,0)")
    token_stats = sorted(
        examples.withColumn("url_hash", url_hash)
        .select(explode("tokens").alias("token"), "url_hash")
        .groupBy("token")
        .agg(count("*").alias("urls"), F.sum("url_hash").alias("checksum"))
        .filter(col("urls") >= min_count)
        .collect(),
        key=lambda row: (row.urls, row.token),
    )
    representatives = {}
    for row in token_stats:
        representatives.setdefault((row.urls, row.checksum), row.token)
    return [row.token for row in token_stats], list(representatives.values())


def _find_frequent_itemsets(
    baskets: DataFrame, min_count: int, settings: MiningSettings
) -> DataFrame:
    """Return a superset of the rule-sized itemsets that occur in at least ``min_count`` baskets.

    FP-growth cannot limit itemset size and would enumerate every subset of a frequent long basket.
    Long baskets use PrefixSpan instead, a pattern-growth algorithm with a maximum pattern length.
    """
    is_long = F.size("tokens") > settings.wordy_from
    n_long, n_short = baskets.agg(count_if(is_long), count_if(~is_long)).first()
    # An itemset below both thresholds cannot reach min_count overall.
    min_long_count = min(n_long + 1, math.ceil(min_count / 2))
    min_short_count = min_count + 1 - min_long_count

    itemset_dfs = []
    if n_short >= min_short_count:
        miner = FPGrowth(
            itemsCol="tokens", minSupport=(min_short_count - 0.5) / n_short
        )
        itemset_dfs.append(
            miner.fit(baskets.filter(~is_long)).freqItemsets.select("items")
        )
    if n_long >= min_long_count:
        max_length = settings.max_rule_tokens + 1
        miner = PrefixSpan(
            minSupport=(min_long_count - 0.5) / n_long, maxPatternLength=max_length
        )
        sequences = baskets.filter(is_long).select(array("tokens").alias("sequence"))
        itemset_dfs.append(
            miner.findFrequentSequentialPatterns(sequences).select(flatten("sequence"))
        )
    return reduce(DataFrame.union, itemset_dfs).toDF("tokens")


def _add_rule_context(
    rules: Sequence[TokenRule], basket_counts: DataFrame
) -> list[TokenRule]:
    """Set each block rule's ``context`` to the other tokens shared by all URLs it matches."""
    match_count = F.max("count").over(Window.partitionBy("place"))
    contexts = dict(
        _join_matching_rules(
            basket_counts, _build_rule_table(basket_counts.sparkSession, rules)
        )
        .filter(col("matches") & (col("outcome") == BLOCK))
        .select("place", explode("tokens").alias("token"))
        .groupBy("place", "token")
        .count()
        .withColumn("shared", when(col("count") == match_count, col("token")))
        .groupBy("place")
        .agg(collect_list("shared"))
        .collect()
    )
    return [
        rule._replace(
            context=tuple(sorted({*contexts.get(rule_idx, ())} - {*rule.tokens}))
        )
        for rule_idx, rule in enumerate(rules)
    ]


def _build_rule_table(spark: SparkSession, rules: Sequence[TokenRule]) -> DataFrame:
    rows = [
        (rule_idx, rule.tokens + rule.context, rule.verdict, float(rule.confidence))
        for rule_idx, rule in enumerate(rules)
    ]
    schema = "place int, needs array<string>, outcome string, confidence double"
    return create_dataframe(spark, rows, schema)


def _join_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join URL ``tokens`` to an inverted index of the rules, keyed by the first token in ``needs``.

    Every URL is returned at least once and paired with all matching rules, flagged by ``matches``.
    """
    index = rules.withColumn("token", col("needs")[0])
    candidates = lookup(
        urls.withColumn("token", explode_outer("tokens")), index, ["token"]
    )
    return candidates.withColumn(
        "matches", array_size(array_except("needs", "tokens")) == 0
    )


def _filter_to_vocabulary(vocabulary: Iterable[str]) -> Column:
    """Return the ``tokens`` that are in ``vocabulary``, in vocabulary order."""
    return array_intersect(split(lit(" ".join(vocabulary)), " "), "tokens")


def _extract_url_part(url: Column, group_idx: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group_idx), lit(""))


def _prune_redundant_rules(
    rules: Sequence[TokenRule], block_rate: float
) -> list[TokenRule]:
    """Keep rules whose confidence exceeds the base rate and that of every proper token subset."""
    confidence = {(rule.tokens, rule.verdict): rule.confidence for rule in rules}
    confidence |= {((), BLOCK): block_rate, ((), ALLOW): 1 - block_rate}

    def improves_confidence(rule: TokenRule) -> bool:
        sizes = range(len(rule.tokens))
        subsets = (
            subset for size in sizes for subset in combinations(rule.tokens, size)
        )
        max_subset_confidence = max(
            confidence.get((subset, rule.verdict), 0) for subset in subsets
        )
        return rule.confidence > max_subset_confidence + 1e-9

    return list(filter(improves_confidence, rules))
