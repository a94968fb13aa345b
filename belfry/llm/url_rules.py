"""URL filtering with a short manual allow/block list and association rules mined from labels.

FP-growth finds frequent itemsets of URL tokens among labelled URLs. Itemsets that predict a verdict
with high confidence become rules, which classify the URLs that the list does not cover.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from belfry.llm.texts import pack_row, unpack_row
from belfry.operators.joins import skew_safe_lookup
from belfry.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

# Tokens contain a colon and verdicts do not, so they cannot collide within a basket.
_VERDICTS = (ALLOW, BLOCK)
_URL_PARTS = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


class ListedRule(NamedTuple):
    """A verdict for URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    Attributes:
        min_support: Minimum fraction of distinct labelled URLs with a rule's tokens and verdict.
        min_urls: Minimum support as an absolute count, which matters when there are few labels.
        min_confidence: Minimum fraction of labelled URLs with the tokens that have the verdict.
        max_itemsets: Maximum number of frequent itemsets per task before mining fails. The count
            doubles with every token common to most URLs of both verdicts, which makes exact mining
            intractable. Itemsets are never dropped to stay under this limit.
    """

    min_support: float = 0.01
    min_urls: int = 5
    min_confidence: float = 0.95
    max_itemsets: int = 2_000_000


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    labels: DataFrame | None = None,
    mining: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Classify each `url`, adding `host`, `path`, listed `rule`, `verdict` and the best mined rule.

    The longest matching listed rule takes precedence, with ties resolved to block. Otherwise the
    `mined_rule` with the highest `confidence` applies, and unmatched URLs are allowed. Rules are
    mined from `labels` (`url`, `verdict`), or by default from the pages that match a listed rule.

    A URL that is null or has no `://` gets an empty host and path, and is allowed. URLs are never
    truncated; see `MiningConfig.max_itemsets`. All rows are preserved, including duplicates, and
    empty input gives empty output. Other columns pass through unless an output has the same name.
    """
    url = coalesce("url", lit(""))
    parsed = pages.select(
        pack_row(),
        url.alias("url"),
        _extract_host(url).alias("host"),
        regexp_extract(url, _URL_PARTS, 2).alias("path"),
    ).withColumn("listed", _longest_matching_rule(listed_rules))
    if labels is None:
        labels = parsed.select("url", "listed.verdict")
    matches = match_rules(parsed, mine_rules(labels, mining))
    classified = skew_safe_lookup(parsed, matches, ["url"]).withColumns(
        {
            "rule": col("listed.rule"),
            "verdict": coalesce("listed.verdict", "verdict", lit(ALLOW)),
        }
    )
    return unpack_row(
        classified, "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def mine_rules(labels: DataFrame, mining: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine association rules from rows of `url` and `verdict`.

    Each rule has sorted `tokens`, `verdict`, `confidence`, `support` and `key`, its rarest token.
    A rule is pruned if removing one token gives a rule that is at least as confident. Labels are
    deduplicated, and verdicts other than allow and block are ignored.

    All tokens of all URLs are considered. The number of itemsets doubles with each token in a
    basket, so two kinds that could only yield redundant rules are skipped: those that extend a
    token seen with only one verdict, and those with two tokens from an identical set of URLs.
    """
    labelled = (
        labels.select("url", "verdict")
        .filter(col("verdict").isin(*_VERDICTS))
        .distinct()
    )
    labelled, metrics = materialize_with_metrics(
        labelled.dropna(), "url-labels", urls=count("*")
    )
    min_count = max(mining.min_urls, mining.min_support * metrics["urls"], 1)
    if metrics["urls"] < min_count:
        columns = (
            "tokens array<string>, verdict string, confidence double, support double"
        )
        return labels.sparkSession.createDataFrame([], f"{columns}, key string")

    url_tokens = labelled.withColumn("token", explode_outer(tokenize_url(col("url"))))
    items = materialize(_find_frequent_items(url_tokens, min_count), "url-items")
    has_single_verdict = col("blocked").isin(0, col("urls"))
    exact_rules = items.filter(has_single_verdict).select(
        array("item").alias("tokens"),
        when(col("blocked") > 0, BLOCK).otherwise(ALLOW).alias("verdict"),
        lit(1.0).alias("confidence"),
        (col("urls") / metrics["urls"]).alias("support"),
    )
    ambiguous_tokens = items.filter(~has_single_verdict).select(
        "item", explode("members.token").alias("token")
    )
    baskets = (
        skew_safe_lookup(url_tokens, ambiguous_tokens, ["token"])
        .groupBy("url", "verdict")
        .agg(array_append(collect_set("item"), col("verdict")).alias("items"))
    )
    baskets = materialize(baskets.select("items"), "url-baskets")
    rules = _mine_confident_rules(baskets, metrics["urls"], min_count, mining)
    rules = _drop_redundant_rules(materialize(rules, "mined"))
    return materialize(
        _expand_item_rules(rules.unionByName(exact_rules), items), "url-rules"
    )


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best `mined_rule`, its `verdict` and `confidence` for each distinct matched `url`.

    The rules form an inverted index keyed by each rule's rarest token, so a URL is only tested
    against the few rules keyed by its tokens. Ties prefer higher support, then a block verdict.
    """
    urls = pages.select("url").distinct().withColumn("own", tokenize_url(col("url")))
    probes = urls.withColumn("key", explode("own"))
    matches = skew_safe_lookup(probes, rules, ["key"], "inner").filter(
        size(array_except("tokens", "own")) == 0
    )
    best_rule = F.max(struct("confidence", "support", "verdict", "tokens")).alias(
        "best"
    )
    return (
        matches.groupBy("url")
        .agg(best_rule)
        .select(
            "url",
            array_join("best.tokens", " ").alias("mined_rule"),
            "best.verdict",
            "best.confidence",
        )
    )


def tokenize_url(url: Column) -> Column:
    """Split a URL into distinct lowercase tokens, prefixed with `host:`, `path:` or `query:`."""

    def tokenize_part(part: str, group: int) -> Column:
        text = lower(regexp_extract(url, _URL_PARTS, group))
        words = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def _extract_host(url: Column) -> Column:
    host = regexp_extract(url, _URL_PARTS, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _longest_matching_rule(listed_rules: Sequence[ListedRule]) -> Column:
    """Return `rule` and `verdict` of the longest listed rule matching the row's host and path."""
    if any(rule.verdict not in _VERDICTS for rule in listed_rules):
        raise ValueError(f"a rule's verdict must be one of {_VERDICTS}")
    dotted_host = concat(lit("."), "host")
    matches = (
        when(
            dotted_host.endswith(f".{host}") & col("path").startswith(path),
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            listed_rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _find_frequent_items(url_tokens: DataFrame, min_count: float) -> DataFrame:
    """Group frequent tokens that occur in the same labelled URLs as the `members` of one `item`.

    URL sets are compared by their size (`urls`), their `blocked` count and a 128-bit digest.
    """
    digest_parts = (bit_xor(xxhash64(lit(salt), "url", "verdict")) for salt in range(2))
    token_stats = (
        url_tokens.dropna(subset="token")
        .groupBy("token")
        .agg(
            count("*").alias("urls"),
            count_if(col("verdict") == BLOCK).alias("blocked"),
            array(*digest_parts).alias("digest"),
        )
    )
    return (
        token_stats.filter(col("urls") >= min_count)
        .groupBy("urls", "blocked", "digest")
        .agg(
            F.min("token").alias("item"),
            collect_list(struct("urls", "token")).alias("members"),
        )
    )


def _mine_confident_rules(
    baskets: DataFrame, num_urls: int, min_count: float, mining: MiningConfig
) -> DataFrame:
    """The frequent combinations that predict a verdict. Rules about tokens are never formed."""
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fp_growth = FPGrowth(
        minSupport=(min_count - 1e-6) / num_urls, numPartitions=num_partitions
    )
    # The lower 33 bits of this ID are the row index within the partition.
    row_index = monotonically_increasing_id() % (1 << 33)
    limit_error = raise_error(
        f"over {mining.max_itemsets} frequent combinations of URL tokens in one task:"
        " raise min_support or max_itemsets, or strip the parameters that nearly all URLs have"
    )
    verdicts = lit(list(_VERDICTS))
    itemsets = fp_growth.fit(baskets).freqItemsets.select(
        sort_array(array_except("items", verdicts)).alias("tokens"),
        get(array_intersect("items", verdicts), 0).alias("verdict"),
        when(row_index < mining.max_itemsets, col("freq"))
        .otherwise(limit_error)
        .alias("n"),
    )
    verdict_counts = (
        F.max(when(col("verdict") == v, col("n"))).alias(v) for v in _VERDICTS
    )
    return (
        itemsets.groupBy("tokens")
        .agg(F.max("n").alias("either"), *verdict_counts)
        .unpivot(["tokens", "either"], _VERDICTS, "verdict", "n")
        .selectExpr(
            "tokens",
            "verdict",
            "n / either as confidence",
            f"n / {num_urls} as support",
        )
        .filter((size("tokens") > 0) & (col("confidence") >= mining.min_confidence))
    )


def _expand_item_rules(rules: DataFrame, items: DataFrame) -> DataFrame:
    """Expand each rule into the Cartesian product of its items' member tokens, and add `key`."""
    rule_members, metrics = materialize_with_metrics(
        skew_safe_lookup(rules.withColumn("item", explode("tokens")), items, ["item"])
        .groupBy(rules.columns)
        .agg(collect_list("members").alias("choices")),
        "url-choices",
        longest=F.max(size("choices")),
    )
    member_columns = [f"member{index}" for index in range(metrics["longest"] or 1)]
    for index, name in enumerate(member_columns):
        rule_members = rule_members.withColumn(
            name, explode_outer(get("choices", index))
        )
    selected_members = array_compact(array(*member_columns))
    return rule_members.select(
        sort_array(selected_members.token).alias("tokens"),
        "verdict",
        "confidence",
        "support",
        array_min(selected_members).token.alias("key"),
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    token_subsets = transform("tokens", lambda token: array_remove("tokens", token))
    general_rules = rules.select(
        col("tokens").alias("shorter"), "verdict", col("confidence").alias("without")
    )
    redundant = (
        rules.withColumn("shorter", explode(token_subsets))
        .join(general_rules, ["shorter", "verdict"])
        .filter("without >= confidence")
    )
    return rules.join(
        redundant.select("tokens", "verdict"), ["tokens", "verdict"], "anti"
    )
