"""URL filtering with a curated allow/block list and mined association rules (Liu et al., 1998).

FP-growth finds frequent token itemsets among URLs labelled bad. An itemset becomes a rule if it
meets the support and confidence thresholds and none of its subsets is already a rule. Rules are
matched through an inverted index: each is keyed by its rarest token, and only URLs containing that
token are tested. The curated list takes precedence over mined rules.

The mined rules and the curated list can be any size: each is broadcast if it is small enough, and
otherwise uses a salted join to handle skew from common tokens and domains.
"""

import string
from collections.abc import Iterator
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stumpline.llm.frames import (
    column,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from stumpline.operators.skew import salted_join
from stumpline.session import get_fixed_partition_count
from stumpline.sources.workspace import write_scratch

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_BROADCAST_BYTES, _BYTES_PER_ITEM = 2**24, 32


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _ascii_lower(F.regexp_extract(url, _URL_PARTS_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def url_tokens(url: Column) -> Column:
    """Extract distinct alphabetic tokens, each prefixed with its URL part, e.g. ``host:shop``."""

    def tokenize_part(name: str, group_idx: int) -> Column:
        part = F.lower(F.regexp_extract(url, _URL_PARTS_PATTERN, group_idx))
        words = F.regexp_extract_all(part, F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def _matches(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every materialized rule whose ``items`` are a subset of its ``tokens``."""
    postings = df.withColumn("anchor", F.explode_outer("tokens"))
    rule_bytes = F.octet_length(F.array_join("items", "")) + _BYTES_PER_ITEM * F.size(
        "items"
    )
    if (rules.agg(F.sum(rule_bytes)).first()[0] or 0) <= _BROADCAST_BYTES:
        candidates = postings.join(F.broadcast(rules), "anchor")
    else:
        candidates = salted_join(postings, rules, ["anchor"])
    return candidates.filter(
        F.forall("items", lambda item: F.array_contains("tokens", item))
    )


def _label_counts() -> list[Column]:
    return [F.count_if("is_bad").alias("support"), F.count("*").alias("labelled")]


def _build_baskets(
    bad_urls: DataFrame, frequent_tokens: DataFrame, is_confident: Column
) -> DataFrame:
    """Collect each bad URL's frequent tokens into a basket of ``items``.

    A token that meets the confidence threshold on its own cannot be part of a longer rule, so it
    goes into a separate single-item basket.
    """
    postings = bad_urls.select(
        F.md5("url").alias("basket"), F.explode("tokens").alias("token")
    )
    tokens = salted_join(postings, frequent_tokens, ["token"])
    baskets = tokens.groupBy("basket", F.when(is_confident, F.col("token")))
    return baskets.agg(F.collect_set("token").alias("items")).select("items")


def _grow_itemsets(
    urls: DataFrame, token_counts: DataFrame, is_supported: Column, is_confident: Column
) -> Iterator[DataFrame]:
    """Yield high-confidence itemsets of the given tokens, extending them one token at a time.

    An itemset is not extended once it meets the confidence threshold, or if its last token did not
    reduce the number of matching URLs. In both cases any longer rule would be redundant with one of
    its subsets, so even hundreds of tokens that always co-occur are pruned after one iteration.
    """
    frontier = token_counts.selectExpr(
        "array(token) AS items", "token AS anchor", "labelled AS before"
    )
    while not frontier.isEmpty():
        next_tokens = F.filter(
            "tokens", lambda token: token > F.element_at("items", -1)
        )
        extended = (
            _matches(urls, frontier)
            .select(
                "items",
                "anchor",
                "before",
                "is_bad",
                F.explode(next_tokens).alias("token"),
            )
            .groupBy("items", "anchor", "before", "token")
            .agg(*_label_counts())
            .filter(is_supported & (F.col("labelled") < F.col("before")))
            .join(token_counts, "token", "semi")
            .withColumn("items", F.array_append("items", F.col("token")))
        )
        extended = write_scratch(extended, "url-grown-itemsets")
        yield extended.filter(is_confident).select("items")
        frontier = extended.filter(~is_confident).selectExpr(
            "items", "anchor", "labelled AS before"
        )


def _with_anchor_item(itemsets: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Return each itemset with its ``anchor``, the item found in the fewest labelled URLs."""
    exploded = itemsets.selectExpr(
        "sort_array(items) AS items", "explode(items) AS token"
    )
    rarest_token = F.min_by("token", F.struct("labelled", "token")).alias("anchor")
    return exploded.join(frequent_tokens, "token").groupBy("items").agg(rarest_token)


def mine_block_rules(
    labelled_urls: DataFrame,
    url_col: str = "url",
    label_col: str = "is_bad",
    min_support: float = 0.005,
    min_urls: int = 3,
    min_confidence: float = 0.9,
    basket_size: int = 8,
) -> DataFrame:
    """Mine and materialize rules: ``items``, ``anchor``, ``support`` (bad URLs), ``confidence``.

    Every rule must match at least ``min_urls`` bad URLs. Single-token rules need no further
    support, so a small bad host keeps its rule in a large input; multi-token rules must also match
    a ``min_support`` fraction of all bad URLs. A basket of n tokens has 2 ** n subsets, so FP-growth
    only handles baskets of up to ``basket_size`` tokens, and larger ones are mined level by level.
    The resulting rules do not depend on ``basket_size``.

    Rows with a null label are dropped, a null URL has no tokens, and duplicate rows count once.
    Other columns are ignored. Input without bad URLs produces no rules.
    """
    label = column(label_col).cast("boolean").alias("is_bad")
    urls = (
        labelled_urls.select(sanitize_text(url_col).alias("url"), label)
        .dropna()
        .distinct()
    )
    # URLs are small but expensive to match, so size-based partitioning would create too few tasks.
    urls = urls.repartition(get_fixed_partition_count(urls.sparkSession), "url")
    urls = write_scratch(
        urls.withColumn("tokens", url_tokens(F.col("url"))), "labelled-urls"
    )
    bad_urls = urls.filter("is_bad")
    min_count = max(min_support * bad_urls.count(), min_urls)
    confidence = F.col("support") / F.col("labelled")
    is_supported = F.col("support") >= min_count
    is_confident = confidence >= min_confidence

    by_token = urls.select("is_bad", F.explode("tokens").alias("token")).groupBy(
        "token"
    )
    is_single_token_rule = is_confident & (F.col("support") >= min_urls)
    token_counts = by_token.agg(*_label_counts()).filter(
        is_supported | is_single_token_rule
    )
    token_counts = write_scratch(token_counts, "url-tokens")
    frequent_tokens = token_counts.filter(is_supported)
    baskets = write_scratch(
        _build_baskets(bad_urls, frequent_tokens, is_confident), "url-baskets"
    )
    is_large = F.size("items") > max(basket_size, 1)
    small_baskets = baskets.filter(~is_large)
    # FP-growth rounds up when converting minSupport to a count, so lower the threshold by 0.5.
    fp_growth = FPGrowth(
        minSupport=max(min_count - 0.5, 0) / max(small_baskets.count(), min_count)
    )
    itemsets = [fp_growth.fit(small_baskets).freqItemsets.select("items")]
    large_basket_tokens = (
        baskets.filter(is_large).select(F.explode("items").alias("token")).distinct()
    )
    large_basket_tokens = write_scratch(
        frequent_tokens.join(large_basket_tokens, "token", "semi"), "url-crowded-tokens"
    )
    itemsets += _grow_itemsets(urls, large_basket_tokens, is_supported, is_confident)
    candidates = write_scratch(
        _with_anchor_item(reduce(DataFrame.union, itemsets), frequent_tokens),
        "url-itemsets",
    )

    rules = write_scratch(
        _matches(urls, candidates)
        .groupBy("items", "anchor")
        .agg(*_label_counts())
        .filter(is_supported & is_confident)
        .select("items", "anchor", "support", confidence.alias("confidence")),
        "url-rule-candidates",
    )
    subsets = _matches(rules.select(F.col("items").alias("tokens")), rules)
    redundant = subsets.filter(F.size("items") < F.size("tokens")).selectExpr(
        "tokens AS items"
    )
    rare_rules = token_counts.filter(~is_supported).select(
        F.array("token").alias("items"),
        F.col("token").alias("anchor"),
        "support",
        confidence.alias("confidence"),
    )
    return write_scratch(
        rules.join(redundant, "items", "anti").unionByName(rare_rules), "url-rules"
    )


def _join_list_entries(urls: DataFrame, curated_rules: DataFrame) -> DataFrame:
    """Join each URL to every curated rule that matches its domain and path prefix."""
    entries = curated_rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        _ascii_lower(F.col("host")).alias("domain"),
        sanitize_text("path").alias("prefix"),
        "verdict",
    )
    max_labels = entries.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0]
    labels = F.col("labels")
    domains = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(max_labels or 1, 1)))),
        lambda count: F.array_join(F.slice(labels, -count, count), "."),
    )
    hosts = urls.select("url", F.split(url_host(F.col("url")), r"\.").alias("labels"))
    url_domains = hosts.select("url", F.explode(domains).alias("domain"))
    domain_matches = salted_join(url_domains, entries, ["domain"])
    return domain_matches.filter(url_path(F.col("url")).startswith(F.col("prefix")))


def classify_urls(
    pages: DataFrame,
    curated_rules: DataFrame,
    mined_rules: DataFrame,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and its ``confidence``.

    An entry in ``curated_rules`` (``verdict, host, path``) matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest match is reported as ``rule`` and sets the
    verdict; ties go to the longer host, then to blocking. Any other URL is blocked if it matches
    one of ``mined_rules``. ``mined_rule`` reports the best match by confidence, then support, even
    if a curated rule overrides it.

    A URL that is null or has no ``://`` has an empty host and path and is allowed. Long URLs are
    not truncated. Entries with a null host or an unknown verdict are ignored, and a null path is
    treated as empty. All rows are preserved, existing columns with the six output names are
    overwritten, and empty input returns no rows.
    """
    urls = write_scratch(
        pages.select(sanitize_text(url_col).alias("url")).distinct(), "distinct-urls"
    )
    rule = F.concat("domain", "prefix")
    curated_matches = _join_list_entries(urls, curated_rules).select(
        "url",
        F.struct(
            F.length(rule), F.length("domain"), "verdict", rule.alias("rule")
        ).alias("entry"),
    )
    mined_matches = _matches(
        urls.withColumn("tokens", url_tokens(F.col("url"))), mined_rules
    ).select("url", F.struct("confidence", "support", "items").alias("match"))
    join_key = temp_column_name()
    best_col = temp_column_name()
    best_matches = (
        curated_matches.unionByName(mined_matches, allowMissingColumns=True)
        .groupBy(F.col("url").alias(join_key))
        .agg(
            F.struct(
                F.max("entry").alias("entry"), F.max("match").alias("match")
            ).alias(best_col)
        )
    )
    keyed_pages = pages.withColumn(join_key, sanitize_text(url_col))
    joined = salted_join(
        keyed_pages, best_matches.hint("rebalance"), [join_key], "left"
    )
    curated_match = F.col(best_col)["entry"]
    mined_match = F.col(best_col)["match"]
    mined_verdict = F.when(mined_match.isNull(), ALLOW).otherwise(BLOCK)
    result = F.struct(
        url_host(F.col(join_key)).alias("host"),
        url_path(F.col(join_key)).alias("path"),
        curated_match["rule"].alias("rule"),
        F.coalesce(curated_match["verdict"], mined_verdict).alias("verdict"),
        F.array_join(mined_match["items"], " & ").alias("mined_rule"),
        mined_match["confidence"].alias("confidence"),
    )
    return with_struct_fields(joined, result).drop(join_key, best_col)
