"""Conversation threading for messages that quote one another, such as emails and forum posts.

Each message is parsed into its original text and its quotations at each ``>`` depth. Both are split
into sentences, normalised and hashed, so matching is robust to rewrapping and trimming. For each
quoted sentence, the latest earlier message containing it as original text is a candidate parent.
A message's parent is the one that matches the most characters of its shallowest quotation.
Traversing these reply edges gives each message its turn number.

Millions of messages may share a sentence, so candidates come from an as-of join run in balanced
blocks, and older sources of a sentence are searched only while they could beat the best match.
Nested quotations grow quadratically with thread length, so they are matched only for messages whose
shallowest quotation yields no parent. Edges are traversed by pointer jumping, in a logarithmic
number of salted joins.
"""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from stumpline.llm.arrays import rebatch_by_bytes
from stumpline.llm.frames import column, let, sanitize_text, with_struct_fields
from stumpline.operators.ordered import LastNonNull, RunningSum, with_running
from stumpline.operators.skew import salted_join
from stumpline.sources.workspace import write_scratch

_QUOTE_PREFIX_PATTERN = re.compile(r"[ \t>]*")
# Matches the end of an attribution line ("... wrote:") in English, German, French or Spanish.
_ATTRIBUTION_PATTERN = re.compile(
    r"\b(?:wrote|writes|schrieb [^:]{1,80}|a écrit|escribió) ?:\Z"
)
_SENTENCE_END_PATTERN = re.compile(r"[.!?]\s")
_NON_WORD_PATTERN = re.compile(r"\W+")
_PARSED_MESSAGE_SCHEMA = "text string, passages array<struct<hash: long, depth: int, chars: int, level: int>>"
_QUOTATION_KEY = ["node", "depth", "level"]
# The number of older sources searched per sentence grows by this factor on each iteration.
_SEARCH_GROWTH_FACTOR = 32


def _parse_quote_levels(text: str) -> list[tuple[int, str, str]]:
    """Return each line's quote depth, content and raw text, skipping attribution lines."""
    lines, next_depth = [], 0
    for raw in reversed(text.split("\n")):
        prefix = _QUOTE_PREFIX_PATTERN.match(raw).group()
        depth = prefix.count(">")
        content = raw[len(prefix) :].strip()
        if not (next_depth > depth and _ATTRIBUTION_PATTERN.search(content)):
            lines.append((depth, content, raw))
        if content:
            next_depth = depth
    return lines[::-1]


def parse_message(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """Parse a message into its unquoted text and its passages.

    Each passage is a tuple of hash, quote depth, character count and total characters at that depth.
    """
    lines = _parse_quote_levels(text)
    chars_by_passage = Counter()
    chars_by_depth = Counter()
    for (depth, _), paragraph in groupby(
        lines, key=lambda line: (line[0], not line[1])
    ):
        unwrapped = " ".join(content for _, content, _ in paragraph).casefold()
        for sentence in _SENTENCE_END_PATTERN.split(unwrapped):
            if normalized := _NON_WORD_PATTERN.sub("", sentence.replace(" ", "")):
                chars_by_passage[
                    xxh3_64_intdigest(normalized.encode()) >> 1, depth
                ] += len(normalized)
                chars_by_depth[depth] += len(normalized)
    unquoted_blocks = (
        "\n".join(raw for _, _, raw in block).strip("\r\n")
        for is_quoted, block in groupby(lines, key=lambda line: line[0] > 0)
        if not is_quoted
    )
    unquoted_text = "\n\n".join(block for block in unquoted_blocks if block.strip())
    return unquoted_text, [
        (*key, chars, chars_by_depth[key[1]]) for key, chars in chars_by_passage.items()
    ]


def _parse_message(text: Column) -> Column:
    schema = StructType.fromDDL(_PARSED_MESSAGE_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def quote_levels(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_bytes(batches):
            yield pa.array(map(parse_message, texts.to_pylist()), arrow_type)

    return quote_levels(text)


def _group_passages_by_kind(passages: Column) -> Column:
    """Split passages into ``own`` (unquoted), ``direct`` (shallowest quotes) and ``nested``."""

    def split_by_depth(min_depth: Column) -> Column:
        return F.struct(
            F.filter(passages, lambda passage: passage["depth"] == 0).alias("own"),
            F.filter(passages, lambda passage: passage["depth"] == min_depth).alias(
                "direct"
            ),
            F.filter(passages, lambda passage: passage["depth"] > min_depth).alias(
                "nested"
            ),
        )

    return let(F.array_min(F.array_remove(passages["depth"], 0)), split_by_depth)


def _explode_passages(parsed: DataFrame, nodes: DataFrame, *kinds: str) -> DataFrame:
    """Explode the given kinds of passages for ``nodes``, including the scope in each hash."""
    passages = parsed.join(nodes, "row").select(
        "node", "scope", F.inline(F.concat(*kinds))
    )
    return passages.withColumn("hash", F.xxhash64("scope", "hash")).drop("scope")


def _find_best_sources(
    quoted: DataFrame, sources: DataFrame, min_share: float
) -> DataFrame:
    """Find the ``best`` parent and matched character count of quotations that can reach ``min_share``.

    ``sources`` ranks each sentence's source messages by time; ``quoted`` has the latest earlier
    source. A parent's match is bounded by the ``reach`` of the rarest quoted sentence it contains:
    the total characters of that sentence and all more frequent ones. Each sentence's sources are
    therefore searched latest first, and pruned once this upper bound cannot beat the best match.
    """
    quoted_hashes = write_scratch(quoted.select("hash").distinct(), "contested-hashes")
    sources = write_scratch(
        salted_join(sources, quoted_hashes, ["hash"], "semi"), "writers"
    )
    frequency_window = Window.partitionBy(*_QUOTATION_KEY).orderBy(
        F.desc("rank"), "hash"
    )
    candidates = quoted.withColumn("reach", F.sum("chars").over(frequency_window))
    candidates = write_scratch(
        candidates.filter(F.col("reach") >= min_share * F.col("level")), "leads"
    )
    best, search_width = None, 1
    while True:
        pairs = candidates.select(*_QUOTATION_KEY, "parent").distinct()
        lookups = quoted.drop("parent", "rank").join(pairs, _QUOTATION_KEY)
        scored = (
            salted_join(lookups, sources.drop("rank"), ["parent", "hash"], "semi")
            .groupBy(*_QUOTATION_KEY, "parent")
            .agg(F.struct(F.sum("chars").alias("chars"), "parent").alias("best"))
            .drop("parent")
        )
        scored = scored if best is None else scored.unionByName(best)
        best = write_scratch(
            scored.groupBy(*_QUOTATION_KEY).agg(F.max("best").alias("best")), "best"
        )
        can_improve = F.struct(F.col("reach").alias("chars"), "parent") > F.col("best")
        unresolved = write_scratch(
            candidates.groupBy(*_QUOTATION_KEY, "hash", "reach")
            .agg(F.min("rank").alias("rank"), F.min("parent").alias("parent"))
            .join(best, _QUOTATION_KEY)
            .filter((F.col("rank") > 1) & can_improve)
            .drop("parent", "best"),
            "undecided",
        )
        if unresolved.isEmpty():
            return best
        search_width *= _SEARCH_GROWTH_FACTOR
        ranks = F.sequence(
            F.greatest(F.col("rank") - search_width, F.lit(1)), F.col("rank") - 1
        )
        older_candidates = unresolved.withColumn("rank", F.explode(ranks))
        candidates = write_scratch(
            salted_join(older_candidates, sources, ["hash", "rank"]), "leads"
        )


def _find_best_parents(passages: DataFrame, min_share: float) -> DataFrame:
    """Return ``node, parent`` for each message whose quotations match a source in ``passages``."""
    is_original = F.col("depth") == 0
    latest_source = LastNonNull(F.when(is_original, F.col("node")))
    rank = RunningSum(is_original.cast("long"))
    # Sort a message's quotations before its original text to prevent self-matches.
    matches = with_running(
        passages, ["hash"], ["node", F.desc("depth")], parent=latest_source, rank=rank
    )
    # If one message is the latest source of every matched sentence, it is already the best parent.
    is_ambiguous = F.min("parent") < F.max("parent")
    sentences = F.collect_list(F.struct("hash", "chars", "rank", "parent"))
    meets_min_share = F.col("best.chars") >= min_share * F.col("level")
    quotations = write_scratch(
        matches.filter(~is_original & F.col("parent").isNotNull())
        .groupBy(*_QUOTATION_KEY)
        .agg(
            F.struct(
                F.sum("chars").alias("chars"), F.max("parent").alias("parent")
            ).alias("best"),
            F.when(is_ambiguous, sentences).alias("contested"),
        )
        .filter(meets_min_share),
        "quotations",
    )
    resolved = quotations.filter(F.col("contested").isNull()).drop("contested")
    quoted = quotations.select(*_QUOTATION_KEY, F.inline("contested"))
    if not quoted.isEmpty():
        sources = matches.filter(is_original).select("hash", "rank", "parent")
        resolved = resolved.unionByName(
            _find_best_sources(quoted, sources, min_share).filter(meets_min_share)
        )
    parent = F.max_by("best.parent", -F.col("depth"))
    return resolved.groupBy("node").agg(parent.alias("parent"))


def _build_reply_edges(
    parsed: DataFrame, nodes: DataFrame, min_share: float
) -> DataFrame:
    """Return a materialised ``node, parent`` edge for each message that quotes an earlier one."""
    edges = _find_best_parents(
        _explode_passages(parsed, nodes, "own", "direct"), min_share
    )
    edges = write_scratch(edges, "replies")
    with_nested_quotes = parsed.filter(F.size("nested") > 0)
    orphans = nodes.join(edges, "node", "anti").join(with_nested_quotes, "row", "semi")
    orphans = write_scratch(orphans.select("node", "row"), "orphans")
    if orphans.isEmpty():
        return edges
    nested = write_scratch(
        _explode_passages(parsed, orphans, "nested"), "nested-passages"
    )
    nested_hashes = nested.select("hash").distinct()
    originals = salted_join(
        _explode_passages(parsed, nodes, "own"), nested_hashes, ["hash"], "semi"
    )
    fallback_edges = _find_best_parents(nested.unionByName(originals), min_share)
    return edges.union(write_scratch(fallback_edges, "replies"))


def _init_thread_state(messages: DataFrame, edges: DataFrame) -> DataFrame:
    """Initialise each message's thread state from its direct parent edge."""
    parents = messages.selectExpr("node AS parent", "message_id AS parent_id").join(
        edges.groupBy("parent").agg(F.min("node").alias("first_reply")), "parent"
    )
    enriched_edges = salted_join(edges, parents.hint("rebalance"), ["parent"])
    is_first_reply = F.col("node").eqNullSafe(F.col("first_reply"))
    return messages.join(enriched_edges, "node", "left").select(
        "node",
        "parent_id",
        F.col("parent").alias("above"),
        F.col("parent").isNotNull().cast("long").alias("turn"),
        F.col("message_id").alias("thread_id"),
        F.when(~is_first_reply, F.col("digest")).alias("conversation_id"),
    )


def _resolve_thread_roots(state: DataFrame) -> DataFrame:
    """Resolve thread roots by pointer jumping. ``above`` is a row's nearest unprocessed ancestor."""
    state = updated = write_scratch(state, "reply-steps")
    while not (unresolved := updated.filter(F.col("above").isNotNull())).isEmpty():
        ancestor_state = F.struct(
            "above", "turn", "thread_id", "conversation_id"
        ).alias("known")
        next_state = salted_join(
            unresolved,
            state.select(F.col("node").alias("above"), ancestor_state),
            ["above"],
        )
        next_state = next_state.select(
            "node",
            "parent_id",
            "known.above",
            (F.col("turn") + F.col("known.turn")).alias("turn"),
            "known.thread_id",
            F.coalesce("conversation_id", "known.conversation_id").alias(
                "conversation_id"
            ),
        )
        updated = write_scratch(next_state, "reply-steps")
        state = updated.unionByName(state.filter(F.col("above").isNull()))
    return state.drop("above")


def _assign_node_ids(parsed: DataFrame) -> DataFrame:
    """Deduplicate messages to one ``row`` each and assign ``node`` ids in chronological order.

    The ids are non-deterministic, so they are materialised immediately.
    """
    sort_cols = ["sent", "message_id", "digest"]
    deduplicated = (
        parsed.groupBy(*sort_cols).agg(F.min("row").alias("row")).orderBy(*sort_cols)
    )
    return write_scratch(
        deduplicated.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )


def link_quotations(
    messages: DataFrame,
    key: str = "message_id",
    sent_at: str = "sent_at",
    author: str = "author",
    text: str = "text",
    scope: str | None = None,
    min_share: float = 0.3,
) -> DataFrame:
    """Return one row per distinct message, with its thread position and with quotations removed.

    Returns ``thread_id`` (the id of the root message), ``conversation_id``, ``turn`` (reply depth
    from the root), ``message_id``, ``parent_id``, ``author`` and ``text``. The first reply to a
    message continues its conversation; each later reply starts a new one in the same thread.
    ``sent_at`` may be of any sortable type, and messages are linked only within one ``scope``, such
    as a mailing list. A parent must match at least ``min_share`` of the characters quoted at a depth.

    A message with no matching parent starts a thread, as does a null or empty one. Long texts are
    not truncated. Exact duplicates are dropped. Null timestamps sort first, and timestamp ties are
    broken by id; among equally good parents, the latest is chosen. Null scopes form one group, and
    null or duplicate ids and authors are passed through. Other columns are ignored, and empty input
    returns no rows.
    """
    inputs = messages.select(
        column(key).alias("message_id"),
        column(sent_at).alias("sent"),
        column(author).alias("author"),
        (column(scope) if scope else F.lit(0)).alias("scope"),
        sanitize_text(text).alias("raw"),
    )
    parsed = inputs.select(
        "*",
        F.monotonically_increasing_id().alias("row"),
        F.xxhash64(*inputs.columns).alias("digest"),
    )
    parsed = with_struct_fields(
        with_struct_fields(parsed, _parse_message(F.col("raw"))),
        _group_passages_by_kind(F.col("passages")),
    )
    parsed = write_scratch(parsed.drop("raw", "passages"), "messages")
    nodes = _assign_node_ids(parsed)
    edges = _build_reply_edges(parsed, nodes, min_share)
    thread_positions = _resolve_thread_roots(_init_thread_state(nodes, edges)).join(
        nodes.select("node", "row"), "node"
    )
    return parsed.join(thread_positions, "row").select(
        "thread_id",
        "conversation_id",
        "turn",
        "message_id",
        "parent_id",
        "author",
        "text",
    )


def format_chats(turns: DataFrame, max_turns: int = 512) -> DataFrame:
    """Format the output of ``link_quotations`` as one ChatML text per conversation, in reply order.

    Conversations are split into a new row every ``max_turns`` turns of their thread, to bound task
    memory. Returns ``thread_id``, ``conversation_id``, ``first_turn``, the first turn's
    ``parent_id``, ``n_turns`` and ``chat``. Null authors are rendered as ``unknown``, and ChatML
    markers inside a message are escaped so that it cannot inject a turn.
    """
    body = F.concat_ws(
        "\n", F.coalesce(F.col("author").cast("string"), F.lit("unknown")), "text"
    )
    escaped = F.replace(body, F.lit("<|im_"), F.lit("< |im_"))
    rendered = F.concat(F.lit("<|im_start|>"), escaped, F.lit("<|im_end|>\n")).alias(
        "rendered"
    )
    return (
        turns.groupBy(
            "thread_id", "conversation_id", F.floor(F.col("turn") / max_turns)
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "parent_id", rendered))).alias(
                "turns"
            )
        )
        .select(
            "thread_id",
            "conversation_id",
            F.col("turns")[0]["turn"].alias("first_turn"),
            F.col("turns")[0]["parent_id"].alias("parent_id"),
            F.size("turns").alias("n_turns"),
            F.array_join("turns.rendered", "").alias("chat"),
        )
    )
