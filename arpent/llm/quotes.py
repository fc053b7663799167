"""Build chat transcripts from messages with email-style quotes, using only built-in functions.

Lines that start with ``>`` are quotes, and the number of markers is the nesting level. Quoted
passages are normalised, hashed and joined to the message they first appeared in, which gives each
conversation a reply tree. Messages are then ordered depth-first, with their quotes removed.
The trees are built from hashes alone, and no step collects a long conversation into a single task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    first,
    flatten,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    max_by,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from arpent import settings
from arpent.llm.frames import add_row_index, materialize
from arpent.llm.text import evaluate_once, lines, null_to_empty
from arpent.operators.links import resolve_links
from arpent.operators.skew import build_hot_group_filter
from arpent.session import defaults

MIN_PASSAGE_LENGTH = 12
MESSAGES_PER_PART = 256

# Messages are wide rows, so use a low row threshold to detect hot conversations.
_WIDE_ROW_CONF = {settings.HOT_GROUP_ROWS: "1000"}

_QUOTE_PREFIX_PATTERN = r"^[ \t]*+>[ \t>]*+"
_QUOTED_LINE_PATTERN = rf"(?dm){_QUOTE_PREFIX_PATTERN}"
# Matches an attribution line that precedes a quote, such as "On Monday, Sam wrote:".
_ATTRIBUTION_PATTERN = (
    r"^(?=.*? (?:wrote|a écrit|schrieb|escribió)).*:[ \t\r]*+\n(?=\s*+>)"
)
_QUOTE_PATTERN = rf"(?dm){_QUOTE_PREFIX_PATTERN}.*+\n?|{_ATTRIBUTION_PATTERN}"


def thread_messages(messages: DataFrame) -> DataFrame:
    """Thread ``(conv_id, turn, role, text)`` messages; other columns are ignored.

    Returns those columns, with quotes removed from ``text``, plus ``position`` (0-based),
    ``reply_to`` (the parent's position), ``quote_level`` (of the quote that identified the parent)
    and ``n_quoted_lines``.

    A message's parent is the earlier message in its conversation that it quotes at the lowest
    nesting level. Ties go to the one with the most quoted passages, then to the latest. If it
    quotes none, its parent is the previous message. Siblings keep their original order. Passages
    shorter than 12 characters are not matched.

    Duplicate rows are counted once. A null ``conv_id`` forms its own conversation, null turns sort
    last, equal turns are ordered by content hash, and null text is treated as empty.
    Messages may have any length, and empty input returns an empty result.
    """
    return reduce(DataFrame.unionByName, _thread_conversations(messages))


def build_threaded_chats(
    messages: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Return the result of :func:`thread_messages` then :func:`format_chats`, with less shuffling.

    Texts are shuffled once. Only hot conversations are shuffled again, to group them into parts.
    """
    chats = (
        format_chats(df, messages_per_part) for df in _thread_conversations(messages)
    )
    return reduce(DataFrame.unionByName, chats)


def format_chats(
    threaded: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Render the result of :func:`thread_messages` as one ``chat`` per conversation and ``part``.

    Long conversations are split into multiple parts. A null role is rendered as ``unknown``, and
    ``<|`` is escaped as ``< |`` so that message content cannot inject a role delimiter.
    """
    role, text = (
        replace(value, lit("<|"), lit("< |"))
        for value in (coalesce("role", lit("unknown")), col("text"))
    )
    rendered = concat(lit("<|"), role, lit("|>\n"), text, lit("<|end|>\n")).alias(
        "shown"
    )
    part = floor(col("position") / messages_per_part).alias("part")
    parts = threaded.groupBy("conv_id", part).agg(
        sort_array(
            collect_list(struct("position", "turn", "reply_to", rendered))
        ).alias("all"),
        count("quote_level").alias("n_quote_links"),
        F.sum("n_quoted_lines").alias("n_quoted_lines"),
    )
    return parts.withColumns(
        {
            "n_messages": size("all").cast("bigint"),
            "turns": col("all.turn"),
            "reply_to": col("all.reply_to"),
            "chat": array_join("all.shown", ""),
        }
    ).drop("all")


def strip_quotes(text: Column | str) -> Column:
    """Remove quotes, their attribution lines and any leading or trailing blank lines left over."""
    text = null_to_empty(text)
    unquoted_text = btrim(regexp_replace(text, _QUOTE_PATTERN, ""), lit("\r\n"))
    return when(text.rlike(_QUOTED_LINE_PATTERN), unquoted_text).otherwise(text)


def extract_passages(text: Column | str) -> Column:
    """Return ``(level, hash)`` for each line and sentence of a text, where level 0 is unquoted.

    Sentences can span consecutive lines of the same level, so re-wrapped quotes still match. Case,
    whitespace and punctuation are ignored.
    """

    def parse_line(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), lit(">"))
        return struct(
            level.alias("level"),
            regexp_replace(line, _QUOTE_PREFIX_PATTERN, "").alias("words"),
        )

    def hash_blocks(parsed: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return ~get(parsed, index).level.eqNullSafe(get(parsed, index - 1).level)

        def hash_block(start: Column, end: Column) -> Column:
            return _hash_passages(
                parsed[start].level, F.slice(parsed, start + 1, end - start).words
            )

        starts = F.filter(sequence(lit(0), size(parsed) - 1), is_boundary)
        ends = F.filter(sequence(lit(1), size(parsed)), is_boundary)
        return flatten(zip_with(starts, ends, hash_block))

    return evaluate_once(transform(lines(text), parse_line), hash_blocks)


def _hash_passages(level: Column, block: Column) -> Column:
    def normalise(passage: Column) -> Column:
        return trim(regexp_replace(lower(passage), r"[^\p{L}\p{N}]+", " "))

    sentences = split(array_join(block, " "), r"[.!?]\s")
    normalised = array_distinct(transform(concat(block, sentences), normalise))
    return transform(
        F.filter(normalised, lambda passage: length(passage) >= MIN_PASSAGE_LENGTH),
        lambda passage: struct(level.alias("level"), xxhash64(passage).alias("hash")),
    )


def _thread_conversations(messages: DataFrame) -> list[DataFrame]:
    """Return threaded non-hot conversations, partitioned by ``conv_id``, then any hot ones."""
    digest = xxhash64("turn", isnull("role"), "role", "text").alias("digest")
    key = struct("conv_id", digest).alias("key")
    keyed = messages.select("conv_id", "turn", "role", "text", key)
    sort_keys = ["key.conv_id", asc_nulls_last("turn"), "key.digest"]
    row_numbers = add_row_index(
        keyed.select("key", "turn").distinct(), sort_keys, "number"
    ).drop("turn")
    positions = materialize(
        _order_depth_first(
            _build_reply_tree(
                row_numbers, materialize(_match_quoted_messages(keyed, row_numbers))
            )
        )
    )
    cleaned = keyed.drop("conv_id").withColumns(
        {
            "text": strip_quotes("text"),
            "n_quoted_lines": regexp_count(
                null_to_empty("text"), lit(_QUOTED_LINE_PATTERN)
            ),
        }
    )

    # Unlike a join, a union and groupBy can match each message to its position under any
    # partitioning by conversation. It also deduplicates rows.
    unioned = (
        cleaned.unionByName(positions, allowMissingColumns=True)
        .select("key.*", "*")
        .drop("key")
    )
    agg_exprs = [
        first(name, ignorenulls=True).alias(name) for name in unioned.columns[2:]
    ]
    with defaults(messages.sparkSession, _WIDE_ROW_CONF):
        is_hot = build_hot_group_filter(positions.select("key.conv_id"), ["conv_id"])
    if is_hot is None:
        splits = [unioned.repartition("conv_id")]
    else:
        splits = [
            unioned.filter(~is_hot).repartition("conv_id"),
            unioned.filter(is_hot),
        ]
    return [
        df.groupBy("conv_id", "digest").agg(*agg_exprs).drop("digest") for df in splits
    ]


def _match_quoted_messages(keyed: DataFrame, row_numbers: DataFrame) -> DataFrame:
    """Return ``(number, quoted, quote_level)`` for each message that quotes an earlier one."""

    def explode_passages(messages: DataFrame) -> DataFrame:
        hashed = messages.select("key", "conv_id", inline(extract_passages("text")))
        return hashed.select("key", "level", struct("conv_id", "hash").alias("passage"))

    quotes = explode_passages(keyed.filter(col("text").contains(">"))).filter(
        "level > 0"
    )
    quotes = materialize(quotes.distinct().join(row_numbers, "key").drop("key"))
    # Most passages are never quoted, so filter them out early with a semi join.
    first_occurrences = (
        explode_passages(keyed)
        .filter("level = 0")
        .join(materialize(quotes.select("passage").distinct()), "passage", "left_semi")
        .join(row_numbers, "key")
        .groupBy("passage")
        .agg(F.min("number").alias("quoted"))
    )
    match_counts = (
        quotes.join(materialize(first_occurrences), "passage")
        .filter("quoted < number")
        .groupBy("number", "level", "quoted")
        .count()
    )
    best_match = max_by("quoted", struct(-col("level"), "count", "quoted"))
    return match_counts.groupBy("number").agg(
        best_match.alias("quoted"), F.min("level").alias("quote_level")
    )


def _build_reply_tree(row_numbers: DataFrame, quote_matches: DataFrame) -> DataFrame:
    """Return the row numbers of each message's ``parent`` and conversation root (``opener``)."""
    messages = row_numbers.withColumn("conversation", struct("key.conv_id"))
    roots = materialize(
        messages.groupBy("conversation").agg(F.min("number").alias("opener"))
    )
    previous = when(col("number") > col("opener"), col("number") - 1)
    return materialize(
        messages.join(roots, "conversation")
        .join(quote_matches, "number", "left")
        .withColumn("parent", coalesce("quoted", previous))
        .select("key", "number", "opener", "quote_level", "parent")
    )


def _order_depth_first(tree: DataFrame) -> DataFrame:
    """Return ``(key, position, reply_to, quote_level)``. Linear threads are already in order."""
    branched_roots = materialize(
        tree.filter("parent < number - 1").select("opener").distinct()
    )
    if branched_roots.isEmpty():
        positioned = tree.withColumn("place", col("number"))
    else:
        tour_ranks = _rank_euler_tour(
            materialize(tree.join(branched_roots, "opener", "left_semi"))
        )
        sort_keys = ["opener", desc("steps"), "number"]
        positioned = add_row_index(
            tree.join(tour_ranks, "number", "left"), sort_keys, "place"
        )
    # Join root messages to themselves to avoid skew on a null join key.
    parents = positioned.select(
        col("number").alias("above"), col("place").alias("parent_place")
    )
    return positioned.join(
        parents, coalesce("parent", "number") == col("above")
    ).select(
        "key",
        (col("place") - col("opener")).alias("position"),
        when(isnotnull("parent"), col("parent_place") - col("opener")).alias(
            "reply_to"
        ),
        "quote_level",
    )


def _rank_euler_tour(tree: DataFrame) -> DataFrame:
    """For each message, count the steps left in its tree's Euler tour after entering it.

    The tour enters message n at node 2n and exits it at node 2n + 1. Each node has one successor,
    so the nodes form a linked list, which is ranked by pointer doubling.
    """
    number, parent = col("number"), col("parent")
    replies = tree.filter(parent.isNotNull()).select(number, parent)
    children = add_row_index(replies, [parent, number], "rank")
    next_siblings = children.select(
        parent, (col("rank") - 1).alias("rank"), number.alias("sibling")
    )
    exit_edges = children.join(next_siblings, ["parent", "rank"], "left").select(
        2 * number + 1, coalesce(2 * col("sibling"), 2 * parent + 1)
    )
    first_children = children.groupBy(parent.alias("number")).agg(
        F.min(number).alias("child")
    )
    entry_edges = tree.join(first_children, "number", "left").select(
        2 * number, coalesce(2 * col("child"), 2 * number + 1)
    )
    ranked_nodes = resolve_links(
        materialize(entry_edges.union(exit_edges).toDF("source", "target"))
    )
    return ranked_nodes.filter("source % 2 = 0").select(
        shiftright("source", 1).alias("number"), "steps"
    )
