"""Reconstruct conversations in reply order from messages that quote each other, and strip the quoted text.

A quoted line starts with one ``>`` per level, and a *passage* is a run of lines at the same level. The sentences and
lines of all passages are normalized and hashed. Each hash in a quote is joined to the first message in the
conversation that contains it unquoted, so quotes still match after truncation, rewrapping or case changes.

Texts are parsed map-side. Linking and ordering shuffle only hashes and numbers, and each message's unquoted text
is joined back at the end. Only built-in Spark functions are used, and no conversation has to fit in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    get,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from geoevents.llm.documents import stored
from geoevents.llm.reply_order import depth_first_order
from geoevents.llm.text import indices, let, extract_matches, null_to_empty
from geoevents.operators.joins import join_lookup
from geoevents.operators.ordering import assign_row_numbers
from geoevents.operators.projection import with_columns_once
from geoevents.operators.scratch import materialize

MAX_MESSAGES_PER_PART = 256

# Matches a single line or a whole fenced code block, in which ">" is not a quote marker.
_LINE_PATTERN = r"(?msd)^```.*?^```[^\n]*|^[^\n]*"
_QUOTE_PREFIX_PATTERN = r"^ {0,3}>[> \t]*+"
# Matches an attribution line such as "On Monday, Kim wrote:", which belongs to the quote that follows it.
_ATTRIBUTION_PATTERN = (
    r"(?i)^[^\n]{0,200}\b(?:wrote|writes|schrieb[^\n]{0,80}|a écrit|escribió) ?:\s*+$"
)
_SENTENCE_END_PATTERN = r"[.!?](?=\s)|[。！？]"
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}\n]+"


def link_quotations(messages: DataFrame) -> DataFrame:
    """Link quotes to their source messages, returning one row per distinct message.

    Only ``conv_id``, ``turn``, ``role`` and ``text`` are read; other columns are ignored. In the result:

    - ``text`` is the message text without quotes and their attribution lines. Null becomes an empty string.
    - ``quotes`` lists each quoted passage's ``level`` and the ``source_turn`` of the earlier message that contributed
      most of it, with ties going to the later message. ``source_turn`` is null if there is no match.
    - ``parent_turn`` is the message being replied to: the latest source among the outermost linked quotes, falling
      back to the previous message. ``depth`` is the number of ancestors in the reply tree.
    - ``position`` is the zero-based index in a pre-order traversal of the reply tree, with siblings ordered by turn.

    Rows with a null ``conv_id`` form one conversation. Null turns sort last, and messages with equal turns are
    ordered by role and a hash of their text.
    """
    return _link_messages(
        messages.select("conv_id", "turn", "role", null_to_empty("text").alias("text"))
    )


def format_conversations(
    messages: DataFrame, part_messages: int = MAX_MESSAGES_PER_PART
) -> DataFrame:
    """Aggregate the output of :func:`link_quotations` into a ``messages`` array per ``conv_id``, in reply order.

    A conversation longer than ``part_messages`` is split across several rows, numbered by a zero-based ``part``.
    """
    message = struct(
        "position", "turn", "role", "text", "parent_turn", "depth", "quotes"
    )
    parts = link_quotations(messages).groupBy(
        "conv_id", floor(col("position") / part_messages).alias("part")
    )
    return parts.agg(sort_array(collect_list(message)).alias("messages"))


def passages(text: Column | str) -> Column:
    """Split the text into an array of passages, each with its quote ``level`` (0 if unquoted) and its ``lines``."""

    def parse_line(line: Column) -> Column:
        level = size(
            extract_matches(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), ">")
        )
        parsed_line = struct(
            level.alias("level"),
            regexp_replace(line, _QUOTE_PREFIX_PATTERN, "").alias("content"),
        )
        return when(line.contains(">"), parsed_line).otherwise(
            struct(lit(0).alias("level"), line.alias("content"))
        )

    def drop_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, i: Column) -> Column:
            next_line = get(
                lines, i + when(get(lines, i + 1)["content"] == "", 2).otherwise(1)
            )
            return coalesce(next_line["level"] > line["level"], lit(False)) & line[
                "content"
            ].rlike(_ATTRIBUTION_PATTERN)

        return F.filter(lines, lambda line, i: ~is_attribution(line, i))

    def group_into_passages(lines: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            return F.filter(
                indices(lines),
                lambda i: ~lines[i]["level"].eqNullSafe(get(lines, i + step)["level"]),
            )

        def build_passage(first: Column, last: Column) -> Column:
            contents = transform(sequence(first, last), lambda i: lines[i]["content"])
            return struct(lines[first]["level"].alias("level"), contents.alias("lines"))

        return zip_with(find_boundaries(-1), find_boundaries(1), build_passage)

    parsed_lines = transform(
        extract_matches(
            replace(null_to_empty(text), lit("\r\n"), lit("\n")), _LINE_PATTERN
        ),
        parse_line,
    )
    return let(let(parsed_lines, drop_attributions), group_into_passages)


@stored
def _link_messages(messages: DataFrame) -> DataFrame:
    parsed_messages = materialize(_parse_messages(messages))
    numbered_messages, _ = assign_row_numbers(
        parsed_messages.select("message", "passages").distinct(), ["message"], "node"
    )
    nodes = numbered_messages.select(
        "*", struct("message.conv_id").alias("thread"), "message.turn"
    )

    join_keys = ["thread", "node"]
    previous_nodes = nodes.select(
        "thread",
        struct("node", "turn").alias("previous"),
        (col("node") + 1).alias("node"),
    )
    linked_nodes = nodes.join(previous_nodes, join_keys, "left").join(
        _resolve_quote_sources(nodes), join_keys, "left"
    )
    parent = coalesce("quoted", "previous")
    quotes = coalesce("quotes", array())
    replies = materialize(
        linked_nodes.select(
            *join_keys, "message", parent.alias("answered"), quotes.alias("quotes")
        )
    )

    ordered_replies = replies.join(
        depth_first_order(replies.selectExpr(*join_keys, "answered.node as parent")),
        join_keys,
    )
    unquoted_texts = parsed_messages.select("message", "text").dropDuplicates(
        ["message"]
    )
    return unquoted_texts.join(ordered_replies, "message").selectExpr(
        "message.conv_id",
        "position",
        "message.turn",
        "message.role",
        "text",
        "answered.turn as parent_turn",
        "depth",
        "quotes",
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into an identifying sort key (``message``), unquoted ``text`` and hashed ``passages``."""

    def hash_passage(passage: Column) -> Column:
        return struct(
            passage["level"].alias("level"),
            _passage_fingerprints(passage["lines"]).alias("units"),
        )

    message_key = struct(
        "conv_id",
        isnull("turn").alias("undated"),
        "turn",
        "role",
        xxhash64("text").alias("hash"),
    )
    unquoted_lines = flatten(
        F.filter("passages", lambda passage: passage["level"] == 0)["lines"]
    )
    return with_columns_once(messages, passages=passages("text")).select(
        message_key.alias("message"),
        btrim(concat_ws("\n", unquoted_lines), lit("\n")).alias("text"),
        transform("passages", hash_passage).alias("passages"),
    )


def _resolve_quote_sources(messages: DataFrame) -> DataFrame:
    """Return each quoting message's ``quotes``, and the node and turn of the ``quoted`` message, if any."""
    passage_rows = messages.select(
        "thread", "node", "turn", posexplode("passages").alias("part", "passage")
    )
    fingerprints = passage_rows.select(
        "thread", "node", "turn", "part", "passage.level", inline_outer("passage.units")
    )
    first_occurrence = F.min(struct("node", "turn")).alias("source")
    source_lookup = (
        fingerprints.filter("level = 0").groupBy("thread", "hash").agg(first_occurrence)
    )
    # Matches per message are bounded by its sentence and line count, so one shuffle serves all three aggregations.
    matches = join_lookup(
        fingerprints.filter("level > 0"), source_lookup, ["thread", "hash"]
    ).repartition("thread", "node")
    earlier_source = when(col("source.node") < col("node"), col("source")).alias(
        "source"
    )
    match_lengths = matches.groupBy(
        "thread", "node", "part", "level", earlier_source
    ).agg(F.sum("length").alias("length"))
    best_source = F.max(
        struct(isnotnull("source").alias("linked"), "length", "source")
    )["source"]
    passage_sources = match_lengths.groupBy("thread", "node", "part", "level").agg(
        best_source.alias("source")
    )
    quote = struct(
        "part", struct("level", col("source.turn").alias("source_turn")).alias("quote")
    )
    ranked_source = when(
        isnotnull("source"), struct((-col("level")).alias("height"), "source")
    )
    return passage_sources.groupBy("thread", "node").agg(
        sort_array(collect_list(quote))["quote"].alias("quotes"),
        F.max(ranked_source)["source"].alias("quoted"),
    )


def _passage_fingerprints(lines: Column) -> Column:
    """Return the ``hash`` and ``length`` of each distinct sentence and line, normalized to lowercase alphanumerics."""

    def combine_sentences_and_lines(sentences: Column) -> Column:
        unwrapped = transform(sentences, lambda sentence: replace(sentence, lit("\n")))
        return concat(unwrapped, split(concat_ws("", sentences), "\n"))

    sentences = split(lower(concat_ws("\n", lines)), _SENTENCE_END_PATTERN)
    # Strip spaces first: they are most of the characters to remove, and a literal replace is much cheaper than a regex.
    normalized = transform(
        sentences,
        lambda sentence: regexp_replace(
            replace(sentence, lit(" ")), _NON_ALPHANUMERIC_PATTERN, ""
        ),
    )
    distinct_texts = array_remove(
        array_distinct(let(normalized, combine_sentences_and_lines)), ""
    )
    return transform(
        distinct_texts,
        lambda text: struct(xxhash64(text).alias("hash"), length(text).alias("length")),
    )
