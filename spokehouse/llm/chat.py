"""Format chat transcripts with a loss mask, using only native Spark expressions.

The turns of a conversation are collected and sorted, consecutive turns with the same role are
merged into a message, and the messages are concatenated::

    <s>user<body>Hello<turn>Anyone there?</s><s>assistant<body>Yes.</s>

Control tokens inside roles and texts are escaped, which prevents turn injection and lets the
transcript be parsed losslessly back into the original turns.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    lag,
    lead,
    length,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from spokehouse.functions import coalesce_false
from spokehouse.llm.corpus import to_utf8_or_empty
from spokehouse.llm.scratch import prevent_broadcast

_ESCAPE = "&"
_SEGMENT_KEYS = ["conv_id", "segment"]


@dataclass(frozen=True)
class ChatTemplate:
    """The control tokens that delimit a transcript.

    Attributes:
        reserved: Additional special tokens of the tokenizer or model that must also be escaped.
        trained_role: The role whose texts contribute to the training loss.
    """

    start: str = "<s>"
    body: str = "<body>"
    turn: str = "<turn>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        # Bracketed tokens cannot overlap each other or an escape sequence when concatenated.
        all_bracketed = all(
            re.fullmatch(r"[<\[][^<>\[\]&]*[>\]]", token) for token in self.controls
        )
        if not all_bracketed or len(set(self.controls)) < len(self.controls):
            raise ValueError("Control strings must differ and be enclosed in <> or []")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens that must be escaped in text."""
        return (self.start, self.body, self.turn, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape ampersands and the first character of each control token as ``&#code;``."""
        for token in (_ESCAPE, *self.controls):
            text = replace(text, lit(token), lit(_to_char_entity(token[0]) + token[1:]))
        return text

    def unescape(self, text: Column) -> Column:
        """Decode the character entities produced by ``escape``."""
        for character in ("<", "[", _ESCAPE):
            text = replace(text, lit(_to_char_entity(character)), lit(character))
        return text


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 1024,
) -> DataFrame:
    """Build transcripts from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``segment``, ``n_messages``, ``transcript``, ``loss_spans`` and
    ``open_role``. ``loss_spans`` holds the 0-based start and the length, in code points, of each
    text from the trained role.

    Conversations are split into one row per ``segment_turns`` turn numbers, so very long ones are
    distributed across tasks. Concatenating the segments in order gives the full transcript. A
    message that spans several segments is counted in the one where it starts. Its later segments
    have ``open_role`` set to its role; otherwise ``open_role`` is null.

    Null roles and texts are treated as empty strings. Turns with a null number form a final
    segment, ties are ordered by role and text, and duplicate rows are kept. Rows with a null
    ``conv_id`` are dropped, other columns are ignored, and text is never truncated. Empty input
    produces an empty result.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    turn = struct(
        turn_number.alias("turn"),
        *(to_utf8_or_empty(c).alias(c) for c in ("role", "text")),
    )
    turns_df = (
        conversations.filter(col("conv_id").isNotNull())
        .select("conv_id", turn.alias("turn"))
        .withColumn("segment", expr(f"turn.turn div {segment_turns:d}"))
    )
    segments_df = (
        turns_df.groupBy(*_SEGMENT_KEYS)
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .join(
            prevent_broadcast(_find_segment_continuations(turns_df)),
            _SEGMENT_KEYS,
            "left",
        )
    )
    escaped_turns = transform(
        "turns",
        lambda t: struct(*(template.escape(t[c]).alias(c) for c in ("role", "text"))),
    )
    messages = col("messages")
    continues_in_next = coalesce_false(col("runs_on"))
    is_continuation = col("open_role").isNotNull()

    def add_delimiters(message: Column, index: Column) -> Column:
        header = concat(lit(template.start), message["role"], lit(template.body))
        prefix = when(is_continuation & (index == 0), template.turn).otherwise(header)
        suffix = when(continues_in_next & (index == size(messages) - 1), "").otherwise(
            template.end
        )
        return message.withField("head", prefix).withField("tail", suffix)

    merged_df = segments_df.withColumn(
        "messages", _merge_consecutive_turns(escaped_turns)
    )
    rendered = transform(messages, lambda message: _render_message(message, template))
    return merged_df.withColumn("messages", transform(messages, add_delimiters)).select(
        *_SEGMENT_KEYS,
        (size(messages) - is_continuation.cast("long")).alias("n_messages"),
        array_join(rendered, "").alias("transcript"),
        _compute_loss_spans(messages, template).alias("loss_spans"),
        "open_role",
    )


def parse_turns(
    transcript: Column,
    template: ChatTemplate = ChatTemplate(),
    open_role: Column | None = None,
) -> Column:
    """Parse a transcript into an array of turns with unescaped ``role`` and ``text``.

    If a segment starts mid-message, that message's turns use ``open_role``, or null if not given.
    """
    open_role = lit(None) if open_role is None else open_role

    def parse_message(message: Column) -> Column:
        is_continuation = message.startswith(template.turn)
        header_role = template.unescape(substring_index(message, template.body, 1))
        role = when(is_continuation, open_role).otherwise(header_role)
        content = substring_index(message, template.end, 1)
        body = when(
            is_continuation, substr(content, lit(len(template.turn) + 1))
        ).otherwise(substring_index(content, template.body, -1))
        return transform(
            split(body, re.escape(template.turn)),
            lambda text: struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    messages = array_remove(split(transcript, re.escape(template.start)), "")
    return flatten(transform(messages, parse_message))


def extract_loss_text(
    transcript: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate and unescape the text covered by the loss spans."""
    span_texts = transform(
        spans, lambda s: substring(transcript, s["start"] + 1, s["length"])
    )
    return template.unescape(array_join(span_texts, ""))


def audit_transcripts(
    transcripts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the transcripts and compute counts and checksums for each conversation.

    Consumers can use these to verify that formatting neither lost nor added content. Partial
    SHA-256 digests cannot be merged, so each conversation's segments are collected into one row.
    """
    transcript = col("transcript")
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    segment_struct = struct(
        "segment",
        array_join(lines, "").alias("turns"),
        extract_loss_text(transcript, col("loss_spans"), template).alias("loss"),
    )
    conversations_df = (
        transcripts.withColumn(
            "turns", parse_turns(transcript, template, col("open_role"))
        )
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(segment_struct)).alias("parts"),
            F.sum(size("turns")).alias("n_turns"),
            F.sum(length(transcript)).alias("formatted_chars"),
            F.sum("n_messages").alias("n_messages"),
        )
    )
    loss_text = array_join("parts.loss", "")
    return conversations_df.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_messages",
    )


def _to_char_entity(character: str) -> str:
    return f"{_ESCAPE}#{ord(character)};"


def _find_segment_continuations(turns_df: DataFrame) -> DataFrame:
    """Find segments that start mid-message (``open_role``) or end mid-message (``runs_on``).

    Text is excluded, so each conversation's window partition holds only two roles per segment.
    """
    sort_key = struct("turn.turn", "turn.role")
    first_role = col("first")
    last_role = col("last")
    window = Window.partitionBy("conv_id").orderBy("segment")
    return (
        turns_df.groupBy(*_SEGMENT_KEYS)
        .agg(
            F.min(sort_key)["role"].alias("first"),
            F.max(sort_key)["role"].alias("last"),
        )
        .select(
            *_SEGMENT_KEYS,
            when(lag(last_role).over(window) == first_role, first_role).alias(
                "open_role"
            ),
            (lead(first_role).over(window) == last_role).alias("runs_on"),
        )
        .filter(col("open_role").isNotNull() | col("runs_on"))
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into ``(role, texts)`` messages."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = try_element_at(messages, lit(-1))
        merged_message = last_message.withField(
            "texts", array_append(last_message["texts"], turn["text"])
        )
        new_message = struct(
            turn["role"].alias("role"), array(turn["text"]).alias("texts")
        )
        return when(
            last_message["role"] == turn["role"],
            array_append(F.slice(messages, 1, size(messages) - 1), merged_message),
        ).otherwise(array_append(messages, new_message))

    return aggregate(
        turns,
        array().cast("array<struct<role:string,texts:array<string>>>"),
        append_turn,
    )


def _render_message(message: Column, template: ChatTemplate) -> Column:
    return concat(
        message["head"], array_join(message["texts"], template.turn), message["tail"]
    )


def _compute_loss_spans(messages: Column, template: ChatTemplate) -> Column:
    """Compute the start and length of each text from the trained role, using a running offset."""
    trained_role = template.escape(lit(template.trained_role))

    def advance(state: Column, num_chars: Column | int) -> Column:
        return state.withField("at", state["at"] + num_chars)

    def process_message(state: Column, message: Column) -> Column:
        def process_text(acc: Column, text: Column) -> Column:
            span = struct(acc["at"].alias("start"), length(text).alias("length"))
            spans = when(
                message["role"] == trained_role, array_append(acc["spans"], span)
            )
            next_state = advance(acc, length(text) + len(template.turn))
            return next_state.withField("spans", spans.otherwise(acc["spans"]))

        prefix_length = length(message["head"])
        suffix_adjustment = length(message["tail"]) - len(template.turn)
        return aggregate(
            message["texts"],
            advance(state, prefix_length),
            process_text,
            lambda acc: advance(acc, suffix_adjustment),
        )

    empty_spans = array().cast("array<struct<start:int,length:int>>")
    initial_state = struct(lit(0).alias("at"), empty_spans.alias("spans"))
    return aggregate(messages, initial_state, process_message)["spans"]
