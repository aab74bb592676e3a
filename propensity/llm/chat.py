"""Convert chat event logs to training text with a loss mask, using only DataFrame operations.

The input has one row per event:

- ``conv_id`` and ``turn``: the conversation and the message's position in it;
- ``message_id``: distinguishes messages within a turn;
- ``sequence``: orders the events of a message;
- ``kind``: ``delta`` appends ``text``; ``message``, ``edit`` and ``regenerate`` overwrite the
  message with ``text``; ``delete`` removes the message until one of those three follows;
- ``role``: the last non-null value is used.
"""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    floor,
    isnotnull,
    isnull,
    last,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from propensity.llm.columns import text_or_empty

_RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format in which a turn is `turn_start`, the role, `text_start`, the text and `turn_end`.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each marker. This prevents turn injection and is always reversible.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        suffixes = "".join(marker[1:] for marker in markers)
        for marker in markers:
            is_ambiguous = sum(other.startswith(marker) for other in markers) > 1
            if (
                len(marker) < 2
                or "\\" in marker
                or marker[0] in suffixes
                or is_ambiguous
            ):
                raise ValueError(
                    f"{marker!r} needs two characters and no backslash, must not begin another"
                    " marker, and must start with a character that stands inside none."
                )

    def escape(self, text: Column) -> Column:
        escaped = replace(text, lit("\\"), lit("\\\\"))
        for marker in astuple(self):
            escaped = replace(escaped, lit(marker), lit(f"{marker[0]}\\{marker[1:]}"))
        return escaped

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into an array of turns, each a struct of ``role`` and ``text``."""

        def parse_turn(body: Column) -> Column:
            role = substring_index(
                substring_index(body, self.text_start, 1), self.turn_start, -1
            )
            text = substring_index(body, self.text_start, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        bodies = split(formatted, re.escape(self.turn_end))
        return transform(F.filter(bodies, lambda body: body != ""), parse_turn)

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the concatenated, unescaped text covered by `loss_spans`."""
        texts = transform(
            loss_spans, lambda span: formatted.substr(span.start + 1, span.length)
        )
        return self.unescape(array_join(texts, ""))


def replay_events(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Replay events into final messages: ``conv_id``, ``part``, ``turn``, ``role`` and ``text``.

    Events are shuffled once, by conversation and ``part`` (a range of `turns_per_part` turns), so
    even a very long conversation is distributed across partitions.

    Duplicate events are deduplicated and unknown kinds are ignored. Null texts and roles become
    empty strings, and null ids and turns are valid grouping keys. A null sequence sorts first.
    Within a sequence number, reset events sort before deltas, and remaining ties are broken by kind
    and text.
    """
    message_keys = ["conv_id", "part", "turn", "message_id"]
    is_delta = col("kind") == "delta"
    valid_events = events.where(
        is_delta | col("kind").isin(*_RESET_EVENT_TYPES)
    ).select(
        *("conv_id", "turn", "message_id", "role"),
        floor(col("turn") / turns_per_part).alias("part"),
        struct(
            "sequence",
            is_delta.alias("is_delta"),
            "kind",
            text_or_empty("text").alias("text"),
        ).alias("event"),
    )
    window = Window.partitionBy(*message_keys).orderBy("event", "role")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    reset_event = when(~col("event.is_delta"), col("event"))
    annotated = valid_events.repartition("conv_id", "part").withColumns(
        {
            "restart": last(reset_event, True).over(window),
            "role": last("role", True).over(window),
        }
    )
    is_active = (col("event") >= col("restart")) & (col("restart.kind") != "delete")
    fragments = sort_array(collect_set("event"))["text"]
    grouped = annotated.where(isnull("restart") | is_active).groupBy(
        *message_keys, "role"
    )
    return grouped.agg(array_join(fragments, "").alias("text")).select(
        "conv_id", "part", "turn", text_or_empty("role").alias("role"), "text"
    )


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
) -> DataFrame:
    """Render replayed `messages` to ``formatted`` and ``loss_spans`` per ``conv_id`` and ``part``.

    Concatenating the parts in order gives the full conversation. Messages are sorted by turn (nulls
    last), then by role and text. Each `target_role` text gets a span with a zero-based ``start``
    and a ``length``, measured in code points within its part.
    """
    sort_key = struct(isnull("turn"), "turn", "role", "text")
    header = concat(
        lit(template.turn_start), template.escape("role"), lit(template.text_start)
    )
    escaped = messages.withColumns({"head": header, "body": template.escape("text")})
    turn_text = concat("head", "body", lit(template.turn_end))
    window = Window.partitionBy("conv_id", "part").orderBy(sort_key)
    end_offset = F.sum(length(turn_text)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    span = struct(
        (col("end") - len(template.turn_end) - length("body"))
        .cast("int")
        .alias("start"),
        length("body").alias("length"),
    )
    turn_texts = sort_array(collect_list(struct("end", turn_text.alias("block"))))[
        "block"
    ]
    spans = sort_array(collect_list(when(col("role") == target_role, span)))
    parts = escaped.withColumn("end", end_offset).groupBy("conv_id", "part")
    return parts.agg(
        array_join(turn_texts, "").alias("formatted"), spans.alias("loss_spans")
    )


def audit_rendering(
    rendered: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and checksum each rendered conversation for reconciliation with its source.

    ``turns_sha256`` hashes the role, newline, text and newline of each of the ``n_turns`` turns.
    ``loss_chars`` and ``loss_sha256`` describe the unescaped text in the loss spans. SHA-256 hashes
    cannot be merged, so unlike rendering, this requires each conversation's text in a single row.
    """
    lines = transform(
        col("turns"), lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    content = struct(
        isnull("part").alias("is_last"),
        "part",
        array_join(lines, "").alias("turns"),
        template.masked_text(col("formatted"), col("loss_spans")).alias("loss"),
        size("turns").alias("n_turns"),
        length("formatted").alias("chars"),
    )
    parsed = rendered.withColumn("turns", template.parse(col("formatted")))
    merged = _merge_conversation_parts(
        parsed.select("conv_id", "part", content.alias("content"))
    )

    def sum_parts(field: str) -> Column:
        return aggregate(f"parts.{field}", lit(0).cast("long"), lambda acc, x: acc + x)

    loss_text = array_join("parts.loss", "")
    return merged.select(
        "conv_id",
        sum_parts("n_turns").alias("n_turns"),
        sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        sum_parts("chars").alias("formatted_chars"),
    )


def _merge_conversation_parts(parts: DataFrame) -> DataFrame:
    """Collect the ``content`` values of each ``conv_id`` into a sorted ``parts`` array.

    Most conversations have only part 0, so it stays in its partition and only the other parts are
    shuffled to it. A null id never matches in the join, so all of its parts are shuffled.
    """
    is_local = col("part").eqNullSafe(0) & isnotnull("conv_id")
    # A literal 0 would be constant-folded out of the join key, forcing a shuffle on both sides.
    remote = parts.where(~is_local).withColumn(
        "part", zeroifnull(col("part") - col("part"))
    )
    collected = remote.groupBy("conv_id", "part").agg(
        collect_list("content").alias("others")
    )
    joined = parts.where(is_local).join(collected, ["conv_id", "part"], "full")
    contents = coalesce(array_append("others", col("content")), array("content"))
    return joined.select("conv_id", sort_array(array_compact(contents)).alias("parts"))
