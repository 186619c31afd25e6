"""Build training text from chat logs by folding events into final messages and rendering them.

All logic uses native Spark expressions, and folding and rendering share one shuffle. The log is
partitioned by conversation and by *part*, a range of consecutive turns, so a very long conversation
is spread across tasks instead of causing skew. Concatenating the parts gives the full text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_PER_PART = 64
# A delta appends to the accumulated text. Every other event kind replaces it with its own text.
EVENT_KINDS = ("start", "delta", "edit", "regenerate", "delete")

FOLD_EVENTS_SQL = """aggregate(
    events,
    named_struct('seen', 0, 'restart', 1, 'role', string(NULL), 'deleted', false),
    (state, event) -> named_struct(
        'seen', state.seen + 1,
        'restart', if(event.kind = 'delta', state.restart, state.seen + 1),
        'role', coalesce(event.role, state.role),
        'deleted', if(event.kind = 'delta', state.deleted, event.kind = 'delete')))
"""


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `begin`, the role, `say`, the text, `end` and a newline.

    All markers must start with the same character, which must not appear elsewhere in them. A
    marker inside a role or text is escaped by inserting a backslash after that character, even if
    backslashes already follow it.
    """

    begin: str = "<turn>"
    say: str = "<text>"
    end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for marker in (self.begin, self.say, self.end):
            if len(marker) < 2 or marker.rfind(self.begin[0]) != 0 or "\\" in marker:
                raise ValueError(f"{marker!r} cannot be escaped reversibly")

    def escape(self, text: Column) -> Column:
        """Escape all markers in the text, treating null as an empty string."""
        return F.regexp_replace(F.coalesce(text, F.lit("")), self._pattern(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape` to restore the original text."""
        return F.regexp_replace(text, self._pattern(r"\\"), "$1")

    def _pattern(self, backslash: str) -> str:
        suffixes = "|".join(
            re.escape(marker[1:]) for marker in (self.begin, self.say, self.end)
        )
        return rf"({re.escape(self.begin[0])}){backslash}(?=\\*+(?:{suffixes}))"


DEFAULT_TEMPLATE = ChatTemplate()


def fold_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Reduce an event log to final messages with `conv_id`, `part`, `turn`, `role` and `text`.

    Messages are keyed by `conv_id`, `turn` and `message_id`. Each event has a `seq`, a `kind`, and
    an optional `role` and `text`. Events are applied in `seq` order, nulls first, with deltas last
    on ties. Duplicate events count once, and unknown kinds are skipped. The last non-null role is
    used. Null text is treated as empty, null ids are valid grouping keys, and other columns are
    ignored.
    """
    event = F.expr("struct(seq, kind = 'delta' AS is_delta, kind, role, text)")
    return (
        _assign_parts(events, turns_per_part)
        .filter(F.col("kind").isin(*EVENT_KINDS))
        .repartition("conv_id", "part")
        .groupBy("conv_id", "part", "turn", "message_id")
        .agg(F.sort_array(F.collect_set(event)).alias("events"))
        .withColumn("state", F.expr(FOLD_EVENTS_SQL))
        .filter("NOT state.deleted")
        .selectExpr(
            "conv_id",
            "part",
            "turn",
            "state.role",
            "array_join(slice(events.text, state.restart, state.seen), '') AS text",
        )
    )


def render_messages(
    messages: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Render final messages into `formatted` text and `loss_spans` per `conv_id` and `part`.

    Each span holds the zero-based `start` and the `length`, in code points, of a trained role's
    text. Messages are sorted by turn, nulls first, with ties broken by role and text. A null role
    is rendered as an empty string.
    """

    def render_turn(message: Column) -> Column:
        header = F.concat(
            F.lit(template.begin), template.escape(message.role), F.lit(template.say)
        )
        return F.struct(
            header.alias("head"),
            template.escape(message.text).alias("body"),
            message.role.isin(*template.trained_roles).alias("is_trained"),
        )

    footer = template.end + "\n"
    spans_sql = f"""aggregate(
        turns,
        named_struct('at', 0, 'spans', CAST(array() AS array<struct<start: int, length: int>>)),
        (done, turn) -> named_struct(
            'at', done.at + length(turn.head) + length(turn.body) + {len(footer)},
            'spans', if(turn.is_trained, array_append(done.spans, named_struct(
                'start', done.at + length(turn.head), 'length', length(turn.body))), done.spans)),
        done -> done.spans)
    """
    sorted_messages = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    texts = F.transform(
        "turns", lambda turn: F.concat(turn.head, turn.body, F.lit(footer))
    )
    return (
        messages.groupBy("conv_id", "part")
        .agg(F.transform(sorted_messages, render_turn).alias("turns"))
        .select(
            "conv_id",
            "part",
            F.array_join(texts, "").alias("formatted"),
            F.expr(spans_sql).alias("loss_spans"),
        )
    )


def parse_rendered(
    rendered: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse the rendered text and add the `turns` (role, text) and `loss_texts` columns."""

    def parse_turn(turn: Column) -> Column:
        inner = F.substr(turn, F.lit(len(template.begin) + 1))
        role, text = (
            F.split_part(inner, F.lit(template.say), F.lit(index)) for index in (1, 2)
        )
        role = template.unescape(role)
        text = template.unescape(text)
        return F.struct(role.alias("role"), text.alias("text"))

    def extract_span(span: Column) -> Column:
        return template.unescape(F.substr("formatted", span.start + 1, span.length))

    turns = F.filter(
        F.split("formatted", re.escape(template.end) + "\n"), lambda turn: turn != ""
    )
    return rendered.withColumns(
        {
            "turns": F.transform(turns, parse_turn),
            "loss_texts": F.transform("loss_spans", extract_span),
        }
    )


def audit_conversations(
    rendered: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse the rendered text and compute counts and SHA-256 digests per conversation.

    Per-part digests cannot be merged, so each conversation must fit in a single row.
    """
    return _compute_digests(rendered.withColumn("is_whole", F.lit(False)), template)


def audit_log(
    events: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Fold, render and audit a log (see `audit_conversations`), shuffling most text only once.

    Single-part conversations are identified from the key columns alone and hashed in the partition
    that rendered them. Only the text of the remaining conversations is shuffled again.
    """
    single_part_flags = (
        _assign_parts(events, turns_per_part)
        .groupBy("conv_id")
        .agg(
            F.min("part").alias("part"),
            F.expr("min(part) = max(part) AND count(part) = count(*)").alias(
                "is_whole"
            ),
        )
    )
    rendered = render_messages(fold_events(events, turns_per_part), template)
    flagged = rendered.join(
        single_part_flags.hint("shuffle_hash"), ["conv_id", "part"], "left"
    )
    return _compute_digests(flagged, template)


def _assign_parts(events: DataFrame, turns_per_part: int) -> DataFrame:
    part = F.expr(f"turn DIV {turns_per_part}").alias("part")
    return events.select(
        "conv_id", part, "turn", "message_id", "seq", "kind", "role", "text"
    )


def _compute_digests(rendered: DataFrame, template: ChatTemplate) -> DataFrame:
    """Hash each conversation: before the shuffle if its part `is_whole`, otherwise after it."""

    def build_digest_sql(turns_expr: str, loss_expr: str) -> str:
        return f"""struct(
            sha2({turns_expr}, 256) AS turns_sha256,
            bigint(length({loss_expr})) AS loss_chars,
            sha2({loss_expr}, 256) AS loss_sha256)"""

    parts = (
        parse_rendered(rendered, template)
        .selectExpr(
            "*",
            r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '') AS said",
            "array_join(loss_texts, '') AS trained",
        )
        .selectExpr(
            "conv_id",
            "size(turns) AS turns",
            "length(formatted) AS chars",
            f"if(is_whole, {build_digest_sql('said', 'trained')}, NULL) AS digests",
            "if(is_whole, NULL, struct(part, said, trained)) AS texts",
        )
    )
    full_digest_sql = build_digest_sql(
        "array_join(texts.said, '')", "array_join(texts.trained, '')"
    )
    return (
        parts.groupBy("conv_id")
        .agg(
            F.sum("turns").alias("n_turns"),
            F.sum("chars").alias("formatted_chars"),
            F.max("digests").alias("digests"),
            F.sort_array(F.collect_list("texts")).alias("texts"),
        )
        .withColumn("digests", F.expr(f"coalesce(digests, {full_digest_sql})"))
        .select("conv_id", "n_turns", "digests.*", "formatted_chars")
    )
