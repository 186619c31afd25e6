"""Tests for chat event folding, rendering and parsing. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest

from tallylake.llm import chat
from tests.llm.corpora import sort_null_safe, with_conflicting_columns
from tests.samples import make_df, collect_tuples

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq int, kind string, role string, text string"


def make_events_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        make_df(spark, EVENTS_SCHEMA, random.Random(1).sample(rows, len(rows)))
    )


def test_applies_deltas_edits_regenerations_and_deletions(spark):
    events = [
        (1, 0, 1, 1, "start", "user", "Helo"),
        (1, 0, 1, 2, "edit", None, "Hello"),
        (1, 1, 2, 3, "start", "assistant", None),
        (1, 1, 2, 4, "delta", None, "Go away"),
        (1, 1, 2, 5, "regenerate", None, None),
        (1, 1, 2, 6, "delta", None, "Ha"),
        (1, 1, 2, 7, "delta", None, "Ha"),
        (1, 1, 2, 7, "delta", None, "Ha"),
        (1, 1, 2, 8, "typing", None, "..."),
        (1, 1, 2, 10, "delta", None, " 🙂"),
        (1, 2, 3, 11, "start", "user", "Oops"),
        (1, 2, 3, 12, "delete", None, None),
        (1, 2, 3, 13, "delta", None, "late"),
        (None, None, None, None, "delta", None, "b"),
        (None, None, None, None, "start", None, "a"),
        (None, None, None, None, None, None, None),
    ]
    rendered_df = chat.render_messages(chat.fold_events(make_events_df(spark, events)))
    assert sort_null_safe(
        collect_tuples(rendered_df, "conv_id", "formatted", "loss_spans")
    ) == [
        (
            1,
            "<turn>user<text>Hello</turn>\n<turn>assistant<text>HaHa 🙂</turn>\n",
            [(50, 6)],
        ),
        (None, "<turn><text>ab</turn>\n", []),
    ]


@pytest.mark.parametrize(
    "template", [chat.ChatTemplate(), chat.ChatTemplate("[role]", "[say]", "[end]")]
)
def test_arbitrary_text_round_trips(spark, template):
    rng = random.Random(2)
    markers = [template.begin, template.say, template.end]
    fragments = [
        *markers,
        *(marker[1:] for marker in markers),
        markers[0][0],
        "\\",
        "\n",
        "$1",
        "🙂",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    turns = [
        (rng.choice(["user", "assistant", random_text()]), random_text())
        for _ in range(300)
    ]
    turns.append(("assistant", "long " * 400_000))
    events = [(7, n, n, 0, "start", role, text) for n, (role, text) in enumerate(turns)]
    rendered_df = chat.render_messages(
        chat.fold_events(make_events_df(spark, events)), template
    )
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
    )
    (audit_row,) = collect_tuples(chat.audit_conversations(rendered_df, template))
    assert audit_row[:5] == (7, 301, transcript_digest, len(loss_text), loss_digest)
    assert rendered_df.count() == 5


def test_preserves_identical_messages_within_a_turn(spark):
    events = [
        (1, 0, message_id, 0, "start", "user", text)
        for message_id, text in enumerate("bab")
    ]
    (row,) = chat.parse_rendered(
        chat.render_messages(chat.fold_events(make_events_df(spark, events)))
    ).collect()
    assert [turn.text for turn in row.turns] == ["a", "b", "b"]


def test_rendering_uses_one_shuffle_and_no_python_udfs(spark):
    rendered_df = chat.render_messages(
        chat.fold_events(make_events_df(spark, [(1, 0, 0, 0, "start", "user", "Hi")]))
    )
    plan = rendered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_audit_log_is_independent_of_part_size(spark):
    turns_by_conv = {
        1: [0, 1],
        2: range(9),
        3: [None, 0],
        4: [None],
        5: [70, 71],
        None: [0, 1],
    }
    events = [
        (conv_id, turn, 0, 0, "start", "assistant", f"</turn> {conv_id} {turn}")
        for conv_id, turns in turns_by_conv.items()
        for turn in turns
    ]
    events += [(1, 99, 0, 0, "typing", None, None), (5, 0, 0, 0, "delete", None, None)]
    expected = sort_null_safe(
        collect_tuples(
            chat.audit_conversations(
                chat.render_messages(chat.fold_events(make_events_df(spark, events)))
            )
        )
    )
    assert len(expected) == len(turns_by_conv)
    for part_size in 1, 4, 1000:
        assert (
            sort_null_safe(
                collect_tuples(
                    chat.audit_log(
                        make_events_df(spark, events), turns_per_part=part_size
                    )
                )
            )
            == expected
        )


def test_audit_log_does_not_shuffle_rendered_text(spark):
    audit_df = chat.audit_log(
        make_events_df(spark, [(1, 0, 0, 0, "start", "user", "Hi")])
    )
    plan = audit_df._jdf.queryExecution().executedPlan().toString()
    # Expect four shuffles: one for the events, two for the ids and one for the digests.
    assert (
        plan.count("Exchange") == 4 and "Broadcast" not in plan and "Python" not in plan
    )


def test_empty_log_returns_empty_audit(spark):
    assert chat.audit_conversations(
        chat.render_messages(chat.fold_events(make_events_df(spark, [])))
    ).isEmpty()
    assert chat.audit_log(make_events_df(spark, [])).isEmpty()


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="###"):
        chat.ChatTemplate(begin="### ")
