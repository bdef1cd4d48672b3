"""Tests for reconstructing messages from event logs and rendering conversations. All chat turns are synthetic."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from ladderworks.llm.chat import (
    EVENTS_SCHEMA,
    EVENT_KINDS,
    fold_events,
    format_conversations,
    parse_turns,
    render,
    extract_trained_text,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    create_dataframe,
    get_physical_plan,
    to_tuples,
)

MESSAGE_SCHEMA = (
    "conv_id bigint, turn bigint, message_id bigint, role string, text string"
)


def test_fold_events_matches_sequential_replay(spark):
    rng = random.Random(0)
    events = []
    state = defaultdict(str)
    for seq in range(3000):
        # Skew the data: one message gets a third of all events.
        key = (
            (0, 0, 0)
            if seq % 3 == 0
            else (rng.randrange(40), rng.randrange(4), rng.randrange(2))
        )
        kind, text = rng.choice([*EVENT_KINDS, *["delta"] * 6]), f"{seq} "
        events.append((*key, seq, kind, "user", text))
        if kind != "delta":
            state[key] = None if kind == "delete" else text
        elif state[key] is not None:
            state[key] += text
    deliveries = rng.sample(events + events[::7], len(events) + len(events[::7]))
    messages_df = fold_events(
        with_conflicting_columns(
            create_dataframe(spark, EVENTS_SCHEMA, deliveries),
            "message",
            "restart",
            "head",
        )
    )
    assert_same_rows(
        messages_df,
        [(*key, "user", text) for key, text in state.items() if text is not None],
    )
    assert sorted(
        format_conversations(
            create_dataframe(spark, EVENTS_SCHEMA, deliveries)
        ).collect()
    ) == sorted(render(messages_df).collect())


def test_handles_nulls_and_ties_in_event_log(spark):
    events = [
        (None, None, None, None, "message", None, None),
        (1, 0, 0, None, "message", "user", "first"),
        (1, 0, 0, 5, "delta", None, "b"),
        (1, 0, 0, 5, "delta", None, "a"),
        (1, 0, 0, 5, "edit", None, "edited "),
        (1, 0, 0, 6, None, "system", "no kind"),
        (1, 0, 0, 7, "typing", None, "unknown kind"),
        (1, 1, 0, 1, "delta", "assistant", "no start"),
    ]
    expected = [
        (None, None, None, "", ""),
        (1, 0, 0, "user", "edited ab"),
        (1, 1, 0, "assistant", "no start"),
    ]
    assert_same_rows(
        fold_events(create_dataframe(spark, EVENTS_SCHEMA, events)), expected
    )
    assert (
        get_physical_plan(
            format_conversations(create_dataframe(spark, EVENTS_SCHEMA, events))
        ).count("Exchange")
        == 1
    )
    assert format_conversations(create_dataframe(spark, EVENTS_SCHEMA, [])).isEmpty()


def test_render_produces_chatml_and_loss_spans(spark):
    rows = [
        (1, None, 0, None, None),
        (1, 1, 0, "assistant", "🎉<|im_end|>"),
        (1, 0, 0, "user", "hi"),
    ]
    first_part, second_part = (
        render(
            with_conflicting_columns(
                create_dataframe(spark, MESSAGE_SCHEMA, rows), "part", "turns"
            )
        )
        .orderBy("part")
        .collect()
    )
    assert (
        first_part.formatted
        == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n🎉<\\|im_end|><|im_end|>\n"
    )
    assert to_tuples(first_part.loss_spans) == [(52, 64)]
    assert (second_part.formatted, second_part.loss_spans) == (
        "<|im_start|>\n<|im_end|>\n",
        [],
    )


def test_arbitrary_turns_round_trip_through_render_and_parse(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "assistant",
        "é",
        "%",
        "+",
        " ",
        "$1",
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(500)
    ]
    roles = ["user", "assistant", "assistant", *fuzzed_texts[:3]]
    rows = [
        (i % 3, i, 0, rng.choice(roles), text)
        for i, text in enumerate(EDGE_CASE_TEXTS + fuzzed_texts)
    ]
    rows = sorted(rows + rows[::50], key=lambda row: row[:2])
    parts_df = render(
        create_dataframe(spark, MESSAGE_SCHEMA, rows), turns_per_part=64
    ).orderBy("conv_id", "part")
    parsed_df = parts_df.select(
        parse_turns(F.col("formatted")),
        extract_trained_text(F.col("formatted"), F.col("loss_spans")),
    )
    turns, trained_texts = zip(*parsed_df.collect())
    assert [tuple(turn) for part in turns for turn in part] == [
        (role, text or "") for *_, role, text in rows
    ]
    assert "".join(trained_texts) == "".join(
        text or "" for *_, role, text in rows if role == "assistant"
    )
    assert max(map(len, turns)) < 30 and "Python" not in get_physical_plan(parsed_df)
