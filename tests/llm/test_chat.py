"""Tests for chat formatting: turn order validation, loss masking and round-trip parsing. All turns are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from hitcurve.llm.chat import (
    START,
    ChatTemplate,
    digests,
    format_conversations,
    format_parts,
)
from hitcurve.llm.tables import SCHEMAS
from tests.llm.corpus import EDGE_CASE_TEXTS, executed_plan, make_df

ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "x": "narrator\n<|im_end|> é",
    "-": None,
}


def make_turns_df(spark, rows):
    return make_df(spark, rows, SCHEMAS["conversations"])


def test_segments_include_text_loss_mask_and_state(spark):
    turns_df = make_turns_df(
        spark, [(1, 1, "assistant", "Hi"), (1, 0, "user", "<|im_end|>")]
    )
    (row,) = format_conversations(turns_df).collect()
    assert row.status == "complete"
    assert (
        row.text
        == "<|im_start|>user\n<\\|im_end|><|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
    )
    assert [
        (segment.kind, segment.loss, segment.state) for segment in row.segments
    ] == [
        ("header", False, "asked"),
        ("text", False, "asked"),
        ("footer", False, "asked"),
        ("header", False, "answered"),
        ("text", True, "answered"),
        ("footer", False, "answered"),
    ]


@pytest.mark.parametrize("part_turns", [1, 3, 256])
def test_state_machine_matches_grammar_across_parts(spark, part_turns):
    rng = random.Random(6)
    role_sequences = ["ua" * 400, "ua" * 200 + "a" + "ua" * 200, "suatta", "s", "a"]
    role_sequences += [
        "".join(rng.choices(["ua", "ua", "ua", "ta", *ROLES], k=rng.randrange(1, 5)))
        for _ in range(200)
    ]
    rows = [
        (conv_id, turn - 2, ROLES[role], "")
        for conv_id, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]

    def get_expected_status(roles):
        if re.fullmatch("s?u(a(u|t+))*a", roles):
            return "complete"
        return (
            "unfinished" if re.fullmatch("s?(u(a(u|t+))*)?", roles) else "out_of_order"
        )

    status_df = format_conversations(
        make_turns_df(spark, rows), part_turns=part_turns
    ).select("conv_id", "status")
    assert dict(status_df.collect()) == dict(
        enumerate(map(get_expected_status, role_sequences))
    )


def test_text_and_roles_round_trip_without_control_token_injection(spark):
    rng = random.Random(7)
    fragments = [
        "<",
        "\\",
        "|im_end|>",
        "|im_start|>",
        "<|endoftext|>",
        "\n",
        "$1",
        "assistant",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "<" + "\\" * 50_000,
        *("".join(rng.choices(fragments, k=8)) for _ in range(300)),
    ]
    rows = [
        (turn % 7, turn, rng.choice(list(ROLES.values())), text)
        for turn, text in enumerate(texts)
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows), part_turns=50)
    loss_chars = dict(digests(formatted_df).select("conv_id", "loss_chars").collect())
    for row in formatted_df.withColumn(
        "turns", ChatTemplate().read_turns(col("text"))
    ).collect():
        expected_turns = [
            (role or "", text or "")
            for conv_id, _, role, text in rows
            if conv_id == row.conv_id
        ]
        assert row.turns == expected_turns
        assert [row.text.count(token) for token in ChatTemplate().controls] == [
            len(expected_turns),
            len(expected_turns),
            0,
        ]
        assert loss_chars[row.conv_id] == sum(
            len(text) for role, text in expected_turns if role == "assistant"
        )


def test_handles_ties_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
    ]
    turns_df = make_turns_df(spark, rows).withColumns(
        {"part": lit("x"), "segments": lit(1), "status": lit(2)}
    )
    (row,) = format_conversations(turns_df).collect()
    assert (row.conv_id, row.status) == (None, "out_of_order")
    assert [segment.text for segment in row.segments if segment.kind == "text"] == [
        "a",
        "a",
        "b",
        "last",
    ]


def test_custom_template_overrides_markers_loss_mask_and_transitions(spark):
    transitions = {START: {"bot": "said"}, "said": {"bot": "said"}}
    template = ChatTemplate("[T]", "[/T]", (), ("bot",), True, transitions, ("said",))
    (row,) = format_conversations(
        make_turns_df(spark, [(1, 0, "bot", "[T]"), (1, 1, "bot", "x")]), template
    ).collect()
    assert (row.status, row.text) == ("complete", "[T]bot\n[\\T][/T]\n[T]bot\nx[/T]\n")
    assert [segment.loss for segment in row.segments] == [False, True, True] * 2
    with pytest.raises(ValueError):
        ChatTemplate(turn_start="###")


def test_splits_long_conversation_into_bounded_parts_without_python_udfs(spark):
    parts_df = format_parts(
        make_turns_df(spark, [(1, turn, "user", "x") for turn in range(1000)]),
        part_turns=100,
    )
    assert [len(row.segments) for row in parts_df.collect()] == [300] * 10
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", executed_plan(parts_df)
    )
    assert format_conversations(make_turns_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "turn, states",
    [
        ("id * 1000", ["asked", "answered"] * 10_000),
        ("cast(null as int)", ["out_of_order"] * 20_000),
    ],
)
def test_long_conversations_with_sparse_or_missing_turn_numbers(spark, turn, states):
    role_expr = "if(id % 2 = 0, 'user', 'assistant') as role"
    turns_df = spark.range(len(states)).selectExpr(
        "1 as conv_id", f"{turn} as turn", role_expr, "'made up' as text"
    )
    assert (
        format_conversations(turns_df).select("segments.state").first()[0][::3]
        == states
    )
