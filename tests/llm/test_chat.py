"""Tests for chat windowing. All conversations defined here are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql
from tests.llm.made_up import uses_python_udf, table
from zonecast.llm import chat, queries, queries_sql

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_windows(spark, rows, **options):
    windows = chat.format_windows(
        table(spark, rows, SCHEMA), tokens=F.length("text"), **options
    )
    return chat.parse_windows(windows).orderBy("conv_id", "first_turn").collect()


def generate_conversations():
    rng, rows = random.Random(1), []
    for conv_id in range(40):
        roles = ["system"] * (conv_id % 2) + ["user", "assistant"] * (
            400 if conv_id == 1 else 6
        )
        for turn, role in enumerate(roles):
            length = (
                12 if role == "system" else rng.choice([0, 3, 8, 15, 25, 40, 70, 130])
            )
            rows.append(
                (conv_id, turn * 7, role, f"{turn:03d}".ljust(length, "x")[:length])
            )
    return rows


def test_windows_match_hand_computed_example(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    rows = [(1, turn, role, str(turn) * 6) for turn, role in enumerate(roles)]
    first, second = collect_windows(spark, rows, budget=50, history=10)
    assert (first.first_turn, first.repeated_turns, first.tokens, first.targets) == (
        0,
        0,
        50,
        ["222222", "444444"],
    )
    assert second.text == (
        "<turn>system\n000000</turn>\n<turn>assistant\n444444</turn>\n"
        "<turn>user\n555555</turn>\n<turn>assistant\n666666</turn>\n"
    )
    assert (second.first_turn, second.repeated_turns, second.tokens) == (5, 2, 40)
    assert [second.text[span.start : span.end] for span in second.loss_spans] == [
        "666666"
    ]


@pytest.mark.parametrize("history", [0, 30])
def test_windows_respect_budget_and_retain_system_turn_and_max_history(spark, history):
    rows, budget = generate_conversations(), 100
    for conv_id, windows in groupby(
        collect_windows(spark, rows, budget=budget, history=history),
        lambda w: w.conv_id,
    ):
        turns, windows = [row[2:] for row in rows if row[0] == conv_id], list(windows)
        token_counts, num_system_turns = [
            len(text) + chat.MARKER_TOKENS for _, text in turns
        ], conv_id % 2
        assert [tuple(turn) for window in windows for turn in window.turns] == turns
        assert [text for window in windows for text in window.targets] == [
            t for r, t in turns if r == "assistant"
        ]
        for window in windows[1:]:
            start = window.first_turn - window.repeated_turns + num_system_turns
            end = window.first_turn + len(window.turns)
            turn_indices = [*range(num_system_turns), *range(start, end)]
            assert window.text == "".join(
                f"<turn>{turns[n][0]}\n{turns[n][1]}</turn>\n" for n in turn_indices
            )
            assert window.tokens == sum(token_counts[n] for n in turn_indices)
            assert window.over_budget == (window.tokens > budget)
            assert not window.over_budget or end - start == 1
            history_tokens = sum(token_counts[start : window.first_turn])
            assert history_tokens <= history
            assert start == num_system_turns or token_counts[start - 1] > min(
                history - history_tokens, budget - window.tokens
            )


def test_splitting_long_conversation_produces_same_windows(spark, at_scale):
    rows = generate_conversations()
    options = {"budget": 100, "history": 30}
    assert collect_windows(spark, rows, long_turns=50, **options) == collect_windows(
        spark, rows, **options
    )


def test_control_strings_and_edge_case_rows_round_trip(spark):
    rng, fragments = random.Random(2), [
        "<turn>",
        "</turn>",
        "\n",
        "&",
        "amp;",
        "lt;",
        "#10;",
        "<",
        "turn>",
        "\\",
        "😀",
    ]
    rows = [
        (n, 0, *("".join(rng.choices(fragments, k=6)) for _ in range(2)))
        for n in range(200)
    ]
    rows += [(n, 1, "assistant", text) for n, _, _, text in rows]
    edge_case_rows = [
        (None, None, "assistant", "z" * 300_000),
        (None, 1, None, None),
        *[(None, 1, "assistant", "")] * 2,
    ]
    windows = collect_windows(spark, rows + edge_case_rows)
    for window in (window for window in windows if window.conv_id is not None):
        assert [tuple(turn) for turn in window.turns] == [
            row[2:] for row in rows if row[0] == window.conv_id
        ]
        assert (
            window.targets == [window.turns[1].text]
            and window.text.count("</turn>") == 2
        )
    null_id_turns = [
        tuple(turn)
        for window in windows
        if window.conv_id is None
        for turn in window.turns
    ]
    assert null_id_turns == [
        ("", ""),
        ("assistant", ""),
        ("assistant", ""),
        ("assistant", "z" * 300_000),
    ]


def test_empty_input_produces_no_windows(spark):
    assert collect_windows(spark, []) == []


def test_sample_digests_match_sql_without_python_udfs(spark, sample_dir):
    digests = chat.conversation_digests(
        chat.format_windows(queries.CONVERSATIONS.read(spark, sample_dir), budget=300)
    )
    expected = run_sql(queries_sql.CONVERSATION_DIGESTS, sample_dir)
    assert_same_rows(digests.select(*expected.column_names), expected)
    assert not uses_python_udf(digests)
