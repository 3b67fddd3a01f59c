"""Tests for conversation repair. All chat turns, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sharechatter.llm.conversations import (
    repair_conversations,
    build_repair_reports,
    extract_repaired_turns,
)
from sharechatter.llm.grammar import re_pair
from sharechatter.llm.turn_edits import END_SYMBOL, EditCosts, EditSolver
from tests.llm import chats
from tests.llm.corpus import make_df
from tests.support import collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 3 + ["system", "tool", "admin", "User", "", None]
EDITOR = EditSolver(EditCosts())


def generate_turn_rows(rng, conv_id, count):
    def generate_text():
        unique_texts = [f"{rng.random()}{suffix}" for suffix in ("!\n", "?", ".", "")]
        return rng.choice([None, "", " \t", "Hi.", *unique_texts])

    turn_numbers = [*range(-2, count), None]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(ROLES), generate_text())
        for _ in range(count)
    ]


def build_expected_reports(rows):
    conversations = defaultdict(list)
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    return [
        (conv_id, *chats.build_expected_report(conv_rows))
        for conv_id, conv_rows in conversations.items()
    ]


@given(st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=60), min_size=1))
def test_grammar_expands_to_original_sequences(sequences):
    grammar = re_pair(np.concatenate(sequences), np.array(list(map(len, sequences))), 3)

    def expand(symbol):
        return (
            [symbol]
            if symbol < 3
            else expand(grammar.left[symbol]) + expand(grammar.right[symbol])
        )

    assert list(map(expand, grammar.roots)) == sequences


def test_grammar_rules_are_shared_across_conversations():
    sequences = [
        [2, 3] * length + [END_SYMBOL] for length in [1, 2, 3, 4] * 2_000 + [50_000]
    ]
    grammar = re_pair(
        np.concatenate(sequences), np.array(list(map(len, sequences))), END_SYMBOL + 1
    )
    assert len(set(grammar.roots)) == 5
    assert len(grammar.left) - grammar.terminals < 40


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("xsua"), st.sampled_from(["", "a.", "b.", "c.", "cut"])
        ),
        max_size=4,
    )
)
def test_audit_is_lexicographically_smallest_min_cost_script(messages):
    rows = [(turn, *row) for turn, row in enumerate(messages)]
    fault_codes = [
        [None, "truncated", "duplicate", "blank"].index(fault)
        for fault in chats.detect_faults(rows)
    ]
    symbols = [
        4 * fault_code + "xsua".index(role)
        for fault_code, (role, _) in zip(fault_codes, messages, strict=True)
    ] + [END_SYMBOL]
    (edits,) = EDITOR.edit(
        np.array(symbols), np.array([len(symbols)]), np.zeros(1, int), np.zeros(1, int)
    ).to_pylist()
    assert (edits["cost"], edits["audit"]) == chats.find_min_cost_edit_script(
        rows, prune=False
    )[:2]


def test_repairs_single_conversation(spark):
    messages = [
        ("system", "Be brief."),
        *(("user", text) for text in ("Hi!", "Hi!", "Hello.", " ", "And")),
    ]
    turns_df = make_df(
        spark, [(7, 2 * turn, *row) for turn, row in enumerate(messages)], TURNS_SCHEMA
    )
    expected_turns = [
        {"role": role, "text": text}
        for role, text in [*messages[:2], ("assistant", "Hello.")]
    ]
    assert collect_sorted_rows(repair_conversations(turns_df)) == [
        (7, 0, True, 5, 1, 1, 1, 4, 7, "KKDRDD", expected_turns)
    ]
    assert collect_sorted_rows(
        repair_conversations(turns_df, EditCosts(delete=20)), "cost", "audit"
    ) == [(48, "RRDKDR")]


@pytest.mark.parametrize("part_bytes", [9_000, 4 << 20])
def test_edge_cases_match_brute_force_for_any_part_size(spark, part_bytes):
    rng = random.Random(1)
    rows = generate_turn_rows(rng, None, 12) + generate_turn_rows(rng, -2, 200)
    rows += [(-1, 0, "user", "long " * 300_000 + "."), (-1, 1, "assistant", "Yes.")] + [
        (-1, None, None, None)
    ] * 40
    for conv_id in range(300):
        rows += generate_turn_rows(rng, conv_id, rng.randint(1, 9)) * rng.choice(
            [1, 1, 1, 2]
        )
    repairs = repair_conversations(
        make_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA), part_bytes=part_bytes
    )
    assert collect_sorted_rows(build_repair_reports(repairs)) == build_expected_reports(
        rows
    )


def test_large_conversation_is_repaired_in_bounded_parts(spark):
    role_expr = (
        "CASE WHEN id % 2 = 0 OR id = 20001 THEN 'user' ELSE 'assistant' END AS role"
    )
    turns_df = spark.range(30_000).selectExpr(
        "1L AS conv_id", "id AS turn", role_expr, "id || '.' AS text"
    )
    parts = collect_sorted_rows(repair_conversations(turns_df), "part", "audit")
    assert max(len(audit) for _, audit in parts) <= 4_097
    assert "".join(audit for _, audit in parts) == "K" * 20_001 + "R" + "K" * 9_998


def test_repaired_turns_are_numbered_consecutively_across_parts(spark):
    rng = random.Random(2)
    conversations = {
        conv_id: generate_turn_rows(rng, conv_id, count)
        for conv_id, count in ((None, 40), (1, 90), (2, 6))
    }
    conversations[3] = [(3, 0, "user", " ")]
    expected = [
        (conv_id, turn, *message)
        for conv_id, conv_rows in conversations.items()
        for turn, message in enumerate(
            chats.find_min_cost_edit_script(
                chats.sort_turns([row[1:] for row in conv_rows])
            )[2]
        )
    ]
    turns_df = make_df(
        spark,
        [row for conv_rows in conversations.values() for row in conv_rows],
        TURNS_SCHEMA,
    )
    assert (
        collect_sorted_rows(
            extract_repaired_turns(repair_conversations(turns_df, part_bytes=9_000))
        )
        == expected
    )


def test_handles_empty_input(spark):
    assert (
        extract_repaired_turns(
            repair_conversations(make_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
    assert (
        build_repair_reports(
            repair_conversations(make_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
