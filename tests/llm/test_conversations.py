"""Tests for conversation repair. All chat turns here are synthetic."""

import random
from itertools import product

import pyarrow as pa
import pytest

from starsift.llm import conversations, role_edits
from starsift.llm.conversations import (
    audit_repairs,
    count_faults,
    list_edits,
    plan_repairs,
    repaired_turns,
)
from starsift.llm.role_edits import END, START, EditCosts
from starsift.plans.reuse import materialize
from starsift.session import settings
from tests.llm.plain_repair import find_min_cost_repair, sort_turns, summary
from tests.llm.support import (
    LARGE_INPUT_SETTINGS,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def table(spark, chats):
    rows = [
        dict(zip(TURNS_SCHEMA.names, (conv_id, *row), strict=True))
        for conv_id, chat in chats.items()
        for row in chat
    ]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(pa.Table.from_pylist(rows, TURNS_SCHEMA))


def generate_conversation(seed, num_turns):
    rng = random.Random(seed)
    roles = (
        ["user"] * 6 + ["assistant"] * 6 + ["system", "admin", "tool", "User", "", None]
    )
    texts = [None, "", " \t\n", "\xa0", "Same.", "Same. \n", "é?", "cut"]
    return [
        (
            rng.choice([turn] * 8 + [None, turn - 1, turn + 3]),
            rng.choice(roles),
            rng.choice([f"Line {turn}!"] * 3 + [f"Line {turn}", rng.choice(texts)]),
        )
        for turn in range(num_turns)
    ]


def assert_repair_matches_reference(plan, chats, costs=EditCosts()):
    expected = [
        (conv_id, *summary(chat, costs)) for conv_id, chat in sorted(chats.items())
    ]
    assert collect_sorted_rows(audit_repairs(plan)) == expected
    assert collect_sorted_rows(count_faults(plan)) == [row[:-2] for row in expected]
    assert collect_sorted_rows(repaired_turns(plan)) == [
        (conv_id, turn_number, *turn)
        for conv_id, chat in sorted(chats.items())
        for turn_number, turn in enumerate(
            find_min_cost_repair(sort_turns(chat), costs)[2]
        )
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(5, 9, 2, 1)], ids=str
)
def test_short_sequences_get_min_cost_audit_with_lexicographic_tie_break(costs):
    steps = role_edits.build_steps_by_code(costs)
    for codes in (
        codes for length in range(5) for codes in product("suaoUAx", repeat=length)
    ):
        rows = [
            (n, code.lower(), "" if code == "x" else f"{n}" + "." * code.islower())
            for n, code in enumerate(codes)
        ]
        path = list(
            role_edits.find_min_cost_path(
                [steps[code] for code in (*codes, END)], START, START
            )
        )
        audit = "".join(edit.edit for transition in path for edit in transition.edits)
        assert (
            sum(transition.cost for transition in path),
            audit,
        ) == find_min_cost_repair(rows, costs)[:2], codes


def test_repair_matches_hand_computed_example(spark):
    chat = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (2, "assistant", " "),
        (5, "user", "Hi!"),
        (6, "user", "And then"),
        (7, "assistant", "Yes."),
    ]
    plan = plan_repairs(
        table(
            spark, {1: chat, 2: [(0, "user", "Anyone?")], 3: [(0, "system", "Alone.")]}
        )
    )
    assert [row[:-1] for row in collect_sorted_rows(audit_repairs(plan))] == [
        (1, 2, 1, 1, 1, 2, 14, "KKDDRKK"),
        (2, 0, 0, 0, 0, 0, 3, "KI"),
        (3, 0, 0, 0, 0, 0, 4, "D"),
    ]
    assert collect_sorted_rows(
        list_edits(plan).filter("cost > 0"),
        "conv_id",
        "step",
        "edit",
        "turn",
        "fault",
        "new_role",
    ) == [
        (1, 2, "D", 1, "duplicate", None),
        (1, 3, "D", 2, "blank", None),
        (1, 4, "R", 5, None, "assistant"),
        (1, 5, "K", 6, "truncated", None),
        (2, 1, "I", None, None, "assistant"),
        (3, 0, "D", 0, None, None),
    ]
    assert get_physical_plan(plan).count("Exchange") == 1


def test_edge_case_conversations_match_reference_repair(spark):
    chats = {
        seed: generate_conversation(seed, 1 + seed % 14) for seed in range(-3, 600)
    }
    chats[2**62] = [
        (0, "user", "long " * 400_000 + "."),
        (1, "assistant", "long " * 200_000),
    ]
    turns_df = with_conflicting_columns(
        table(spark, {**chats, None: generate_conversation(0, 5)}),
        "rows",
        "edits",
        "cost",
        "audit",
    )
    assert_repair_matches_reference(materialize(plan_repairs(turns_df)), chats)


@pytest.mark.parametrize(
    ("costs", "fan_in"),
    [(EditCosts(), 6), (EditCosts(1, 1, 1, 0), 1024)],
    ids=["tree", "many ties"],
)
def test_segmenting_large_conversations_does_not_change_result(spark, costs, fan_in):
    chats = {seed: generate_conversation(seed, 1 + seed) for seed in range(25)}
    chats |= {
        100: generate_conversation(100, 400),
        101: [(3, "user", "Again?")] * 60,
        102: [(None, "user", "x" * 50_000)],
    }
    with settings(spark, LARGE_INPUT_SETTINGS):
        plan = materialize(
            plan_repairs(
                table(spark, chats), costs, 7 * conversations.ROW_OVERHEAD_BYTES, fan_in
            )
        )
    assert (
        plan.selectExpr("max(size(filter(edits, edit -> edit.edit != 'I')))").first()[0]
        == 7
    )
    assert_repair_matches_reference(plan, chats, costs)


def test_handles_empty_input_and_rejects_invalid_options(spark):
    plan = plan_repairs(table(spark, {}))
    assert all(
        transform(plan).isEmpty()
        for transform in (audit_repairs, count_faults, list_edits, repaired_turns)
    )
    for options in (
        {"costs": EditCosts(insert=0)},
        {"fan_in": 1},
        {"segment_bytes": 0},
    ):
        with pytest.raises(ValueError, match="at least"):
            plan_repairs(table(spark, {}), **options)
