"""Tests for chat formatting. All conversation turns are synthetic."""

import random
from dataclasses import replace
from hashlib import sha256

import pytest

from tests.llm.support import collect_by_id, table, with_conflicting_columns
from tidegate.llm.chat_format import compute_conversation_digests, format_conversations
from tidegate.llm.chat_template import INSTRUCTION_TEMPLATE, RoleFormat

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_formats_segments_with_loss_flags(spark):
    turns = table(
        spark, [(1, 7, "assistant", "Hello."), (1, 3, "user", "Hi!")], TURNS_SCHEMA
    )
    assistant_format = replace(
        INSTRUCTION_TEMPLATE.roles["assistant"], loss_on_closing=True
    )
    roles = {**INSTRUCTION_TEMPLATE.roles, "assistant": assistant_format}
    formatted = format_conversations(turns, replace(INSTRUCTION_TEMPLATE, roles=roles))
    assert [row.segments for row in formatted.orderBy("position").collect()] == [
        [("<s>[INST]", False), ("Hi!", False), ("[/INST]", False)],
        [("[ANSWER]", False), ("Hello.", True), ("</s>", True)],
    ]


def test_flags_invalid_role_transitions(spark):
    role_sequences = [
        "system user assistant",
        "user assistant tool tool assistant user",
        "assistant",
        "user user assistant",
        "user narrator",
    ]
    rows = [
        (conv_id, turn * 50_000, role, "text")
        for conv_id, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles.split())
    ]
    formatted = format_conversations(table(spark, rows, TURNS_SCHEMA))
    assert {
        row.conv_id: row.violation for row in formatted.collect() if row.violation
    } == {
        2: "'assistant' after '(start)'",
        3: "'user' after 'user'",
        4: "'narrator' after 'user'",
    }
    digests = compute_conversation_digests(formatted).orderBy("conv_id").collect()
    assert [row.in_order for row in digests] == [True, True, False, False, False]
    assert [row.finished for row in digests] == [True, False, True, True, False]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    controls = INSTRUCTION_TEMPLATE.controls
    fragments = [
        *controls,
        *(control[:-1] for control in controls),
        *"<[/]>;012\n\\😀 ",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 12)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(200)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    digests = collect_by_id(
        compute_conversation_digests(
            format_conversations(table(spark, rows, TURNS_SCHEMA))
        ),
        "conv_id",
    )
    for conv_id, messages in enumerate(conversations):
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assert digests[conv_id][1:5] == (
            len(messages),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        )


def test_digests_reuse_formatting_shuffle(spark):
    rows = [
        (conv_id, turn * 1000**conv_id, "user", "text")
        for conv_id in range(3)
        for turn in range(3)
    ]
    digests = compute_conversation_digests(
        format_conversations(table(spark, rows, TURNS_SCHEMA))
    )
    assert [row.n_turns for row in digests.collect()] == [3, 3, 3]
    plan = (
        digests._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert "ReusedExchange" in plan
    assert plan.count("REPARTITION_BY_COL") == 1


def test_export_digests_are_independent_of_partitioning(spark, output):
    rows = [
        (conv_id, turn * 10**conv_id, ("user", "assistant")[turn % 2], f"turn {turn}")
        for conv_id in range(7)
        for turn in range(-4, 20)
    ]
    formatted = format_conversations(table(spark, rows, TURNS_SCHEMA))
    assert {row.conv_id for row in formatted.where("is_split").collect()} == {4, 5, 6}
    formatted.repartition(5).write.parquet(output)
    digests = compute_conversation_digests(spark.read.parquet(output)).collect()
    transcript = "".join(
        f"{role}\n{text}\n" for conv_id, _, role, text in rows if conv_id == 0
    )
    assert sorted(row[:3] for row in digests) == [
        (conv_id, 24, digest(transcript)) for conv_id in range(7)
    ]
    assert all(row.in_order and row.finished for row in digests)


def test_handles_edge_case_rows(spark):
    long_text = "word </s> " * 200_000
    rows = [
        (1, None, "user", "last"),
        *[(1, 2, "assistant", long_text)] * 2,
        (1, 0, "user", None),
        (1, 0, None, "tie"),
        (None, 0, "user", "stray"),
    ]
    turns = with_conflicting_columns(table(spark, rows, TURNS_SCHEMA))
    digests = collect_by_id(
        compute_conversation_digests(format_conversations(turns)), "conv_id"
    )
    transcript = "\ntie\nuser\n\n" + f"assistant\n{long_text}\n" * 2 + "user\nlast\n"
    assert digests[1][1:4] == (5, digest(transcript), 2 * len(long_text))
    assert digests[None].formatted_chars == len("<s>[INST]stray[/INST]")
    assert (
        compute_conversation_digests(format_conversations(turns.limit(0))).collect()
        == []
    )


@pytest.mark.parametrize("marker", ["", "[INST]", "INST", "][", "<1>"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError):
        roles = {**INSTRUCTION_TEMPLATE.roles, "critic": RoleFormat(marker, "{end}")}
        replace(INSTRUCTION_TEMPLATE, roles=roles)
