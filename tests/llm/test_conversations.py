"""Tests for conversation repair. All chat turns are synthetic, and many are intentionally malformed."""

import hashlib
import random
import re
from functools import cache
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import frames, queries
from riskframe.llm.conversations import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from riskframe.llm.role_grammar import (
    END,
    START,
    EditCosts,
    RepairParser,
    RoleGrammar,
    compose_paths,
)
from riskframe.sources.storage import create_local_dataframe
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import assert_same_rows, physical_plan, records

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
WHITE_SPACE = " \t\n\x0b\x0c\r"
ROLE_FAULT_STRATEGY = st.lists(
    st.tuples(st.sampled_from("suuaa?"), st.sampled_from("----bdt")),
    min_size=1,
    max_size=40,
)


def turns(spark, rows):
    return with_clashing_columns(create_local_dataframe(spark, rows, SCHEMA))


def enumerate_repairs(role_codes: str, faults: str) -> list[tuple[int, str]]:
    """Return (cost, audit) for every edit script that yields a valid role sequence with at most one insertion per gap."""
    inserts = [(0, "", ""), (2, "I", "u"), (2, "I", "a")]
    choices = [inserts]
    for role_code, fault in zip(role_codes, faults):
        penalty = fault == "t"
        keep_edits = (
            []
            if fault in "bd"
            else [
                (penalty, "K", role_code),
                (2 + penalty, "R", "u"),
                (2 + penalty, "R", "a"),
            ]
        )
        choices += [[(3, "D", ""), *keep_edits], inserts]
    scripts = (zip(*script) for script in product(*choices))
    valid_scripts = (
        script
        for script in map(tuple, scripts)
        if re.fullmatch("(s?(ua)+)?", "".join(script[2]))
    )
    return [(sum(costs), "".join(audit)) for costs, audit, _ in valid_scripts]


def reference_report(conv_id: int | None, rows: list[tuple]) -> tuple:
    """Compute one conversation's report by dynamic programming over suffixes, without parser stacks or chunking."""
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    messages = [row[2:] for row in rows]
    turn_numbers = {turn for has_turn_number, turn, *_ in rows if has_turn_number}
    faults = []
    for i, (role, text) in enumerate(messages):
        stripped = text.strip(WHITE_SPACE)
        faults.append(
            "b"
            if not stripped
            else "d" if (role, text) in messages[:i] else "t"[stripped[-1] in ".!?" :]
        )

    @cache
    def find_best_repair(i: int, prev_role: str, n_inserted: int) -> tuple:
        next_role = "assistant" if prev_role == "u" else "user"
        steps = (
            [(2, "I", (f"{next_role}:",), i, next_role[0], n_inserted + 1)]
            if n_inserted < 2
            else []
        )
        if i < len(messages):
            (role, text), penalty = messages[i], faults[i] == "t"
            steps.append((3, "D", (), i + 1, prev_role, 0))
            if faults[i] not in ("b", "d"):
                steps.append(
                    (2 + penalty, "R", (f"{next_role}:{text}",), i + 1, next_role[0], 0)
                )
                if role[:1] == next_role[0] or (role[:1], prev_role) == ("s", ""):
                    steps.append((penalty, "K", (f"{role}:{text}",), i + 1, role[0], 0))
        candidates = [
            tuple(head + tail for head, tail in zip(step, find_best_repair(*step[3:])))
            for step in steps
        ]
        return min(
            [
                *candidates,
                (0 if i == len(messages) and prev_role in ("", "a") else 10**9, "", ()),
            ]
        )

    cost, audit, lines = find_best_repair(0, "", 0)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_illegal = sum(
        prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
        for prev, curr in zip(messages, messages[1:])
    )
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (
        conv_id,
        gaps if gaps < 2**63 else None,
        *map(faults.count, "bdt"),
        n_illegal,
        cost,
        audit,
        digest,
    )


def reports(rows: list[tuple]) -> list[tuple]:
    return [
        reference_report(conv_id, [row[1:] for row in rows if row[0] == conv_id])
        for conv_id in {row[0] for row in rows}
    ]


def edge_case_turns() -> list[tuple]:
    rng = random.Random(3)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "tool",
        "agent",
        "User",
        "😀",
        "",
        None,
    ]
    texts = [None, "", " \t", "Yes.", "Why? \n", "cut off", "No!\xa0", "東京."]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(2 * size)]),
            rng.choice(roles),
            rng.choice(text_choices),
        )
        for conv_id, size in [
            (None, 5),
            *enumerate([1, 1, 2, 3, 4, 5, 8, 8, 9, 17, 90]),
        ]
        for text_choices in (texts + [f"Line {i}."] * 12 for i in range(size))
    ]
    rows += [
        (20, 0, "user", generate_text(1, 90_000) + "."),
        (20, 1, "assistant", "." * 70_000),
        (21, 0, "system", "Alone."),
    ]
    rows += [
        (22, -(2**63), "user", "First."),
        (22, 2**63 - 1, "assistant", "Last."),
        (23, None, None, None),
    ]
    return rows + [(24, 7, "user", "Again.")] * 30


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_parser_finds_minimum_cost_edit_script(length):
    parser = RepairParser()
    for turn_codes in product(["s-", "u-", "a-", "?t", "ab"], repeat=length):
        role_codes, faults = ("".join(code[i] for code in turn_codes) for i in (0, 1))
        assert parser.repair(role_codes, faults)[:2] == min(
            enumerate_repairs(role_codes, faults)
        )


@settings(max_examples=150, deadline=None, database=None)
@given(ROLE_FAULT_STRATEGY, st.integers(1, 7))
def test_chunked_repair_matches_unchunked_repair(turn_codes, chunk_size):
    parser, (role_codes, faults) = RepairParser(), map("".join, zip(*turn_codes))
    chunks = [
        (role_codes[i : i + chunk_size], faults[i : i + chunk_size])
        for i in range(0, len(turn_codes), chunk_size)
    ]
    (path,) = (
        path
        for path in compose_paths([parser.passages(*chunk) for chunk in chunks])
        if path[:2] == (START, END)
    )
    audit = "".join(
        parser.repair(*chunk, *endpoints).audit
        for chunk, *endpoints in zip(chunks, path.via, path.via[1:])
    )
    assert (path.cost, audit) == parser.repair(role_codes, faults)[:2]


def test_parser_supports_grammar_conflicts_and_custom_costs():
    rules = {"chat": ["open a"], "open": ["u", "chat u", "open a t"]}
    parser = RepairParser(RoleGrammar(rules), EditCosts(delete=1, rerole=5, insert=5))
    assert parser.repair("uatatau", "-------")[:2] == (1, "KKKKKKD")
    assert parser.legal_pairs() == [
        "at",
        "au",
        "ta",
        "ua",
    ] and RepairParser().legal_pairs() == ["au", "su", "ua"]
    with pytest.raises(ValueError):
        RoleGrammar({"chat": ["u chat a"]})


@pytest.mark.parametrize(
    "part_turns, fan_in, broadcast_groups", [(256, 256, 100), (4, 7, 0)]
)
def test_edge_case_turns_match_reference_with_and_without_chunking(
    spark, monkeypatch, part_turns, fan_in, broadcast_groups
):
    monkeypatch.setattr(frames, "BROADCAST_GROUPS", broadcast_groups)
    repaired = repair_conversations(
        turns(spark, edge_case_turns()), part_turns=part_turns, fan_in=fan_in
    )
    expected = turns(spark, [*edge_case_turns(), (99, 0, "user", "Lost.")])
    assert_same_rows(
        repair_report(repaired, expected),
        [*reports(edge_case_turns()), reference_report(99, [])],
    )
    assert (
        repaired.selectExpr("max(length(replace(audit, 'I')))").first()[0] <= part_turns
    )


@pytest.mark.parametrize("part_turns", [256, 4])
def test_repaired_turns_are_contiguous_and_match_reference(spark, part_turns):
    actual = repaired_turns(
        repair_conversations(turns(spark, edge_case_turns()), part_turns=part_turns)
    ).collect()
    for conv_id, *_, digest in reports(edge_case_turns()):
        conv_turns = sorted(row[1:] for row in actual if row.conv_id == conv_id)
        assert [turn for turn, *_ in conv_turns] == list(range(len(conv_turns)))
        assert (
            hashlib.sha256(
                "\n".join(f"{role}:{text}" for _, role, text in conv_turns).encode()
            ).hexdigest()
            == digest
        )


def test_repaired_messages_reflect_all_edit_types(spark):
    messages = [
        ("system", "Be brief."),
        ("assistant", "Hi."),
        ("user", " "),
        ("user", "Well?"),
        ("user", "Fine"),
    ]
    (repaired,) = repair_conversations(
        turns(spark, [(1, 2 * i, *turn) for i, turn in enumerate(messages)])
    ).collect()
    assert list(map(tuple, repaired.messages)) == [
        messages[0],
        ("user", ""),
        messages[1],
        messages[3],
        ("assistant", "Fine"),
    ]
    assert (repaired.audit, repaired.cost, repaired.gaps, repaired.illegal) == (
        "KIKDKR",
        8,
        4,
        3,
    )


def test_query_matches_reference_with_one_shuffle(spark, data_dir):
    repaired = queries.repaired_conversations(spark, data_dir)
    assert physical_plan(repaired).count("Exchange") == 1
    rows = [tuple(row.values()) for row in records(data_dir, "conversations")]
    assert_same_rows(repair_report(repaired), reports(rows))


def test_empty_input_returns_no_rows(spark):
    assert (
        repair_report(
            repair_conversations(turns(spark, [])), turns(spark, [])
        ).collect()
        == []
    )
    assert repaired_turns(repair_conversations(turns(spark, []))).collect() == []
