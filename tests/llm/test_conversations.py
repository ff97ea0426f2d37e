"""Test conversation repair against an exhaustive edit search. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, lit, sha2, spark_partition_id
from pyspark.sql.types import LongType, StringType
from tallyvault.llm.conversations import (
    SHORT_TURNS,
    plan_repairs,
    repair_conversations,
    compute_transcript_digests,
)
from tallyvault.llm.repair_automaton import EditCosts, SuffixAutomaton
from tallyvault.schemas import build_schema
from tests.support import assert_same_rows, make_df, measured, rows_of, settings

TURNS_SCHEMA = build_schema(
    conv_id=LongType(), turn=LongType(), role=StringType(), text=StringType()
)
ROLES = {"u": "user", "a": "assistant"}


def find_min_cost_repair(
    signature: str, costs: EditCosts = EditCosts()
) -> tuple[int, str, str]:
    """Return the cheapest (cost, audit, role sequence) by trying every edit on every valid prefix, left to right."""

    def update_state(states: dict, role_codes: str, cost: int, audit: str) -> None:
        if re.fullmatch("s?(ua)*u?", role_codes):
            states[role_codes] = min(
                (cost, audit), states.get(role_codes, (cost, audit))
            )

    def add_insertions(states: dict) -> dict:
        for role_codes, (cost, audit) in list(states.items()):
            for inserted in ("u", "a", "ua", "au"):
                update_state(
                    states,
                    role_codes + inserted,
                    cost + costs.insert * len(inserted),
                    audit + "I" * len(inserted),
                )
        return states

    states = add_insertions({"": (0, "")})
    for symbol in signature:
        next_states = {}
        for role_codes, (cost, audit) in states.items():
            update_state(next_states, role_codes, cost + costs.delete, audit + "D")
            if symbol != "x":
                cost += costs.truncated * symbol.isupper()
                update_state(
                    next_states, role_codes + symbol.lower(), cost, audit + "K"
                )
                for role_code in ROLES:
                    update_state(
                        next_states,
                        role_codes + role_code,
                        cost + costs.rerole,
                        audit + "R",
                    )
        states = add_insertions(next_states)
    return min(
        (*best, role_codes)
        for role_codes, best in states.items()
        if re.fullmatch("(s?(ua)+)?", role_codes)
    )


def reference_repair(turns: list[tuple]) -> tuple[tuple, list[tuple]]:
    """Repair one conversation of (turn, role, text) rows; return its metrics and (role, text, edit, source turn) rows."""
    turns = [(turn, role or "", text or "") for turn, role, text in turns]
    turns.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1].encode(),
            row[2].encode(),
        )
    )
    defects, seen = [], set()
    for _, role, text in turns:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        defects.append(
            "b"
            if not last_char
            else "d" if (role, text) in seen else "t" if last_char not in ".!?" else ""
        )
        seen.add((role, text))
    role_codes = [
        role[0] if role.startswith(tuple("sua")) else "o" for _, role, _ in turns
    ]
    symbols = [
        {"": code, "t": code.upper()}.get(defect, "x")
        for code, defect in zip(role_codes, defects)
    ]
    cost, audit, repaired_codes = find_min_cost_repair("".join(symbols))
    repaired, source_turns = [], iter(turns)
    for edit in audit:
        turn, role, text = (None, None, "") if edit == "I" else next(source_turns)
        if edit != "D":
            repaired.append(
                (
                    role if edit == "K" else ROLES[repaired_codes[len(repaired)]],
                    text,
                    edit,
                    turn,
                )
            )
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        first + second not in ("su", "ua", "au")
        for first, second in pairwise(role_codes)
    )
    return (
        n_gaps,
        *map(defects.count, "bdt"),
        n_invalid_transitions,
        cost,
        audit,
    ), repaired


def transcript_digest(repaired: list[tuple]) -> str:
    return hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text, *_ in repaired).encode()
    ).hexdigest()


def generate_edge_case_turns(seed: int = 0) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
    texts = [
        None,
        "",
        " \t\v\r\n",
        "Hi.",
        "Hi.",
        "Why? \n",
        "So!",
        "cut off",
        "Ça va。",
        "No. ",
    ]
    return [
        (
            rng.choice([None, *range(120)]),
            rng.choice([None, *range(-1, 9)]),
            rng.choice(roles),
            rng.choice([rng.choice(texts), f"Turn {i}."]),
        )
        for i in range(600)
    ] + [(500, 0, "user", "Again.")] * 3


def group_by_conversation(rows: list[tuple]) -> dict:
    grouped = defaultdict(list)
    for conv_id, *turn in rows:
        grouped[conv_id].append(turn)
    return grouped


@pytest.mark.parametrize(
    "costs",
    [
        EditCosts(),
        EditCosts(rerole=1, delete=1, insert=1, truncated=0),
        EditCosts(5, 2, 1, 3),
    ],
)
def test_automaton_finds_min_cost_repair_with_lexicographic_tie_break(costs):
    rng = random.Random(0)
    automaton = SuffixAutomaton(costs)
    signatures = [
        "".join(symbols)
        for length in range(4)
        for symbols in product("suaoSUAOx", repeat=length)
    ]
    signatures += [
        "".join(rng.choices("suauauaoUAx", k=rng.randint(4, 12))) for _ in range(200)
    ]
    assert [automaton.repair(sig) for sig in signatures] == [
        find_min_cost_repair(sig, costs)[:2] for sig in signatures
    ]


def test_distinct_suffixes_are_computed_once_except_at_range_boundaries(spark):
    signatures = ["".join(symbols) for symbols in product("uax", repeat=6)]
    plans_df = plan_repairs(
        spark.createDataFrame([(sig,) for sig in signatures * 2], "signature string"),
        EditCosts(),
    )
    n_plans, n_nodes = plans_df.agg(count("*"), F.sum("new_nodes")).first()
    suffixes = {sig[start:] for sig in signatures for start in range(6)}
    assert (
        n_plans == len(signatures) and len(suffixes) <= n_nodes <= len(suffixes) + 3 * 5
    )


@pytest.mark.parametrize("short", [0, 4, SHORT_TURNS])
@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_edge_case_repairs_match_reference(
    spark, as_if_large, monkeypatch, broadcast_bytes, short
):
    monkeypatch.setattr("tallyvault.llm.conversations.SHORT_TURNS", short)
    monkeypatch.setattr("tallyvault.llm.long_conversations.STRETCH_TURNS", 3)
    monkeypatch.setattr(
        "tallyvault.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    long_text = "word " * 300_000
    rows = generate_edge_case_turns() + [
        (501, 0, "user", long_text + "one."),
        (501, 1, "user", long_text + "two."),
    ]
    conflicting_columns = {
        name: lit(name)
        for name in ("place", "signature", "audit", "digest", "first", "edit", "turns")
    }
    repairs = repair_conversations(
        make_df(spark, rows, TURNS_SCHEMA)
        .repartition(3)
        .withColumns(conflicting_columns)
    )
    expected = {
        conv_id: reference_repair(turns)
        for conv_id, turns in group_by_conversation(rows).items()
    }
    assert_same_rows(
        repairs.report,
        [(conv_id, *metrics) for conv_id, (metrics, _) in expected.items()],
    )
    transcripts = {conv_id: turns for conv_id, (_, turns) in expected.items() if turns}
    turns = [
        (conv_id, i, *turn)
        for conv_id, transcript in transcripts.items()
        for i, turn in enumerate(transcript)
    ]
    assert_same_rows(repairs.turns, turns)
    digests = [
        (conv_id, transcript_digest(transcript))
        for conv_id, transcript in transcripts.items()
    ]
    assert_same_rows(compute_transcript_digests(repairs.turns), digests)
    assert_same_rows(repairs.digests(), digests)


def test_short_conversation_text_is_shuffled_once(spark, as_if_large):
    random_text = concat(
        *[sha2(concat("id", lit(f" {part}")), 512) for part in range(16)], lit(".")
    )
    role_expr = "if(id % 2 = 0, 'user', 'assistant') AS role"
    turns_df = (
        spark.range(4_000)
        .withColumn("text", random_text)
        .selectExpr("id DIV 8 AS conv_id", "id AS turn", role_expr, "text")
    )
    with measured(spark) as baseline_metrics:
        turns_df.repartition("conv_id").write.format("noop").mode("append").save()
    with measured(spark) as repair_metrics:
        repairs = repair_conversations(turns_df)
        assert [
            len(df.collect())
            for df in (repairs.report, repairs.turns, repairs.digests())
        ] == [500, 4_000, 500]
    assert repair_metrics["bytes_shuffled"] < 1.1 * baseline_metrics["bytes_shuffled"]


def test_long_conversation_is_distributed_across_partitions(spark, as_if_large):
    role_expr = "if(id % 2 = 0 OR id = 20001, 'user', 'assistant') AS role"
    turns_df = spark.range(40_000).selectExpr(
        "7L AS conv_id", "id AS turn", role_expr, "concat('Turn ', id, '.') AS text"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        repairs = repair_conversations(turns_df)
        partition_sizes = [
            size
            for _, size in repairs.turns.groupBy(spark_partition_id()).count().collect()
        ]
    assert rows_of(repairs.report) == [
        (7, 0, 0, 0, 0, 2, 2, "K" * 20_001 + "R" + "K" * 19_998)
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 8_000


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError):
        EditCosts(insert=0)
