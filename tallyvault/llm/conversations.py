"""Conversation repair. A valid conversation is empty, or an optional system turn then alternating user/assistant turns.

Each turn is assigned the first matching fault: *blank* if it contains only ASCII whitespace, *duplicate* if an earlier
turn in the conversation has the same role and text, and *truncated* if it does not end in `.`, `!` or `?`.
Blank and duplicate turns must be deleted. Others may be kept, deleted or assigned another role, and empty turns may be
inserted. Roles are identified by their first letter.

Each conversation is reduced to a signature with one letter per turn. Distinct signatures are range-partitioned by their
reversed value, so those with a common suffix share a `SuffixAutomaton`; only the path across a partition boundary is
computed twice. An initial scan measures every conversation. Short ones are collected into a single row and edited
there, while the turns of long ones stay distributed across tasks. Both code paths produce the same result.

The input has `conv_id`, an integer `turn`, `role` and `text`; other columns are ignored. Turns are ordered by `turn`
(nulls first), with ties broken by role and then text, so a repeated row is a duplicate. A null role or text is treated
as empty, and all rows with a null ID form one conversation. Texts are compared in full, regardless of length. Empty
input produces empty output.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    inline,
    isnull,
    lit,
    octet_length,
    reverse,
    sha2,
    transform,
)

from tallyvault.llm import long_conversations, short_conversations
from tallyvault.llm.documents import sanitize_text
from tallyvault.llm.repair_automaton import DELETE, INSERT, EditCosts, SuffixAutomaton
from tallyvault.llm.tasks import map_batches, iter_chunks
from tallyvault.llm.turn_rules import FAULTS
from tallyvault.llm.words import to_utf8_bytes
from tallyvault.operators.joins import union_by_name, try_broadcast
from tallyvault.operators.skew import salted_join
from tallyvault.session import get_shuffle_partitions
from tallyvault.sources.scratch import ScratchSpace

# A conversation is short if it is within both limits. Spark reads several thousand such rows per batch.
SHORT_TURNS = 256
MAX_SHORT_CONVERSATION_BYTES = 64 << 10

_REPORT_COLUMNS = ("conv_id", "gaps", *FAULTS, "illegal", "cost", "audit")


@dataclass(frozen=True)
class RepairResult:
    """Repair output: `report` has one row per conversation, and `turns` has one row per turn after repair.

    report: `conv_id`; `gaps`, the count of missing turn numbers between the minimum and maximum; a turn count per
    fault; `illegal`, the count of invalid transitions between adjacent turns; the minimum `cost`; and `audit`, the
    edit script, written as the initials of Keep, Rerole, Delete and Insert.

    turns: `conv_id`, zero-based `turn`, `role`, `text`, the `edit` that produced it, and its original `source_turn`.
    Turns of short conversations are exploded from the arrays in `gathered`; those of any long ones come from `spread`.
    """

    report: DataFrame
    gathered: DataFrame
    spread: DataFrame | None = None

    @property
    def turns(self) -> DataFrame:
        turns = self.gathered.select("conv_id", inline("turns"))
        return turns if self.spread is None else turns.unionByName(self.spread)

    def digests(self) -> DataFrame:
        """Return the same result as `compute_transcript_digests(turns)` without reshuffling short conversations."""
        lines = transform(
            "turns", lambda turn: concat_ws(":", turn["role"], turn["text"])
        )
        digests = self.gathered.select(
            "conv_id", sha2(array_join(lines, "\n"), 256).alias("sha256")
        )
        return (
            digests
            if self.spread is None
            else digests.unionByName(compute_transcript_digests(self.spread))
        )


def repair_conversations(
    conversations: DataFrame, costs: EditCosts = EditCosts()
) -> RepairResult:
    """Repair every conversation at minimum edit cost, breaking ties by the lexicographically smallest `audit`."""
    spark = conversations.sparkSession
    result_scratch = ScratchSpace(spark)
    with ScratchSpace(spark) as scratch:
        short_turns, long_turns = _split_by_size(conversations, scratch)
        short_df = result_scratch.store(short_conversations.describe(short_turns))
        signatures = short_df.select("signature")
        if long_turns is not None:
            indexed_df = long_conversations.assign_positions(long_turns, result_scratch)
            long_df = scratch.store(
                long_conversations.summarise_conversations(indexed_df, scratch)
            )
            signatures = signatures.union(long_df.select("signature"))
        plans = result_scratch.store(plan_repairs(signatures, costs))
        short_df = _join_lookup(short_df, plans, "signature")
        if long_turns is None:
            return RepairResult(
                short_df.select(*_REPORT_COLUMNS), short_conversations.edit(short_df)
            )
        long_df = result_scratch.store(_join_lookup(long_df, plans, "signature"))
    report = union_by_name(df.select(*_REPORT_COLUMNS) for df in (short_df, long_df))
    return RepairResult(
        report,
        short_conversations.edit(short_df),
        long_conversations.apply_repairs(indexed_df, long_df),
    )


def plan_repairs(signatures: DataFrame, costs: EditCosts) -> DataFrame:
    """Return `cost`, `audit` and `new_nodes` (the number of automaton nodes added) for each distinct `signature`.

    For each turn after repair, `sources` holds the number of original turns that precede it.
    """
    sort_key = reverse("signature")
    partitioned = signatures.distinct().repartitionByRange(
        get_shuffle_partitions(signatures.sparkSession), sort_key
    )
    schema = (
        "signature string, cost long, audit string, sources array<int>, new_nodes long"
    )
    return map_batches(
        partitioned.sortWithinPartitions(sort_key),
        partial(_plan_partition, costs=costs),
        schema,
    )


def compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """Return the `sha256` of each conversation's `role:text` lines, ordered by `turn` (must be unique per `conv_id`).

    Hashing is sequential, so each conversation is streamed through a single task.
    """
    lines = turns.select(
        "conv_id",
        "turn",
        concat(sanitize_text("role"), lit(":"), sanitize_text()).alias("text"),
    )
    sorted_df = lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return map_batches(
        sorted_df,
        _digest_sorted_partition,
        f"conv_id {dict(turns.dtypes)['conv_id']}, sha256 string",
    )


def _split_by_size(
    conversations: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame | None]:
    """Return the turns of short conversations and of long ones (None if there are none). A null ID counts as long."""
    text_cols = [sanitize_text(name).alias(name) for name in ("role", "text")]
    turns = conversations.select("conv_id", col("turn").cast("long"), *text_cols)
    n_bytes = F.sum(octet_length("role").cast("long") + octet_length("text"))
    sizes = turns.groupBy("conv_id").agg(
        ((count("*") > SHORT_TURNS) | (n_bytes > MAX_SHORT_CONVERSATION_BYTES)).alias(
            "exceeds"
        )
    )
    is_long = col("exceeds").eqNullSafe(True) | isnull("conv_id")
    long_ids = scratch.store(sizes.filter(is_long))
    if long_ids.isEmpty():
        return turns, None
    flagged_df = _join_lookup(turns, long_ids, "conv_id", "left")
    return flagged_df.filter(~is_long).drop("exceeds"), scratch.store(
        flagged_df.filter(is_long).drop("exceeds")
    )


def _join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    broadcast_df = try_broadcast(lookup_df)
    return (
        salted_join(df, lookup_df, join_key, how)
        if broadcast_df is None
        else df.join(broadcast_df, join_key, how)
    )


def _plan_partition(
    batches: Iterator[pa.RecordBatch], costs: EditCosts
) -> Iterator[dict]:
    automaton = SuffixAutomaton(costs)

    def plan_repair(signature: str) -> tuple:
        nodes_before = automaton.n_nodes
        cost, audit = automaton.repair(signature)
        edits = np.frombuffer(audit.encode(), np.uint8)
        consumes_turn = edits != ord(INSERT)
        sources = (np.cumsum(consumes_turn, dtype=np.int32) - consumes_turn)[
            edits != ord(DELETE)
        ]
        return cost, audit, sources, automaton.n_nodes - nodes_before

    for chunk in iter_chunks(batches, "signature"):
        columns = zip(*map(plan_repair, chunk["signature"].to_pylist()))
        yield {
            "signature": chunk["signature"],
            **dict(zip(("cost", "audit", "sources", "new_nodes"), columns)),
        }


def _digest_sorted_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    def hash_lines(conv_lines: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(conv_lines)[1])
        for _, line in conv_lines:
            hasher.update(b"\n" + line)
        return hasher.hexdigest()

    lines = (
        line
        for chunk in iter_chunks(batches)
        for line in zip(chunk["conv_id"].to_pylist(), to_utf8_bytes(chunk["text"]))
    )
    digests = (
        (conv_id, hash_lines(conv_lines))
        for conv_id, conv_lines in groupby(lines, itemgetter(0))
    )
    while output_batch := list(islice(digests, 1 << 14)):
        yield dict(zip(("conv_id", "sha256"), zip(*output_batch)))
