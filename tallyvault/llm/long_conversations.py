"""Audit and repair arbitrarily long conversations, stored as one row per turn.

Turns are numbered using range partitioning and then joined on that position, so no task has to hold all the turns of a
conversation. Only the single-letter codes are collected per conversation, because its audit result is a single value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_first,
    col,
    collect_list,
    count_distinct,
    count_if,
    floor,
    isnull,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from tallyvault.llm import turn_rules as rules
from tallyvault.llm.repair_automaton import INSERT, KEEP
from tallyvault.operators.joins import union_by_name
from tallyvault.operators.ordering import number_rows
from tallyvault.sources.scratch import ScratchSpace

# Codes are concatenated in two stages: first in chunks of this many turns, then per conversation.
STRETCH_TURNS = 4_096


def assign_positions(turns: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add each turn's global position (`place`), row-level text fault (`flaw`) and text hash (`digest`)."""
    text_columns = {
        "flaw": rules.detect_text_fault(col("text")),
        "digest": unhex(sha2("text", 256)),
    }
    # Duplicate rows may sort in any order, and this tiebreaker lets range partitioning split them across partitions.
    turns = turns.withColumns(text_columns).withColumn("origin", spark_partition_id())
    sort_keys = [
        asc_nulls_first(name) for name in ("conv_id", "turn", "role", "text", "origin")
    ]
    return number_rows(turns, sort_keys, "place", scratch)


def summarise_conversations(
    positioned_turns: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each conversation's start `place`, `signature`, and counts of gaps, faults and illegal transitions."""

    def concat_in_order(name: str) -> Column:
        return array_join(
            sort_array(collect_list(struct("place", name)))[name], ""
        ).alias(name)

    flagged_turns = scratch.store(_flag_faults(positioned_turns))
    fault = col("fault")
    role_code = col("letter")
    start_position = F.min("place").alias("place")
    signature_aggs = [
        start_position,
        concat_in_order("letter"),
        concat_in_order("signature"),
    ]
    signatures = (
        flagged_turns.withColumn("signature", rules.symbol_of(role_code, fault))
        .groupBy("conv_id", floor(col("place") / STRETCH_TURNS).alias("stretch"))
        .agg(*signature_aggs)
        .groupBy("conv_id")
        .agg(*signature_aggs)
        .select(
            "place",
            "signature",
            rules.count_illegal_transitions(role_code).alias("illegal"),
        )
    )
    counts = flagged_turns.groupBy("conv_id").agg(
        start_position,
        rules.count_gaps(F.min("turn"), F.max("turn"), count_distinct("turn")).alias(
            "gaps"
        ),
        *[count_if(fault == name).alias(name) for name in rules.FAULTS],
    )
    return counts.join(signatures, "place")


def apply_repairs(positioned_turns: DataFrame, repair_plans: DataFrame) -> DataFrame:
    """Apply the repair plans and return the resulting turns."""
    steps = (
        repair_plans.withColumn("n_turns", size("sources"))
        .filter(col("n_turns") > 0)
        .select("*", posexplode(rules.plan_steps()).alias("turn", "step"))
        .select(
            "conv_id",
            col("turn").cast("long"),
            rules.expected_role(col("turn"), col("n_turns")).alias("role"),
            col("step.edit"),
            (col("place") + col("step.source")).alias("place"),
        )
    )
    source_turns = positioned_turns.select(
        "place",
        col("role").alias("source_role"),
        "text",
        col("turn").alias("source_turn"),
    )
    role = when(col("edit") == KEEP, col("source_role")).otherwise(col("role"))
    retained_turns = (
        steps.filter(col("edit") != INSERT)
        .join(source_turns, "place")
        .withColumn("role", role)
    )
    inserted_turns = steps.filter(col("edit") == INSERT).withColumn("text", lit(""))
    return union_by_name([retained_turns, inserted_turns]).select(
        "conv_id", "turn", "role", "text", "edit", "source_turn"
    )


def _flag_faults(positioned_turns: DataFrame) -> DataFrame:
    """Return `conv_id`, `turn`, `place`, the role code (`letter`) and the first `fault` of each turn."""
    first_occurrences = (
        positioned_turns.groupBy("conv_id", "role", "digest")
        .agg(F.min("place").alias("first"))
        .select("first")
    )
    role_code = rules.role_code(col("role"))
    fault = rules.first_fault(col("flaw"), isnull("first"))
    joined = positioned_turns.join(
        first_occurrences, col("place") == col("first"), "left"
    )
    return joined.select(
        "conv_id", "turn", "place", role_code.alias("letter"), fault.alias("fault")
    )
