"""Processing for conversations small enough to fit in one row. Texts are shuffled once, to group them by conversation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    collect_list,
    exists,
    get,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tallyvault.llm import turn_rules as rules
from tallyvault.llm.repair_automaton import INSERT, KEEP


def describe(turns_df: DataFrame) -> DataFrame:
    """Return each conversation's sorted `turns`, its `signature`, and counts of gaps, faults and illegal transitions."""

    def detect_fault(turn: Column, index: Column) -> Column:
        previous_turns = F.slice("turns", 1, index)
        is_duplicate = exists(
            previous_turns,
            lambda other: (other["text"] == turn["text"])
            & (other["role"] == turn["role"]),
        )
        return rules.first_fault(turn["flaw"], is_duplicate)

    def count_faults(name: str) -> Column:
        return (
            size(F.filter("faults", lambda fault: fault == name))
            .cast("long")
            .alias(name)
        )

    per_turn_cols = [
        rules.detect_text_fault(col("text")).alias("flaw"),
        rules.role_code(col("role")).alias("letter"),
    ]
    sorted_turns = sort_array(
        collect_list(struct("turn", "role", "text", *per_turn_cols))
    )
    turn_numbers = col("turns.turn")
    role_codes = col("turns.letter")
    n_distinct_turns = size(array_compact(array_distinct(turn_numbers)))
    return (
        turns_df.groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
        .withColumn("faults", transform("turns", detect_fault))
        .select(
            "conv_id",
            "turns",
            array_join(zip_with(role_codes, "faults", rules.symbol_of), "").alias(
                "signature"
            ),
            rules.count_gaps(
                array_min(turn_numbers), array_max(turn_numbers), n_distinct_turns
            ).alias("gaps"),
            *map(count_faults, rules.FAULTS),
            rules.count_illegal_transitions(array_join(role_codes, "")).alias(
                "illegal"
            ),
        )
    )


def edit(plans_df: DataFrame) -> DataFrame:
    """Apply each repair plan and return the resulting `turns`, dropping conversations that have none left."""

    def apply_step(step: Column, index: Column) -> Column:
        source = get("turns", step["source"])
        has_source = step["edit"] != INSERT
        role = when(step["edit"] == KEEP, source["role"]).otherwise(
            rules.expected_role(index, size("sources"))
        )
        return struct(
            index.cast("long").alias("turn"),
            role.alias("role"),
            when(has_source, source["text"]).otherwise("").alias("text"),
            step["edit"].alias("edit"),
            when(has_source, source["turn"]).alias("source_turn"),
        )

    repaired_turns = transform(rules.plan_steps(), apply_step)
    return plans_df.filter(size("sources") > 0).select(
        "conv_id", repaired_turns.alias("turns")
    )
