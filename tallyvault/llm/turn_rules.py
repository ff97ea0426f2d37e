"""Column expressions for validating turns and encoding conversation signatures."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_zip,
    col,
    left,
    length,
    lit,
    regexp_count,
    replace,
    split,
    try_subtract,
    upper,
    when,
)

from tallyvault.functions.fields import strip_line
from tallyvault.llm.repair_automaton import DELETE, FORCED_DELETE

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"


def detect_text_fault(text: Column) -> Column:
    """Return the fault detectable from the text alone (blank or truncated), or null if there is none."""
    stripped = strip_line(text)
    ends_sentence = (
        stripped.endswith(".") | stripped.endswith("!") | stripped.endswith("?")
    )
    return when(stripped == "", BLANK).when(~ends_sentence, TRUNCATED)


def first_fault(text_fault: Column, is_duplicate: Column) -> Column:
    return (
        when(text_fault == BLANK, BLANK)
        .when(is_duplicate, DUPLICATE)
        .otherwise(text_fault)
    )


def role_code(role: Column) -> Column:
    initial = left(role, lit(1))
    return when(initial.isin(*"sua"), initial).otherwise("o")


def symbol_of(letter: Column, fault: Column) -> Column:
    """Return the symbol that represents a turn in its conversation's signature."""
    return (
        when(fault.isNull(), letter)
        .when(fault == TRUNCATED, upper(letter))
        .otherwise(FORCED_DELETE)
    )


def count_illegal_transitions(role_codes: Column) -> Column:
    """Count the adjacent pairs of role codes in a conversation that are not valid transitions."""
    return (
        length(role_codes) - 1 - regexp_count(role_codes, lit("s(?=u)|u(?=a)|a(?=u)"))
    ).cast("long")


def count_gaps(min_turn: Column, max_turn: Column, distinct_count: Column) -> Column:
    """Count the missing turn numbers. Returns null if their range overflows a long."""
    return when(
        distinct_count > 0, try_subtract(max_turn, min_turn) - (distinct_count - 1)
    ).otherwise(0)


def plan_steps() -> Column:
    """Return the `edit` and `source` of each output turn. The repair plan must produce at least one turn."""
    edits = split(replace("audit", lit(DELETE)), "")
    return arrays_zip(edits.alias("edit"), col("sources").alias("source"))


def expected_role(turn: Column, n_turns: Column) -> Column:
    """Return the role of an inserted or modified turn. Roles alternate and end with the assistant."""
    return when((n_turns - turn) % 2 == 1, "assistant").otherwise("user")
