"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) implemented with aggregations and joins.

A byte is encoded as eight binary decisions. Each decision, identified by its bit prefix, has a tree whose nodes at
depth d represent the d preceding bytes. Each node has the Krichevsky-Trofimov probability Pe of its zero and one
counts, and the weighted probability Pw = (Pe + the product of its children's Pw) / 2. Both depend only on counts, not
on observation order, so the tree is processed level by level: bottom-up to compute Pw, then top-down to mix the node
estimates along each path. A node has at most 256 children, which avoids hot keys.

A *gram* is a long with the target byte in its lowest eight bits and the context bytes above it, most recent first.
A node ID has the same layout, with the decision in place of the target byte.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    explode,
    greatest,
    lit,
    log,
    log10,
    log1p,
    shiftright,
    when,
)

from tallyvault.functions.aggregates import sum_columns
from tallyvault.sources.scratch import ScratchSpace

MAX_DEPTH = 6

# Stirling's series is accurate to about twelve digits for arguments at or above this threshold.
_STIRLING_THRESHOLD = 10


def compute_log10_probabilities(
    grams: DataFrame, depth: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the `log10` probability of the target byte of each distinct `gram`, given its training `count`.

    Grams that only need scoring have a count of 0 and do not affect the model.
    """
    decisions = _explode_bit_decisions(grams)
    leaves = _mix_probabilities_top_down(
        _compute_weights_bottom_up(decisions, depth, scratch)
    )
    probability = when(col("bit") == 1, col("chance_of_ones")).otherwise(
        col("chance_of_zeros")
    )
    return (
        decisions.join(leaves, "node")
        .groupBy("gram")
        .agg(F.sum(log10(probability)).alias("log10"))
    )


def _explode_bit_decisions(grams: DataFrame) -> DataFrame:
    """Explode each gram into eight rows, one per decision, with its leaf `node` and observed `bit`."""
    # A leading sentinel bit distinguishes prefixes of different lengths.
    prefixed = col("gram") % 256 + 256
    paths = grams.select(
        "*",
        explode(array(*[shiftright(prefixed, shift) for shift in range(8)])).alias(
            "path"
        ),
    )
    node = col("gram").bitwiseAND(~0xFF) + shiftright("path", 1)
    return paths.select(
        "gram", "count", node.alias("node"), (col("path") % 2).alias("bit")
    )


def _ancestor_at_depth(depth: int) -> Column:
    return col("node").bitwiseAND((1 << 8 * (depth + 1)) - 1)


def _compute_weights_bottom_up(
    decisions: DataFrame, depth: int, scratch: ScratchSpace
) -> list[DataFrame]:
    """Return the tree levels, root first, with `log_weighted` and `own_share` (the fraction of Pw due to Pe)."""
    ones = col("count") * col("bit")
    leaves = decisions.groupBy("node").agg(
        F.sum(col("count") - ones).alias("zeros"), F.sum(ones).alias("ones")
    )
    log_estimated = _log_kt_estimate(col("zeros"), col("ones"))
    levels = [
        scratch.store(
            leaves.withColumns({"log_weighted": log_estimated, "own_share": lit(1.0)})
        )
    ]
    log_own = col("log_own")
    log_children = col("log_weighted")
    log_weighted = (
        greatest(log_own, log_children)
        + log1p(exp(-F.abs(log_own - log_children)))
        - math.log(2)
    )
    own_share = 1 / (1 + exp(log_children - log_own))
    for level in reversed(range(depth)):
        parents = (
            levels[0]
            .groupBy(_ancestor_at_depth(level).alias("node"))
            .agg(*sum_columns("zeros", "ones", "log_weighted"))
            .withColumn("log_own", log_estimated)
            .select(
                "node",
                "zeros",
                "ones",
                log_weighted.alias("log_weighted"),
                own_share.alias("own_share"),
            )
        )
        levels.insert(0, scratch.store(parents))
    return levels


def _mix_probabilities_top_down(levels: list[DataFrame]) -> DataFrame:
    """Return the leaves with both bit probabilities. Each node gets `own_share` of the remaining weight, `left`."""
    weight = col("left") * col("own_share")
    total = col("zeros") + col("ones")
    probabilities = [
        (col(f"chance_of_{bits}") + weight * (col(bits) + 0.5) / (total + 1)).alias(
            f"chance_of_{bits}"
        )
        for bits in ("zeros", "ones")
    ]
    update_cols = ["node", (col("left") - weight).alias("left"), *probabilities]
    initial_cols = {
        "left": lit(1.0),
        "chance_of_zeros": lit(0.0),
        "chance_of_ones": lit(0.0),
    }
    mixed = levels[0].withColumns(initial_cols).select(*update_cols)
    for depth, children in enumerate(levels[1:]):
        parents = mixed.withColumnRenamed("node", "parent")
        mixed = (
            children.withColumn("parent", _ancestor_at_depth(depth))
            .join(parents, "parent")
            .select(*update_cols)
        )
    return mixed


def _log_kt_estimate(zeros: Column, ones: Column) -> Column:
    """Return the log Krichevsky-Trofimov probability of any sequence with the given counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(value: Column) -> Column:
    shifted = value + _STIRLING_THRESHOLD
    square = shifted * shifted
    correction = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * square)) / square) / square
    ) / shifted
    series = (
        (shifted - 0.5) * log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + correction
    )
    return series - log(
        reduce(operator.mul, [value + offset for offset in range(_STIRLING_THRESHOLD)])
    )
