"""Tests for the query plan and partitioning properties that let jobs scale to large, skewed input."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    create_map,
    current_date,
    dayofmonth,
    desc,
    expr,
    least,
    length,
    lit,
    spark_partition_id,
    when,
)

from tallyvault.incremental.features import FeatureTable
from tallyvault.models.anomalies import day_totals
from tallyvault.operators import history, report, trailing
from tallyvault.operators.bloom import Sieve
from tallyvault.operators.joins import broadcast_if_small
from tallyvault.operators.ordering import OrderedGroups, number_rows
from tallyvault.operators.skew import HOT_KEY_ROWS_SETTING, HotKeys, salted_join
from tallyvault.plans import estimates, features
from tallyvault.sources.tables import read_report_inputs, read_table
from tests.support import (
    assert_same_rows,
    generate_transactions,
    measured,
    get_query_plan,
    settings,
)

NUM_ROWS = 60_000

# Sum of the trailing 7-day counts over the output of `generate_transactions`.
EXPECTED_SUM_OF_TOTALS = (
    NUM_ROWS // 20 * sum(min(earlier_days, 7) for earlier_days in range(20))
)


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", get_query_plan(df), re.MULTILINE))


def get_largest_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def many_tasks(spark, as_if_large):
    with settings(
        spark, {"spark.sql.shuffle.partitions": "32", HOT_KEY_ROWS_SETTING: "2000"}
    ):
        yield


@pytest.fixture(params=["hot", None])
def skewed(request, spark, many_tasks):
    """Return a DataFrame in which one `user_id` accounts for half the rows."""
    user_id_col = when(col("id") % 2 == 0, lit(request.param)).otherwise(
        (col("id") % 1001).cast("string")
    )
    return spark.range(0, NUM_ROWS, numPartitions=32).withColumn("user_id", user_id_col)


@pytest.fixture
def task_rows(monkeypatch) -> int:
    """Lower and return the target rows per task, so that `NUM_ROWS` needs far more tasks than are configured."""
    monkeypatch.setattr(
        "tallyvault.operators.skew.ROWS_PER_TASK", NUM_ROWS // 20, raising=False
    )
    return NUM_ROWS // 20


@pytest.fixture
def one_hot_user(spark):
    """Yield synthetic transactions for a single user, spread evenly over 20 consecutive days."""
    with settings(spark, {HOT_KEY_ROWS_SETTING: "2000"}):
        yield generate_transactions(spark, NUM_ROWS).withColumn(
            "user_id", lit("ann")
        ).localCheckpoint()


def test_sampling_detects_only_the_hot_key(skewed):
    assert HotKeys(skewed, "user_id").hot_rows(skewed).count() == NUM_ROWS // 2


@pytest.mark.parametrize(
    "partitions, hot_keys", [("4", {0}), ("16", {0, 1}), ("2000", {0, 1})]
)
def test_default_hot_key_threshold_requires_min_rows_and_a_full_partition(
    spark, partitions, hot_keys
):
    key_expr = "CASE WHEN id < 400000 THEN 0 WHEN id < 550000 THEN 1 WHEN id < 560000 THEN 2 ELSE id END AS key"
    df = spark.range(1_000_000).selectExpr(key_expr)
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        detected_keys = HotKeys(df, "key")
    assert {
        row.key for row in detected_keys.hot_rows(df).distinct().collect()
    } == hot_keys


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_duplicates(skewed, how):
    facts_df = skewed.select("user_id")
    lookup_df = (
        facts_df.distinct()
        .filter("user_id IS NULL OR user_id NOT LIKE '1%'")
        .withColumn("value", length("user_id"))
    )
    salted_df = salted_join(facts_df, lookup_df, "user_id", how)
    plain_df = facts_df.join(lookup_df, "user_id", how)
    assert_same_rows(
        salted_df.groupBy(*salted_df.columns).count(),
        plain_df.groupBy(*plain_df.columns).count(),
    )
    assert get_largest_partition_fraction(salted_df) < 0.2


def test_salted_join_redistributes_hot_key_from_single_partition(skewed):
    edge_case_columns = {
        "tags": create_map("id", "id"),
        "share": col("id") / NUM_ROWS,
        "dotted.name": lit(1),
    }
    facts_df = skewed.repartition("user_id").withColumns(edge_case_columns)
    joined_df = salted_join(
        facts_df,
        skewed.select("user_id").distinct().withColumn("value", lit(1)),
        "user_id",
        "left",
    )
    partition_counts = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), count("value"))
        .collect()
    )
    sizes = [size for _, size, _ in partition_counts]
    assert sum(sizes) == NUM_ROWS and max(sizes) < 0.1 * NUM_ROWS


def test_hot_group_is_sorted_across_partitions(skewed):
    lagged_df = OrderedGroups(skewed, "user_id", ["id"]).with_previous()
    assert (
        get_largest_partition_fraction(lagged_df.filter(col("previous").isNotNull()))
        < 0.2
    )
    assert (
        lagged_df.filter(col("id") - col("previous.id") == 2).count()
        == NUM_ROWS // 2 - 1
    )


def test_hot_user_day_is_distributed_across_partitions(skewed):
    df = skewed.select(
        col("id").cast("string").alias("transaction_id"),
        "user_id",
        current_date().alias("date"),
    )
    assert (
        get_largest_partition_fraction(trailing.trailing_count(df).filter("total = 0"))
        < 0.2
    )


def test_rows_are_numbered_in_order_across_partitions(spark, many_tasks, scratch):
    numbered_df = number_rows(spark.range(NUM_ROWS), [desc("id")], "number", scratch)
    assert numbered_df.filter(col("number") == NUM_ROWS - col("id")).count() == NUM_ROWS
    assert len(numbered_df.inputFiles()) == 32


def test_results_are_correct_after_task_retries(skewed, scratch):
    def fail_first_attempt(batches):
        yield from batches
        context = TaskContext.get()
        if context.attemptNumber() == 0 and context.partitionId() % 8 == 0:
            raise RuntimeError("simulated loss of a task")

    def inject_task_failures(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    unmatched_df = salted_join(
        inject_task_failures(skewed),
        skewed.select("user_id").distinct(),
        "user_id",
        "left_anti",
    )
    non_null_df = skewed.filter(col("user_id").isNotNull())
    numbered_df = number_rows(
        inject_task_failures(unmatched_df.unionByName(non_null_df)),
        [asc("id")],
        "number",
        scratch,
    )
    assert (
        numbered_df.filter(col("number") == col("id") + 1).count()
        == numbered_df.count()
        == NUM_ROWS
    )


def test_lookup_is_broadcast_only_within_row_limit(spark, as_if_large):
    facts_df = spark.range(100)
    assert "Broadcast" in get_query_plan(
        facts_df.join(broadcast_if_small(spark.range(10), max_rows=10), "id")
    )
    over_limit_df = facts_df.join(
        broadcast_if_small(spark.range(50), max_rows=10), "id"
    )
    assert (
        "Broadcast" not in get_query_plan(over_limit_df) and over_limit_df.count() == 50
    )


def test_lookup_over_byte_limit_is_not_broadcast(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("tallyvault.operators.joins.MAX_BROADCAST_BYTES", 1000)
    lookup_df = spark.range(2).withColumn("text", lit("x" * 600))
    assert "Broadcast" not in get_query_plan(
        spark.range(100).join(broadcast_if_small(lookup_df), "id")
    )


@pytest.mark.parametrize("max_words, most_passing", [(1 << 20, 1_010), (8, NUM_ROWS)])
def test_bloom_filter_has_no_false_negatives_or_shuffles(
    spark, scratch, as_if_large, monkeypatch, max_words, most_passing
):
    monkeypatch.setattr("tallyvault.operators.bloom.MAX_SIEVE_WORDS", max_words)
    df = spark.range(NUM_ROWS).withColumn("bits", lit("own"))
    candidates_df, unmatched_df = Sieve(spark.range(1_000), "id", scratch).split(
        df, "id"
    )
    assert (
        unmatched_df.filter("id < 1000").isEmpty()
        and NUM_ROWS - unmatched_df.count() == candidates_df.count() <= most_passing
    )
    assert (
        candidates_df.columns == df.columns
        and count_shuffles(candidates_df) == count_shuffles(unmatched_df) == 0
    )


def test_hot_user_adds_one_scan_and_no_sort_merge_join(spark, small_dir, as_if_large):
    plan = get_query_plan(
        trailing.trailing_count(read_table(spark, small_dir, "bank_transactions"))
    )
    assert (
        len(re.findall(r"Location: .*bank_transactions", plan)) == 2
        and "SortMergeJoin" not in plan
    )


def test_approx_report_does_not_shuffle_raw_transactions(spark, small_dir, as_if_large):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*",
        get_query_plan(estimates.approx_category_report(spark, small_dir)),
    )
    assert shuffle_inputs and not any(
        "transaction_amount" in columns for columns in shuffle_inputs
    )


def test_report_aggregates_before_join_even_with_small_users_table(spark, small_dir):
    plan_tree = get_query_plan(
        report.category_report(*read_report_inputs(spark, small_dir))
    ).partition("\n\n")[0]
    assert re.search(r"Join .*\n.*HashAggregate", plan_tree)


def test_report_prunes_columns_and_pushes_down_filters_without_forcing_broadcast(
    spark, small_dir, as_if_large
):
    plan = get_query_plan(report.category_report(*read_report_inputs(spark, small_dir)))
    assert (
        "transaction_id" not in plan and "date#" not in plan and "Broadcast" not in plan
    )
    assert re.search(r"PushedFilters: .*EqualTo\(is_blocked", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(is_active", plan)


@pytest.mark.parametrize(
    "table, operator",
    [
        ("bank_transactions", trailing.trailing_count),
        ("bank_transactions", trailing.trailing_distinct_count),
        ("bank_transactions", trailing.wide_features),
        ("bank_transactions", trailing.activity_spells),
        ("bank_transactions", trailing.daily_series),
        ("dim_dep_agreement", history.runs),
        ("dim_dep_agreement", history.compaction_effect),
    ],
)
def test_unskewed_keys_need_one_shuffle_and_no_join_or_python_udf(
    spark, small_dir, table, operator
):
    result_df = operator(read_table(spark, small_dir, table))
    assert count_shuffles(result_df) == 1
    assert not re.search("Join|Cartesian|Python", get_query_plan(result_df))


def test_daily_series_has_bounded_task_size(spark, task_rows):
    with measured(spark) as metrics:
        sums_df = trailing.daily_series(generate_transactions(spark, NUM_ROWS)).agg(
            F.sum("cnt_daily"), F.sum("total")
        )
        assert_same_rows(sums_df, [(NUM_ROWS, 7 * NUM_ROWS)])
    assert metrics["largest_task"] < 2 * task_rows


def test_large_incremental_update_has_bounded_task_size(spark, task_rows, scratch):
    df = generate_transactions(spark, NUM_ROWS)
    table = FeatureTable(scratch, "day")
    with measured(spark) as metrics:
        for step in range(2):
            table.add(df.filter(dayofmonth("date") % 2 == step), step)
    assert_same_rows(
        table.read().agg(count("*"), F.sum("total")),
        [(NUM_ROWS, EXPECTED_SUM_OF_TOTALS)],
    )
    assert metrics["largest_task"] < 2 * task_rows


def test_incremental_update_scans_batch_and_stored_rows_four_times_each(spark, scratch):
    df = generate_transactions(spark, NUM_ROWS)
    table = FeatureTable(scratch, "day")
    table.add(df.filter("date < '2024-01-30'"), 0)
    with measured(spark) as metrics:
        table.add(df.filter("date >= '2024-01-30'"), 1)
    assert_same_rows(
        table.read().agg(count("*"), F.sum("total")),
        [(NUM_ROWS, EXPECTED_SUM_OF_TOTALS)],
    )
    # The batch is a filter over all generated rows, so they all count as read. Only one week of the table is needed.
    assert metrics["rows_read"] < 4.5 * (NUM_ROWS + NUM_ROWS * 7 / 20)


def test_incremental_update_distributes_skewed_day_across_write_tasks(
    spark, task_rows, scratch
):
    table = FeatureTable(scratch, "day")
    df = generate_transactions(spark, NUM_ROWS).withColumn(
        "date", least("date", lit("2024-01-22").cast("date"))
    )
    with measured(spark) as metrics:
        table.add(df, 0)
    assert table.read().count() == NUM_ROWS and metrics["largest_task"] < 2 * task_rows


@pytest.mark.parametrize("hot_key_rows", ["2", "1000"])
def test_incremental_update_handles_empty_batches_nulls_and_duplicates(
    spark, scratch, hot_key_rows
):
    def add_batch(step: int, values: str, condition: str = "true") -> None:
        batch_df = spark.sql(
            f"SELECT string(a) transaction_id, string(b) user_id, date(c) date FROM {values} t(a, b, c)"
        )
        table.add(batch_df.filter(condition), step)

    table = FeatureTable(scratch, "day")
    with settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        add_batch(0, "VALUES ('x', NULL, '2024-01-01'), ('y', 'ann', NULL)")
        add_batch(
            1,
            "VALUES ('a', 'ann', '2024-01-03'), (NULL, 'ann', '2024-01-02'), ('b', 'bob', '2024-01-03')",
        )
        add_batch(2, "VALUES ('z', 'ann', '2024-01-01')", "false")
        add_batch(
            3,
            "VALUES ('a', 'ann', '2024-01-01'), ('a', 'ann', '2024-01-01'), (NULL, 'ann', '2024-01-02')",
        )
    actual_df = table.read().select("transaction_id", dayofmonth("date"), "total")
    assert_same_rows(actual_df, [("a", 1, 0), (None, 2, 1), ("a", 3, 1), ("b", 3, 0)])
    assert table.last_step == 3


@pytest.mark.parametrize(
    "definition", [trailing.trailing_count, trailing.trailing_distinct_count]
)
def test_trailing_counts_are_sorted_with_bounded_task_size(
    spark, task_rows, definition
):
    with measured(spark) as metrics:
        rows = definition(generate_transactions(spark, NUM_ROWS)).toArrow().to_pylist()
    user_days = [(row["user_id"], row["date"]) for row in rows]
    assert (
        user_days == sorted(user_days)
        and sum(row["total"] for row in rows) == EXPECTED_SUM_OF_TOTALS
    )
    assert metrics["largest_task"] < 2 * task_rows


def test_range_join_shuffles_each_row_once_and_each_day_at_most_twice(spark, task_rows):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        totals = (
            trailing.trailing_count_by_range_join(
                generate_transactions(spark, NUM_ROWS)
            )
            .toArrow()["total"]
            .to_pylist()
        )
    assert (len(totals), sum(totals)) == (NUM_ROWS, EXPECTED_SUM_OF_TOTALS)
    assert (
        metrics["rows_shuffled"] < 3 * NUM_ROWS
        and metrics["largest_task"] < 4 * task_rows
    )


def test_mismatch_check_has_bounded_task_size(spark, task_rows):
    df = generate_transactions(spark, NUM_ROWS).withColumn(
        "transaction_id", col("user_id")
    )
    with measured(spark) as metrics:
        actual_df = trailing.find_total_mismatches(df).groupBy("distinct_total").count()
        assert_same_rows(actual_df, [(1, NUM_ROWS // 20 * 18)])
    assert metrics["largest_task"] < 2 * task_rows


@pytest.mark.parametrize(
    "operator, column, expected",
    [
        (trailing.trailing_count, "total", NUM_ROWS // 20 * EXPECTED_SUM_OF_TOTALS),
        (
            trailing.trailing_distinct_count,
            "total",
            NUM_ROWS // 20 * EXPECTED_SUM_OF_TOTALS,
        ),
        (trailing.daily_series, "total", 7 * NUM_ROWS),
        (day_totals, "day_count", NUM_ROWS),
    ],
)
def test_operators_have_bounded_task_size_for_hot_user(
    spark, one_hot_user, task_rows, operator, column, expected
):
    with measured(spark) as metrics:
        assert sum(operator(one_hot_user).toArrow()[column].to_pylist()) == expected
    assert metrics["largest_task"] < 2 * task_rows


def test_daily_counts_have_bounded_task_size_for_hot_user(
    spark, one_hot_user, task_rows, tmp_path
):
    one_hot_user.write.parquet(str(tmp_path / "bank_transactions.parquet"))
    with measured(spark) as metrics:
        daily_df = features.daily_distinct_counts(spark, str(tmp_path))
        assert_same_rows(daily_df.select("cnt_daily"), [(NUM_ROWS // 20,)] * 20)
    assert metrics["largest_task"] < 2 * task_rows


@pytest.mark.parametrize("copied_id", ["copied", None])
def test_mismatch_check_has_bounded_task_size_for_hot_user_with_duplicates(
    spark, one_hot_user, task_rows, copied_id
):
    reused_ids_df = generate_transactions(spark, NUM_ROWS).selectExpr(
        "user_id AS transaction_id", "'ann' AS user_id", "date"
    )
    duplicates_df = one_hot_user.select(
        lit(copied_id).cast("string"), "user_id", expr("DATE '2020-01-01'")
    )
    df = reused_ids_df.union(duplicates_df).localCheckpoint()
    rows_per_day = NUM_ROWS // 20
    with measured(spark) as metrics:
        actual_df = trailing.find_total_mismatches(df).select(
            "summed_total", "distinct_total"
        )
        assert_same_rows(
            actual_df,
            [
                (rows_per_day * min(earlier_days, 7), rows_per_day)
                for earlier_days in range(2, 20)
            ],
        )
    assert metrics["largest_task"] < 2 * task_rows


def test_mismatch_check_does_not_group_by_transaction_id_for_unskewed_users(spark):
    result_df = trailing.find_total_mismatches(generate_transactions(spark, 100))
    grouping_keys = re.findall(r"^Keys .*", get_query_plan(result_df), re.MULTILINE)
    assert grouping_keys and not any("transaction_id" in keys for keys in grouping_keys)
    assert count_shuffles(result_df) == 1
