"""Point-in-time queries on the agreement dimension.

A version is valid from its start date to its end date, both inclusive. If several versions of an agreement
are valid on the same date, the *effective* one has the latest start date, with ties broken by the highest `sk`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_union,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    last_day,
    least,
    lit,
    max_by,
    month,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    year,
)

from tallyvault.functions.aggregates import sum_columns
from tallyvault.operators.history import END, KEY, START
from tallyvault.operators.skew import apply_per_key
from tallyvault.operators.winners import get_max_row_per_key
from tallyvault.schemas import AGREEMENTS_SCHEMA

PRECEDENCE_ORDER = [START, "sk"]


def get_versions_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return each agreement's effective version on `as_of_date`, with the number of `covering_versions`."""
    return (
        history.filter(
            col(KEY).isNotNull() & (col(START) <= as_of_date) & (col(END) >= as_of_date)
        )
        .groupBy(KEY)
        .agg(
            max_by(struct(*AGREEMENTS_SCHEMA.names), struct(*PRECEDENCE_ORDER)).alias(
                "version"
            ),
            count("*").alias("covering_versions"),
        )
        .select("version.*", "covering_versions")
    )


def build_month_end_report(
    history: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return the agreement count, distinct client count and mean rate per product for each month end in the range.

    Months are indexed from 0, and each version is represented as a half-open span of months, [`since`, `until`).
    Spans are exploded into individual months only after they have been aggregated per product.
    """
    num_months = (
        (last_month.year - first_month.year) * 12
        + last_month.month
        - first_month.month
        + 1
    )

    def month_index(date_col: str) -> Column:
        return (
            (year(date_col) - first_month.year) * 12
            + month(date_col)
            - first_month.month
        )

    ends_on_month_end = (col(END) == last_day(END)).cast("int")
    spans = (
        history.dropna(subset=[KEY, START, END])
        .withColumn("since", greatest(month_index(START), lit(0)))
        .withColumn(
            "until", least(month_index(END) + ends_on_month_end, lit(num_months))
        )
        .filter(col("since") < col("until"))
        .drop(END)
    )
    client_spans = (
        apply_per_key(spans, KEY, _resolve_overlapping_spans)
        .groupBy("product_id", "client_id", "since", "until")
        .agg(
            count("*").alias("agreements"),
            count("interest_rate").alias("rates"),
            F.sum("interest_rate").alias("rate_sum"),
        )
    )
    # Avoid double counting: a span counts its client only in months not covered by their earlier spans for the product.
    client_window = Window.partitionBy("product_id", "client_id").orderBy(
        "since", "until"
    )
    preceding_window = client_window.rowsBetween(Window.unboundedPreceding, -1)
    sum_exprs = sum_columns("agreements", "rates", "rate_sum")
    new_clients = when(col("month_no") >= col("new_since"), col("clients")).otherwise(0)
    return (
        client_spans.withColumn(
            "new_since", greatest("since", F.max("until").over(preceding_window))
        )
        .groupBy("product_id", "since", "new_since", "until")
        .agg(*sum_exprs, count("client_id").alias("clients"))
        .withColumn("month_no", explode(sequence("since", col("until") - 1)))
        .groupBy("month_no", "product_id")
        .agg(*sum_exprs, F.sum(new_clients).alias("num_clients"))
        .select(
            last_day(add_months(lit(first_month), col("month_no"))).alias("month_end"),
            "product_id",
            col("agreements").alias("num_agreements"),
            "num_clients",
            try_divide(col("rate_sum").cast("double"), "rates").alias("mean_rate"),
        )
    )


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Split each agreement's spans at every span boundary and keep the effective version for each segment."""
    # Only one version per span can be effective. Deduplicating first bounds the window size by the number of months.
    candidates = get_max_row_per_key(spans, [KEY, "since", "until"], PRECEDENCE_ORDER)
    all_bounds = array_union(
        *[
            collect_set(bound).over(Window.partitionBy(KEY))
            for bound in ("since", "until")
        ]
    )
    bounds_in_span = F.filter(
        "all_bounds", lambda bound: bound.between(col("since"), col("until"))
    )
    segments = (
        candidates.withColumn("all_bounds", all_bounds)
        .withColumn("bounds", sort_array(bounds_in_span))
        .drop("all_bounds", "since", "until")
        .select("*", posexplode("bounds").alias("piece", "since"))
        .withColumn("until", get("bounds", col("piece") + 1))
        .filter(col("until").isNotNull())
    )
    return get_max_row_per_key(
        segments.drop("bounds", "piece"), [KEY, "since", "until"], PRECEDENCE_ORDER
    )
