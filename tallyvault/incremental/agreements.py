"""Incrementally maintained agreement history (SCD Type 2), with consecutive identical states collapsed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, when
from pyspark.sql.types import BooleanType, DateType, StructType

from tallyvault.incremental.keyed import KeyedTable
from tallyvault.operators.feeds import MESSAGE_ORDER
from tallyvault.operators.history import END, KEY, START
from tallyvault.operators.ordering import asc_nulls_last, number_rows
from tallyvault.operators.timeline import (
    end_date_or_open_end,
    is_placeable,
    with_validity_periods,
)
from tallyvault.operators.winners import get_max_row_per_key
from tallyvault.schemas import (
    AGREEMENTS_SCHEMA,
    MESSAGE_METADATA_SCHEMA,
    TRACKED_ATTRIBUTES,
    build_schema,
)
from tallyvault.sources.files import Location
from tallyvault.sources.scratch import ScratchSpace

STATE_SCHEMA = build_schema(
    AGREEMENTS_SCHEMA,
    MESSAGE_METADATA_SCHEMA,
    stated_end=DateType(),
    opens_period=BooleanType(),
)


def _deduplicate_states(states: DataFrame) -> DataFrame:
    """Keep one row per agreement and start date: the latest message, or else the stored version with the highest `sk`."""
    deduplicated_df = get_max_row_per_key(
        # A redelivered message gets a new, higher surrogate key and must not replace the original delivery.
        states.withColumn(
            "seniority", when(isnull("feed_id"), col("sk")).otherwise(-col("sk"))
        ),
        [KEY, START],
        [*MESSAGE_ORDER, "seniority"],
    )
    return with_validity_periods(
        deduplicated_df, KEY, TRACKED_ATTRIBUTES, end_date_or_open_end("stated_end")
    )


class AgreementHistory:
    """Agreement `versions`, normalized after every commit, and a separate table of the `states` they derive from.

    States are deduplicated by agreement and start date. Those that do not open a version are retained too, because a
    backdated state can make them relevant again. `schema` defines the columns of the versions table.
    """

    def __init__(
        self,
        versions: Location,
        states: Location,
        schema: StructType = AGREEMENTS_SCHEMA,
    ):
        self._versions = KeyedTable(versions, schema, KEY)
        self._states = KeyedTable(states, STATE_SCHEMA, KEY)

    def start_from(self, dimension_df: DataFrame) -> None:
        """Bootstrap the history from an existing dimension table. Do nothing if it is already initialized."""
        if not self._states.exists:
            self.merge(dimension_df.withColumnRenamed(END, "stated_end"))

    def merge(self, feed_df: DataFrame, step: int | None = None) -> None:
        """Merge feed messages. New versions have no surrogate key unless `feed_df` provides an `sk` column."""
        self._states.merge(feed_df.filter(is_placeable()), _deduplicate_states, step)
        self._versions.follow(self._states, col("opens_period"))

    def merge_with_keys(self, feed_df: DataFrame, scratch: ScratchSpace) -> None:
        """Merge feed messages, assigning new versions surrogate keys above the current maximum."""
        (max_sk,) = self._states.read().agg(greatest(F.max("sk"), lit(0))).first()
        latest_df = get_max_row_per_key(
            feed_df.filter(is_placeable()), [KEY, START], MESSAGE_ORDER
        )
        numbered_df = number_rows(
            latest_df, asc_nulls_last([KEY, START]), "sk", scratch
        )
        self.merge(numbered_df.withColumn("sk", col("sk") + max_sk))

    def versions(self) -> DataFrame:
        return self._versions.read()
