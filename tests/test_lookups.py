"""Test that lookups for a small batch read only a few pages of the state table, regardless of its size."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import LongType, StringType

from tallyvault.schemas import build_schema
from tallyvault.sources.files import Location
from tallyvault.sources.lookups import MAX_KEYS, lookup_by_keys
from tallyvault.sources.versioned import PAGE_ROWS, VersionedTable
from tallyvault.streaming.dimensions import stream_agreement_history, stream_user_status
from tallyvault.streaming.reports import stream_corrected_report
from tests.support import assert_same_rows, day, make_df, measured, uid, write_tables

NUM_STORED_KEYS = 120_000
CHANGED_KEYS = (7, 50_000, 110_000)
FIRST = datetime(2024, 7, 1)
LATER = datetime(2024, 7, 2)


@pytest.mark.parametrize("max_keys", [MAX_KEYS, 2], ids=["filtered", "joined"])
@pytest.mark.parametrize(
    "kind, odd_keys, key_of",
    [
        (StringType(), ["", "'", "\\", "${x}", "\n", "é😀", "\uffff"], str),
        (LongType(), [-(2**63), 2**63 - 1], int),
    ],
    ids=["text", "integer"],
)
def test_lookup_matches_semi_join(
    spark, tmp_path, scratch, monkeypatch, max_keys, kind, odd_keys, key_of
):
    monkeypatch.setattr("tallyvault.sources.lookups.BYTES_PER_PAGE", 1)
    monkeypatch.setattr("tallyvault.sources.lookups.MAX_KEYS", max_keys)
    schema = build_schema(value=LongType(), key=kind)
    rows = list(enumerate([None, *odd_keys, *map(key_of, range(5_000))] * 2))
    table = VersionedTable(Location(spark, str(tmp_path)), schema, sort_by="key")
    table.append(make_df(spark, rows, schema))
    for lookup_keys in ({None, *odd_keys, *map(key_of, range(-9, 9_000, 23))}, set()):
        matched_df = lookup_by_keys(
            table,
            make_df(spark, [(0, key) for key in lookup_keys] * 2, schema),
            scratch,
        )
        assert_same_rows(
            matched_df,
            [row for row in rows if row[1] is not None and row[1] in lookup_keys],
        )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "sieved"])
def test_large_batch_does_not_shuffle_state_table(
    spark, tmp_path, scratch, as_if_large, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("tallyvault.sources.lookups.FEW_PAGES", 1)
    monkeypatch.setattr(
        "tallyvault.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    num_rows, step = 1_000_000, 200
    table = VersionedTable(
        Location(spark, str(tmp_path)),
        build_schema(bits=LongType(), key=LongType()),
        sort_by="key",
    )
    table.append(spark.range(num_rows).selectExpr("-id AS bits", "id AS key"))
    batch_df = spark.range(-step, num_rows, step).selectExpr("int(id) AS key")
    with measured(spark) as metrics:
        assert_same_rows(
            lookup_by_keys(table, batch_df, scratch),
            [(-key, key) for key in range(0, num_rows, step)],
        )
    assert metrics["rows_shuffled"] < 5 * num_rows / step


def user_status(number: int, received_at: datetime) -> tuple:
    return (
        number,
        received_at,
        uid(str(number)),
        received_at == FIRST,
        received_at.date(),
    )


def agreement_state(number: int, received_at: datetime) -> tuple:
    return (
        number,
        received_at,
        number,
        received_at.date(),
        number,
        1,
        Decimal(received_at.day),
    )


def transaction(number: int, received_at: datetime) -> tuple:
    return (
        number,
        received_at,
        uid(f"t{number}"),
        day("2024-07-01"),
        uid(str(number)),
        received_at == LATER,
        1,
        1,
    )


@pytest.mark.parametrize(
    "job, feed, message, total, change",
    [
        (stream_user_status, "user_feed", user_status, "count(*)", -1),
        (stream_agreement_history, "agreement_feed", agreement_state, "count(*)", 1),
        (
            stream_corrected_report,
            "transaction_feed",
            transaction,
            "sum(num_users)",
            -1,
        ),
    ],
)
def test_small_batch_reads_few_pages_of_large_state_table(
    spark, tmp_path, job, feed, message, total, change
):
    users = [(uid(str(number)), True) for number in range(NUM_STORED_KEYS)]
    first_batch = [message(number, FIRST) for number in range(NUM_STORED_KEYS)]
    data_dir = write_tables(tmp_path / "in", bank_users=users, **{feed: first_batch})
    job(spark, data_dir, str(tmp_path / "out"))
    write_tables(
        tmp_path / "in", **{feed: [message(number, LATER) for number in CHANGED_KEYS]}
    )
    with measured(spark) as metrics:
        result_df = job(spark, data_dir, str(tmp_path / "out"))
    assert result_df.selectExpr(total).first()[0] == NUM_STORED_KEYS + change * len(
        CHANGED_KEYS
    )
    # Each job looks up keys in at most three large directories.
    assert 0 < metrics["rows_read"] < 4 * len(CHANGED_KEYS) * PAGE_ROWS
