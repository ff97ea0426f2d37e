"""Schemas and load filters for the user and transaction CSV formats."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from tallyvault.schemas import (
    AMOUNT_COL,
    CATEGORY_COL,
    TRANSACTIONS_SCHEMA,
    USERS_SCHEMA,
)


@dataclass(frozen=True)
class CsvFormat:
    """A positional, unquoted CSV format whose fields are the columns of `schema`.

    Files are discovered by `name`, and their raw lines are stored in the `archive` table. A load selects
    the lines whose `flag` field decodes to `wanted` and validates their `checked` fields in the order listed.
    """

    name: str
    archive: str
    schema: StructType
    flag: str
    wanted: bool
    checked: tuple[str, ...]

    @property
    def header(self) -> str:
        return ",".join(self.schema.names)

    @property
    def field_count(self) -> int:
        return len(self.schema)


USERS_CSV = CsvFormat(
    "users",
    "user_lines",
    USERS_SCHEMA,
    flag="is_active",
    wanted=True,
    checked=("user_id",),
)
TRANSACTIONS_CSV = CsvFormat(
    "transactions",
    "transaction_lines",
    TRANSACTIONS_SCHEMA,
    flag="is_blocked",
    wanted=False,
    checked=("transaction_id", "user_id", AMOUNT_COL, CATEGORY_COL, "date"),
)
CSV_FORMATS = (USERS_CSV, TRANSACTIONS_CSV)
