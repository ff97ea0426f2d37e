"""Generate small, low-cardinality synthetic tables with frequent nulls, ties, duplicate rows and duplicate keys."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tallyvault.formats import TRANSACTIONS_CSV, USERS_CSV
from tallyvault.schemas import OPEN_END_DATE
from tests.support import uid

EDGE_CASE_USER_IDS = [None, None, "", "#a,b", ' "quoted" ', uid("u1").upper()]
USER_IDS = [uid("heavy")] * 6 + [uid(f"u{n}") for n in range(12)] + EDGE_CASE_USER_IDS
TRANSACTION_IDS = (
    [uid(f"t{n}") for n in range(60)]
    + [uid("reused")] * 12
    + [None] * 8
    + ["", "#x", "two\nlines"]
)
DATES = [date(2024, 6, 12) + timedelta(days=n) for n in range(28)]
EDGE_CASE_DATES = [
    None,
    None,
    date(1970, 1, 1),
    date(2099, 12, 31),
    date(2024, 2, 29),
    date(2024, 3, 7),
    date(1500, 1, 1),
]
AMOUNTS = [None, 0, 5, 5, -5, 70, 2**31 - 1, -(2**31)]
CATEGORIES = [None, 0, 1, 1, 2, 10, -1, 4096]

# Synthetic field values, including deliberately non-canonical and malformed ones.
FLAG_STRINGS = [
    "true",
    "TRUE",
    "tRuE",
    "1",
    "0",
    "0",
    "false",
    "false",
    "False",
    "",
    "t",
    "yes",
    " true",
    "10",
]
INTEGER_STRINGS = [
    "+7",
    "-0",
    "007",
    " 8\t",
    "0" * 30 + "1",
    "2147483648",
    "1.0",
    "1_0",
    "",
    "４２",
    "--1",
    "9\x0b",
    "1e3",
]
INVALID_DATE_STRINGS = [
    "0000-01-01",
    "2023-02-29",
    "2024",
    "2024-006-01",
    "2024-06-01 ",
    "",
]
DATE_STRINGS = ["2024-6-3", "0001-01-01", "1582-10-10", *INVALID_DATE_STRINGS]
LINE_SUFFIXES = [""] * 12 + [
    "\r",
    " \t\r",
    ",extra",
    ",é,\rx,",
    "\x0b\x0c",
    "\u00a0",
    "\u2028",
]
FILE_NAMES = ["a.csv", "a.csv", "b c+%20.csv", "sub/_d.csv", "007"]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def make_transaction():
        is_blocked = choice([False, False, False, True, None])
        return (
            choice(TRANSACTION_IDS),
            choice(DATES + EDGE_CASE_DATES),
            choice(USER_IDS),
            is_blocked,
            choice(AMOUNTS),
            choice(CATEGORIES),
        )

    def make_transaction_upsert():
        return (
            choice([*TRANSACTION_IDS[40:], uid("new1"), uid("new2")]),
            *make_transaction()[1:],
        )

    def make_user():
        return choice(USER_IDS), choice([True, True, False, None])

    def make_agreement_id_and_start_date():
        start_date = date(2023, 10, 1) + timedelta(
            days=choice([0, 1, 30, 31, 61, 91, 92, 123, 300])
        )
        return choice([None, None, 1, 1, 1, 1, 1, *range(2, 14), 2**40]), choice(
            [start_date] * 9 + [None, date(2014, 1, 1)]
        )

    def make_agreement_attributes():
        rates = [Decimal("1.5")] * 6 + [Decimal(0), None]
        return (
            choice([7, 7, 7, 7, 8, None]),
            choice([300] * 6 + [301, None]),
            choice(rates),
        )

    def make_agreement_version(sk):
        agreement_id, start_date = make_agreement_id_and_start_date()
        end_date = (start_date or DATES[0]) + timedelta(
            days=choice([-3, 0, 29, 30, 30, 60])
        )
        return (
            sk,
            agreement_id,
            start_date,
            choice([end_date] * 5 + [OPEN_END_DATE, None]),
            *make_agreement_attributes(),
        )

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 30

    def make_feed(make_payload, size):
        def make_received_timestamp():
            return datetime(
                2024, 7, choice([1, 2, 5]), choice([0, 23]), choice([0, 59])
            )

        rows = add_duplicates(
            [
                (feed_id, make_received_timestamp(), *make_payload())
                for feed_id in range(-3, size)
            ]
        )
        return rng.sample(rows, len(rows))

    def make_uuid_string(label):
        canonical = uid(label)
        variants = [
            canonical.upper(),
            canonical.replace("-", ""),
            f"urn:uuid:{{{canonical}}}}}",
            f"}}-{canonical}",
        ]
        malformed = [
            f" {canonical}",
            canonical[:-1],
            f"{{urn:uuid:{canonical}}}",
            f"URN:UUID:{canonical}",
            f"\ufeff{canonical}",
            "",
        ]
        return choice([canonical] * 50 + variants * 3 + malformed)

    def make_transaction_fields():
        ids = make_uuid_string(f"t{choice(range(60))}"), make_uuid_string(
            choice(["heavy", f"u{choice(range(12))}"])
        )
        integer_fields = [
            choice(["5", "1", "-5"] * 20 + INTEGER_STRINGS) for _ in range(2)
        ]
        return [
            ids[0],
            choice([str(value) for value in DATES] * 2 + DATE_STRINGS),
            ids[1],
            choice(FLAG_STRINGS),
            *integer_fields,
        ]

    def make_user_fields():
        return [make_uuid_string(f"u{choice(range(12))}"), choice(FLAG_STRINGS)]

    def make_csv_lines(csv_format, make_fields, size, valid_line):
        def make_line():
            fields = make_fields()
            return ",".join(
                choice([fields] * 20 + [fields[:-1], [""], [csv_format.header]])
            ) + choice(LINE_SUFFIXES)

        header_rows = [
            ("a.csv", 0, f"\ufeff{csv_format.header.upper()}\r"),
            ("007", 0, valid_line),
            ("only.csv", 0, csv_format.header),
        ]
        clean_file_rows = [
            ("clean.csv", 0, ""),
            ("clean.csv", 1, valid_line),
            ("clean.csv", 250_000, valid_line),
        ]
        return (
            header_rows
            + clean_file_rows
            + [(choice(FILE_NAMES), line_no, make_line()) for line_no in range(1, size)]
        )

    valid_transaction_line = f"{uid('t1')},2024-06-20,{uid('heavy')},0,5,1"
    return {
        "bank_transactions": add_duplicates([make_transaction() for _ in range(400)]),
        "bank_users": [(uid("heavy"), True)] * 2 + [make_user() for _ in range(25)],
        "dim_dep_agreement": [
            make_agreement_version(sk) for sk in rng.sample(range(-50, 5000), 300)
        ],
        "transaction_feed": make_feed(make_transaction_upsert, 150),
        "user_feed": make_feed(lambda: (*make_user(), choice([*DATES[::3], None])), 60),
        "agreement_feed": make_feed(
            lambda: (*make_agreement_id_and_start_date(), *make_agreement_attributes()),
            80,
        ),
        "transaction_lines": make_csv_lines(
            TRANSACTIONS_CSV, make_transaction_fields, 400, valid_transaction_line
        ),
        "user_lines": make_csv_lines(
            USERS_CSV, make_user_fields, 80, f"{uid('heavy')},1"
        ),
    }
