"""Test the field decoders. The malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from tallyvault.functions import fields
from tallyvault.schemas import build_schema
from tests.support import make_df, settings, uid

SAMPLE_UUID = uid("example")
UNHYPHENATED_UUID = SAMPLE_UUID.replace("-", "")

CASES = {
    fields.decode_flag: {
        **dict.fromkeys(["true", "True", "tRuE", "1"], True),
        **dict.fromkeys(["false", "0", "t", "yes", " true", "10", "", None], False),
    },
    fields.decode_uuid: {
        **dict.fromkeys(
            [
                SAMPLE_UUID,
                SAMPLE_UUID.upper(),
                UNHYPHENATED_UUID,
                f"{{{SAMPLE_UUID}}}",
                f"urn:uuid:{SAMPLE_UUID}",
                f"urn:uuid:{{{UNHYPHENATED_UUID}",
                f"-{UNHYPHENATED_UUID}--",
            ],
            SAMPLE_UUID,
        ),
        **dict.fromkeys(
            [
                f" {SAMPLE_UUID}",
                f"{SAMPLE_UUID}\n",
                SAMPLE_UUID[:-1],
                f"{SAMPLE_UUID}0",
                f"g{SAMPLE_UUID[1:]}",
            ]
        ),
        **dict.fromkeys([f"URN:UUID:{SAMPLE_UUID}", f"-{{{SAMPLE_UUID}}}", "", None]),
    },
    fields.decode_integer: {
        **{
            "7": 7,
            "+7": 7,
            "-7": -7,
            " 007\t": 7,
            "0" * 40: 0,
            "2147483647": 2**31 - 1,
            "-2147483648": -(2**31),
        },
        **dict.fromkeys(
            [
                "2147483648",
                "9" * 400,
                "1.0",
                "1_0",
                "1e3",
                "0x1F",
                "- 7",
                "４２",
                "7\n",
                "+",
                "",
                None,
            ]
        ),
    },
    fields.decode_date: {
        **{
            "2024-02-29": date(2024, 2, 29),
            "2022-1-5": date(2022, 1, 5),
            "0001-01-01": date.min,
        },
        **dict.fromkeys(
            [
                "2022-02-30",
                "2022",
                "0000-01-01",
                "2022-001-01",
                "+12022-01-01",
                "2022-01-01T00",
                "",
                None,
            ]
        ),
    },
    fields.strip_line: {
        " a, b \t\r": " a, b",
        "a\x0b\x0c": "a",
        " \r": "",
        "a\u00a0": "a\u00a0",
        "": "",
    },
    fields.count_fields: {"": 1, "a": 1, ",": 2, "é,,b,": 4},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_field_function_handles_valid_and_invalid_inputs(spark, function, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = make_df(
            spark,
            [(text,) for text in CASES[function]],
            build_schema(text=StringType()),
        )
        assert (
            dict(input_df.select("text", function(col("text"))).collect())
            == CASES[function]
        )
