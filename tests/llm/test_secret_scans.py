"""Test secret scanning and the scan ledger. All credentials in this module are fake."""

import hashlib
import re

import pytest
from pyspark.sql.functions import col, concat_ws, explode, substring_index

from tallyvault.llm import secret_scans
from tallyvault.llm.secret_rules import BASE_RULES, RULES, SecretRule
from tallyvault.llm.secret_scans import ScanLedger
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, rows_of, run_with_crashes

HEX = "0123456789abcdef"
ACCESS = "AKIA" + "X" * 14

REFERENCE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)


def reference_scan(doc_id, text) -> tuple:
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span for _, _, span in findings)
    counts = [sum(rule_index == i for _, rule_index, _ in findings) for i in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def count_scans_by_rule(ledger: ScanLedger) -> dict[str, int]:
    grouped_by_kind = (
        ledger.entries()
        .select(explode("rules").alias("rule"))
        .groupBy(substring_index("rule", "@", 1))
    )
    return dict(rows_of(grouped_by_kind.count()))


def test_scans_only_new_blobs_and_changed_rules(spark, scratch, monkeypatch):
    def scan(rules, history):
        versions_df = make_documents_df(spark, history).select(
            col("doc_id").alias("path"), "text"
        )
        return (
            ScanLedger(scratch, rules)
            .scan(versions_df)
            .select("path", concat_ws(",", "secrets.kind"))
        )

    history = [(1, HEX), (2, HEX), (3, "clean")]
    first_scan_df, restarts = run_with_crashes(
        monkeypatch, lambda: scan(BASE_RULES, history)
    )
    assert_same_rows(first_scan_df, [(1, "hex"), (2, "hex"), (3, "")])
    assert restarts >= 1 and count_scans_by_rule(ScanLedger(scratch)) == {
        "assign": 2,
        "access": 2,
        "hex": 2,
    }

    history += [(3, ACCESS), (4, HEX)]
    assert_same_rows(
        scan(BASE_RULES, history),
        [(1, "hex"), (2, "hex"), (3, ""), (3, "access"), (4, "hex")],
    )
    assert count_scans_by_rule(ScanLedger(scratch)) == {
        "assign": 3,
        "access": 3,
        "hex": 3,
    }

    stricter_rules = (*BASE_RULES[:2], SecretRule("hex", "[0-9a-f]{32,}"))
    for _ in range(2):
        assert_same_rows(
            scan(stricter_rules, history),
            [(1, ""), (2, ""), (3, ""), (3, "access"), (4, "")],
        )
        assert count_scans_by_rule(ScanLedger(scratch)) == {
            "assign": 3,
            "access": 3,
            "hex": 6,
        }


def test_incremental_scan_packs_and_shuffles_mostly_new_texts(
    spark, as_if_large, scratch, monkeypatch
):
    history = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(2_000)]
    ScanLedger(scratch).scan(make_documents_df(spark, history[20:]))
    original_pack = secret_scans._pack
    n_packed = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        secret_scans,
        "_pack",
        lambda texts: n_packed.add(len(texts)) or original_pack(texts),
    )
    assert (
        ScanLedger(scratch).scan(make_documents_df(spark, history)).count()
        == ScanLedger(scratch).entries().count()
        == len(history)
    )
    assert 20 <= n_packed.value < 30


def test_redaction_masks_each_merged_span_once_and_preserves_other_text(
    spark, as_if_large, scratch
):
    redactions = {
        f"{HEX}": "[REDACTED]",
        f"é token={HEX}Z, {ACCESS}{HEX}.": "é token=[REDACTED], [REDACTED].",
    }
    input_rows, expected_rows = (
        [*EDGE_CASE_ROWS, *enumerate([*texts] * 30)]
        for texts in (redactions, redactions.values())
    )
    assert_same_rows(
        ScanLedger(scratch).redact(make_documents_df(spark, input_rows)),
        make_documents_df(spark, expected_rows),
    )


@pytest.mark.parametrize(
    "kind, before, secret, after",
    [
        (
            "private_key",
            "",
            "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----",
            "\n",
        ),
        ("github_token", "use ", "ghp_" + "x" * 36, "."),
        ("slack_token", "", "xoxb-made-up-token", ""),
        ("google_key", "key ", "AIza" + "x" * 35, ""),
        ("web_token", "", "eyJmadeupxx.eyJmadeupxx.madeupxx", " "),
        ("url_password", "db://user:", "made-up", "@host.example/"),
        ("bearer", "Authorization: Bearer ", "x" * 20, ""),
    ],
)
def test_detects_additional_secret_formats(kind, before, secret, after):
    findings = [
        (rule.kind, span)
        for rule in RULES
        for span in rule.spans(before + secret + after)
    ]
    assert findings == [(kind, (len(before), len(before + secret)))]
