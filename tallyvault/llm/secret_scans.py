"""Incremental secret scanning across all versions of all files.

The content of a file version is a *blob*, identified by its SHA-256. A ledger records which rule versions each blob
has been scanned with, and the findings. Each run scans only the (blob, rule) pairs missing from the ledger, so copies,
renames and unchanged files are never rescanned, and changing a rule reruns only that rule. The ledger stores offsets,
never the secrets themselves.

Null text is treated as the empty blob. Paths, ids and all other columns are passed through, so they may contain nulls
or duplicates and have any name. Texts are scanned in full, regardless of length, and empty input produces empty output.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    lit,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from tallyvault.llm.documents import sanitize_text
from tallyvault.llm.secret_rules import RULES, SecretRule
from tallyvault.llm.tasks import map_chunks, apply_text_udf
from tallyvault.llm.words import to_utf8_bytes
from tallyvault.operators.bloom import Sieve
from tallyvault.operators.joins import unique_column_name
from tallyvault.operators.skew import HotKeys
from tallyvault.sources.files import Location
from tallyvault.sources.scratch import ScratchSpace
from tallyvault.sources.versioned import VersionedTable

MASK = "[REDACTED]"

_ENTRIES = "blob binary, rules array<string>, found array<struct<rule: string, start: long, end: long>>"


def content_hash(text: Column) -> Column:
    return unhex(sha2(text, 256))


class ScanLedger:
    """Scan ledger stored at `location`. Each run appends in one atomic commit, so an interrupted run adds nothing."""

    def __init__(self, location: Location, rules: Sequence[SecretRule] = RULES):
        self._rules = {rule.version: rule for rule in rules}
        self._table = VersionedTable(location, StructType.fromDDL(_ENTRIES))

    def entries(self) -> DataFrame:
        """Return one row per scan of a `blob`, with the rule versions used (`rules`) and the findings (`found`)."""
        return self._table.read()

    def scan(self, versions_df: DataFrame, column: str = "secrets") -> DataFrame:
        """Update the ledger and return each row of `versions_df` with `text` replaced by its findings in `column`.

        Findings are an array of (`kind`, `start`, `end`) in code points, sorted by start and then by rule order. Spans
        of different kinds may overlap. An existing column with the same name is overwritten.
        """
        blob = unique_column_name(versions_df, f"{column}_blob")
        metadata_df = ScratchSpace(versions_df.sparkSession).store(
            versions_df.withColumn(blob, content_hash(sanitize_text())).drop("text")
        )
        self._scan_unseen(versions_df, metadata_df.select(col(blob).alias("blob")))
        return _join_findings(
            metadata_df.drop(column),
            HotKeys(metadata_df, blob),
            self._findings(blob, column),
            column,
        )

    def redact(self, versions_df: DataFrame, mask: str = MASK) -> DataFrame:
        """Update the ledger and return all rows, with each contiguous span of secrets replaced by `mask`.

        Texts without secrets, including nulls, are unchanged, and nearly all of them bypass the shuffle.
        """
        blob = unique_column_name(versions_df, "blob")
        secrets = unique_column_name(versions_df, "secrets")
        hashed_df = versions_df.withColumn(blob, content_hash(sanitize_text()))
        with ScratchSpace(versions_df.sparkSession) as scratch:
            blobs_df = scratch.store(hashed_df.select(blob))
            self._scan_unseen(versions_df, blobs_df.toDF("blob"))
            findings_df = self._findings(blob, secrets)
            candidates_df, clean_df = Sieve(
                findings_df, blob, ScratchSpace(versions_df.sparkSession)
            ).split(hashed_df, blob)
            joined_df = _join_findings(
                candidates_df, HotKeys(blobs_df, blob), findings_df, secrets
            )
        text_to_mask = when(size(secrets) > 0, sanitize_text())
        masked_text = apply_text_udf(
            partial(_mask_texts, mask=mask), "string", text_to_mask, col(secrets)
        )
        return clean_df.drop(blob).unionByName(
            joined_df.withColumn("text", coalesce(masked_text, "text")).drop(secrets)
        )

    def _versions(self) -> Column:
        return lit(list(self._rules)).cast("array<string>")

    def _scan_unseen(self, versions_df: DataFrame, blobs_df: DataFrame) -> None:
        scanned_df = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_list("rules")).alias("done"))
        )
        missing_rules = coalesce(
            array_except(self._versions(), "done"), self._versions()
        )
        pending_df = (
            blobs_df.distinct()
            .join(scanned_df, "blob", "left")
            .select("blob", missing_rules.alias("rules"))
        )
        with ScratchSpace(versions_df.sparkSession) as scratch:
            pending_df = scratch.store(pending_df.filter(size("rules") > 0))
            if pending_df.isEmpty():
                return
            contents_df = versions_df.select(
                content_hash(sanitize_text()).alias("blob"),
                sanitize_text().alias("text"),
            )
            if self._table.exists:
                contents_df, _ = Sieve(pending_df, "blob", scratch).split(
                    contents_df, "blob"
                )
            compressed_df = contents_df.withColumn(
                "text", apply_text_udf(_pack, "binary", col("text"))
            )
            # Duplicate blobs are combined map-side, before the shuffle.
            to_scan_df = compressed_df.dropDuplicates(["blob"]).join(pending_df, "blob")
            self._table.append(
                map_chunks(
                    to_scan_df, partial(_scan_blobs, rules=self._rules), _ENTRIES
                )
            )

    def _findings(self, blob: str, column: str) -> DataFrame:
        rule_rank = array_position(self._versions(), col("rule")).alias("rank")
        sorted_matches = sort_array(
            collect_set(struct("start", rule_rank, "end", "rule"))
        )

        def to_finding(match: Column) -> Column:
            kind = regexp_extract(match["rule"], "(.*)@", 1)
            return struct(
                kind.alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
            )

        findings_df = (
            self.entries()
            .select(col("blob").alias(blob), inline("found"))
            .filter(col("rule").isin(list(self._rules)))
            .groupBy(blob)
            .agg(transform(sorted_matches, to_finding).alias(column))
        )
        # Materialise the few blobs with findings so Spark knows their size and can split skew on the other join side.
        return ScratchSpace(findings_df.sparkSession).store(findings_df)


def _join_findings(
    rows: DataFrame, hot_blobs: HotKeys, findings_df: DataFrame, column: str
) -> DataFrame:
    joined_df = hot_blobs.join(rows, findings_df, [hot_blobs.key], "left").drop(
        hot_blobs.key
    )
    return joined_df.withColumn(column, coalesce(column, array()))


def _pack(texts: pa.Array) -> list[bytes]:
    """Compress texts with zstd.

    Text dominates the shuffle size, and the shuffle codec, which cannot be set per job, compresses prose poorly.
    """
    return list(map(zstandard.ZstdCompressor(level=1).compress, to_utf8_bytes(texts)))


def _scan_blobs(piece: pa.RecordBatch, rules: dict[str, SecretRule]) -> dict:
    texts = (
        raw.decode()
        for raw in map(
            zstandard.ZstdDecompressor().decompress, piece["text"].to_pylist()
        )
    )
    findings = [
        [
            (version, *span)
            for version in rule_versions
            for span in rules[version].spans(text)
        ]
        for text, rule_versions in zip(texts, piece["rules"].to_pylist())
    ]
    return {"blob": piece["blob"], "rules": piece["rules"], "found": findings}


def _mask_texts(texts: pa.Array, secrets: pa.Array, mask: str) -> list[str | None]:
    return [
        text and _mask_spans(text, spans, mask)
        for text, spans in zip(texts.to_pylist(), secrets.to_pylist())
    ]


def _mask_spans(text: str, spans: list[dict], mask: str) -> str:
    segments, position = [], 0
    for span in spans:
        if span["start"] > position or not segments:
            segments.append(text[position : span["start"]])
        position = max(position, span["end"])
    return mask.join([*segments, text[position:]])
