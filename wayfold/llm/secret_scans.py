"""Incremental secret scanning backed by a ledger of previous scans. Uses only built-in Spark functions.

Each version of a text is a blob identified by the SHA-256 of its content. The ledger records which rule
versions have run on each blob and where they matched, but never the secret itself. A scan processes only
the (blob, rule version) pairs missing from the ledger, then joins the findings back to all rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfold.llm.frames import (
    SHUFFLE_CLEANUP_SETTINGS,
    pack_row,
    stored,
    text_bytes,
    unpack_row,
)
from wayfold.llm.spans import merge_spans, replace_spans
from wayfold.operators.skew import join_skewed, bloom_prefilter
from wayfold.session import session_settings
from wayfold.sources.results import AppendTable
from wayfold.workspace import create_scratch_dir

REDACTION = "[REDACTED]"

_LEDGER_SCHEMA = (
    "blob_id binary, rule_versions array<bigint>, "
    "findings array<struct<rule_version: bigint, start: bigint, end: bigint, byte_start: bigint, byte_end: bigint>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A secret type and the Java regex that detects it. The regex must not match the empty string.

    Matches are leftmost and non-overlapping. Those whose ``group`` is shorter than ``least_length`` characters
    are then dropped. ``marker`` is a substring present in every match, used as a cheap prefilter for the regex.
    """

    kind: str
    pattern: str
    marker: str = ""
    group: int = 0
    least_length: int = 1

    @property
    def version(self) -> int:
        """A hash of the rule's fields, which changes whenever the rule does."""
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8],
            "big",
            signed=True,
        )


# Password and key assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", "AKIA"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus other publicly documented credential formats.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        "-----BEGIN ",
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}", "_"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
    SecretRule(
        "web_token",
        r"\beyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
        ".eyJ",
    ),
    SecretRule("url_password", r"(?<=://)[^\s/:@]++:[^\s/:@]++(?=@)", "://"),
)


class SecretLedger:
    """Scan history shared by all runs with the same ``ledger_dir``, or private to this instance if none is given.

    Each update is committed atomically as one table version, so an interrupted run can safely be
    retried. Concurrent updates to the same directory are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        ledger_dir: str | None = None,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        if not rules:
            raise ValueError("There must be at least one rule.")
        self.rules = list(dict.fromkeys(rules))
        self.table = AppendTable(
            spark,
            ledger_dir or create_scratch_dir(spark),
            "secret_ledger",
            _LEDGER_SCHEMA,
        )

    def update(self, docs_df: DataFrame) -> DataFrame:
        """Incrementally scan ``(doc_id, text)`` rows and return the new ledger entries, one per scanned blob."""
        blobs_df = docs_df.select(
            _blob_id(),
            F.xxhash64("doc_id").alias("holder"),
            F.expr("coalesce(text, '') AS text"),
        )
        scanned_df = (
            self.table.read()
            .groupBy("blob_id")
            .agg(F.flatten(F.collect_list("rule_versions")).alias("seen"))
        )
        pending_rules = F.array_except(
            self._versions(), F.coalesce("seen", F.array())
        ).alias("due")
        blob_keys_df = blobs_df.groupBy("blob_id").agg(F.min("holder").alias("holder"))
        pending_df = stored(
            blob_keys_df.join(scanned_df, "blob_id", "left")
            .select(*blob_keys_df.columns, pending_rules)
            .filter("size(due) > 0")
        )
        # Only one document per pending blob matches the join key. The Bloom filter drops most others before the shuffle.
        texts_df = bloom_prefilter(blobs_df, pending_df, blob_keys_df.columns).join(
            pending_df, blob_keys_df.columns
        )
        with session_settings(docs_df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            return self.table.append(
                self._entries(texts_df), max(self.table.versions(), default=-1) + 1
            )

    def scan(self, docs_df: DataFrame) -> DataFrame:
        """Update the ledger and add ``findings``: ``(kind, start, end)`` in code points, sorted by start, then rule.

        An id may appear with multiple texts, such as different versions of a file. Null text has no findings.
        """
        self.update(docs_df)
        kinds = F.array(*[F.lit(rule.kind) for rule in self.rules])
        sorted_findings = F.sort_array(F.collect_list(F.struct("start", "rule", "end")))
        findings = F.transform(
            sorted_findings,
            lambda finding: F.struct(
                kinds[finding.rule].alias("kind"),
                finding.start.alias("start"),
                finding.end.alias("end"),
            ),
        )
        per_blob_df = (
            self._findings().groupBy("blob_id").agg(findings.alias("findings"))
        )
        return unpack_row(
            _join_blob_results(docs_df, per_blob_df),
            findings=F.coalesce("findings", F.array()),
        )

    def redact(self, docs_df: DataFrame, replacement: str = REDACTION) -> DataFrame:
        """Update the ledger and replace each secret in ``text``, merging overlapping matches. Null text stays null."""
        self.update(docs_df)
        ranges_df = self._findings().selectExpr(
            "blob_id", "byte_start AS start", "byte_end AS end"
        )
        redacted = replace_spans(
            text_bytes("row.text"), F.col("spans"), replacement
        ).cast("string")
        text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(redacted)
        return unpack_row(
            _join_blob_results(docs_df, merge_spans(ranges_df, ["blob_id"])), text=text
        )

    def _versions(self) -> Column:
        return F.array(*[F.lit(rule.version).cast("bigint") for rule in self.rules])

    def _findings(self) -> DataFrame:
        """Return one row per finding from the current rules, with the index of the matching rule."""
        findings_df = self.table.read().select("blob_id", F.inline("findings"))
        rule_idx = F.array_position(self._versions(), F.col("rule_version")) - 1
        return findings_df.withColumn("rule", rule_idx).filter("rule >= 0")

    def _entries(self, texts_df: DataFrame) -> DataFrame:
        """Run each text's pending (``due``) rules. Only lengths are shuffled; a running sum turns them into offsets."""
        deltas_df = texts_df.select(
            "blob_id", "due", F.inline_outer(F.concat(*map(_match_deltas, self.rules)))
        )
        cumulative_window = Window.partitionBy("blob_id", "rule_version").orderBy(
            "number"
        )
        offsets_df = (
            deltas_df.repartition("blob_id")
            .distinct()
            .withColumns(
                {
                    "end": F.sum("advance").over(cumulative_window),
                    "byte_end": F.sum("byte_advance").over(cumulative_window),
                }
            )
        )
        finding_expr = "struct(rule_version, end - size AS start, end, byte_end - byte_size AS byte_start, byte_end)"
        findings = F.expr(
            f"collect_list({finding_expr}) FILTER (WHERE accepted) AS findings"
        )
        return offsets_df.groupBy("blob_id", F.col("due").alias("rule_versions")).agg(
            findings
        )


def _blob_id() -> Column:
    return F.unhex(F.sha2(text_bytes(), 256)).alias("blob_id")


def _join_blob_results(docs_df: DataFrame, per_blob_df: DataFrame) -> DataFrame:
    return join_skewed(pack_row(docs_df, _blob_id()), per_blob_df, ["blob_id"], "left")


def _match_deltas(rule: SecretRule) -> Column:
    """For each match of a pending rule, return its length and the distance from the previous match's end to its own."""
    text = F.col("text")
    pattern = F.lit(rule.pattern)
    version = F.lit(rule.version).cast("bigint")
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def build_delta(part: Column, index: Column) -> Column:
        return F.struct(
            version.alias("rule_version"),
            index.alias("number"),
            F.length(part.match).alias("size"),
            F.octet_length(part.match).alias("byte_size"),
            (F.length(part.gap) + F.length(part.match)).alias("advance"),
            (F.octet_length(part.gap) + F.octet_length(part.match)).alias(
                "byte_advance"
            ),
            (F.length(part.value) >= rule.least_length).alias("accepted"),
        )

    has_match = (
        F.array_contains("due", version)
        & text.contains(rule.marker)
        & text.rlike(rule.pattern)
    )
    return F.when(
        has_match,
        F.transform(F.filter(parts, lambda part: part.match.isNotNull()), build_delta),
    ).otherwise(F.array())
