"""Incrementally scan all file versions for secrets, deduplicating by content.

Most versions in a history duplicate earlier content, at the same path or another. Content is
therefore addressed by its SHA-256, and a ledger records the rule versions applied to each blob
along with their findings. Only built-in Spark functions are used.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm import spans
from stridelake.llm.texts import text_or_empty
from stridelake.operators.joins import lookup_join
from stridelake.session import checkpoint_rows
from stridelake.sources.tables import Table

LEDGER_SCHEMA = (
    "blob binary, rule_versions array<string>, "
    f"findings array<struct<rule_version:string,spans:{spans.SPANS_TYPE}>>"
)


class Rule(NamedTuple):
    """A rule that finds leftmost, non-overlapping matches of `pattern`, filtered by `accept`."""

    kind: str
    pattern: str
    accept: str = ""

    @property
    def version(self) -> str:
        """An id based on a hash of the rule's definition, so an edited rule is treated as new."""
        return (
            f"{self.kind}@{hashlib.sha256(chr(0).join(self).encode()).hexdigest()[:12]}"
        )

    def find(self, text: Column) -> Column:
        return spans.find(
            text, self.kind, self.pattern, lambda match: match.rlike(self.accept)
        )


# Assignments to credential-like names, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""",
        accept=r"""^[^:=]*[:=] *["']?[A-Za-z0-9+/_.=-]{6}""",
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials in well-known formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*+(?:-(?!----)[^-]*+)*+"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("bearer", r"Bearer [\w.~+/-]{20,}+=*+"),
    Rule("url_login", r"://[^\s/:@]++:[^\s/@]++@"),
    Rule("service_token", r"(?:gh[pousr]_|xox[abprs]-|[sr]k_live_)[A-Za-z0-9-]{20,}+"),
)

RULES = BASE_RULES + FORMAT_RULES


class SecretLedger:
    """An append-only table of scan results at `path`. A failed scan commits nothing."""

    def __init__(self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES):
        if not rules:
            raise ValueError("There must be at least one rule")
        self._table = Table(spark, path, schema=LEDGER_SCHEMA)
        self._rules = list(dict.fromkeys(rules))

    def entries(self) -> DataFrame:
        """Return one row per blob and scan, with the applied `rule_versions` and `findings`."""
        return self._table.read()

    def update(self, file_versions: DataFrame, text_column: str = "text") -> DataFrame:
        """Scan each blob with any rule versions not yet applied, and return the new entries."""
        contents = file_versions.select(
            _content_hash(text_column).alias("blob"),
            text_or_empty(text_column).alias("text"),
        )
        # A blob has one entry per rule set change, so the collected lists stay small.
        scan_history = (
            self.entries()
            .groupBy("blob")
            .agg(F.collect_list("rule_versions").alias("seen"))
        )
        missing_versions = F.array_except(
            self._versions(), F.coalesce(F.flatten("seen"), F.array())
        )
        blobs = contents.select("blob").distinct().join(scan_history, "blob", "left")
        pending = checkpoint_rows(
            blobs.select("blob", missing_versions.alias("rule_versions")).filter(
                "size(rule_versions) > 0"
            )
        )
        if pending.isEmpty():
            return self.entries().limit(0)

        # Duplicates are dropped map-side, before the shuffle. If the stored size of `pending` is
        # small, Catalyst broadcasts it and pushes the semi-join below the deduplication, so
        # previously scanned texts are not shuffled.
        texts = contents.dropDuplicates(["blob"]).join(pending, "blob", "left_semi")
        results = F.array(*map(self._result, self._rules))
        findings = F.filter(results, lambda result: F.size(result["spans"]) > 0).alias(
            "findings"
        )
        new_entries = texts.join(pending, "blob").select(
            "blob", "rule_versions", findings
        )
        return self._table.add(new_entries)

    def findings(self) -> DataFrame:
        """Return the `secrets` of each blob that has findings under the current rules."""
        all_findings = self.entries().select("blob", F.inline("findings"))
        current_findings = all_findings.filter(
            F.array_contains(self._versions(), F.col("rule_version"))
        )
        kinds = [rule.kind for rule in self._rules]
        secrets = spans.sort_spans(F.flatten(F.collect_list("spans")), kinds)
        return current_findings.groupBy("blob").agg(secrets.alias("secrets"))

    def _versions(self) -> Column:
        return F.lit([rule.version for rule in self._rules])

    @staticmethod
    def _result(rule: Rule) -> Column:
        matches = F.when(
            F.array_contains("rule_versions", rule.version), rule.find(F.col("text"))
        )
        return F.struct(
            F.lit(rule.version).alias("rule_version"), matches.alias("spans")
        )


def scan_secrets(
    file_versions: DataFrame, ledger: SecretLedger, text_column: str = "text"
) -> DataFrame:
    """Update the ledger, and add the content hash `blob` and detected `secrets` to every row.

    Each row is one version of one file; its identifying columns are passed through. `secrets` holds
    spans sorted by start, then rule order. Spans from different rules may overlap.

    Null text is treated as the empty blob, which has no secrets, and long texts are scanned in
    full. All rows are preserved, including duplicates, and empty input gives empty output. Existing
    `blob` and `secrets` columns are overwritten; other columns are preserved, including nulls.
    """
    scanned = _with_secrets(file_versions, ledger, text_column)
    row = (
        F.col("row")
        .withField("blob", F.lower(F.hex("blob")))
        .withField("secrets", scanned.secrets)
    )
    return scanned.select(row.alias("row")).select("row.*")


def redact_secrets(
    file_versions: DataFrame,
    ledger: SecretLedger,
    text_column: str = "text",
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret that `scan_secrets` finds with `mask`, keeping all rows and columns."""
    scanned = _with_secrets(file_versions, ledger, text_column)
    redacted_text = spans.replace(
        F.col("row")[text_column], scanned.secrets, lambda span: F.lit(mask)
    )
    return scanned.select(
        F.col("row").withField(text_column, redacted_text).alias("row")
    ).select("row.*")


def _with_secrets(
    file_versions: DataFrame, ledger: SecretLedger, text_column: str
) -> DataFrame:
    ledger.update(file_versions, text_column)
    hashed_rows = file_versions.select(
        F.struct("*").alias("row"), _content_hash(text_column).alias("blob")
    )
    joined = lookup_join(hashed_rows, checkpoint_rows(ledger.findings()), ["blob"])
    return joined.withColumn("secrets", F.coalesce("secrets", spans.empty_spans()))


def _content_hash(text_column: str) -> Column:
    return F.unhex(F.sha2(text_or_empty(text_column), 256))
