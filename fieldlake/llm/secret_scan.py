"""Incremental secret scanning, backed by a ledger of content-addressed blobs.

Each file version is addressed by the SHA-256 of its text. The ledger is a Parquet table that
records which rule versions have run on each blob, along with their findings. A run scans only the
missing (blob, rule version) pairs, appends the results, and joins the findings back to every path
that references the blob. A new commit therefore scans only its new blobs, and a rule change reruns
only that rule. The ledger stores positions, never the secrets. Only Spark built-ins are used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.evaluation import let
from fieldlake.operators.keyed import broadcast_if_small, skew_join
from fieldlake.session import configure, materialize
from fieldlake.storage import Location, escape_glob

_LEDGER_SCHEMA = """blob binary, rule_versions array<string>,
    findings array<struct<rule_version: string, start: long, end: long>>"""


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. A match is dropped if its capture ``group`` has
    fewer than ``min_length`` characters. ``cue`` is a substring that every match must contain;
    it acts as a prefilter, so blobs without it skip the regex.
    """

    kind: str
    pattern: str
    cue: str = ""
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", cue="AKIA"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Credentials identifiable by a documented prefix or format.
FORMAT_RULES = (
    SecretRule(
        "private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----", cue="-----"
    ),
    SecretRule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}", cue="_"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", cue="xox"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}", cue="k_live_"),
    SecretRule("google", r"\bAIza[\w-]{35}", cue="AIza"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", cue=".eyJ"),
    SecretRule("bearer", r"\bBearer [\w.~+/-]{20,}=*", cue="Bearer "),
    SecretRule("url_password", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", cue="://"),
)

RULES = BASE_RULES + FORMAT_RULES


def _find_rule_matches(rule: SecretRule) -> Column:
    """Return each match's length and gap from the previous match, if the rule needs to run."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        secret = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            (F.length(secret) >= rule.min_length).alias("passes"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, gaps, build_match_struct)
        )

    should_scan = F.array_contains("rule_versions", rule.version) & F.col(
        "text"
    ).contains(rule.cue)
    match_structs = let(
        F.regexp_extract_all("text", F.lit(rule.pattern), 0), locate_matches
    )
    return F.coalesce(F.when(should_scan, match_structs), F.array())


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build ledger entries from ``blob, text, rule_versions`` with a single shuffle by blob."""
    distinct_blobs = blobs.groupBy("blob").agg(
        F.first("text").alias("text"), F.first("rule_versions").alias("rule_versions")
    )
    exploded = F.posexplode_outer(F.concat(*map(_find_rule_matches, rules))).alias(
        "position", "match"
    )
    matches = distinct_blobs.select("blob", "rule_versions", exploded).select(
        "*", "match.*"
    )
    cumulative_window = Window.partitionBy("blob", "rule_version").orderBy("position")
    with_end_offsets = matches.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(cumulative_window)
    )
    finding = F.expr(
        "if(passes, struct(rule_version, end - length AS start, end), NULL)"
    )
    return with_end_offsets.groupBy("blob").agg(
        F.first("rule_versions").alias("rule_versions"),
        F.collect_list(finding).alias("findings"),
    )


def _find_unscanned_blobs(
    blobs: DataFrame, ledger: DataFrame, rule_versions: Column
) -> DataFrame:
    """Return blobs not yet scanned by all ``rule_versions``, along with their missing versions."""
    scanned_versions = F.flatten(F.collect_set("rule_versions"))
    all_blobs = blobs.select("blob").unionByName(
        ledger.drop("findings"), allowMissingColumns=True
    )
    scan_status = all_blobs.groupBy("blob").agg(
        F.array_except(rule_versions, scanned_versions).alias("rule_versions"),
        F.bool_or(F.col("rule_versions").isNull()).alias("is_asked"),
    )
    pending = materialize(
        scan_status.where("is_asked AND size(rule_versions) > 0").drop("is_asked")
    )
    return blobs.join(broadcast_if_small(pending), "blob")


def scan_secrets(
    file_versions: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule] = RULES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Update the ledger and return ``keys`` and ``findings`` for every row.

    ``keys`` identify a file version, such as path and commit. Each finding has a ``kind`` and
    zero-based ``start`` and ``end`` (exclusive) offsets in code points. Findings are sorted by
    start, then by the order of ``rules``. Findings from other rule versions stay in the ledger but
    are not reported. Each ledger row is self-contained, so a run is safe to interrupt or repeat.

    Null text is treated as empty and has no findings; texts are never truncated. Keys are passed
    through unchanged, so they may be null or duplicated. Empty input returns no rows.
    """
    spark = configure(file_versions.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hashed_files = file_versions.select(
        F.struct(*keys).alias("keys"),
        text.alias("text"),
        F.unhex(F.sha2(text, 256)).alias("blob"),
    )

    def read_ledger() -> DataFrame:
        return spark.read.schema(_LEDGER_SCHEMA).parquet(escape_glob(ledger_path))

    rule_versions = F.lit([rule.version for rule in rules])
    blobs = hashed_files.drop("keys")
    if Location(spark, ledger_path).exists():
        pending = _find_unscanned_blobs(blobs, read_ledger(), rule_versions)
    else:
        pending = blobs.withColumn("rule_versions", rule_versions)
    _scan_blobs(pending, rules).write.mode("append").parquet(ledger_path)

    rule_number = F.array_position(rule_versions, F.col("rule_version")).cast("int")
    kinds = F.lit([rule.kind for rule in rules])
    sorted_findings = F.sort_array(
        F.collect_set(F.struct("start", rule_number.alias("rule"), "end"))
    )
    findings_with_kind = F.transform(
        sorted_findings,
        lambda finding: F.struct(
            F.element_at(kinds, finding.rule).alias("kind"),
            finding.start.alias("start"),
            finding.end.alias("end"),
        ),
    )
    current_findings = (
        read_ledger().select("blob", F.inline("findings")).where(rule_number > 0)
    )
    findings = current_findings.groupBy("blob").agg(
        findings_with_kind.alias("findings")
    )
    return skew_join(hashed_files.drop("text"), findings, ["blob"], "left").select(
        "keys.*", F.coalesce("findings", F.array()).alias("findings")
    )
