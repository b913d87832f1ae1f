"""Detect credentials and infer from their ownership whether they are live, using only native Spark expressions.

An example key from documentation appears under many unrelated owners, whereas a real key appears under the owner who
leaked it. Each candidate is therefore hashed, and distinct repositories and owners are counted per hash across the
corpus. Only hashes and offsets are shuffled or stored, never plaintext secrets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm import spans
from postlens.llm.arrays import let
from postlens.llm.documents import join_results, key, text
from postlens.llm.spans import Detector
from postlens.operators.lookups import lookup
from postlens.session import freeze

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Patterns that are reported regardless of ownership.
HIGH_CONFIDENCE_DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 12,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}"),
    Detector("hex", r"[0-9a-f]{16,}"),
)
# Patterns prone to false positives: long alphanumeric tokens and passwords in URLs. Only live matches are reported.
LOW_CONFIDENCE_DETECTORS = (
    Detector(
        "random",
        r"[A-Za-z0-9+/_-]{20,}={0,2}",
        lambda match: match.rlike("[0-9][A-Za-z]++[0-9]"),
    ),
    Detector("link", r"://[^\s:/@]++:[^\s:/@]{6,}+@"),
)
# Common placeholders for a secret.
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|x{5}|0{8}|12345678|abcdefgh"


@dataclass(frozen=True)
class SecretScanPolicy:
    """Ownership columns and thresholds for classifying a candidate as an example or a live secret."""

    owner: str = "source"
    repository: str = "doc_id"
    # An example has at least this many owners, none of whom accounts for more than this fraction of its repositories.
    example_owners: int = 3
    owner_share: float = 0.8
    # Minimum Shannon entropy of a live secret, in bits per character.
    min_entropy: float = 3.0

    def verdict(self) -> Column:
        is_example = (F.col("n_owners") >= self.example_owners) & (
            F.col("owner_share") <= self.owner_share
        )
        return (
            F.when(is_example, "example")
            .when(F.col("looks_live"), "live")
            .otherwise("inert")
        )


def _entropy(value: Column) -> Column:
    def add_term(acc: Column, character: Column) -> Column:
        return let(
            1 - F.length(F.replace(value, character)) / F.length(value),
            lambda p: acc - p * F.log2(p),
        )

    return F.aggregate(F.array_distinct(F.split(value, "")), F.lit(0.0), add_term)


def find_candidates(
    documents: DataFrame, policy: SecretScanPolicy = SecretScanPolicy()
) -> DataFrame:
    """Return one row per match with its ownership, match and value offsets, value hash and ``looks_live`` flag."""
    matches = documents.select(
        key(),
        F.col(policy.owner).alias("owner"),
        F.col(policy.repository).alias("repository"),
        F.explode(
            spans.find_spans(
                text(), HIGH_CONFIDENCE_DETECTORS + LOW_CONFIDENCE_DETECTORS
            )
        ).alias("span"),
    ).select("key", "owner", "repository", "span.*")
    is_url = F.col("kind") == "link"
    extracted = F.when(
        F.col("kind") == "assign", F.regexp_extract("match", _ASSIGNMENT_PATTERN, 2)
    )
    extracted = extracted.when(
        is_url, F.regexp_extract("match", ":([^:]+)@", 1)
    ).otherwise(F.col("match"))
    value = F.col("value")
    value_end = F.col("end") - is_url.cast("int")
    looks_live = (
        value.rlike("[A-Za-z]")
        & value.rlike("[0-9]")
        & ~value.rlike(PLACEHOLDER_PATTERN)
    )
    candidates = matches.withColumn("value", extracted).withColumns(
        {
            "value_start": value_end - F.length(value),
            "value_end": value_end,
            "fingerprint": F.sha2(value, 256),
            "looks_live": looks_live & (_entropy(value) >= policy.min_entropy),
        }
    )
    return candidates.drop("match", "value")


def classify_by_ownership(
    candidates: DataFrame, policy: SecretScanPolicy = SecretScanPolicy()
) -> DataFrame:
    """Compute ``n_repositories``, ``n_owners``, the largest ``owner_share`` and the ``verdict`` per ``fingerprint``.

    Each step uses partial aggregation before its shuffle, so even a value in a third of all documents causes no skew.
    """
    group_cols = ["fingerprint", "looks_live"]
    per_owner = (
        candidates.select(*group_cols, "owner", "repository")
        .distinct()
        .groupBy(*group_cols, "owner")
        .count()
    )
    ownership_stats = per_owner.groupBy(*group_cols).agg(
        F.sum("count").alias("n_repositories"),
        F.count("*").alias("n_owners"),
        (F.max("count") / F.sum("count")).alias("owner_share"),
    )
    return ownership_stats.withColumn("verdict", policy.verdict()).drop("looks_live")


def value_spans(secrets: Column, verdicts: list[str]) -> Column:
    """Return the value spans of findings with the given verdicts, using the verdict as the span kind."""
    filtered = F.filter(secrets, lambda s: s["verdict"].isin(verdicts))
    return F.transform(
        filtered, lambda s: spans.span(s["value_start"], s["value_end"], s["verdict"])
    )


def with_secrets(
    documents: DataFrame, policy: SecretScanPolicy = SecretScanPolicy()
) -> DataFrame:
    """Add ``secrets`` (findings sorted by start offset) and ``redacted`` (the text with secret values masked).

    A finding's verdict is 'example' (widely copied, not redacted), 'live' (owner-specific with sufficient entropy) or
    'inert'. Null owners count as a single owner, and null repositories as a single repository. Null and empty texts
    have no findings and are left unchanged. Texts are never truncated. Duplicate rows do not affect repository counts
    and get identical results. Existing columns with the same names are overwritten.
    """
    candidates = freeze(find_candidates(documents, policy))
    classified = lookup(
        candidates, classify_by_ownership(candidates, policy), "fingerprint", salt="key"
    )
    reported = classified.filter(
        F.col("kind").isin([detector.kind for detector in HIGH_CONFIDENCE_DETECTORS])
        | (F.col("verdict") == "live")
    )
    finding = F.struct(
        "start",
        "end",
        "kind",
        "value_start",
        "value_end",
        "verdict",
        "n_repositories",
        "n_owners",
        "fingerprint",
    )
    joined = join_results(
        documents,
        reported.groupBy("key").agg(
            F.sort_array(F.collect_set(finding)).alias("secrets")
        ),
    )
    spans_to_redact = value_spans(F.col("secrets"), ["live", "inert"])
    return joined.withColumn("secrets", F.coalesce("secrets", F.array())).withColumn(
        "redacted",
        spans.replace_spans(
            F.col("text"), spans_to_redact, lambda _: F.lit("[secret]")
        ),
    )
