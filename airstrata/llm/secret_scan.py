"""Detect credentials and distinguish live ones from examples by their number of owners.

A value shared by many unrelated owners is assumed to be copied from documentation. A value
with a single owner is probably real, however many repositories contain it. The scan uses only
Spark expressions and emits values only as SHA-256 hashes. Counts use partial aggregation, so
an example that appears in a third of all documents doesn't create a hot key. No step rescans
the text per match, so the cost of a key dump is linear in its length.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.base import ColumnOrName, any_of, as_column
from airstrata.llm.rows import (
    document_key,
    checkpoint_and_free_shuffles,
    get_unused_column_name,
)
from airstrata.operators.joins import null_safe_join

EXAMPLE_OWNER_THRESHOLD = 5
EXAMPLE_REPOSITORY_THRESHOLD = 10
REDACTION = "[REDACTED]"

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


class SecretPattern(NamedTuple):
    """A credential pattern: the ``lead`` prefix regex followed by the ``value`` regex.

    Values shorter than ``min_length`` are dropped. Every match contains one of the ``cues``,
    which serve as a much cheaper substring prefilter.
    """

    name: str
    value: str
    lead: str = ""
    min_length: int = 1
    cues: tuple[str, ...] = ("",)


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=6,
        cues=(":", "="),
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}", cues=("AKIA",)),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
    # Tokens with a documented vendor prefix.
    SecretPattern(
        "vendor",
        r"(?:gh[opsur]_|glpat-|xox[abpr]-|[sr]k_live_)[\w-]{16,}",
        cues=("_", "-"),
    ),
    # The body of a PEM key, including keys embedded in JSON strings with escaped newlines.
    SecretPattern(
        "private_key",
        r"[A-Za-z0-9+/]{40}[A-Za-z0-9+/=\s\\]*[A-Za-z0-9+/=]",
        lead=r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----(?:\\r)?(?:\\n)?\s*",
        cues=("PRIVATE KEY",),
    ),
    # A signed JWT: two JSON objects and a signature, each base64-encoded.
    SecretPattern(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}", cues=(".eyJ",)
    ),
    SecretPattern(
        "url_password", r"[^\s/?#@]+(?=@)", lead=r"://[^\s/?#:@]*:", cues=("://",)
    ),
)

# Matches placeholder keywords, a literal "pass" or "password", and template variables.
_PLACEHOLDER_WORDS = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|x{5}"
    r"|^(?:pass(?:word)?|\$?\{.*\}|<.*>)$"
)
_MIN_DISTINCT_CHARACTERS = 4
# Decoding strips one leading BOM, so this is prepended to preserve any BOM in the text itself.
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")
_SPANS_TYPE = (
    "array<struct<start long, kind_order int, kind string, value_start long, end long, "
    "owners long, repositories long, verdict string>>"
)


def find_secrets(
    docs_df: DataFrame,
    owner: ColumnOrName,
    repository: ColumnOrName,
    owner_threshold: int = EXAMPLE_OWNER_THRESHOLD,
    repository_threshold: int = EXAMPLE_REPOSITORY_THRESHOLD,
) -> DataFrame:
    """Add a ``secrets`` column listing the credentials found in each document.

    Each of the ``SECRET_PATTERNS`` contributes its leftmost non-overlapping matches, and the
    list is sorted by start, then by kind. A match has its ``kind``, the code point offsets
    ``start``, ``value_start`` and ``end`` (exclusive), the number of ``owners`` and
    ``repositories`` with that value across ``docs_df``, and a ``verdict``. The verdict is
    ``example`` if the counts reach both ``owner_threshold`` and ``repository_threshold``,
    ``placeholder`` for an obvious dummy value, and ``live`` otherwise.

    Null and empty texts have no matches. Repositories are scoped to their owner; null owners
    count as one, as do an owner's null repositories. Duplicate rows get the same result without
    inflating the counts, and rows with a null id are treated like any other.
    """
    key_col = get_unused_column_name(docs_df, "key")
    candidates_df = checkpoint_and_free_shuffles(
        _candidates(docs_df, as_column(owner), as_column(repository))
    )
    classified_df = _classify_candidates(
        candidates_df, owner_threshold, repository_threshold
    )
    span = F.struct(
        "start",
        "kind_order",
        "kind",
        "value_start",
        "end",
        "owners",
        "repositories",
        "verdict",
    )
    secrets_df = classified_df.groupBy(F.col("key").alias(key_col)).agg(
        F.sort_array(F.collect_set(span)).alias("secrets")
    )
    # Few documents have a match, so join only those and avoid shuffling the rest.
    docs_df = docs_df.drop("secrets")
    has_match = _has_match()
    empty_spans = F.array().cast(_SPANS_TYPE)
    matched_df = (
        docs_df.filter(has_match)
        .withColumn(key_col, document_key())
        .join(secrets_df, key_col, "left")
    )
    return (
        matched_df.drop(key_col)
        .withColumn("secrets", F.coalesce("secrets", empty_spans))
        .union(docs_df.filter(~has_match).withColumn("secrets", empty_spans))
    )


def redact_secrets(
    docs_df: DataFrame,
    owner: ColumnOrName,
    repository: ColumnOrName,
    owner_threshold: int = EXAMPLE_OWNER_THRESHOLD,
    repository_threshold: int = EXAMPLE_REPOSITORY_THRESHOLD,
) -> DataFrame:
    """Replace each value that ``find_secrets`` classifies as live with ``REDACTION``.

    Overlapping values share one marker. No rows are dropped, and null texts stay null.
    """
    backup_col = get_unused_column_name(docs_df, "own_secrets")
    scanned_df = find_secrets(
        docs_df.withColumnRenamed("secrets", backup_col),
        owner,
        repository,
        owner_threshold,
        repository_threshold,
    )
    redacted = _redact_spans(F.col("text"), live_secret_spans(F.col("secrets")))
    has_live = F.array_contains("secrets.verdict", LIVE)
    return (
        scanned_df.withColumn(
            "text", F.when(has_live, redacted).otherwise(F.col("text"))
        )
        .drop("secrets")
        .withColumnRenamed(backup_col, "secrets")
    )


def live_secret_spans(secrets: Column) -> Column:
    """Return the sorted, distinct (``start``, ``end``) spans of the live values in ``secrets``."""

    def to_value_span(secret: Column) -> Column:
        return F.struct(
            secret["value_start"].alias("start"), secret["end"].alias("end")
        )

    def deduplicate(spans: Column) -> Column:
        """Drop adjacent duplicates; ``array_distinct`` would compare every pair of structs."""
        return F.filter(spans, lambda span, i: ~span.eqNullSafe(F.get(spans, i - 1)))

    live_secrets = F.filter(secrets, lambda secret: secret["verdict"] == LIVE)
    return _evaluate_once(
        F.sort_array(F.transform(live_secrets, to_value_span)), deduplicate
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, binding ``value`` so that loops in ``func`` don't recompute it."""
    return F.transform(F.array(value), func)[0]


def _has_keyword(pattern: SecretPattern) -> Column:
    return any_of(map(F.col("text").contains, pattern.cues))


def _has_match() -> Column:
    conditions = (
        _has_keyword(p) & F.col("text").rlike(p.lead + p.value) for p in SECRET_PATTERNS
    )
    return F.coalesce(any_of(conditions), F.lit(False))


def _candidates(docs_df: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """Return one row per match, with its offsets and the hash of its value.

    Spark doesn't report match offsets, so they are computed as a running sum of the lengths
    of the matches and the gaps between them.
    """
    matched_df = docs_df.filter(_has_match()).select(
        document_key().alias("key"),
        owner.cast("string").alias("owner"),
        repository.cast("string").alias("repository"),
        F.concat(
            *(_matches(i, pattern) for i, pattern in enumerate(SECRET_PATTERNS))
        ).alias("matches"),
    )
    offset_window = Window.partitionBy(
        "key", "owner", "repository", "kind_order"
    ).orderBy("number")
    return (
        matched_df.select("key", "owner", "repository", F.inline_outer("matches"))
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(offset_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("value_start", F.col("end") - F.col("value_length"))
        .filter("is_long_enough")
        .drop("number", "gap", "length", "value_length", "is_long_enough")
    )


def _matches(kind_order: int, pattern: SecretPattern) -> Column:
    regex = pattern.lead + pattern.value

    def to_match_struct(pair: Column, index: Column) -> Column:
        value = F.regexp_replace(pair["match"], f"^{pattern.lead}", "")
        return F.struct(
            F.lit(kind_order).alias("kind_order"),
            F.lit(pattern.name).alias("kind"),
            index.alias("number"),
            F.length(pair["gap"]).alias("gap"),
            F.length(pair["match"]).alias("length"),
            F.length(value).alias("value_length"),
            (F.length(value) >= pattern.min_length).alias("is_long_enough"),
            F.unhex(F.sha2(value, 256)).alias("value_hash"),
            _is_placeholder(value).alias("is_made_up"),
        )

    text = F.when(_has_keyword(pattern), F.col("text")).otherwise("")
    pairs = F.arrays_zip(
        F.split(text, regex).alias("gap"),
        F.regexp_extract_all(text, F.lit(regex), 0).alias("match"),
    )
    return F.transform(
        F.filter(pairs, lambda pair: pair["match"].isNotNull()), to_match_struct
    )


def _is_placeholder(value: Column) -> Column:
    """Check whether ``value`` matches a placeholder pattern or has too few distinct characters."""
    iterations = F.array_repeat(F.lit(0), _MIN_DISTINCT_CHARACTERS - 1)
    remainder = F.aggregate(
        iterations, value, lambda acc, _: F.replace(acc, F.substring(acc, 1, 1))
    )
    return value.rlike(_PLACEHOLDER_WORDS) | (remainder == "")


def _classify_candidates(
    candidates_df: DataFrame, owner_threshold: int, repository_threshold: int
) -> DataFrame:
    ownership_df = (
        candidates_df.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    )
    is_example = (F.col("owners") >= owner_threshold) & (
        F.col("repositories") >= repository_threshold
    )
    verdict = (
        F.when(is_example, EXAMPLE)
        .when(F.col("is_made_up"), PLACEHOLDER)
        .otherwise(LIVE)
    )
    return null_safe_join(candidates_df, ownership_df, ["value_hash"]).withColumn(
        "verdict", verdict
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each range of ``text`` covered by the sorted ``spans`` with a redaction marker.

    Gaps are sliced from fixed-width UTF-32, so seeking to an offset needs no scan from the start.
    """

    def join_gaps(utf32_bytes: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            n_bytes = F.coalesce(
                4 * (gap["end"] - gap["start"]), F.octet_length(utf32_bytes)
            )
            gap_bytes = F.substring(utf32_bytes, 4 * gap["start"] + 1, n_bytes)
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), gap_bytes), "UTF-32")

        return F.array_join(
            F.transform(_evaluate_once(spans, _find_gaps), extract_gap), REDACTION
        )

    return _evaluate_once(F.encode(text, "UTF-32"), join_gaps)


def _find_gaps(spans: Column) -> Column:
    """Return the gaps before, between and after sorted ``spans``. The last has a null ``end``.

    With the span ends also sorted, there is a gap wherever a start is at or past the previous end.
    """
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("long"))
    gaps = F.arrays_zip(gap_starts.alias("start"), spans["start"].alias("end"))
    return F.filter(
        gaps, lambda gap: gap["end"].isNull() | (gap["end"] >= gap["start"])
    )
