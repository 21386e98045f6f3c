"""Credential detection by pattern and proximity matching, using only DataFrame operations.

Strong candidates are always reported. Weak candidates, such as a user name, a host or a short
password, are harmless or ambiguous on their own. They are reported only if an interval join
finds a complementary candidate nearby in the same scope (a paragraph or a `[section]`).
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from tidyroll.functions.names import temp_column_name, quote_identifier
from tidyroll.llm.common.columns import digest, coalesce_empty, bind_once
from tidyroll.operators.lookups import look_up
from tidyroll.storage import materialise, temporary_scratch


class CredentialKind(NamedTuple):
    """A detection rule. `pattern` must end with its only capturing group, which captures the candidate's value."""

    name: str
    role: str
    pattern: str
    min_length: int
    strong: bool = False


# Patterns for a key-value separator and for a value, excluding placeholders such as `<name>` or `${name}`.
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""([^\s"',;\[<{$%*][^\s"',;]*+)"""


def _key_value_pattern(key_pattern: str) -> str:
    return rf"(?i)(?<![a-z])(?:{key_pattern}){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}"


CREDENTIAL_KINDS = (
    CredentialKind(
        "assign",
        "secret",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        6,
        True,
    ),
    CredentialKind("access", "identifier", r"(AKIA[A-Z0-9]+)", 20, True),
    CredentialKind("hex", "secret", r"([0-9a-f]{24,}+)", 24, True),
    CredentialKind(
        "account",
        "identifier",
        _key_value_pattern("user(?:_?name)?|login|uid|(?:client|account|key|app)_?id"),
        2,
    ),
    CredentialKind("account", "identifier", r"://([\w.~%-]++)(?=:[^\s/@]++@)", 1),
    CredentialKind(
        "passphrase",
        "secret",
        _key_value_pattern(
            "pass(?:word|wd|phrase)?|pwd|secret|(?:access|account|private)_?key"
        ),
        4,
    ),
    CredentialKind(
        "passphrase", "secret", r"://[\w.~%-]*+:([^\s/@\[<{$*][^\s/@]*+)(?=@)", 1
    ),
    CredentialKind("opaque", "token", r"(?<![\w+/.-])([\w+/-]{20,}+=*+)", 20),
    CredentialKind(
        "endpoint", "endpoint", _key_value_pattern("host(?:name)?|server|endpoint"), 3
    ),
    CredentialKind(
        "endpoint", "endpoint", r"://(?:[^\s/@]++@)?+(\w[\w.-]*\w(?::\d{1,5})?)", 2
    ),
    CredentialKind(
        "endpoint", "endpoint", r"(\d(?<![\w.]\d)\d{0,2}(?:\.\d{1,3}){3}:\d{2,5})", 10
    ),
    CredentialKind(
        "scope", "boundary", r"(\n)(?=[\x20\t\r]*+(?:\n|\[[^\[\]\n]++\]\r?\n))", 1
    ),
)

# Role pairs that confirm each other. Random-looking tokens are common near endpoints, so they require an identifier.
COMPLEMENTARY_ROLES = (
    ("identifier", "secret"),
    ("endpoint", "secret"),
    ("identifier", "token"),
)

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def find_credentials(
    docs: DataFrame, reach: int = 200, whole_matches: bool = False
) -> DataFrame:
    """Return each row's `doc_id` and the `spans` of the credentials found anywhere in its `text`.

    A span has `kind`, `start` and an exclusive `end`, in code points. Spans are sorted by start, then
    by `CREDENTIAL_KINDS` order. Each pattern yields its leftmost non-overlapping matches; matches of
    different kinds may overlap. Candidates are linked if they are at most `reach` characters apart.
    A span covers only the value. With `whole_matches`, a strong candidate's span covers the full regex
    match, so an assignment starts at its key.

    Null or empty text has no spans. Rows with null ids and duplicate rows each get their own result,
    other columns are ignored, and empty input produces empty output.
    """
    keyed = docs.select("doc_id", digest(coalesce_empty("text")).alias("digest"))
    joined = look_up(
        keyed,
        _find_credential_spans(docs, reach, whole_matches),
        ["digest"],
        ["doc_id"],
        "left",
    )
    spans = transform(
        "spans", lambda span: struct(span.kind, span.start, span.end)
    ).cast(_SPANS_TYPE)
    return joined.select(
        "doc_id", coalesce(spans, array().cast(_SPANS_TYPE)).alias("spans")
    )


def redact_credentials(
    docs: DataFrame, placeholder: str = "[REDACTED]", reach: int = 200
) -> DataFrame:
    """Redact the spans reported by `find_credentials` from `text`, preserving all rows and columns.

    Overlapping or adjacent spans are merged into one placeholder. All other text, including null, is unchanged.
    """
    join_key = temp_column_name("digest", docs.columns)
    spans_column = temp_column_name("spans", docs.columns)
    findings = _find_credential_spans(docs, reach).toDF(join_key, spans_column)
    joined = look_up(
        docs.withColumn(join_key, digest(coalesce_empty("text"))),
        findings,
        [join_key],
        ["doc_id"],
        "left",
    )
    redacted = bind_once(
        coalesce_empty("text").cast("binary"),
        lambda text_bytes: _redact_spans(text_bytes, col(spans_column), placeholder),
    )
    text = when(col(spans_column).isNotNull(), redacted).otherwise(col("text"))
    return joined.withColumn("text", text).select(*map(quote_identifier, docs.columns))


def _redact_spans(text_bytes: Column, spans: Column, placeholder: str) -> Column:
    """Replace spans with `placeholder` by byte offset, since each character offset requires a scan from the start."""

    def slice_text(start: Column, end: Column) -> Column:
        return text_bytes.substr(
            (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string")

    leading_spans = F.filter(
        spans, lambda span, index: (index == 0) | (span.first_byte > span.covered_bytes)
    )
    unredacted_segments = transform(
        leading_spans, lambda span: slice_text(span.covered_bytes, span.first_byte)
    )
    return concat_ws(
        placeholder,
        unredacted_segments,
        slice_text(array_max(spans.end_byte), octet_length(text_bytes)),
    )


def _find_credential_spans(
    docs: DataFrame, reach: int, whole_matches: bool = False
) -> DataFrame:
    """Return the `digest` and `spans` of each distinct text that contains credentials."""
    preceding_window = (
        Window.partitionBy("digest")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct(
        "start", "rank", "end", "kind", "first_byte", "end_byte", "covered_bytes"
    )
    with temporary_scratch(docs.sparkSession) as persist_result:
        candidates = materialise(_extract_candidates(docs), "parts")
        strong = candidates.where("strong")
        if whole_matches:
            strong = strong.withColumns(
                {"start": col("match_start"), "first_byte": col("match_first_byte")}
            )
        confirmed = strong.unionByName(_confirm_weak_candidates(candidates, reach))
        spans = confirmed.withColumn(
            "covered_bytes", zeroifnull(F.max("end_byte").over(preceding_window))
        )
        return persist_result(
            spans.groupBy("digest").agg(sort_array(collect_list(span)).alias("spans")),
            "findings",
        )


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Extract each distinct text's candidates with their offsets and scope. The text itself is not shuffled."""
    text = coalesce_empty("text")
    matches = concat(
        *(
            _extract_match_offsets(text, rank, kind)
            for rank, kind in enumerate(CREDENTIAL_KINDS)
        )
    )
    match_rows = (
        docs.select(digest(text).alias("digest"), "text")
        .select("digest", inline(matches))
        .distinct()
    )
    running_window = "OVER (PARTITION BY digest, rank ORDER BY turn)"
    with_offsets = match_rows.repartition("digest").selectExpr(
        "*",
        f"sum(advance) {running_window} AS end",
        f"sum(advance_bytes) {running_window} AS end_byte",
    )
    candidates = with_offsets.where("plausible").select(
        "digest",
        "rank",
        expr("end - length AS start"),
        "end",
        expr("end_byte - length_bytes AS first_byte"),
        "end_byte",
        expr("end - match_length AS match_start"),
        expr("end_byte - match_bytes AS match_first_byte"),
        lit([kind.name for kind in CREDENTIAL_KINDS])[col("rank")].alias("kind"),
        lit([kind.role for kind in CREDENTIAL_KINDS])[col("rank")].alias("role"),
        lit([kind.strong for kind in CREDENTIAL_KINDS])[col("rank")].alias("strong"),
    )
    with_scope = candidates.selectExpr(
        "*",
        "count_if(role = 'boundary') OVER (PARTITION BY digest ORDER BY start) AS scope",
        "rank = min(rank) OVER (PARTITION BY digest, start, end) AS first_reading",
    )
    return with_scope.where("role != 'boundary' AND (strong OR first_reading)").drop(
        "first_reading"
    )


def _extract_match_offsets(text: Column, rank: int, kind: CredentialKind) -> Column:
    """Return each match's span length and its end offset relative to the previous match's end, in match order."""
    pattern = lit(kind.pattern)
    segments = arrays_zip(
        split(text, kind.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, 1).alias("value"),
    )

    def build_match_struct(segment: Column, index: Column) -> Column:
        is_plausible = length(segment.value) >= kind.min_length
        if kind.role == "token":
            is_plausible &= (
                segment.value.rlike("[0-9]")
                & segment.value.rlike("[a-z]")
                & segment.value.rlike("[A-Z]")
            )
        return struct(
            lit(rank).alias("rank"),
            index.alias("turn"),
            is_plausible.alias("plausible"),
            length(segment.value).alias("length"),
            octet_length(segment.value).alias("length_bytes"),
            length(segment.match).alias("match_length"),
            octet_length(segment.match).alias("match_bytes"),
            (length(segment.gap) + length(segment.match)).alias("advance"),
            (octet_length(segment.gap) + octet_length(segment.match)).alias(
                "advance_bytes"
            ),
        )

    matches = F.filter(segments, lambda segment: segment.match.isNotNull())
    return when(
        text.rlike(kind.pattern), transform(matches, build_match_struct)
    ).otherwise(array())


def _confirm_weak_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Return the weak candidates that have a complementary candidate within `reach` characters.

    The range join is binned by position, so only neighbours are compared even in a text with thousands of candidates.
    """
    bin_size = max(reach, 1)

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        bins_expr = f"sequence(greatest(start - {margin}, 0) div {bin_size}, (end + {margin}) div {bin_size})"
        return df.selectExpr("*", f"explode({bins_expr}) AS bin")

    weak = explode_bins(candidates.where("NOT strong"), reach).alias("weak")
    other = explode_bins(candidates, 0).alias("other")
    role_pairs = [
        f"{left} {right}"
        for pair in COMPLEMENTARY_ROLES
        for left, right in (pair, pair[::-1])
    ]
    join_conditions = [
        expr(
            "weak.digest = other.digest AND weak.scope = other.scope AND weak.bin = other.bin"
        ),
        expr(
            f"greatest(weak.start, other.start) - least(weak.end, other.end) BETWEEN 0 AND {reach}"
        ),
        concat_ws(" ", "weak.role", "other.role").isin(role_pairs),
    ]
    return weak.join(other, join_conditions, "semi").drop("bin").distinct()
