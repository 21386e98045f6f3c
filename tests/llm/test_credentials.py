"""Test secret scanning against reference regular expressions. All credentials in this file are fake."""

import hashlib
import random
import re

import pytest

from tests.llm.support import (
    DOCUMENTS,
    write_table_to_folder,
    make_dataframe,
    preserves_columns,
)
from tests.support.tables import assert_same_rows, read_table_rows
from tidyroll.llm.credentials import find_credentials, redact_credentials
from tidyroll.llm.queries import secret_scan

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_HEX_TOKEN = "0123456789abcdef" * 2
FAKE_OPAQUE_TOKEN = "MadeUp0Token1For2The3Test4Only"
BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}

PAIRED_CREDENTIAL_CASES = {
    "user=alice pwd=ab!c": [("account", "alice"), ("passphrase", "ab!c")],
    "user=alice, host: db.example.com": [],
    "pwd=ab!c and nothing else": [],
    f"see https://example.com/page for {FAKE_OPAQUE_TOKEN}": [],
    f"😀é {FAKE_ACCESS_KEY} {FAKE_OPAQUE_TOKEN}": [
        ("access", FAKE_ACCESS_KEY),
        ("opaque", FAKE_OPAQUE_TOKEN),
    ],
    "postgres://bob:pw!@db.example.com:5432/x": [
        ("account", "bob"),
        ("passphrase", "pw!"),
        ("endpoint", "db.example.com:5432"),
    ],
    "at 192.0.2.1:22 with PASSWORD = 'letmein'": [
        ("endpoint", "192.0.2.1:22"),
        ("assign", "letmein"),
    ],
    "user=alice\npwd=ab!c": [("account", "alice"), ("passphrase", "ab!c")],
    "user=alice\n \npwd=ab!c": [],
    "[one]\nuser=alice\n[two]\npwd=ab!c": [],
    "user=alice pwd=${FROM_ENV}": [],
    "user=alice"
    + " " * 196
    + "pwd=ab!c": [("account", "alice"), ("passphrase", "ab!c")],
    "user=alice" + " " * 197 + "pwd=ab!c": [],
}


def expected_base_row(doc_id, text):
    spans = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, min_length)) in enumerate(BASE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    serialised_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = {
        f"n_{name}": sum(span[3] == name for span in spans) for name in BASE_PATTERNS
    }
    return {
        "doc_id": doc_id,
        **counts,
        "base_sha256": hashlib.sha256(serialised_spans.encode()).hexdigest(),
    }


def test_base_patterns_match_reference_on_edge_cases(spark, many_tasks, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "é😀",
    ]
    fragments += ["abc", "AKIA", FAKE_ACCESS_KEY, FAKE_HEX_TOKEN, "f" * 23]
    docs = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 30))))
        for doc_id in range(400)
    ]
    docs += [
        (400, None),
        (None, FAKE_HEX_TOKEN),
        (401, "token=token = abcdefgh"),
        *[(402, f"secret:{FAKE_HEX_TOKEN}")] * 80,
    ]
    docs += [
        (403, f"é token={FAKE_HEX_TOKEN} user=someone " * 5_000),
        (404, "a" * 1_000_000),
    ]
    result_df = secret_scan(
        spark, write_table_to_folder(tmp_path, "documents", docs, DOCUMENTS)
    )
    assert_same_rows(result_df.drop("spans"), [expected_base_row(*doc) for doc in docs])


def test_sample_corpus_has_spans_only_for_documents_with_secrets(spark, sample_dir):
    result_df = secret_scan(spark, sample_dir)
    expected = [
        expected_base_row(doc["doc_id"], doc["text"])
        for doc in read_table_rows(sample_dir, "documents")
    ]
    assert_same_rows(result_df.drop("spans"), expected)
    assert result_df.where(
        "(spans = '') != (n_assign + n_access + n_hex = 0)"
    ).isEmpty()


def test_scan_starts_assignment_span_at_key(spark, tmp_path):
    row = secret_scan(
        spark,
        write_table_to_folder(
            tmp_path, "documents", [(1, f'😀 Token = "{FAKE_HEX_TOKEN}"')], DOCUMENTS
        ),
    ).head()
    assert row.spans == "assign:2:43,hex:11:43"
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()


def test_weak_matches_require_nearby_paired_match_in_same_scope(spark):
    texts = list(PAIRED_CREDENTIAL_CASES)
    rows = find_credentials(make_dataframe(spark, list(enumerate(texts)))).collect()
    assert {
        texts[i]: [(kind, texts[i][start:end]) for kind, start, end in spans]
        for i, spans in rows
    } == PAIRED_CREDENTIAL_CASES


def test_redaction_replaces_merged_spans_and_preserves_other_text(spark, many_tasks):
    cases = [
        (
            1,
            f'é token = "{FAKE_HEX_TOKEN}" 😀 {FAKE_ACCESS_KEY}',
            'é token = "[REDACTED]" 😀 [REDACTED]',
        ),
        (
            2,
            f"{FAKE_HEX_TOKEN} then password=x{FAKE_HEX_TOKEN}y{FAKE_HEX_TOKEN}z end",
            "[REDACTED] then password=[REDACTED] end",
        ),
        (None, "user=zoë pwd=ab!ç fin", "user=[REDACTED] pwd=[REDACTED] fin"),
        (3, "clean", "clean"),
        (4, None, None),
        (5, "", ""),
        *[(6, FAKE_HEX_TOKEN, "[REDACTED]")] * 2,
        (7, f"ü {FAKE_HEX_TOKEN} " * 20_000, "ü [REDACTED] " * 20_000),
    ]
    redacted_df = redact_credentials(
        make_dataframe(spark, [case[:2] for case in cases])
    )
    assert preserves_columns(redacted_df)
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [{"doc_id": doc_id, "text": text} for doc_id, _, text in cases],
    )
    assert (
        find_credentials(make_dataframe(spark, [case[::2] for case in cases]))
        .where("size(spans) > 0")
        .isEmpty()
    )


@pytest.mark.parametrize("operator", [find_credentials, redact_credentials])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_dataframe(spark, [])).collect() == []
