"""All passwords, keys and tokens in this file are fake test data."""

import hashlib
import random
import re
from dataclasses import replace

import pyarrow as pa

from airlens.llm import queries, secret_scan
from airlens.llm.secret_scan import BASE_RULES, ScanLedger
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_parquet_rows,
    with_clashing_columns,
)

HEX = "0123456789abcdef"
FAKE_AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def base_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def _spans(row):
    return [(finding.kind, finding.start, finding.end) for finding in row.findings]


def test_spans_match_reference_patterns_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "API_key",
        "secret",
        "ſecret",
        "=",
        " : ",
        '"',
        "😀",
        "é",
        "\n",
        "x",
    ]
    fragments += ["AKIA", "A1B2C3D", HEX[:8]]
    texts = [
        "".join(rng.choices(fragments, k=60)) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    texts += [
        HEX[:15],
        HEX,
        FAKE_AWS_ACCESS_KEY[:17],
        FAKE_AWS_ACCESS_KEY[:18],
        f"token=secret = {HEX}",
        f"é {HEX} " * 20_000,
        *[FAKE_AWS_ACCESS_KEY] * 100,
    ]
    docs = documents(spark, texts, ids=[i % 3 or None for i in range(len(texts))])
    scanned = secret_scan.scan_secrets(
        with_clashing_columns(docs, "findings", "blob", "_blob", "holder")
    )
    assert not re.search(
        "Python|Pandas|InArrow", scanned._jdf.queryExecution().executedPlan().toString()
    )
    rows = scanned.collect()
    assert len(rows) == len(texts) and {row["_blob"] for row in rows} == {"theirs"}
    assert [_spans(row) for row in rows] == [base_spans(row.text) for row in rows]


def test_scans_only_new_blob_and_rule_version_pairs(spark, work):
    def run_scan(texts, rules):
        results = (
            secret_scan.scan_secrets(documents(spark, texts), ScanLedger(work), rules)
            .orderBy("doc_id")
            .collect()
        )
        scanned = spark.read.parquet((work.latest_version() / "scanned").path).collect()
        return list(map(_spans, results)), sorted(
            len(row.rule_versions) for row in scanned
        )

    history = [f"key {HEX}", f"key {HEX}", "key removed"]
    assert run_scan(history, BASE_RULES) == (list(map(base_spans, history)), [3, 3])
    history += [FAKE_AWS_ACCESS_KEY, "key removed"]
    assert run_scan(history, BASE_RULES) == (list(map(base_spans, history)), [3])
    assert run_scan(history, BASE_RULES) == (list(map(base_spans, history)), [])
    stricter_rules = [*BASE_RULES[:2], replace(BASE_RULES[2], min_length=32)]
    assert run_scan(history, stricter_rules) == (
        [[], [], [], base_spans(FAKE_AWS_ACCESS_KEY), []],
        [1, 1, 1],
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = [
        (f'é token = "{HEX}" and {FAKE_AWS_ACCESS_KEY}', 'é ?" and ?'),
        (
            "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----\nend",
            "?\nend",
        ),
        ("see https://user:madeup@example.com", "see https?example.com"),
        (
            f"ghp_{'X' * 36} xoxb-{'X' * 20} eyJ{'X' * 8}.eyJ{'X' * 8}.{'X' * 16}",
            "? ? ?",
        ),
        ("the password is short: token=abc", "the password is short: token=abc"),
        (None, None),
    ]
    docs = documents(
        spark, [text for text, _ in cases], n_chars=([None] * 6, pa.int64())
    )
    docs = with_clashing_columns(docs, "Findings", "_found")
    redacted = secret_scan.redact_secrets(docs, "?")
    assert redacted.dtypes == docs.dtypes
    rows = redacted.orderBy("doc_id").collect()
    assert [row[1:3] for row in rows] == [
        (after, None if before == after else len(after)) for before, after in cases
    ]
    assert {value for row in rows for value in row[3:]} == {"theirs"}


def test_empty_input(spark):
    assert secret_scan.redact_secrets(documents(spark, [])).collect() == []


def test_secret_findings_query_matches_reference_spans(spark, medium_dir):
    expected = []
    for doc in read_parquet_rows(medium_dir, "documents"):
        spans = base_spans(doc["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_PATTERNS
        ]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert sorted(
        map(tuple, queries.secret_findings(spark, medium_dir).collect())
    ) == sorted(expected)
