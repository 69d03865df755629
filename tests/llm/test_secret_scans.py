"""Tests that secret findings match Python's re module and that each rule scans a blob only once."""

import hashlib
import re

from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_rows
from wayfold.llm import jobs
from wayfold.llm.secret_scans import BASE_RULES, SecretRule, SecretLedger

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
# All credentials in this file are fake test data.
ACCESS_KEY, HEX = "AKIA" + "Q7" * 8, "0a" * 12
TEXTS_WITH_SECRETS = [
    f"é😀 Token = '{HEX}' 語 {ACCESS_KEY}{HEX}",
    f"{ACCESS_KEY[:-1]} {HEX[:-1]} secret=short",
    "token:token:abcdefg \N{KELVIN SIGN} to\N{KELVIN SIGN}en=abcdefg",
    'API_KEY":"abc/def==\n' * 300,
]


def findings(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_sample_documents_match_reference(spark, sample_dir, sample_rows):
    expected = []
    for doc_id, text in sample_rows():
        kinds = [kind for kind, _, _ in findings(text)]
        serialized = ",".join("{}:{}:{}".format(*finding) for finding in findings(text))
        counts = [kinds.count(rule[0]) for rule in REFERENCE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_rows(jobs.secret_findings(spark, sample_dir), expected)


def test_detects_secrets_among_edge_case_rows(spark, corpus, as_if_huge):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(TEXTS_WITH_SECRETS),
        *enumerate(TEXTS_WITH_SECRETS),
        *[(doc_id, TEXTS_WITH_SECRETS[0]) for doc_id in range(10, 40)],
    ]
    scanned_rows = SecretLedger(spark).scan(corpus(rows)).collect()
    actual = [
        (row.doc_id, row.blob_id, list(map(tuple, row.findings)))
        for row in scanned_rows
    ]
    assert_rows(actual, [(doc_id, "mine", findings(text)) for doc_id, text in rows])


def test_redacts_overlapping_matches_and_additional_secret_types(spark, corpus):
    cases = {
        TEXTS_WITH_SECRETS[0]: "é😀 X' 語 X",
        TEXTS_WITH_SECRETS[1]: TEXTS_WITH_SECRETS[1],
        None: None,
        "a -----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY----- z": "a X z",
        f"ghp_{'Z' * 36}, xoxb-{'Y' * 10}, eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9}": "X, X, X",
        "db://someone:madeup@example.com, http://example.com:80/a@b": "db://X@example.com, http://example.com:80/a@b",
    }
    redacted_df = SecretLedger(spark).redact(corpus(list(enumerate(cases))), "X")
    assert_rows(redacted_df.select("doc_id", "text"), enumerate(cases.values()))


def test_only_new_blobs_and_changed_rules_are_scanned(spark, corpus, tmp_path):
    def update_and_count_scans(rows, rules):
        entries = (
            SecretLedger(spark, str(tmp_path), rules).update(corpus(rows)).collect()
        )
        return sorted(len(entry.rule_versions) for entry in entries)

    history = [
        (1, "first version"),
        (1, TEXTS_WITH_SECRETS[1]),
        (2, TEXTS_WITH_SECRETS[1]),
    ]
    assert update_and_count_scans(history, BASE_RULES) == [3, 3]
    assert update_and_count_scans([*history, (3, "first version")], BASE_RULES) == []
    stricter_rules = [*BASE_RULES[:2], SecretRule("hex", "[0-9a-f]{20,}")]
    assert update_and_count_scans([*history, (4, HEX)], stricter_rules) == [1, 1, 3]
    for rules, expected_doc_ids in ((stricter_rules, [1, 2]), (BASE_RULES, [])):
        scanned_df = SecretLedger(spark, str(tmp_path), rules).scan(corpus(history))
        assert (
            sorted(row.doc_id for row in scanned_df.collect() if row.findings)
            == expected_doc_ids
        )


def test_handles_empty_input(spark, corpus):
    assert SecretLedger(spark).scan(corpus([])).isEmpty()
