"""Tests for secret detection against Python regexes, and for ownership-based verdicts. All credentials are fake."""

import hashlib
import random
import re
from collections import defaultdict

from labeltrail.llm import jobs
from labeltrail.llm.secret_ownership import (
    ExampleThresholds,
    mask_secrets,
    scan_secrets,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
OWN_KEY = "q7Rk2VbX9mLp4TzW8nYc3HdJ"
COPIED_KEY = "Zx8Qw3Er7Ty1Ui5Op9As2Df6"


def reference_spans(text, whole_assignments=True):
    return sorted(
        (
            start := match.start(0 if whole_assignments else group),
            rank,
            f"{kind}:{start}:{match.end()}",
            match[group],
        )
        for rank, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )


def reference_scan(text):
    spans = reference_spans(text)
    counts = [sum(span[1] == rank for span in spans) for rank in range(3)]
    return (
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def test_base_spans_match_reference_scan(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        "Token=",
        'API_KEY" : "',
        "secret=",
        " ",
        "😀",
        "AKIA",
        "QWERTY7",
        "0a1b2c3d",
        "0a1b2c3d",
        "\n",
        "toKen=",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=40)), "site") for doc_id in range(300)
    ] + EDGE_CASE_ROWS
    rows += [
        (300, "0123456789abcdef " * 20_000, None),
        (301, "a" * 300_000, "site"),
        rows[0],
    ]
    with_conflicting_columns(make_documents_df(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = jobs.secret_findings(spark, tmp_path).collect()
    assert_same_rows(
        [row[:5] for row in actual],
        [(doc_id, *reference_scan(text or "")) for doc_id, text, _ in rows],
    )
    assert all(
        sum(row[column] for row in actual) > 10
        for column in ("n_assign", "n_access", "n_hex")
    )


def test_value_spans_and_ownership_counts_match_reference(spark):
    rng = random.Random(8)
    keys = ["".join(rng.sample("GHIJKLMNghijklmn56789", 16)) for _ in range(150)] + [
        "your_key_goes_here"
    ]
    texts = [
        " ".join(f"token = {key}" for key in rng.choices(keys, range(len(keys)), k=3))
        for _ in range(200)
    ]
    rows = [
        (rng.choice([None, *range(90)]), text, rng.choice(["a"] * 9 + ["b", "c", None]))
        for text in texts
    ]
    repos_by_secret, expected = defaultdict(set), []
    for doc_id, text, owner in rows:
        for *_, value in reference_spans(text):
            repos_by_secret[value].add((owner, doc_id))
    for doc_id, text, _ in rows:
        for start, _, _, value in reference_spans(text, whole_assignments=False):
            num_owners = len({owner for owner, _ in repos_by_secret[value]})
            num_repos = len(repos_by_secret[value])
            default_verdict = "placeholder" if value == keys[-1] else "live"
            verdict = (
                "example"
                if num_owners >= 3 or (num_owners == 2 and num_repos >= 5)
                else default_verdict
            )
            expected.append((doc_id, start, verdict, num_owners, num_repos))
    actual = scan_secrets(
        make_documents_df(spark, rows),
        spread=ExampleThresholds(repositories=5),
        whole_assignments=False,
    ).collect()
    assert_same_rows(
        [
            (row.doc_id, span.start, *span[4:])
            for row in actual
            for span in row.findings
        ],
        expected,
    )
    assert {"live", "example"} <= {row[2] for row in expected}


def test_ownership_distinguishes_live_keys_from_examples(spark):
    rows = [(i, f"use {OWN_KEY} here", "acme") for i in range(5)]
    rows += [(10 + i, f"token={COPIED_KEY}", f"site{i}") for i in range(3)]
    rows += [
        (20, f"see {COPIED_KEY}", "acme"),
        (21, "password: your_password_here", "acme"),
        rows[0],
    ]
    rows += [
        (
            22,
            "AbstractSingletonProxyFactoryBean2 a-long-hyphenated-phrase-of-2024",
            "acme",
        )
    ]
    rows += [(23, "postgres://app:v9!kQ2xLr0Tb@db.internal/main", None)]
    findings_by_doc = {
        row.doc_id: [
            (span.kind, span.verdict, span.n_owners, span.n_repositories)
            for span in row.findings
        ]
        for row in scan_secrets(make_documents_df(spark, rows)).collect()
    }
    assert findings_by_doc[0] == [("opaque", "live", 1, 5)]
    assert findings_by_doc[10] == [("assign", "example", 4, 4)]
    assert findings_by_doc[20] == findings_by_doc[22] == []
    assert findings_by_doc[21] == [("assign", "placeholder", 1, 1)]
    assert findings_by_doc[23] == [("url_password", "live", 1, 1)]


def test_masking_replaces_only_detected_secrets(spark):
    input_rows = [
        (1, f'é token = "{"0a1b" * 8}" and {OWN_KEY}.', "acme"),
        (None, OWN_KEY, "acme"),
        (906, OWN_KEY, "acme"),
    ]
    expected_rows = [
        (1, 'é token = "[SECRET]" and [SECRET].', "acme"),
        (None, "[SECRET]", "acme"),
        (906, "[SECRET]", "acme"),
    ]
    input_rows += [(10, f"token={COPIED_KEY}", site) for site in "aabc"]
    expected_rows += [(10, "token=[EXAMPLE]", site) for site in "aabc"]
    input_df, expected_df = (
        with_conflicting_columns(make_documents_df(spark, rows + EDGE_CASE_ROWS))
        for rows in (input_rows, expected_rows)
    )
    masked_df = mask_secrets(input_df)
    assert masked_df.dtypes == input_df.dtypes
    assert_same_rows(masked_df.collect(), expected_df.collect())
