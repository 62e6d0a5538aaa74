"""Tests for PII detection against a Python regex reference, and for terms that disclose PII. All data is synthetic."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest

from labeltrail.llm import jobs
from labeltrail.llm.disclosure import DisclosurePolicy, find_disclosures, sanitise
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_scan(text):
    spans = [
        (
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text)
                if is_valid(match[0])
            ]
            if kind != "email" or "@" in text
            else []
        )
        for kind, (pattern, is_valid) in RULES.items()
    ]
    return (
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def test_pii_spans_match_reference_scan(spark, tmp_path):
    rng = random.Random(7)
    fragments = [
        "4111 1111 ",
        "11111111",
        "1.",
        "0255.",
        "256.",
        "2.3",
        "+1",
        " ",
        "-",
        "(",
        "a@b.c",
        "_",
        "@",
        "😀",
        "\n",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=80)), "site") for doc_id in range(400)
    ] + EDGE_CASE_ROWS
    rows += [
        (400, "1 " * 100_000, None),
        (401, "a@b" + ".c" * 50_000, None),
        (402, "a@b.c, " * 5_000, None),
    ]
    with_conflicting_columns(make_documents_df(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = jobs.personal_data_findings(spark, tmp_path).collect()
    assert_same_rows(
        [row[:6] for row in actual],
        [(doc_id, *reference_scan(text or "")) for doc_id, text, _ in rows],
    )
    assert all(
        sum(row[column] for row in actual) > 10
        for column in ("n_email", "n_ip", "n_card", "n_phone")
    )


@pytest.fixture(scope="module")
def rows():
    clean_rows = [(100 + i, f"write to Vera at 7 {prose(i)}") for i in range(200)]
    signature_rows = [
        (n, f"{prose(300 + n, 3)} write to Vantongeren, 75011, at jv@example.org")
        for n in range(4)
    ]
    duplicate_rows = [(10 + i, "Quillfeather once met 10.0.0.1") for i in range(5)]
    return [
        *clean_rows,
        *signature_rows,
        *duplicate_rows,
        (20, "VANTONGEREN spoke."),
        signature_rows[0],
    ]


def test_disclosure_is_pmi_divided_by_information_content(spark, rows):
    findings_by_id = {
        row.doc_id: row.findings
        for row in find_disclosures(make_documents_df(spark, rows)).collect()
    }
    information_content = math.log((len(rows) + 1) / 5)
    name_disclosure = pytest.approx(1 + math.log(5 / 6) / information_content)
    expected = [
        ("term", "v*", name_disclosure),
        ("term", "[REMOVED]", 1),
        ("email", "[EMAIL]", 1),
    ]
    assert [span[2:] for span in findings_by_id[1]] == expected
    assert [span.kind for span in findings_by_id[10]] == ["ip"]
    assert [tuple(span) for span in findings_by_id[20]] == [
        (0, 11, "term", "v*", name_disclosure)
    ]
    assert not any(
        findings for doc_id, findings in findings_by_id.items() if doc_id > 20
    )


def test_job_flags_disclosing_term_in_document_without_pii(spark, rows, tmp_path):
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spans = {
        row.doc_id: row.spans
        for row in jobs.personal_data_findings(spark, tmp_path).collect()
    }
    assert spans[20] == "term:0:11"


@pytest.mark.parametrize(
    ("everywhere", "alone"), [(False, "VANTONGEREN spoke."), (True, "v* spoke.")]
)
def test_terms_are_generalised_or_removed(spark, rows, everywhere, alone):
    sanitised_texts = {
        i: f"{prose(300 + i, 3)} write to v*, [REMOVED], at [EMAIL]" for i in range(4)
    }
    sanitised_texts |= {10 + i: "Quillfeather once met [IP]" for i in range(5)} | {
        20: alone
    }
    expected = [(doc_id, sanitised_texts.get(doc_id, text)) for doc_id, text in rows]
    input_df, expected = (
        with_conflicting_columns(make_documents_df(spark, doc_rows + EDGE_CASE_ROWS))
        for doc_rows in (rows, expected)
    )
    assert_same_rows(
        sanitise(input_df, DisclosurePolicy(everywhere=everywhere)).collect(),
        expected.collect(),
    )


def test_flags_names_in_fixed_signature_or_far_from_entity(either_spark):
    # Synthetic names and addresses. The filler keeps the variable text far from the address.
    filler = "kind regards " * 10
    texts = [f"{prose(seed)} {filler} Vantongeren jv@example.org" for seed in range(3)]
    texts += [f"Quillfeather {prose(seed)} {filler} 10.0.0.1" for seed in range(3, 6)]
    texts += [
        f"Marrowby {prose(seed)} {filler} mb@example.org" for seed in (6, 7, 7, 7)
    ]
    texts += [f"{prose(seed)} {filler}" for seed in range(10, 100)]
    actual = find_disclosures(
        make_documents_df(either_spark, enumerate(texts))
    ).collect()
    terms = [
        (row.doc_id, texts[row.doc_id][span.start : span.end], span.disclosure)
        for row in actual
        for span in row.findings
        if span.kind == "term"
    ]
    assert_same_rows(
        terms,
        [
            (doc_id, "Vantongeren" if doc_id < 3 else "Quillfeather", 1.0)
            for doc_id in range(6)
        ],
    )


def test_term_spans_match_brute_force_counting_near_duplicates_as_one_context(spark):
    rng, rows = random.Random(3), []
    for context in range(300):
        people = rng.sample(range(40), rng.choice([0, 0, 1, 2]))
        names = [
            f"{chr(97 + person % 20)}name{person}"
            for person in people
            if rng.random() < 0.8
        ]
        noise = [f"{rng.choice('abxyz')}{rng.randrange(30)}" for _ in range(4)] + [
            f"yname{rng.randrange(900)}"
        ]
        body = " ".join([*(f"q{context}w{i}" for i in range(150)), *names, *noise])
        addresses = [f"p{person}@example.org" for person in people]
        rows += [
            (context, f"{body} end{rng.randrange(3)}", addresses)
            for _ in range(rng.choice([1, 1, 1, 4]))
        ]
    docs_by_term = defaultdict(set)
    docs_by_entity = defaultdict(set)
    risks = {}
    for doc_id, (_, body, addresses) in enumerate(rows):
        for term in body.split():
            docs_by_term[term].add(doc_id)
        for address in addresses:
            docs_by_entity[address].add(doc_id)
    for term, term_docs in docs_by_term.items():
        for entity_docs in docs_by_entity.values():
            if len({rows[doc_id][0] for doc_id in term_docs & entity_docs}) >= 3:
                risk = 1 + math.log(
                    len(term_docs & entity_docs) / len(term_docs)
                ) / math.log((len(rows) + 1) / len(entity_docs))
                risks[term] = max(risk, risks.get(term, risk))
    expected = [
        (doc_id, *match.span(), risks[match[0]])
        for doc_id, (_, body, _) in enumerate(rows)
        for match in re.finditer(r"\w+", body)
        if risks.get(match[0], 0) >= 0.7
    ]
    docs_df = make_documents_df(
        spark, enumerate(" ".join([body, *addresses]) for _, body, addresses in rows)
    )
    findings_df = find_disclosures(
        docs_df, DisclosurePolicy(max_disclosure=0.7)
    ).selectExpr("doc_id", "inline(findings)")
    assert_same_rows(
        findings_df.filter("kind = 'term'")
        .select("doc_id", "start", "end", "disclosure")
        .collect(),
        expected,
    )
    assert len(expected) > 100 and min(risks.values()) < 0.7


def test_large_reordered_staff_lists_do_not_cross_join_addresses_and_names(spark):
    # Synthetic staff list. A per-document cross join of addresses and names would produce 1.2 billion pairs.
    staff = [f"Person{i} p{i}@example.org" for i in range(20_000)]
    pages = [
        "\n".join(random.Random(seed).sample(staff, len(staff))) for seed in range(3)
    ]
    findings_df = find_disclosures(
        make_documents_df(spark, enumerate([*pages, *map(prose, range(20))]))
    )
    kind_counts_df = (
        findings_df.selectExpr("explode(findings.kind) AS kind").groupBy("kind").count()
    )
    assert dict(kind_counts_df.collect()) == {"email": 60_000, "term": 60_000}
