"""Tests for sentence-span deduplication against a sequential single-pass reference implementation."""

import random

from labeltrail.llm import jobs
from labeltrail.llm.sentence_spans import (
    SpanSize,
    remove_duplicate_spans,
    report_duplicate_spans,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


def test_deduplication_matches_sequential_reference(spark, tmp_path):
    rng = random.Random(2)
    lengths = [1, 1, 2, 3, 8, 12, 19, 35]
    sentences = [prose(i, length).replace(".", "") for i, length in enumerate(lengths)]
    seen_spans, texts, expected = set(), [], []
    for doc_id in range(150):
        sentence_ids, removed_positions = rng.choices(range(len(lengths)), k=12), set()
        doc_sentences = [
            f"{sentences[i]}é{rng.choice(['. ', '.\n'])}" for i in sentence_ids
        ]
        for start in range(12):
            long_span_stops = [
                stop
                for stop in range(start + 1, 13)
                if sum(lengths[n] for n in sentence_ids[start:stop]) >= 30
            ]
            for stop in {*long_span_stops[:1], start + 3} & set(
                range(min(start + 4, 13))
            ):
                removed_positions.update(
                    range(start, stop)
                    if tuple(sentence_ids[start:stop]) in seen_spans
                    else ()
                )
                seen_spans.add(tuple(sentence_ids[start:stop]))
        texts.append("".join(doc_sentences))
        deduplicated_text = "".join(
            sentence
            for position, sentence in enumerate(doc_sentences)
            if position not in removed_positions
        )
        expected.append(
            (doc_id, deduplicated_text, len(texts[-1]) - len(deduplicated_text))
        )
    make_documents_df(spark, enumerate(texts)).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = jobs.repeated_passages(spark, tmp_path)
    assert_same_rows(
        result_df.select("doc_id", "text", "removed_chars").collect(), expected
    )


def test_removes_duplicate_spans_of_short_and_unspaced_sentences(spark):
    boilerplate = (
        "We use cookies on this site. Click accept to continue. Read our policy here."
    )
    cjk_text = "".join(chr(0x4E00 + i) + "。" * (i % 45 == 44) for i in range(450))
    texts = [
        f"{prose(1)} {boilerplate}",
        f"{prose(2)} {boilerplate}",
        cjk_text,
        f"前言。{cjk_text}",
    ]
    actual = (
        remove_duplicate_spans(
            make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
        )
        .select("doc_id", "text")
        .collect()
    )
    expected = [texts[0], f"{prose(2)} ", cjk_text, "前言。"]
    assert_same_rows(
        actual, [*enumerate(expected), *(row[:2] for row in EDGE_CASE_ROWS)]
    )


def test_preserves_first_occurrence_edge_case_rows_and_spans_below_min_words(spark):
    span_size = SpanSize(min_words=20)
    passage = prose(1)
    single_sentence = prose(2).replace(".", "")
    boilerplate = "Yes. No. All rights reserved."
    cases = [
        (1, f"{prose(3)} {passage} {boilerplate}", None),
        (2, f"{prose(4)}\n{passage.upper()}\n{prose(5)}", f"{prose(4)}\n{prose(5)}"),
        (3, f"{prose(6)} {boilerplate}\n{single_sentence}", None),
        (4, f"{single_sentence}\n{prose(7)}", prose(7)),
        (5, f"{prose(8)} {prose(8)}", f"{prose(8)} "),
        (None, f"{passage} {prose(9)}", prose(9)),
    ]
    cases.append(cases[1])
    input_df = with_conflicting_columns(
        make_documents_df(spark, [case[:2] for case in cases] + EDGE_CASE_ROWS)
    )
    expected_df = make_documents_df(
        spark,
        [(doc_id, after or before) for doc_id, before, after in cases] + EDGE_CASE_ROWS,
    )
    assert_same_rows(
        remove_duplicate_spans(input_df, span_size).collect(),
        with_conflicting_columns(expected_df).collect(),
    )
    assert_same_rows(
        *(
            df.select("doc_id", "text").collect()
            for df in (report_duplicate_spans(input_df, span_size), expected_df)
        )
    )


def test_fully_duplicated_document_becomes_empty(spark):
    actual = (
        remove_duplicate_spans(make_documents_df(spark, {2: prose(1), 1: prose(1)}))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.n_chars) for row in actual] == [
        (prose(1), len(prose(1))),
        ("", 0),
    ]
