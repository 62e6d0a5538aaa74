"""Tests for pipeline stages on synthetic and edge-case rows, and all jobs on empty tables. The credential is fake."""

import hashlib
import struct
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from labeltrail.llm import jobs
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    lowercase_words,
    prose,
    with_conflicting_columns,
)

BENCHMARK_ITEM = prose(77, 30)
JOBS = [*jobs.JOBS, corpus_pipeline.run]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        1: prose(1, 3000),
        2: "too short",
        3: prose(1, 3000) + " more",
        4: prose(1, 3000),
        5: f"{prose(5)} {BENCHMARK_ITEM}",
        6: f"{prose(6)} password = q7Rk2VbX9mLp4TzW",
        7: None,
        8: prose(8),
    }
    make_documents_df(spark, texts).write.parquet(f"{source_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{source_dir}/benchmark.parquet")
    return str(source_dir)


def test_each_stage_consumes_previous_stage_output(spark, source, tmp_path):
    pieces = corpus_pipeline.run(spark, source, tmp_path).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    stage_texts = [dict(df.select("doc_id", "text").collect()) for df in stage_dfs]
    assert list(map(set, stage_texts)) == [
        {1, 3, 4, 5, 6, 8},
        {1, 5, 6, 8},
        {1, 6, 8},
        {1, 6, 8},
    ]
    assert stage_texts[-1] == {
        1: prose(1, 3000),
        6: f"{prose(6)} password = [SECRET]",
        8: prose(8),
    }
    assert {piece.doc_id for piece in pieces} == {1, 6, 8}


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("quality_rules", 6),
        ("near_dedup", 8),
        ("decontamination", 12),
        ("secret_scan", 12),
    ],
)
def test_standalone_stage_handles_edge_case_rows(spark, source, name, rows):
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, source)
    assert (result_df.dtypes, len(result_df.collect())) == (docs_df.dtypes, rows)


def test_standalone_packing_stage_packs_all_tokens_of_edge_case_rows(spark, source):
    pieces = corpus_pipeline.packing(
        spark,
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)),
        source,
    ).collect()
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in first_pieces
    )
    assert [bytes(piece.ids) for piece in pieces if piece.doc_id in (901, 902)] == [
        bytes(4)
    ] * 2


def test_jobs_report_correct_output_digests(spark, source, tmp_path):
    texts = dict(
        jobs.read_table(spark, source, "documents")
        .fillna("")
        .select("doc_id", "text")
        .collect()
    )
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    pieces = jobs.packed_pieces(spark, source).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        piece_token_ids = token_ids[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *piece_token_ids)
        )
    words = lowercase_words(texts[8])
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in range(len(words) - 3)
    ]
    expected_fingerprint = sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )
    fingerprints = dict(
        jobs.near_duplicates(spark, source).select("doc_id", "fingerprint").collect()
    )
    assert (fingerprints[8], fingerprints[7]) == (
        f"{expected_fingerprint:016x}",
        "0" * 16,
    )
    assert jobs.benchmark_contamination(spark, source).filter(
        "contaminated"
    ).collect() == [(5, True, 1, 1.0, 16)]
    pages = [
        (1, "http://a.example/", texts[1]),
        (2, "http://b.example/", texts[1]),
        (3, "http://a.example/", None),
    ]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    payload_info, empty_info = (
        (len(data), hashlib.sha1(data).hexdigest()) for data in (texts[1].encode(), b"")
    )
    expected = [
        (1, *payload_info, "revisit", 2),
        (2, *payload_info, "response", None),
        (3, *empty_info, "response", None),
    ]
    assert (
        sorted(row[:5] for row in jobs.archive_pages(spark, tmp_path).collect())
        == expected
    )


def test_empty_tables_return_empty_results(spark, supplied, tmp_path):
    for table in ("documents", "pages", "labels", "benchmark", "embeddings"):
        jobs.read_table(spark, supplied, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(lambda job: job(spark, str(tmp_path)).collect(), JOBS)
        ) == [[]] * len(JOBS)
