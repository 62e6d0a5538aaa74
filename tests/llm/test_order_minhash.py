"""Tests for Order MinHash: parity with a reference implementation and sensitivity to edits, order and repetition."""

import random
import re
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, transform
from xxhash import xxh64_intdigest

from labeltrail.llm import jobs
from labeltrail.llm.order_minhash import (
    CHARACTER_PATTERN,
    SketchConfig,
    fingerprint_documents,
    signature_similarity,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


def chain_hash(*parts):
    digest = 42
    for part in parts:
        digest = xxh64_intdigest(part, digest)
    return digest


def reference_min_kmer_hashes(tokens, sketch):
    """Return each component's minimal occurrence-indexed k-mer hashes in text order, using a full sort per component."""
    kmers = [
        chain_hash(*(token.encode() for token in tokens[pos : pos + sketch.k]))
        for pos in range(len(tokens))
    ]
    occurrence_counts, priorities = Counter(), []
    for pos, kmer in enumerate(kmers):
        occurrence_counts[kmer >> 32] += 1
        priorities.append(
            chain_hash(
                struct.pack("<q", kmer >> 32),
                struct.pack("<i", occurrence_counts[kmer >> 32]),
            )
            >> 32
            << 31
            | pos
        )
    tuples = []
    for offset in range(0, 2**63, (2**63 - 1) // sketch.components)[
        : sketch.components
    ]:
        sorted_priorities = sorted(
            ((priority - offset) % 2**63, pos)
            for pos, priority in enumerate(priorities)
        )
        tuples.append(
            [
                kmers[pos]
                for pos in sorted(
                    pos for _, pos in sorted_priorities[: sketch.tuple_size]
                )
            ]
        )
    return [
        [kmer - 2**64 * (kmer >> 63) for kmer in kmer_hashes] for kmer_hashes in tuples
    ]


@pytest.mark.parametrize(
    ("sketch", "token"),
    [
        (SketchConfig(components=16), "[中文]|[^\\x00- 中文]+"),
        (SketchConfig(CHARACTER_PATTERN, 4, 3, 5), "(?s)."),
    ],
)
def test_signatures_match_reference(spark, sketch, token):
    rng = random.Random(4)
    rows = [
        (size, " ".join(rng.choices(["a", "b", "é", "中文", "a\n"], k=size)), None)
        for size in range(60)
    ] + EDGE_CASE_ROWS
    reference_rows = [
        (
            row[0],
            len(row[1] or ""),
            reference_min_kmer_hashes(re.findall(token, row[1] or ""), sketch),
        )
        for row in rows
    ]
    expected_df = spark.createDataFrame(
        reference_rows, "doc_id long, n_chars long, tuples array<array<long>>"
    ).withColumn(
        "tuples", transform("tuples", lambda kmer_hashes, i: F.hash(i, kmer_hashes))
    )
    actual_df = fingerprint_documents(
        with_conflicting_columns(make_documents_df(spark, rows)), sketch
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def similarity_to_first(spark, texts, sketch):
    signatures_df = fingerprint_documents(
        make_documents_df(spark, enumerate(texts)), sketch
    )
    first_signature = lit(signatures_df.filter("doc_id = 0").first().signature)
    return [
        row[1]
        for row in sorted(
            signatures_df.select(
                "doc_id", signature_similarity("signature", first_signature)
            ).collect()
        )
    ]


def test_similarity_decreases_with_edit_count(spark):
    def make_edited_text(num_edits):
        rng = random.Random(num_edits)
        words = prose(1, 2_000).split()
        for i in range(num_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = [f"new{i}"] * rng.randrange(2)
        return " ".join(words)

    similarities = similarity_to_first(
        spark,
        [*map(make_edited_text, (0, 20, 100, 300, 1_000)), prose(2, 2_000)],
        SketchConfig(components=256),
    )
    assert similarities == sorted(set(similarities), reverse=True)
    assert (similarities[0], similarities[-1]) == (1, 0) and similarities[1] > 0.85


def test_similarity_reflects_order_and_repetition_for_same_kmer_set(spark):
    first, second = prose(1, 3_000), prose(2, 3_000)
    texts = [
        f"{first} {second}",
        f"{second} {first}",
        f"{first} {second} {first} {second}",
    ]
    # Half of all k-mer pairs span the swapped halves. In the repeated text, a quarter are both first occurrences.
    assert similarity_to_first(
        spark, texts, SketchConfig(components=512)
    ) == pytest.approx([1, 0.5, 0.25], abs=0.07)


def test_job_outputs_hex_signatures_without_python_udfs_or_shuffles(
    spark, tmp_path, capsys
):
    docs_df = make_documents_df(spark, {1: prose(1), 2: None, 3: "", 4: " \n"})
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    actual_df = jobs.document_fingerprints(spark, tmp_path)
    actual_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    signature_rows = fingerprint_documents(docs_df).collect()
    assert_same_rows(
        actual_df.collect(),
        [
            (*row[:2], struct.pack(">64i", *row.signature).hex())
            for row in signature_rows
        ],
    )
    assert len({tuple(row.signature) for row in signature_rows}) == 2
