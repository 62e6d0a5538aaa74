"""Jobs that run each corpus operator on whole tables: ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings``."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    printf,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from labeltrail.functions.rows import alias_columns
from labeltrail.llm import disclosure, secret_ownership
from labeltrail.llm.capture_index import build_capture_index
from labeltrail.llm.compression_quality import fit_compression_model, score_quality
from labeltrail.llm.host_rules import METRIC_NAMES, evaluate_documents
from labeltrail.llm.importance import rank_by_importance
from labeltrail.llm.maxent import train_and_score
from labeltrail.llm.order_minhash import signature_to_hex, fingerprint_documents
from labeltrail.llm.packing import pack_documents
from labeltrail.llm.product_codes import compress_vectors
from labeltrail.llm.sentence_spans import report_duplicate_spans
from labeltrail.llm.simhash import find_near_duplicate_groups
from labeltrail.llm.spaced_seeds import flag_contaminated
from labeltrail.llm.warc import read_archives, write_archives
from labeltrail.operators.joins import lookup
from labeltrail.sources.files import join_path
from labeltrail.sources.scratch import new_scratch_path, stage

NUM_FOLDS = 5


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from the ``source`` directory."""
    return spark.read.parquet(join_path(source, f"{table}.parquet"))


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _in_fold(fold: int) -> Column:
    """Check whether a row is in ``fold``, based on the CRC-32 of its id as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def _summarise_spans(
    doc_findings: DataFrame,
    kinds: Sequence[str],
    base_kinds: Sequence[str],
    by_kind: bool,
) -> DataFrame:
    """Count and hash the base findings, and format all findings as ``kind:start:end``, sorted by kind or by start."""

    def to_sortable_struct(span: Column) -> Column:
        sort_keys = alias_columns(
            rank=array_position(lit(list(kinds)), span["kind"]), start=span["start"]
        )
        label = concat_ws(":", span["kind"], span["start"], span["end"]).alias("label")
        return struct(*(sort_keys if by_kind else reversed(sort_keys)), label)

    def format_spans(spans: Column) -> Column:
        return array_join(
            sort_array(transform(spans, to_sortable_struct))["label"], ","
        )

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("findings", lambda span: span["kind"].isin(*selected_kinds))

    return doc_findings.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        *alias_columns(
            base_sha256=sha2(format_spans(filter_by_kind(*base_kinds)), 256),
            spans=format_spans(col("findings")),
        ),
        "findings",
    )


def archive_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and index the captures by URL and timestamp."""
    archives = write_archives(
        read_table(spark, source, "pages"), target or new_scratch_path(spark)
    )
    return build_capture_index(read_archives(archives, payloads=False)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "index_position",
        "capture_number",
    )


def quality_scores(
    spark: SparkSession, source: str, held_out_fold: int = 0, threshold: float = 0.3
) -> DataFrame:
    """Score document quality with a compression-based model trained on the labels outside the held-out fold."""
    docs = read_table(spark, source, "documents")
    is_held_out = _in_fold(held_out_fold)
    labels = (
        read_table(spark, source, "labels")
        .filter(~is_held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    scores = score_quality(docs, fit_compression_model(docs, labels))
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "margin"
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Scan each document for credentials, and count those classified as live and as copied examples."""
    doc_findings = secret_ownership.scan_secrets(read_table(spark, source, "documents"))
    summary = _summarise_spans(
        doc_findings, secret_ownership.KINDS, secret_ownership.BASE_KINDS, by_kind=False
    )

    def count_by_verdict(verdict: str) -> Column:
        return size(F.filter("findings.verdict", lambda x: x == verdict)).cast("bigint")

    counts = alias_columns(
        n_live=count_by_verdict(secret_ownership.LIVE),
        n_examples=count_by_verdict(secret_ownership.EXAMPLE),
    )
    return summary.select("*", *counts).drop("findings")


def summarise_pieces(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed piece's position and a checksum of its token ids, followed by any ``extra_cols``."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 1024-token sequences, and return the position of each piece."""
    return summarise_pieces(
        pack_documents(
            read_table(spark, source, "documents"),
            tokenizer_file or default_tokenizer(),
        )
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate sentence spans across the corpus, and report the result for each document."""
    return report_duplicate_spans(read_table(spark, source, "documents"))


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate each document, and each host as a whole, against the quality rules."""
    evaluated = evaluate_documents(read_table(spark, source, "documents"))
    return evaluated.select(
        "doc_id",
        *METRIC_NAMES,
        "base_failed",
        "kept",
        "rule_failed",
        "host_failure_rate",
        "host_blocked",
    )


def personal_data_findings(spark: SparkSession, source: str) -> DataFrame:
    """Find the personal data in each document, and the terms that could disclose such data."""
    doc_findings = disclosure.find_disclosures(read_table(spark, source, "documents"))
    summary = _summarise_spans(
        doc_findings, disclosure.KINDS, disclosure.BASE_KINDS, by_kind=True
    )
    return summary.withColumn("n_spans", size("findings").cast("bigint")).drop(
        "findings"
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents by transitively linking SimHash fingerprints within Hamming distance 4."""
    groups = find_near_duplicate_groups(read_table(spark, source, "documents"))
    return groups.withColumn("fingerprint", printf(lit("%016x"), "fingerprint"))


def language_model_scores(
    spark: SparkSession, source: str, held_out_fold: int = 1
) -> DataFrame:
    """Score every document with a language model trained on the documents outside the held-out fold."""
    docs = read_table(spark, source, "documents")
    is_held_out = _in_fold(held_out_fold)
    model, scores = train_and_score(docs, learn_from=~is_held_out)
    train_tokens = lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with some of its words substituted."""
    return flag_contaminated(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute an Order MinHash fingerprint per document, robust to small edits but sensitive to reordered passages."""
    signatures = fingerprint_documents(read_table(spark, source, "documents"))
    return signatures.select(
        "doc_id", "n_chars", signature_to_hex("signature").alias("fingerprint")
    )


def importance_ranks(spark: SparkSession, source: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark texts, and rank the 25% that are sampled."""
    ranked = rank_by_importance(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def vector_codes(spark: SparkSession, source: str) -> DataFrame:
    """Quantise each embedding to 16 bytes, and report its quantisation error and the total error for its label."""
    codebooks, encoded = compress_vectors(
        read_table(spark, source, "embeddings").select("vec_id", "embedding", "label")
    )
    encoded = stage(encoded)
    label_errors = encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = lit(codebooks.sha256).alias("codebooks_sha256")
    code = lower(F.hex("code")).alias("code")
    return lookup(encoded, label_errors, ["label"]).select(
        "vec_id", code, "error", "label_error", digest
    )


JOBS = (
    archive_pages,
    quality_scores,
    secret_findings,
    packed_pieces,
    repeated_passages,
    rule_verdicts,
    personal_data_findings,
    near_duplicates,
    language_model_scores,
    benchmark_contamination,
    document_fingerprints,
    importance_ranks,
    vector_codes,
)
