"""Helpers for joining filter and edit results, computed on narrow rows, back to the full documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from labeltrail.operators.joins import lookup, split_by_bloom_filter

# doc_id alone may be null or duplicated, so the join key also includes a hash of the text.
IDENTITY_KEYS = ("doc_id", "text_hash")

# Regex character class ranges for scripts written without spaces: Thai, Lao, Myanmar, Khmer, kana and ideographs.
UNSPACED_SCRIPT_RANGES = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def identity_columns() -> list[Column]:
    """Return the column expressions that compute a document's ``IDENTITY_KEYS``."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct alongside its identity keys, to avoid column name collisions."""
    return docs.select(struct("*").alias("document"), *identity_columns())


def transform_matching_documents(
    docs: DataFrame, match_keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the documents that may match ``match_keys``, and union the result with the rest.

    ``transform`` takes wrapped documents and returns unwrapped ones. It also receives Bloom filter false
    positives, which it must leave unchanged. All other documents bypass it and its shuffles.
    """
    candidates, unmatched = split_by_bloom_filter(
        wrap_documents(docs), match_keys, IDENTITY_KEYS
    )
    return unmatched.select("document.*").union(transform(candidates))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose identity keys are not in ``rejected``."""
    rejected_keys = rejected.select(*IDENTITY_KEYS)
    return transform_matching_documents(
        docs,
        rejected_keys,
        lambda candidates: lookup(
            candidates, rejected_keys, IDENTITY_KEYS, "left_anti"
        ).select("document.*"),
    )


def apply_text_edits(
    docs: DataFrame, edits: DataFrame, rewrite_text: Callable[[Column], Column]
) -> DataFrame:
    """Return all documents, replacing the text with ``rewrite_text(text)`` where ``edits`` has a matching row.

    ``edits`` must have at most one row per identity key, and ``rewrite_text`` may reference its other columns.
    An ``n_chars`` column, if present, is recomputed for edited rows.
    """
    edited_document = col("document").withField("text", col("new_text"))
    if "n_chars" in docs.columns:
        edited_document = edited_document.withField(
            "n_chars", length("new_text").cast(docs.schema["n_chars"].dataType)
        )

    def apply_edits(candidates: DataFrame) -> DataFrame:
        joined = lookup(
            candidates, edits.withColumn("is_edited", lit(True)), IDENTITY_KEYS, "left"
        )
        rewritten = joined.withColumn(
            "new_text", when(col("is_edited"), rewrite_text(col("document.text")))
        )
        return rewritten.select(
            inline(
                array(
                    when(col("is_edited"), edited_document).otherwise(col("document"))
                )
            )
        )

    return transform_matching_documents(docs, edits, apply_edits)
