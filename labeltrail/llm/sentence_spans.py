"""Deduplicate passages by matching spans of consecutive sentences (based on Raffel et al., 2020)."""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    lit,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from labeltrail.functions.rows import alias_columns, union_by_name
from labeltrail.llm.documents import (
    IDENTITY_KEYS,
    apply_text_edits,
    identity_columns,
    text_or_empty,
)
from labeltrail.llm.spans import merge, replace_spans
from labeltrail.llm.words import limit_batch_size, to_python_strings
from labeltrail.operators.joins import lookup, split_by_bloom_filter
from labeltrail.sources.scratch import stage

# A sentence ends at a line break or terminal punctuation, and includes its trailing whitespace.
SENTENCE_END_PATTERN = re.compile(r"""[.!?…]["'”’»)\]]*\s+|[。！？\n]\s*""")

_MAX_DOC_ID = 2**63 - 1
_SPAN_SCHEMA = "doc_id bigint, text_hash bigint, span_hash bigint, start int, end int, seen_in_text boolean"


@dataclass(frozen=True)
class SpanSize:
    """Span length settings. A span starts at every sentence and covers ``sentences`` sentences, however short.

    Fewer sentences also form a span once they reach ``long_words`` words, so passages of one or two long
    sentences are detected. To avoid chance matches on very short sentences, ``min_words`` extends a span until
    it has that many words. Words are split on whitespace, so text without any is sized by sentence count alone.
    """

    sentences: int = 3
    min_words: int = 0
    long_words: int = 30


def iter_spans(
    text: str, size: SpanSize = SpanSize()
) -> Iterator[tuple[str, int, int]]:
    """Yield the normalized text, start and end of each span. Normalization lowercases and collapses whitespace."""
    boundaries = [
        0,
        *(match.end() for match in SENTENCE_END_PATTERN.finditer(text)),
        len(text),
    ]
    sentences = [
        (words, start, end)
        for start, end in pairwise(boundaries)
        if (words := text[start:end].lower().split())
    ]
    normalized = [" ".join(words) for words, _, _ in sentences]
    word_offsets = list(
        accumulate((len(words) for words, _, _ in sentences), initial=0)
    )
    for first, (_, start, _) in enumerate(sentences):
        default_stop = max(
            first + size.sentences,
            bisect_left(word_offsets, word_offsets[first] + size.min_words),
        )
        long_stop = bisect_left(
            word_offsets, word_offsets[first] + size.long_words, first + 1
        )
        for stop in (
            (long_stop, default_stop) if long_stop < default_stop else (default_stop,)
        ):
            if stop <= len(sentences):
                yield " ".join(normalized[first:stop]), start, sentences[stop - 1][2]


def _hash_spans(
    batches: Iterable[pa.RecordBatch], size: SpanSize
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_size(batches):
        records = []
        for row_index, text in enumerate(to_python_strings(batch["text"])):
            seen = set()
            for span_text, start, end in iter_spans(text, size):
                digest = xxh3_64_intdigest(span_text.encode())
                records.append((row_index, digest, start, end, digest in seen))
                seen.add(digest)
        row_indices, digests, starts, ends, seen_in_text = (
            np.array(records, np.uint64).reshape(-1, 5).T
        )
        yield pa.record_batch(
            {name: batch[name].take(row_indices) for name in IDENTITY_KEYS}
            | {
                "span_hash": digests.astype(np.int64),
                "start": starts.astype(np.int32),
                "end": ends.astype(np.int32),
                "seen_in_text": seen_in_text.astype(bool),
            }
        )


def find_duplicate_ranges(docs: DataFrame, size: SpanSize = SpanSize()) -> DataFrame:
    """Return the ranges (``removed``) covered by spans that also occur earlier, per document identity that has any.

    An earlier occurrence is one in a document with a smaller id (nulls last) or at a lower offset in the same text. Rows
    with the same id do not precede each other, so duplicate rows get the same result. Spans are compared by 64-bit hash.
    """
    texts_df = docs.select(*identity_columns(), text_or_empty().alias("text"))
    spans_df = stage(texts_df.mapInArrow(partial(_hash_spans, size=size), _SPAN_SCHEMA))
    rank = coalesce("doc_id", lit(_MAX_DOC_ID))
    duplicates_df = (
        spans_df.groupBy("span_hash")
        .agg(*alias_columns(first_rank=F.min(rank), copies=count("*")))
        .filter("copies > 1")
    )
    return (
        lookup(spans_df, duplicates_df.drop("copies"), ["span_hash"])
        .filter((rank > col("first_rank")) | col("seen_in_text"))
        .groupBy(*IDENTITY_KEYS)
        .agg(merge(collect_set(struct("start", "end"))).alias("removed"))
    )


def _remove_ranges(text: Column) -> Column:
    return replace_spans(text, col("removed"), lambda _: lit(""))


def report_duplicate_spans(docs: DataFrame, size: SpanSize = SpanSize()) -> DataFrame:
    """Return each row's deduplicated ``text``, the ranges ``removed`` from it and their total length.

    Null texts, empty texts and texts shorter than one span are unchanged. Only texts with duplicate spans are shuffled.
    """
    ranges_df = stage(find_duplicate_ranges(docs, size))
    candidates_df, unmatched_df = split_by_bloom_filter(
        docs.select(*identity_columns(), "text"), ranges_df, IDENTITY_KEYS
    )
    texts_df = union_by_name(
        lookup(candidates_df, ranges_df, IDENTITY_KEYS, "left"), unmatched_df
    )
    removed = coalesce("removed", array())
    removed_chars = aggregate(
        removed,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    remaining = when(isnull("removed"), col("text")).otherwise(
        _remove_ranges(col("text"))
    )
    return texts_df.select(
        "doc_id",
        *alias_columns(
            text=remaining,
            has_repeats=removed_chars > 0,
            removed_chars=removed_chars,
            removed=removed,
        ),
    )


def remove_duplicate_spans(docs: DataFrame, size: SpanSize = SpanSize()) -> DataFrame:
    """Remove the ranges found by ``find_duplicate_ranges``. Fully duplicated documents are kept with an empty text."""
    return apply_text_edits(
        docs, stage(find_duplicate_ranges(docs, size)), _remove_ranges
    )
