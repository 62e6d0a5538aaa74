"""Encode a corpus as arrays of word ranks, for models that make several passes over it.

Texts are tokenised once, one slice at a time. Each slice is dictionary-encoded, and both word
counting and rank lookup operate on these small dictionaries rather than on individual tokens.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    spark_partition_id,
    struct,
)

from labeltrail.functions.rows import alias_columns
from labeltrail.llm.documents import text_or_empty
from labeltrail.llm.words import limit_batch_size, split_words
from labeltrail.operators.joins import lookup
from labeltrail.sources.scratch import stage

# End-of-text token, with rank zero. It cannot collide with a word because words are never empty.
END_TOKEN = ""

# The ``share`` (split id) of texts that are excluded from word counts.
UNCOUNTED_SHARE = -1

# Each row holds a whole slice, so Parquet must flush row groups after only a few rows.
WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 2**23,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": "false",
}

_MAX_COMMON_WORD_LENGTH = 32
_SLICE_SCHEMA = "doc_ids array<bigint>, shares array<int>, token array<string>, count array<int>, codes binary"
_RANKED_SCHEMA = "doc_ids array<bigint>, ranks binary, share int"


class Vocabulary(NamedTuple):
    """Each token's count and rank (``counts``), plus run-length encoded ``frequencies`` by rank, delimited by ``bounds``.

    ``END_TOKEN`` has the first rank, followed by words ordered by descending count and then
    lexicographically. The last rank is reserved for out-of-vocabulary words.
    """

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    bounds: np.ndarray
    frequencies: np.ndarray

    @property
    def rank_type(self) -> type:
        """The integer type used to store ranks."""
        return np.int32 if self.bounds[-1] < 2**31 else np.int64


def _to_single_row_list(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _tokenise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_size(batches):
        words = split_words(pc.ascii_lower(batch["text"]))
        encoded = words.values.dictionary_encode()
        tokens = pa.concat_arrays(
            [pa.array([END_TOKEN]), encoded.dictionary.cast(pa.string())]
        )
        codes = np.insert(encoded.indices.to_numpy() + 1, words.bounds[1:], 0)
        is_counted = np.repeat(
            batch["share"].to_numpy() != UNCOUNTED_SHARE, words.counts + 1
        )
        counts = np.bincount(codes[is_counted], minlength=len(tokens)).astype(np.int32)
        list_columns = {
            "doc_ids": batch["doc_id"],
            "shares": batch["share"],
            "token": tokens,
            "count": counts,
        }
        compressed = {"codes": [zstandard.compress(codes.tobytes(), 1)]}
        yield pa.record_batch(
            {name: _to_single_row_list(values) for name, values in list_columns.items()}
            | compressed
        )


def tokenise(docs: DataFrame, split_id: Column) -> DataFrame:
    """Tokenise documents into one row per slice. A text's tokens are its ASCII-lowercased words, then ``END_TOKEN``.

    ``split_id`` assigns each text to a numbered split (its ``share``). Use ``UNCOUNTED_SHARE`` to
    exclude a text from word counts.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"),
        *alias_columns(text=text_or_empty(), share=split_id.cast("int"))
    )
    return texts.mapInArrow(_tokenise_batches, _SLICE_SCHEMA).withColumn(
        "slice", monotonically_increasing_id()
    )


def build_vocabulary(slices: DataFrame) -> Vocabulary:
    """Build the full vocabulary from materialised slices, ignoring texts in ``UNCOUNTED_SHARE``."""
    entries = slices.select(inline(arrays_zip("token", "count"))).filter(
        col("count") > 0
    )
    counts = entries.groupBy("token").agg(F.sum("count").alias("count"))
    sorted_counts = counts.orderBy(col("token") != END_TOKEN, desc("count"), "token")
    indexed = stage(
        sorted_counts.select(
            "*",
            *alias_columns(
                part=spark_partition_id(), place=monotonically_increasing_id()
            )
        )
    )
    partition_stats = sorted(
        indexed.groupBy("part")
        .agg(F.min("place"), F.count("*"), F.sum("count"))
        .collect()
    )
    start_ranks = list(
        accumulate((size for _, _, size, _ in partition_stats), initial=0)
    )
    offsets = {
        partition: start - min_id
        for (partition, min_id, _, _), start in zip(
            partition_stats, start_ranks, strict=False
        )
    }
    rank_offset = lit(
        [offsets.get(partition, 0) for partition in range(max(offsets, default=0) + 1)]
    )[col("part")]
    # Safe to collect: there are fewer than sqrt(2 * total_tokens) distinct counts.
    runs = sorted(
        indexed.filter(col("token") != END_TOKEN)
        .groupBy("count")
        .agg(F.count("*"))
        .collect(),
        reverse=True,
    )
    total_tokens = sum(total for *_, total in partition_stats)
    frequencies, run_lengths = np.array(
        [(total_tokens - sum(count * size for count, size in runs), 1), *runs, (0, 1)]
    ).T
    ranked = indexed.select(
        "token", "count", (col("place") + rank_offset).alias("rank")
    )
    return Vocabulary(
        ranked,
        total_tokens,
        start_ranks[-1],
        np.append(0, np.cumsum(run_lengths)),
        frequencies,
    )


def _lookup_common_ranks(vocabulary: Vocabulary, max_common_words: int) -> Column:
    """Map each token in a slice's dictionary to its rank if it is ``END_TOKEN`` or a common word, otherwise to -1."""
    is_common = (col("count") >= vocabulary.tokens / max_common_words) & (
        octet_length("token") <= _MAX_COMMON_WORD_LENGTH
    )
    common_words = vocabulary.counts.filter(
        is_common & (col("token") != END_TOKEN)
    ).toArrow()
    tokens = pa.concat_arrays(
        [pa.array([END_TOKEN]), *common_words["token"].cast(pa.string()).chunks]
    )
    broadcast_ranks = vocabulary.counts.sparkSession.sparkContext.broadcast(
        (tokens, np.r_[0, common_words["rank"].to_numpy(), -1])
    )

    def lookup_ranks(dictionaries: pa.Array) -> pa.Array:
        common_tokens, ranks = broadcast_ranks.value
        indices = (
            pc.index_in(dictionaries.flatten(), common_tokens).fill_null(-1).to_numpy()
        )
        return pa.ListArray.from_arrays(
            pc.subtract(dictionaries.offsets, dictionaries.offsets[0]), ranks[indices]
        )

    return arrow_udf(lookup_ranks, "array<bigint>")("token")


def encode_as_ranks(
    slices: DataFrame, vocabulary: Vocabulary, max_common_words: int
) -> DataFrame:
    """Return one row per materialised slice and ``share``, with its ``doc_ids`` and a flat array of token ``ranks``.

    Ranks are broadcast for up to ``max_common_words`` short, frequent words. All others are looked up with a join.
    """
    oov_rank = int(vocabulary.bounds[-2])
    rank_type = vocabulary.rank_type

    def map_codes_to_ranks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (
            batch[i : i + 1] for batch in batches for i in range(batch.num_rows)
        ):
            rank_by_code = row["rank"].flatten().to_numpy().astype(rank_type)
            rare_entries = row["rare"].flatten()
            rank_by_code[rank_by_code < 0] = oov_rank
            rank_by_code[rare_entries.field("code").to_numpy()] = rare_entries.field(
                "rank"
            ).to_numpy()
            ranks = rank_by_code[
                np.frombuffer(zstandard.decompress(row["codes"][0].as_py()), np.int32)
            ]
            split_ids = row["shares"].flatten().to_numpy()
            doc_lengths = np.diff(np.flatnonzero(ranks == 0), prepend=-1)
            for split_id in np.unique(split_ids):
                doc_ids = row["doc_ids"].flatten().filter(split_ids == split_id)
                mask = np.repeat(split_ids == split_id, doc_lengths)
                yield pa.record_batch(
                    {
                        "doc_ids": _to_single_row_list(doc_ids),
                        "ranks": [ranks[mask].tobytes()],
                        "share": [split_id],
                    }
                )

    with_common_ranks = slices.withColumn(
        "rank", _lookup_common_ranks(vocabulary, max_common_words)
    )
    entries = with_common_ranks.select(
        "slice", posexplode_outer(arrays_zip("token", "rank")).alias("code", "entry")
    )
    rare_ranks = (
        lookup(
            entries.filter("entry.rank < 0").select("slice", "code", "entry.token"),
            vocabulary.counts,
            ["token"],
        )
        .groupBy("slice")
        .agg(collect_list(struct("code", "rank")).alias("rare"))
    )
    with_all_ranks = with_common_ranks.drop("token", "count").join(
        rare_ranks.hint("merge"), "slice", "left"
    )
    return with_all_ranks.mapInArrow(map_codes_to_ranks, _RANKED_SCHEMA).select(
        monotonically_increasing_id().alias("slice"), "*"
    )
