"""Count document co-occurrences of item pairs, where one text may contain very many items. Uses SQL functions only.

An occurrence is a row with a distinct text's ``text_hash``, its number of ``copies`` and its ``context``,
the id of its near-duplicate cluster. Items that occur in exactly the same texts have identical
co-occurrence counts, so they are grouped first and only the groups are paired.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from labeltrail.functions.rows import alias_columns
from labeltrail.llm.order_minhash import signature_similarity
from labeltrail.llm.spans import evaluate_once
from labeltrail.operators.joins import lookup
from labeltrail.operators.network import find_connected_components
from labeltrail.operators.skew import get_shuffle_partitions
from labeltrail.sources.scratch import stage

TEXT_COLUMNS = ("text_hash", "context", "copies")

# Texts are near-duplicates if the Jaccard similarity of their word shingles reaches the threshold.
SHINGLE_WORDS = 5
NEAR_DUPLICATE_THRESHOLD = 0.8

_BANDS, _BAND_ROWS = 16, 4

# To avoid skew, a text's groups are paired in square tiles of this size, distributed across all tasks.
_TILE_SIZE = 512


def cluster_near_duplicates(texts: DataFrame, words: Column) -> DataFrame:
    """Assign each ``text_hash`` a ``context``: the id of its connected component in the near-duplicate graph.

    Similarity is estimated with MinHash. A text is compared only with the first text in each of its LSH buckets.
    """

    def hash_shingles(tokens: Column) -> Column:
        starts = sequence(lit(1), greatest(size(tokens) - SHINGLE_WORDS + 1, lit(1)))
        return transform(
            starts, lambda start: xxhash64(F.slice(tokens, start, SHINGLE_WORDS))
        )

    minhashes = expr(
        f"array({', '.join(f'min(hash(shingle, {n}))' for n in range(_BANDS * _BAND_ROWS))})"
    )
    shingles = texts.select(
        col("text_hash").alias("node"),
        explode(evaluate_once(words, hash_shingles)).alias("shingle"),
    )
    signatures = stage(shingles.groupBy("node").agg(minhashes.alias("signature")))
    starts = sequence(lit(1), lit(_BANDS * _BAND_ROWS), lit(_BAND_ROWS))
    band_hashes = transform(
        starts, lambda start: xxhash64(start, F.slice("signature", start, _BAND_ROWS))
    )
    buckets = signatures.select("node", explode(band_hashes).alias("band"))
    representatives = buckets.groupBy("band").agg(F.min("node").alias("parent"))
    candidates = (
        lookup(buckets, representatives, ["band"])
        .filter("parent < node")
        .select("node", "parent")
        .distinct()
    )
    signature_pairs = lookup(
        lookup(candidates, signatures, ["node"]),
        signatures.toDF("parent", "other"),
        ["parent"],
    )
    edges = stage(
        signature_pairs.filter(
            signature_similarity("signature", "other") >= NEAR_DUPLICATE_THRESHOLD
        ).select("node", "parent")
    )
    with_components = signatures.join(find_connected_components(edges), "node", "left")
    return with_components.select(
        *alias_columns(text_hash=col("node"), context=coalesce("parent", "node"))
    )


def group_by_text_set(
    occurrences: DataFrame, item_col: str, min_contexts: int
) -> DataFrame:
    """Return each item in at least ``min_contexts`` contexts, with a ``group`` hash of its text set and its document count."""
    aggregates = alias_columns(group=bit_xor("group"), documents=F.sum("documents"))
    by_context = occurrences.withColumnsRenamed(
        {"text_hash": "group", "copies": "documents"}
    ).groupBy(item_col, "context")
    item_counts = (
        by_context.agg(*aggregates)
        .groupBy(item_col)
        .agg(*aggregates, count("*").alias("contexts"))
    )
    return item_counts.filter(col("contexts") >= min_contexts).drop("contexts")


def count_shared_documents(
    left: DataFrame, right: DataFrame, condition: Column, min_contexts: int
) -> DataFrame:
    """Count shared ``documents`` for group pairs that satisfy ``condition`` and share at least ``min_contexts`` contexts.

    Both inputs are occurrences; every column outside ``TEXT_COLUMNS`` is treated as describing the group.
    """

    def build_tiles(df: DataFrame, struct_col: str) -> DataFrame:
        with_struct = df.distinct().withColumn(
            struct_col, struct(*df.drop(*TEXT_COLUMNS).columns)
        )
        row_number = F.row_number().over(
            Window.partitionBy(*TEXT_COLUMNS).orderBy(struct_col)
        )
        with_tile_id = with_struct.withColumn(
            f"{struct_col}_tile", floor(row_number / _TILE_SIZE)
        )
        return with_tile_id.groupBy(*TEXT_COLUMNS, f"{struct_col}_tile").agg(
            collect_list(struct_col).alias(struct_col)
        )

    pair_cols = [*left.drop(*TEXT_COLUMNS).columns, *right.drop(*TEXT_COLUMNS).columns]
    return (
        lookup(build_tiles(left, "ours"), build_tiles(right, "theirs"), TEXT_COLUMNS)
        .repartition(
            get_shuffle_partitions(left.sparkSession),
            "text_hash",
            "ours_tile",
            "theirs_tile",
        )
        .select("context", "copies", "theirs", inline("ours"))
        .select("*", inline("theirs"))
        .filter(condition)
        .groupBy(*pair_cols, "context")
        .agg(F.sum("copies").alias("documents"))
        .groupBy(*pair_cols)
        .agg(*alias_columns(documents=F.sum("documents"), contexts=count("*")))
        .filter(col("contexts") >= min_contexts)
    )
