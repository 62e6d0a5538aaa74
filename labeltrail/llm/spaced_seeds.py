"""Detect benchmark contamination in training text, allowing for word substitutions.

A spaced seed hashes the words at the 1 positions of a fixed mask and ignores those at the 0 positions
(Ma, Tromp and Li, 2002). Documents and benchmark items are joined on seeds, and each hit is verified by comparing
its context. Each distinct context is compared once, and its mapping to items is stored separately. For a hot seed
shared by many contexts, such as a question stem, one of the context's rarer words is added to the join key.
"""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    reverse,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from labeltrail.functions.rows import first_per_key, alias_columns, union_by_name
from labeltrail.llm.documents import (
    IDENTITY_KEYS,
    UNSPACED_SCRIPT_RANGES,
    identity_columns,
    text_or_empty,
    exclude_documents,
)
from labeltrail.llm.spans import evaluate_once
from labeltrail.llm.words import (
    TokenizedTexts,
    limit_batch_size,
    split_words,
    to_python_strings,
)
from labeltrail.operators.joins import lookup
from labeltrail.operators.skew import find_heavy_keys
from labeltrail.sources.scratch import stage

# Cap the Bloom filter at 2^22 64-bit words (32 MB) for any benchmark size. Saturation only adds false positives.
MAX_FILTER_ADDRESS_BITS = 22

# A seed with more contexts than this is treated as a hot key, and its hits are not compared with every context.
MANY_CONTEXTS = 32

_BLOOM_HASH_SHIFTS = (0, 6, 12)
_HITS_PER_BATCH = 2**14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEED_SCHEMA = "doc_id bigint, text_hash bigint, seed bigint, span int, position int, length int, around array<int>"

# Sentinel that never matches: word hashes are odd and out-of-bounds positions are zero.
_BLANK = 2

# The pattern a hit is verified against: an item's words around the seed and the range of valid window starts.
_PATTERN_COLUMNS = ("key", "item_around", "width", "first_start", "last_start")


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for an overlap: ``window`` consecutive words of an item, with a limited number of substitutions.

    A shorter item must match over its full length, however short; use ``min_words`` to exclude items that
    would match by chance. In scripts written without spaces, each character counts as a word.
    """

    masks: tuple[str, ...] = ("1110111", "111010000011")
    window: int = 16
    max_substituted_percent: int = 20
    min_words: int = 1

    def __post_init__(self) -> None:
        if not max(map(len, self.masks)) <= self.window <= 32:
            raise ValueError("need: longest mask <= window <= 32")

    @property
    def solid_masks(self) -> list[str]:
        """Return a contiguous mask for each item length that is too short for the configured masks."""
        return ["1" * length for length in range(1, min(map(len, self.masks)))]

    def tolerance(self, width: int) -> int:
        """Return the most substitutions in ``width`` words that are within the limit and still guarantee a seed hit."""
        seed_placements = [
            {start + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(width - len(mask) + 1)
        ]

        def breaks_all_seeds(substituted: tuple[int, ...]) -> bool:
            return not any(seed.isdisjoint(substituted) for seed in seed_placements)

        allowed_counts = range(width * self.max_substituted_percent // 100 + 1)
        return max(
            (
                n
                for n in allowed_counts
                if not any(map(breaks_all_seeds, combinations(range(width), n)))
            ),
            default=0,
        )

    def tolerated(self) -> Column:
        """Return a column expression that looks up the ``tolerance`` for the ``width`` column."""
        return lit(list(map(self.tolerance, range(self.window + 1))))[col("width")]


def _tokenise_and_hash(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Split texts into alphanumeric tokens after NFKC normalization and case folding, and hash each token."""
    normalized = pa.array(
        [
            unicodedata.normalize("NFKC", text).casefold()
            for text in to_python_strings(texts)
        ],
        pa.large_string(),
    )
    spaced = pc.replace_substring_regex(
        normalized, f"[{UNSPACED_SCRIPT_RANGES}]", r" \0 "
    )
    words = split_words(pc.replace_substring_regex(spaced, r"[^\pL\pN\pM\s]+", " "))
    encoded = words.values.dictionary_encode()
    hashes = np.fromiter(
        map(
            xxh3_64_intdigest,
            to_python_strings(encoded.dictionary.cast(pa.large_binary())),
        ),
        np.uint64,
    )
    return words, hashes[encoded.indices.to_numpy()]


def _hash_seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    seeds = np.full(
        max(len(hashes) - len(mask) + 1, 0), xxh3_64_intdigest(mask.encode()), np.uint64
    )
    for offset, bit in enumerate(mask):
        if bit == "1":
            seeds ^= hashes[offset : offset + len(seeds)]
            seeds *= _HASH_MULTIPLIER
    return seeds


def _bloom_might_contain(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    bloom_words = bloom[(seeds >> 32) & (len(bloom) - 1)]
    return (
        reduce(
            np.bitwise_and,
            (bloom_words >> (seeds >> shift & 63) for shift in _BLOOM_HASH_SHIFTS),
        )
        & 1
    ).astype(bool)


def _build_bloom_filter(seeds_df: DataFrame) -> Broadcast:
    size = 2 ** min(seeds_df.count().bit_length() + 2, MAX_FILTER_ADDRESS_BITS)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _BLOOM_HASH_SHIFTS
        )
    )
    address = shiftrightunsigned("seed", 32).bitwiseAND(size - 1).alias("address")
    nonzero_words = (
        seeds_df.groupBy(address).agg(bit_or(bitmask).alias("marks")).toArrow()
    )
    bloom = np.zeros(size, np.int64)
    bloom[nonzero_words["address"].to_numpy()] = nonzero_words["marks"].to_numpy()
    return seeds_df.sparkSession.sparkContext.broadcast(bloom.view(np.uint64))


def _emit_seeds(
    batches: Iterable[pa.RecordBatch],
    masks: Sequence[str],
    window: int,
    bloom: Broadcast | None,
) -> Iterator[pa.RecordBatch]:
    """Yield each seed with the word hashes within one window of its start, zero-padded outside the text."""
    context_offsets = np.arange(1 - window, window)
    for batch in limit_batch_size(batches):
        words, hashes = _tokenise_and_hash(batch["text"])
        for mask in masks:
            seeds = _hash_seeds(hashes, mask)
            starts = words.window_starts(len(mask))
            if bloom is not None:
                starts = starts[_bloom_might_contain(seeds[starts], bloom.value)]
            for chunk_start in range(0, len(starts), _HITS_PER_BATCH):
                hits = starts[chunk_start : chunk_start + _HITS_PER_BATCH]
                row_indices, positions = (
                    words.text_index[hits],
                    hits[:, None] + context_offsets,
                )
                text_start = words.bounds[row_indices]
                text_end = words.bounds[row_indices + 1]
                in_bounds = (positions >= text_start[:, None]) & (
                    positions < text_end[:, None]
                )
                context = (
                    hashes.take(positions, mode="clip").astype(np.int32) | 1
                ) * in_bounds
                columns = {
                    name: batch[name].take(row_indices) for name in IDENTITY_KEYS
                } | {
                    "seed": seeds[hits].view(np.int64),
                    "span": np.full(len(hits), len(mask), np.int32),
                    "position": (hits - text_start).astype(np.int32),
                    "length": (text_end - text_start).astype(np.int32),
                    "around": pa.FixedSizeListArray.from_arrays(
                        context.ravel(), len(context_offsets)
                    ).cast(pa.list_(pa.int32())),
                }
                yield pa.record_batch(columns)


def _extract_seeds(
    docs: DataFrame, masks: Sequence[str], window: int, bloom: Broadcast | None = None
) -> DataFrame:
    texts_df = docs.select(*identity_columns(), text_or_empty().alias("text"))
    return texts_df.mapInArrow(
        partial(_emit_seeds, masks=masks, window=window, bloom=bloom), _SEED_SCHEMA
    )


def _extract_benchmark_seeds(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each item's seeds, each with a pattern covering the windows that contain the whole seed."""
    items_df = benchmark.select(col("item_id").alias("doc_id"), "text").distinct()
    span = col("span")
    length = col("length")
    centre = lit(config.window - 1)
    width = least(length, lit(config.window))
    item_start = centre - col("position")
    first_start = greatest(item_start, centre + span - width)
    last_start = least(centre, item_start + length - width)
    return (
        _extract_seeds(items_df, [*config.masks, *config.solid_masks], config.window)
        .filter(
            (length >= config.min_words)
            & ((span > len(config.solid_masks)) | (span == length))
        )
        .select(
            "doc_id", "span", "seed", "seed", "around", width, first_start, last_start
        )
        .toDF("item_id", "span", "seed", *_PATTERN_COLUMNS)
    )


def _build_anchored_patterns(
    hot_patterns_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Expand patterns into equivalent single-window patterns, each keyed by its seed and an anchor word.

    A window with at most ``t`` substitutions must match one of its ``t + 1`` rarest words, so those are the anchors.
    For each anchor, the rarer anchors are masked out, since any match that needs them is found under their own key.
    Windows that differ only in masked words then collapse into one pattern, so common keys have few patterns.
    """
    hot_patterns_df = hot_patterns_df.withColumn("context", xxhash64(*_PATTERN_COLUMNS))
    start = col("first_start")
    anchors = col("anchors")
    word_keys = ["seed", "place", "word"]
    words_df = hot_patterns_df.select(
        "context", "seed", posexplode("item_around").alias(*word_keys[1:])
    ).distinct()
    by_rarity = sort_array(collect_list(struct("count", "place")))["place"].alias(
        "by_rarity"
    )
    rarity_df = (
        lookup(words_df, words_df.groupBy(word_keys).count(), word_keys)
        .groupBy("context")
        .agg(by_rarity)
    )

    def in_window(position: Column) -> Column:
        return (position >= start) & (position < start + col("width"))

    def mask_word(word: Column, position: Column) -> Column:
        is_rarer = array_position(anchors, position).between(1, col("turn"))
        return when(in_window(position) & ~is_rarer, word).otherwise(_BLANK)

    join_key = xxhash64("seed", "anchor", col("item_around")[col("anchor")])
    return (
        lookup(hot_patterns_df, rarity_df, ["context"])
        .withColumn("first_start", explode(sequence("first_start", "last_start")))
        .withColumn(
            "anchors",
            F.slice(F.filter("by_rarity", in_window), 1, config.tolerated() + 1),
        )
        .select("*", posexplode(anchors).alias("turn", "anchor"))
        .withColumns(
            {
                "key": join_key,
                "item_around": transform("item_around", mask_word),
                "last_start": start,
            }
        )
        .select("item_id", *_PATTERN_COLUMNS)
    )


def _max_matched_words() -> Column:
    """Return the maximum number of matching words between a hit and any window of a pattern."""
    starts = sequence("first_start", "last_start")
    width = col("width")
    match_flags = zip_with(
        "around",
        "item_around",
        lambda doc_word, item_word: (doc_word == item_word).cast("bigint"),
    )
    match_bits = aggregate(
        reverse(match_flags), lit(0).cast("bigint"), lambda acc, bit: 2 * acc + bit
    )

    def count_matches(bits: Column, start: Column) -> Column:
        shifted = call_function("shiftright", bits, start.cast("int"))
        return bit_count(call_function("shiftleft", shifted, 64 - width))

    return evaluate_once(
        match_bits,
        lambda bits: array_max(
            transform(starts, lambda start: count_matches(bits, start))
        ),
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the hits verified against a ``pattern``, and the distinct pattern-to-item mapping."""
    items_df = stage(_extract_benchmark_seeds(benchmark, config))
    mask_lengths = items_df.agg(collect_set("span")).first()[0]
    masks = [
        mask
        for mask in (*config.masks, *config.solid_masks)
        if len(mask) in mask_lengths
    ]
    hits_df = _extract_seeds(docs, masks, config.window, _build_bloom_filter(items_df))
    join_keys = array("seed")
    hot_seeds_df = find_heavy_keys(
        items_df.select("seed", *_PATTERN_COLUMNS).distinct(), ["seed"], MANY_CONTEXTS
    )
    if hot_seeds_df is not None:
        hot_patterns_df, other_patterns_df = (
            lookup(items_df, hot_seeds_df, ["seed"], how)
            for how in ("left_semi", "left_anti")
        )
        items_df = stage(
            union_by_name(
                other_patterns_df.select("item_id", *_PATTERN_COLUMNS),
                _build_anchored_patterns(hot_patterns_df, config),
            )
        )
        anchored_keys = transform(
            "around", lambda word, position: xxhash64("seed", position, word)
        )
        hits_df = lookup(hits_df, hot_seeds_df, ["seed"], "left")
        join_keys = when(isnull("shares"), join_keys).otherwise(anchored_keys)
    pattern = xxhash64(*_PATTERN_COLUMNS).alias("pattern")
    verified_df = (
        lookup(
            hits_df.withColumn("key", explode(join_keys)),
            items_df.select(pattern, *_PATTERN_COLUMNS).distinct(),
            ["key"],
        )
        .withColumn("matched_words", _max_matched_words())
        .filter(col("matched_words") >= col("width") - config.tolerated())
        .withColumn("similarity", col("matched_words") / col("width"))
    )
    return verified_df, items_df.select(pattern, "item_id").distinct()


def _best_match_aggregates() -> list[Column]:
    return alias_columns(
        position=F.min("position"),
        matched_words=F.max("matched_words"),
        similarity=F.max("similarity"),
    )


def _find_group_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the best match per document identity and ``group`` (``size`` items sharing a pattern), and each group's items."""
    verified_df, members_df = _find_matches(docs, benchmark, config)
    groups_df = stage(
        members_df.groupBy("pattern").agg(
            *alias_columns(group=bit_xor(xxhash64("item_id")), size=count("*"))
        )
    )
    matches_df = (
        lookup(verified_df, groups_df, ["pattern"])
        .groupBy(*IDENTITY_KEYS, "group", "size")
        .agg(*_best_match_aggregates())
    )
    representatives_df = groups_df.groupBy("group").agg(
        F.min("pattern").alias("pattern")
    )
    return stage(matches_df), stage(
        lookup(members_df, representatives_df, ["pattern"]).select("group", "item_id")
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per overlapping document identity and ``item_id``. Seeding produces no false negatives.

    ``first_word`` is the position of the first verified seed. ``matched_words`` and ``similarity`` are the number
    and fraction of matching words in the best window. Null and empty texts on either side never match.
    Items that share an id, including a null id, are treated as one item.
    """
    matches_df, members_df = _find_group_matches(docs, benchmark, config)
    overlaps_df = (
        lookup(matches_df, members_df, ["group"])
        .groupBy(*IDENTITY_KEYS, "item_id")
        .agg(*_best_match_aggregates())
    )
    return overlaps_df.withColumnRenamed("position", "first_word")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's contamination flag, number of overlapping items and best match scores (zero if no overlap).

    A low ``matched_words`` means that only very short items matched, possibly by chance. Each document's largest
    item group is counted rather than expanded, so a passage shared by all items does not cause a Cartesian product.
    """
    matches_df, members_df = _find_group_matches(docs, benchmark, config)
    largest_group_df = first_per_key(
        matches_df, IDENTITY_KEYS, [desc("size"), "group"]
    ).select(*IDENTITY_KEYS, "group", "size")
    group_pairs_df = lookup(
        matches_df.select(*IDENTITY_KEYS, col("group").alias("other")),
        largest_group_df,
        IDENTITY_KEYS,
    )
    other_items_df = lookup(
        group_pairs_df.filter("other <> group"),
        members_df.withColumnRenamed("group", "other"),
        ["other"],
    )
    extra_items_df = (
        lookup(other_items_df, members_df, ["group", "item_id"], "left_anti")
        .select(*IDENTITY_KEYS, "item_id")
        .distinct()
    )
    combined_df = union_by_name(
        matches_df.drop("size"),
        largest_group_df,
        extra_items_df.withColumn("size", lit(1)),
    )
    metrics_df = combined_df.groupBy(*IDENTITY_KEYS).agg(
        F.sum("size").alias("n_items"), *_best_match_aggregates()
    )
    metric_columns = ["n_items", "similarity", "matched_words"]
    flagged_df = lookup(
        docs.select(*identity_columns()), metrics_df, IDENTITY_KEYS, "left"
    )
    return flagged_df.select(
        "doc_id", isnotnull("n_items").alias("contaminated"), *metric_columns
    ).fillna(0, metric_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that overlap any benchmark item. All documents are kept if the benchmark is empty."""
    return exclude_documents(
        docs,
        stage(
            _find_matches(docs, benchmark, config)[0].select(*IDENTITY_KEYS).distinct()
        ),
    )
