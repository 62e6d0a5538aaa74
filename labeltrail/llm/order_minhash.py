"""Locality-sensitive hashing for edit distance: Order MinHash (Marçais et al., 2019). Uses SQL functions only.

Plain MinHash treats a text as a set, so it ignores reordered or repeated passages. Here each k-mer is
tagged with its occurrence number, so repeats count. Each signature component selects the few smallest
tagged k-mers under its own random permutation, sorts them back into text order, and hashes that tuple.
Two texts match in a component only if those k-mers have the same occurrence numbers and relative order.

The permutations are rotations of a single one: all k-mers are hashed onto a ring, and each component reads
it from a different starting point. Each text is therefore sorted twice, regardless of the number of components.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from labeltrail.functions.rows import alias_columns
from labeltrail.llm.documents import UNSPACED_SCRIPT_RANGES, text_or_empty
from labeltrail.llm.spans import evaluate_once, count_below

# Matches a run of visible characters, or one character of a script that is written without spaces.
WORD_PATTERN = f"(?:[!-\u0dff]++|[^\\x00-\\x20{UNSPACED_SCRIPT_RANGES}])++|[{UNSPACED_SCRIPT_RANGES}]"
CHARACTER_PATTERN = "(?s)."

# A 32-bit hash and a token position are packed into one non-negative bigint, which sorts by hash first.
_POSITION_BITS = 31


@dataclass(frozen=True)
class SketchConfig:
    """Sketch settings: a k-mer is ``k`` consecutive ``token`` matches; each of the ``components`` hashes ``tuple_size`` k-mers."""

    token: str = WORD_PATTERN
    k: int = 2
    tuple_size: int = 2
    components: int = 64

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.components) < 1:
            raise ValueError("k, tuple_size and components must be positive")


def _hash_kmers(tokens: Column, k: int) -> Column:
    """Hash the k-mer starting at each token. Trailing k-mers are truncated so that every token has one."""
    return transform(
        tokens,
        lambda token, i: xxhash64(token, *(get(tokens, i + n) for n in range(1, k))),
    )


def _pack_entry(digest: Column, position: Column) -> Column:
    return shiftleft(shiftrightunsigned(digest, 32), _POSITION_BITS).bitwiseOR(
        position.cast("bigint")
    )


def _unpack_hash(entry: Column) -> Column:
    return shiftright(entry, _POSITION_BITS)


def _unpack_position(entry: Column) -> Column:
    return entry.bitwiseAND(2**_POSITION_BITS - 1)


def _build_hash_ring(by_kmer: Column) -> Column:
    """Rehash entries sorted by k-mer hash with their occurrence numbers, and sort them by the new hash."""

    def mark_run_start(entry: Column, index: Column) -> Column:
        return when(
            ~_unpack_hash(entry).eqNullSafe(_unpack_hash(get(by_kmer, index - 1))),
            index,
        )

    def number_occurrences(run_starts: Column) -> Column:
        def enumerate_run(start: Column, run_index: Column) -> Column:
            return sequence(
                lit(1), coalesce(get(run_starts, run_index + 1), size(by_kmer)) - start
            )

        return flatten(transform(run_starts, enumerate_run))

    def rehash(entry: Column, occurrence: Column) -> Column:
        return _pack_entry(
            xxhash64(_unpack_hash(entry), occurrence), _unpack_position(entry)
        )

    return sort_array(
        zip_with(
            by_kmer,
            evaluate_once(
                array_compact(transform(by_kmer, mark_run_start)), number_occurrences
            ),
            rehash,
        )
    )


def order_minhash(text: Column, config: SketchConfig = SketchConfig()) -> Column:
    """Compute the Order MinHash signature of a text as an array of ``components`` integers.

    Identical texts have identical signatures, as do all texts without tokens, including null and empty ones.
    A text with fewer than ``tuple_size`` tokens uses all of its k-mers in every component.
    """

    def build_signature(kmers: Column, ring: Column) -> Column:
        def hash_component(component_index: Column, start: Column) -> Column:
            ring_indices = (
                (start + n) % greatest(size(ring), lit(1))
                for n in range(config.tuple_size)
            )
            positions = array_distinct(
                array(*(_unpack_position(get(ring, index)) for index in ring_indices))
            )
            ordered_kmers = transform(
                sort_array(positions), lambda position: get(kmers, position.cast("int"))
            )
            return F.hash(component_index, ordered_kmers)

        def compute_component(component_index: Column) -> Column:
            ring_offset = component_index.cast("bigint") * (
                (2**63 - 1) // config.components
            )
            return evaluate_once(
                count_below(ring, ring_offset),
                lambda start: hash_component(component_index, start),
            )

        return transform(
            sequence(lit(0), lit(config.components - 1)), compute_component
        )

    def sketch_kmers(kmers: Column) -> Column:
        return evaluate_once(
            evaluate_once(sort_array(transform(kmers, _pack_entry)), _build_hash_ring),
            lambda ring: build_signature(kmers, ring),
        )

    tokens = regexp_extract_all(coalesce(text, lit("")), lit(config.token), 0)
    return evaluate_once(
        evaluate_once(tokens, lambda token_array: _hash_kmers(token_array, config.k)),
        sketch_kmers,
    )


def signature_similarity(signature: Column | str, other: Column | str) -> Column:
    """Return the fraction of components in which two signatures match, from 0 to 1."""
    matches = F.filter(
        zip_with(signature, other, lambda left, right: left == right),
        lambda is_match: is_match,
    )
    return size(matches) / size(signature)


def signature_to_hex(signature: Column | str) -> Column:
    """Format a signature as a lower-case hex string with eight digits per component."""
    digits = transform(
        signature,
        lambda component: lpad(
            F.hex(component.cast("bigint").bitwiseAND(2**32 - 1)), 8, "0"
        ),
    )
    return lower(array_join(digits, ""))


def fingerprint_documents(
    docs: DataFrame, config: SketchConfig = SketchConfig()
) -> DataFrame:
    """Compute each row's ``signature`` and its length in code points, ``n_chars``, without a shuffle.

    Null texts are treated as empty, long texts are never truncated, and duplicate rows get the same result.
    """
    text = text_or_empty()
    return docs.select(
        "doc_id",
        *alias_columns(
            n_chars=length(text).cast("bigint"), signature=order_minhash(text, config)
        ),
    )
