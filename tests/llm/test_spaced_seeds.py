"""Tests for spaced-seed overlap search against a brute-force sliding-window comparison."""

import random
from collections import Counter

from numpy.lib.stride_tricks import sliding_window_view

from labeltrail.llm import spaced_seeds
from labeltrail.llm.spaced_seeds import (
    MatchConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def test_default_tolerance_allows_three_mismatches_in_sixteen_words():
    assert [MatchConfig().tolerance(width) for width in (8, 13, 16)] == [0, 2, 3]


def test_overlaps_match_brute_force_even_with_saturated_filter(spark, monkeypatch):
    rng = random.Random(3)

    def random_words(count):
        return [f"w{rng.randrange(30)}" for _ in range(count)]

    items = [
        random_words(length) for length in (2, 5, 7, 8, 10, 13, 15, 16, 17, 30, 60)
    ]
    items += [
        items[-1][:length] + random_words(suffix_length)
        for length in (9, 13, 20)
        for suffix_length in (0, 3, 3, 8)
    ]
    texts = []
    for _ in range(400):
        noisy_item = [
            word if rng.random() > 0.2 else "other" for word in rng.choice(items)
        ]
        texts.append(
            random_words(rng.choice([0, 20]))
            + noisy_item[rng.choice([0, 0, 2]) :]
            + random_words(rng.choice([0, 20]))
        )
    expected = []
    tolerances = list(map(MatchConfig().tolerance, range(17)))
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            width = min(len(item), 16)
            doc_windows, item_windows = (
                sliding_window_view(words, width)
                for words in ([""] * 16 + text + [""] * 16, item)
            )
            max_matches = int((doc_windows[:, None] == item_windows).sum(axis=2).max())
            if (
                5 * max_matches >= 4 * width
                and max_matches >= width - tolerances[width]
            ):
                expected.append((doc_id, item_id, max_matches / width))
    assert 100 < len({doc_id for doc_id, _, _ in expected}) < 350
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    for address_bits, context_threshold in ((22, 32), (0, 1)):
        monkeypatch.setattr(spaced_seeds, "MANY_CONTEXTS", context_threshold)
        monkeypatch.setattr(spaced_seeds, "MAX_FILTER_ADDRESS_BITS", address_bits)
        overlaps_df = find_overlaps(docs_df, benchmark_df)
        assert_same_rows(
            overlaps_df.select("doc_id", "item_id", "similarity").collect(), expected
        )
    item_counts_df = (
        flag_contaminated(docs_df, benchmark_df)
        .filter("contaminated")
        .select("doc_id", "n_items")
    )
    assert dict(item_counts_df.collect()) == Counter(
        doc_id for doc_id, _, _ in expected
    )


def test_detects_short_items_and_unspaced_scripts(spark):
    short_item = "What is the capital city of Australia?"
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E00 + 45)))
    benchmark_df = make_benchmark_df(
        spark, enumerate([short_item, cjk_text, "Canberra"])
    )
    texts = [
        short_item,
        cjk_text,
        f"前言{cjk_text[:8]}改{cjk_text[9:16]}",
        "in canberra.",
        short_item[5:],
        cjk_text[::2],
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    assert [
        row.matched_words
        for row in sorted(flag_contaminated(docs_df, benchmark_df).collect())
    ] == [7, 16, 15, 1, 0, 0]
    assert sorted(
        row.doc_id
        for row in drop_contaminated(
            docs_df, benchmark_df, MatchConfig(min_words=2)
        ).collect()
    ) == [3, 4, 5]


def test_shared_prefix_across_ten_thousand_items_and_documents_avoids_pairwise_join(
    spark,
):
    def make_shared_prefix_df(id_column, suffix_expr):
        text_expr = f"concat('{prose(1, 13)}', {suffix_expr})"
        return spark.range(10_000).selectExpr(
            f"id AS {id_column}", f"{text_expr} AS text"
        )

    benchmark_df = make_shared_prefix_df("item_id", "' a', id, ' b', id, ' c', id")
    # Even doc_ids contain the full prefix, so they match 13 of every item's 16 words. Odd ones miss the first word.
    docs_df = make_shared_prefix_df("doc_id", "' x y z'").selectExpr(
        "doc_id", "substr(text, 1 + doc_id % 2) AS text"
    )
    assert dict(
        flag_contaminated(docs_df, benchmark_df).groupBy("n_items").count().collect()
    ) == {0: 5_000, 10_000: 5_000}


def test_matching_ignores_case_and_punctuation_and_preserves_edge_case_rows(spark):
    item = f"Straße {prose(1, 25)}"
    contaminated_rows = [
        (1, f"{prose(2)}\n{item}", "a"),
        (2, item.upper().replace(" ", "!! | "), "a"),
        (None, item, None),
    ]
    contaminated_rows += [
        (3, item.replace(" ", "\u00a0"), "a"),
        contaminated_rows[0],
        (906, item, "a"),
    ]
    benchmark_df = make_benchmark_df(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "?!")]
    )
    docs_df = with_conflicting_columns(
        make_documents_df(spark, contaminated_rows + EDGE_CASE_ROWS)
    )
    expected = [(row[0], True, 2, 1.0, 16) for row in contaminated_rows] + [
        (row[0], False, 0, 0.0, 0) for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(flag_contaminated(docs_df, benchmark_df).collect(), expected)
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df).collect(),
        docs_df.collect()[len(contaminated_rows) :],
    )
    assert (
        drop_contaminated(docs_df, make_benchmark_df(spark, [])).count()
        == docs_df.count()
    )
