"""Tests that unpack packed sequences and compare them with the tokenizer's token IDs."""

import os
import random
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from labeltrail.llm.jobs import default_tokenizer
from labeltrail.llm.packing import (
    assemble_sequences,
    find_best_fit_subset,
    pack_documents,
    plan_windows,
)
from labeltrail.llm.tokens import Encoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    rng = random.Random(0)
    fragments = [
        *"  \n\t.,'!1é😀中\u00a0\u2003\u3000\x85\x1c\x7f",
        "it",
        "'s",
        "'ll",
        "The",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5_000)]
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for batch in (texts[:100], texts, [""], [" "]):
        token_ids, offsets = encoder.encode(pa.array(batch))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            chunk.tolist() for chunk in np.split(token_ids, offsets[1:-1])
        ] == expected


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 3), max_size=5),
    st.integers(0, 60),
)
def test_best_fit_subset_matches_brute_force(available, capacity):
    subset = find_best_fit_subset(available, capacity)
    subset_sums = [
        np.dot(list(available), counts)
        for counts in product(
            *(range(max_count + 1) for max_count in available.values())
        )
    ]
    assert subset <= Counter(available)
    assert sum(subset.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


def test_packing_plan_stays_small_for_a_trillion_documents():
    rng = random.Random(1)
    histogram = {length: rng.randrange(2 * 10**9) for length in range(1, 1024)}
    slots, num_windows = plan_windows(histogram, 1024, 8)
    assert len(slots) < 20_000
    assert (
        sum(length * count for length, count in histogram.items())
        > 0.999 * 1024 * num_windows
    )


@pytest.mark.parametrize(("capacity", "max_slack"), [(1024, 8), (128, 0), (128, 128)])
def test_every_token_is_packed_exactly_once(spark, capacity, max_slack):
    rows = [(i, prose(i, i), "site") for i in range(150)] + EDGE_CASE_ROWS[:-1]
    rows += [(200 + i, prose(0, 170), "site") for i in range(300)]
    packed_df = pack_documents(
        with_conflicting_columns(make_documents_df(spark, rows)),
        default_tokenizer(),
        capacity,
        max_slack,
    )
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = Counter()
    actual = Counter()
    sequences = defaultdict(list)
    for doc_id, text, _ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(token_ids), *token) for token in enumerate(token_ids)
        )
    for piece in packed_df.orderBy("offset").collect():
        token_ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.length, piece.offset) == (
            len(token_ids),
            len(sequences[piece.sequence_id]),
        )
        assert max_slack < capacity or piece.start % capacity == 0
        sequences[piece.sequence_id] += token_ids
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(token_ids, piece.start)
        )
    assert actual == expected
    _, *remaining_lengths = sorted(map(len, sequences.values()))
    assert (
        capacity - max_slack <= remaining_lengths[0]
        and remaining_lengths[-1] == capacity
    )
    for row in assemble_sequences(packed_df, capacity, pad_id=7).collect():
        token_ids = sequences[row.sequence_id]
        padding = (
            [] if len(token_ids).bit_count() == 1 else [7] * (capacity - len(token_ids))
        )
        assert np.frombuffer(row.ids, "<u4").tolist() == token_ids + padding
