"""Tests for finding, merging and replacing spans against Python's regex and string functions."""

import random
import re

from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, repeat

from labeltrail.llm.spans import find_spans, merge, replace_spans


def test_overlapping_spans_are_merged_and_replaced_once(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aabbc😀\ufeffé\n", k=length))
        for length in [*range(80), 50_000]
    ]
    text_col = col("text")
    spans_col = concat(
        find_spans(text_col, "one", "a+b"),
        find_spans(text_col, "two", "[b😀]+c?", lambda value: F.length(value) > 1),
    )
    replaced_col = replace_spans(
        text_col,
        merge(spans_col),
        lambda span: repeat(lit("_"), span["end"] - span["start"]),
    )
    texts_df = spark.createDataFrame(zip(texts), "text string")
    for text, spans, replaced_text in texts_df.select(
        text_col, spans_col, replaced_col
    ).collect():
        matches = [
            *re.finditer("a+b", text),
            *(match for match in re.finditer("[b😀]+c?", text) if len(match[0]) > 1),
        ]
        assert [(span.start, span.end, span.value) for span in spans] == [
            (*match.span(), match[0]) for match in matches
        ]
        matched_positions = {
            position for match in matches for position in range(*match.span())
        }
        assert replaced_text == "".join(
            "_" if position in matched_positions else character
            for position, character in enumerate(text)
        )
