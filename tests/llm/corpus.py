"""Builders for small test corpora. All text, addresses, card numbers and credentials in these tests are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "document text_hash host kept rule_failed measures fingerprint root order copy findings removed is_edited "
    "new_text owner entities blanked term start end length ids score margin parts row seed position label count"
).split()


def prose(seed: int, words: int = 60) -> str:
    """Generate ten-word sentences of random words. Different seeds effectively produce disjoint vocabularies."""
    rng = random.Random(seed)
    random_words = ["".join(rng.choices("aeioulmnrstgk", k=7)) for _ in range(words)]
    return " ".join(
        word + "." * (position % 10 == 0)
        for position, word in enumerate(random_words, 1)
    )


def lowercase_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return WORD_PATTERN.findall((text or "").encode().lower().decode())


def make_documents_df(
    spark: SparkSession, rows: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Build a documents DataFrame from an ID-to-text mapping or ``(doc_id, text[, source])`` tuples."""
    normalised_rows = [
        (*row, "site")[:3]
        for row in (rows.items() if isinstance(rows, Mapping) else rows)
    ]
    records = [
        dict(zip(SCHEMA.names, (*row, row[1] and len(row[1]) or None), strict=True))
        for row in normalised_rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMNS`` to test for column name collisions."""
    return docs_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


EDGE_CASE_ROWS = [
    (901, None, None),
    (902, "", "site"),
    (903, " \t\n\x0b\x0c\r ", "site"),
    (None, prose(904), "site"),
    (None, None, None),
    (905, prose(905), "site"),
    (905, prose(905), "site"),
    (906, prose(906), None),
    (906, prose(907), "other"),
    (908, "\ufeffÉcole ÉCOLE straße 😀 no\u00a0break 中文。 \x00 One", "site"),
    (909, prose(909, 40_000), "site"),
    (910, "x" * 200_000, "site"),
]
