"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one. Null and empty texts are filtered out in the first stage,
duplicate rows are removed in the second, and empty input produces empty output. All but the last stage preserve
the input columns, regardless of their names. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from labeltrail.llm.host_rules import drop_rejected
from labeltrail.llm.jobs import default_tokenizer, summarise_pieces, read_table
from labeltrail.llm.packing import pack_documents
from labeltrail.llm.secret_ownership import mask_secrets
from labeltrail.llm.simhash import drop_near_duplicates
from labeltrail.llm.spaced_seeds import drop_contaminated
from labeltrail.sources.files import join_path
from labeltrail.sources.scratch import discarding_scratch, new_scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source whose documents mostly fail.

    Null and empty texts are dropped. A null source is never blocked, a metric equal to its threshold passes,
    and duplicate rows get the same result.
    """
    return drop_rejected(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of near duplicates.

    The smallest id is kept (nulls last), with a text hash as the tiebreaker. Null and empty texts form one group.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept. Rows with a null or duplicate id are checked on their own text, so duplicate rows
    get the same result. A benchmark item shorter than a passage matches only where it appears in full.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the document text.

    No rows are dropped, and null and empty texts are unchanged. Overlapping matches are replaced by a single marker.
    If an ``n_chars`` column exists, it is updated to the length of the masked text.
    """
    return mask_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and pack the resulting chunks, including their token ids, into sequences.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields only the end token.
    """
    return summarise_pieces(pack_documents(docs, default_tokenizer()), "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to a new directory under ``target``."""
    output_dir = target or new_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        with discarding_scratch():
            stage_fn(spark, docs, sf_dir).write.parquet(
                join_path(output_dir, stage_name)
            )
        docs = spark.read.parquet(join_path(output_dir, stage_name))
    return docs
