"""Rule-based quality filtering of documents and the hosts that publish them.

If most of a host's documents fail the rules, the whole host is blocked. Each host's failure rate is shrunk
towards the corpus-wide rate with an empirical beta prior, so a few bad pages don't get a small host blocked.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    sqrt,
    struct,
)

from labeltrail.functions.rows import alias_columns
from labeltrail.llm.words import (
    TokenizedTexts,
    map_texts,
    to_byte_buffer,
    split_words,
    to_struct_array,
)
from labeltrail.operators.joins import lookup
from labeltrail.sources.scratch import stage

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
METRIC_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Minimum and maximum prior strength, in pseudo-documents, regardless of the variance between hosts.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    To be blocked, a host must exceed ``max_host_failure_rate`` by ``host_deviations`` standard deviations.
    """

    min_words: int = 20
    max_repeat_word_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5
    host_deviations: float = 1.645


class BetaPrior(NamedTuple):
    """A beta prior over failure rates, parameterised by its mean and its strength in pseudo-documents."""

    mean: float
    strength: float


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    text_index = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    line_counts = np.bincount(text_index, minlength=len(texts))
    return line_counts, line_counts - np.bincount(
        np.unique(text_index << 32 | line_ids) >> 32, minlength=len(texts)
    )


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words inside a window that repeats within its text. Windows are compared exactly."""
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    starts = words.window_starts(REPEAT_WINDOW)
    columns = [
        words.text_index[starts].astype(np.int32),
        *(word_ids[starts + offset] for offset in range(REPEAT_WINDOW)),
    ]
    buffers = [None, pa.py_buffer(np.column_stack(columns).ravel())]
    windows = pa.Array.from_buffers(pa.binary(4 * len(columns)), len(starts), buffers)
    window_ids = windows.dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    mask = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    data, offsets = to_byte_buffer(texts)
    n_lines, n_dup_lines = _count_lines(texts)
    return to_struct_array(
        n_words=words.counts,
        word_chars=np.bincount(
            words.text_index, pc.utf8_length(words.values), len(texts)
        ).astype(np.int64),
        n_symbols=np.diff(
            np.searchsorted(
                np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data]), offsets
            )
        ),
        n_dup_lines=n_dup_lines,
        n_repeat_words=np.bincount(
            words.text_index[_in_repeated_window(words)], minlength=len(texts)
        ),
        n_lines=n_lines,
    )


def _text_metrics_column() -> Column:
    return map_texts(
        _compute_text_metrics,
        ", ".join(f"{name} bigint" for name in (*METRIC_NAMES, "n_lines")),
    )


def _fails_base_rules(metrics: Column, rules: QualityRules) -> Column:
    is_repetitive = (
        100 * metrics["n_repeat_words"]
        > rules.max_repeat_word_percent * metrics["n_words"]
    )
    return (metrics["n_words"] < rules.min_words) | is_repetitive


def _fails_any_rule(metrics: Column, rules: QualityRules) -> Column:
    return (
        _fails_base_rules(metrics, rules)
        | (
            100 * metrics["n_symbols"]
            > rules.max_symbols_per_100_words * metrics["n_words"]
        )
        | (
            100 * metrics["n_dup_lines"]
            > rules.max_dup_line_percent * metrics["n_lines"]
        )
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit the prior to per-host ``failures`` and ``documents`` by the weighted method of moments (Kleinman, 1973)."""
    doc_count = col("documents").cast("double")
    failure_count = col("failures").cast("double")
    aggregates = (
        count("*"),
        F.sum(doc_count),
        F.sum(failure_count),
        F.sum(failure_count * failure_count / doc_count),
        F.sum(doc_count * doc_count),
    )
    n_hosts, total_docs, total_failures, weighted_squared_rates, squared_doc_counts = (
        host_counts.agg(*aggregates).first()
    )
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if not n_hosts:
        return BetaPrior(0.0, max_strength)
    mean = total_failures / total_docs
    bernoulli_variance = mean * (1 - mean)
    excess_dispersion = (
        weighted_squared_rates
        - mean * total_failures
        - bernoulli_variance * (n_hosts - 1)
    )
    max_excess_dispersion = bernoulli_variance * (
        total_docs - squared_doc_counts / total_docs - (n_hosts - 1)
    )
    if excess_dispersion <= 0 or max_excess_dispersion <= 0:
        return BetaPrior(mean, max_strength)
    return BetaPrior(
        mean,
        min(
            max(max_excess_dispersion / excess_dispersion - 1, min_strength),
            max_strength,
        ),
    )


def evaluate_hosts(
    rule_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``rule_failed`` flags by ``host`` into counts, a posterior failure rate and a blocked flag.

    A host is blocked when the lower credible bound of its rate exceeds both the threshold and the corpus-wide rate.
    """
    aggregates = alias_columns(documents=count("*"), failures=count_if("rule_failed"))
    host_counts = stage(
        rule_results.filter(isnotnull("host")).groupBy("host").agg(*aggregates)
    )
    prior = fit_prior(host_counts)
    posterior_strength = col("documents") + prior.strength
    rate = (col("failures") + prior.mean * prior.strength) / posterior_strength
    lower_bound = rate - rules.host_deviations * sqrt(
        greatest(rate * (1 - rate), lit(0.0)) / (posterior_strength + 1)
    )
    is_blocked = lower_bound > max(rules.max_host_failure_rate, prior.mean)
    return host_counts.select(
        "*", *alias_columns(host_failure_rate=rate, host_blocked=is_blocked)
    )


def evaluate_documents(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's metrics, host status and ``kept`` flag (it passes all rules and its host is not blocked).

    ``base_failed`` means too few words or too many repeated words, so it is true for null and empty texts.
    Duplicate rows each count towards their host. A null host has no failure rate and is never blocked. A
    metric exactly at its threshold passes.
    """
    metrics = col("measures")
    doc_metrics = stage(
        docs.select(
            "doc_id",
            *alias_columns(host=col(host_col), measures=_text_metrics_column()),
        ).select(
            "doc_id",
            "host",
            "measures.*",
            *alias_columns(
                base_failed=_fails_base_rules(metrics, rules),
                rule_failed=_fails_any_rule(metrics, rules),
            ),
        )
    )
    host_status = evaluate_hosts(doc_metrics, rules).drop("documents", "failures")
    evaluated = lookup(doc_metrics, host_status, ["host"], "left").fillna(
        {"host_blocked": False}
    )
    return evaluated.withColumn("kept", ~col("rule_failed") & ~col("host_blocked"))


def drop_rejected(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that ``evaluate_documents`` keeps. Metrics are computed twice to avoid shuffling texts."""
    rule_results = docs.select(
        *alias_columns(
            document=struct("*"),
            host=col(host_col),
            rule_failed=_fails_any_rule(_text_metrics_column(), rules),
        )
    )
    blocked_hosts = stage(
        evaluate_hosts(rule_results, rules).filter("host_blocked").select("host")
    )
    return lookup(
        rule_results.filter(~col("rule_failed")), blocked_hosts, ["host"], "left_anti"
    ).select("document.*")
