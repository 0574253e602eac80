"""Document quality rules and host-level quality filtering.

A host that mostly serves low-quality documents also serves some that no rule catches. Its failure
rate is shrunk towards the mean of all hosts, so a small host is not rejected over a few failures.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.selection import digest, anti_join_keys
from tillwise.llm.tasks import to_utf8, with_computed
from tillwise.llm.words import hash_ngrams, hash_words
from tillwise.operators.joins import splittable_join
from tillwise.sources.workspace import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# ASCII whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_SIGNALS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
    "n_repeat_words long"
)
# Bounds on the prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 4.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Document thresholds, and the minimum host pass rate relative to the mean across hosts."""

    min_words: int = 10
    max_repeat_words_pct: int = 20
    max_symbols_per_100_words: int = 30
    max_dup_lines_pct: int = 50
    min_host_pass_ratio: float = 0.5


class BetaPrior(NamedTuple):
    """Beta prior on host failure rates, with its strength as a pseudo-count of documents."""

    mean: float
    strength: float


def _count_repeated_words(word_hashes: np.ndarray) -> int:
    ngrams = hash_ngrams(word_hashes, REPEAT_WINDOW)
    sorted_ngrams = np.sort(ngrams)
    repeated = sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
    if not len(repeated):
        return 0
    starts = np.flatnonzero(
        repeated.take(repeated.searchsorted(ngrams), mode="clip") == ngrams
    )
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


def _compute_signals(text: bytes) -> tuple[int, ...]:
    words = hash_words(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    chars = text.translate(None, _NON_WORD_BYTES)
    n_symbols = len(chars) - len(chars.translate(None, SYMBOLS))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len(chars),
        n_symbols,
        len(lines),
        n_dup_lines,
        _count_repeated_words(words),
    )


def domain_of(url: str) -> Column:
    """Extract a URL's lowercase hostname without ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def apply_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add or replace the full-text quality signals, ``base_failed`` and ``rule_failed``.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by repeated 5-grams. The base rules
    reject short or repetitive texts, including null and empty ones. ``rule_failed`` also flags
    texts with too many symbols or duplicate lines.
    """
    n_words = F.col("n_words")
    n_lines = F.col("n_lines")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_words_pct * n_words
    excess_symbols = (
        100 * F.col("n_symbols") > rules.max_symbols_per_100_words * n_words
    )
    excess_dup_lines = 100 * F.col("n_dup_lines") > rules.max_dup_lines_pct * n_lines
    base_failed = (n_words < rules.min_words) | is_repetitive
    signals_df = with_computed(docs, _compute_signals, [to_utf8(text)], _SIGNALS_SCHEMA)
    return signals_df.withColumns(
        {
            "base_failed": base_failed,
            "rule_failed": base_failed | excess_symbols | excess_dup_lines,
        }
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta prior to ``host_failures / host_docs`` using the method of moments.

    Sampling variance is subtracted. If no variance remains, the maximum prior strength is used.
    """
    rate = F.col("host_failures") / F.col("host_docs")
    inv_count = 1 / F.col("host_docs")
    mean, variance, mean_inv_count = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(inv_count)
    ).first()
    if not variance or mean_inv_count == 1:
        return BetaPrior(mean or 0.0, _STRONGEST_PRIOR)
    correlation = (variance / (mean * (1 - mean)) - mean_inv_count) / (
        1 - mean_inv_count
    )
    strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
    return BetaPrior(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))


def evaluate_hosts(
    checked_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return counts, the smoothed failure rate and ``host_rejected`` for each non-null ``host``."""
    counts = F.count("*").alias("host_docs"), F.count_if("rule_failed").alias(
        "host_failures"
    )
    hosts = materialize(checked_df.dropna(subset="host").groupBy("host").agg(*counts))
    mean, strength = fit_prior(hosts)
    smoothed_rate = (F.col("host_failures") + mean * strength) / (
        F.col("host_docs") + strength
    )
    is_rejected = 1 - smoothed_rate < rules.min_host_pass_ratio * (1 - mean)
    return hosts.withColumns(
        {"host_failure_rate": smoothed_rate, "host_rejected": is_rejected}
    )


def evaluate_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    key: Column | str = "doc_id",
    text: str = "text",
    host: Column | str = "source",
) -> DataFrame:
    """Return each row's key, ``host``, ``apply_rules`` results, host evaluation and ``kept`` flag.

    A document is kept if it passes every rule and its host is not rejected. If its host is null,
    only the rules apply. Rows with null or duplicate keys are evaluated and counted like any
    other, and other columns are ignored. Texts are read once and never shuffled.
    """
    selected_df = docs.select(key, host, text)
    renamed_df = selected_df.toDF(selected_df.columns[0], "host", "text")
    checked_df = materialize(apply_rules(renamed_df, rules).drop("text"))
    evaluated_df = splittable_join(
        checked_df, evaluate_hosts(checked_df, rules), ["host"], "left"
    )
    is_kept = ~F.col("rule_failed") & ~F.col("host_rejected")
    return evaluated_df.fillna({"host_rejected": False}).withColumn("kept", is_kept)


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    host: Column | str = "source",
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` would keep, unchanged.

    The rules are evaluated twice, which is cheaper than joining the results back to the texts.
    """
    wrapped_df = docs.select(F.struct("*"), host, text).toDF("row", "host", "text")
    checked_df = apply_rules(wrapped_df, rules)
    rejected_hosts = (
        evaluate_hosts(checked_df, rules).filter("host_rejected").select(digest("host"))
    )
    return anti_join_keys(
        checked_df.filter("NOT rule_failed"), digest("host"), rejected_hosts
    ).select("row.*")
