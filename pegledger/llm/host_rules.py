"""Document-level and host-level quality filters.

A host with mostly low-quality content is dropped entirely, including its documents that pass the
rules. Its failure rate is first shrunk towards a beta prior fitted to all hosts, so that a small
host is not rejected because of a few bad pages.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_samp,
    when,
    xxhash64,
)

from pegledger.llm.runtime import (
    ROW_KEY,
    row_key_join_condition,
    select_with_row_key,
    stage,
)
from pegledger.llm.texts import NON_WHITESPACE_PATTERN

SYMBOL_PATTERN = "[#*$%&|<>]"
TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and their hosts.

    A host's pass rate must be at least `min_relative_pass_rate` times that of a typical host. The
    threshold is relative so that hosts are not rejected just because short texts are the norm.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 30
    min_relative_pass_rate: float = 0.5
    # Lower and upper bounds on the prior's effective sample size, in documents.
    prior_strengths: tuple[float, float] = (2.0, 1000.0)


def compute_text_metrics(df: DataFrame) -> DataFrame:
    """Replace `text` with the `TEXT_METRICS` columns, computed per row without a shuffle.

    `word_chars` counts code points in words. `n_dup_lines` counts non-blank lines that duplicate an
    earlier line. `n_repeat_words` counts words covered by a trigram that occurs more than once.
    """
    other_cols = [name for name in df.columns if name != "text"]
    text = coalesce("text", lit(""))
    tokenized_df = df.select(
        *other_cols,
        regexp_extract_all(text, lit(NON_WHITESPACE_PATTERN), 0).alias("words"),
        F.filter(
            split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
        ).alias("lines"),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("symbols"),
    )
    metric_exprs = (
        size("words"),
        length(concat_ws("", "words")),
        col("symbols"),
        size("lines") - size(array_distinct("lines")),
        _count_repeated_words(col("triples")),
    )
    return (
        tokenized_df.withColumn("hashes", _hash_trigrams(col("words")))
        .withColumn(
            "triples", _candidate_duplicate_trigrams(col("words"), col("hashes"))
        )
        .select(
            *other_cols,
            *(
                expr.cast("long").alias(name)
                for name, expr in zip(TEXT_METRICS, metric_exprs)
            ),
        )
    )


def evaluate_documents(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per document with its `TEXT_METRICS`, host-level results and `kept` flag.

    `base_failed` flags short or repetitive text, and `failed` also flags symbol-heavy text. A
    document is kept unless it failed or `host_rejected` is set, which depends on `host_rate`, the
    smoothed failure rate. `host` may be an expression, such as `try_parse_url(url, 'HOST')`.

    Null or empty text has no words and fails. Documents with a null host are unrelated, so they are
    evaluated on their text alone and their `host_rate` is null. Duplicate rows are each counted.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    host = col(host) if isinstance(host, str) else host
    word_count = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * word_count
    is_symbol_heavy = (
        100 * col("n_symbols") > rules.max_symbols_per_100_words * word_count
    )
    num_salts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    metrics_df = (
        stage(
            compute_text_metrics(select_with_row_key(docs, host.alias("host"), "text"))
        )
        .withColumn("base_failed", (word_count < rules.min_words) | is_repetitive)
        .withColumn("failed", col("base_failed") | is_symbol_heavy)
        .withColumn(
            "part", struct("host", pmod(xxhash64(*ROW_KEY), num_salts).alias("salt"))
        )
    )
    return (
        metrics_df.join(_evaluate_hosts(metrics_df, rules), "part")
        .drop("part")
        .withColumn("kept", ~col("failed") & ~col("host_rejected"))
    )


def drop_low_quality(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that `evaluate_documents` marks as `kept`, unchanged."""
    evaluated_df = evaluate_documents(docs, host, rules)
    rejected_df = stage(evaluated_df.filter("NOT kept").select(*ROW_KEY).distinct())
    return docs.join(
        rejected_df, row_key_join_condition(docs, rejected_df), "left_anti"
    )


def fit_prior(
    hosts: DataFrame, strength_bounds: tuple[float, float]
) -> tuple[float, float]:
    """Fit a beta prior to the per-host `failures` / `documents` rates and return (alpha, beta).

    Uses the method of moments for the beta-binomial model (Kleinman, 1973): the prior's variance is
    the variance of the host rates minus the sampling variance expected for hosts of those sizes.
    """
    failure_rate = col("failures") / col("documents")
    mean, variance, mean_inverse_size = hosts.agg(
        avg(failure_rate), var_samp(failure_rate), avg(1 / col("documents"))
    ).first()
    mean = mean or 0.0
    min_strength, strength = strength_bounds
    if variance and mean_inverse_size < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), strength)
    return mean * strength, (1 - mean) * strength


def _evaluate_hosts(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return host-level results for each salted key `part`. Salting avoids skew on large hosts."""
    host_window = Window.partitionBy("part.host")
    host_totals_df = stage(
        metrics_df.groupBy("part")
        .agg(count("*").alias("documents"), count_if("failed").alias("failures"))
        .select(
            "part",
            *(F.sum(c).over(host_window).alias(c) for c in ("documents", "failures")),
        )
    )
    has_host = isnotnull("part.host")
    hosts = (
        host_totals_df.filter(has_host)
        .select("part.host", "documents", "failures")
        .distinct()
    )
    alpha, beta = fit_prior(hosts, rules.prior_strengths)
    smoothed_rate = F.round(
        (col("failures") + alpha) / (col("documents") + alpha + beta), 9
    )
    is_low_quality = 1 - smoothed_rate < rules.min_relative_pass_rate * beta / (
        alpha + beta
    )
    return host_totals_df.select(
        "part",
        when(has_host, smoothed_rate).alias("host_rate"),
        (has_host & is_low_quality).alias("host_rejected"),
    )


def _hash_trigrams(words: Column) -> Column:
    """Return sorted (hash, position) pairs of word trigrams, packed into longs for fast sorting."""

    def pack(first_word: Column, position: Column) -> Column:
        trigram_hash = F.hash(
            first_word, words[position + 1], words[position + 2]
        ).cast("long")
        return shiftleft(trigram_hash, _POSITION_BITS) + position

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return sort_array(transform(first_words, pack))


def _candidate_duplicate_trigrams(words: Column, hashes: Column) -> Column:
    """Return (words, position) structs for only the trigrams that share a hash, sorted by words."""

    def unpack(packed: Column) -> Column:
        position = pmod(packed, 1 << _POSITION_BITS).cast("int")
        return struct(
            F.slice(words, position + 1, 3).alias("words"), position.alias("position")
        )

    candidates = _adjacent_duplicates(
        hashes, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    return sort_array(transform(candidates, unpack))


def _count_repeated_words(trigrams: Column) -> Column:
    positions = _adjacent_duplicates(trigrams, lambda trigram: trigram["words"])[
        "position"
    ]
    covered_positions = transform(
        positions, lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(flatten(covered_positions)))


def _adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same key as an adjacent element."""

    def is_duplicate(element: Column, index: Column) -> Column:
        prev_key, next_key = (
            key(get(sorted_array, index + offset)) for offset in (-1, 1)
        )
        return (key(element) == prev_key) | (key(element) == next_key)

    return F.filter(sorted_array, is_duplicate)
