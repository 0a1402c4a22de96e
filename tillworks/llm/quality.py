"""Quality filters with adaptive thresholds per language and source. No Python runs on executors.

Typical values vary: German has longer words than English, and manuals have more symbols than
novels. Each signal is therefore summarized in a KLL quantile sketch per language and source, and a
document is rejected if it is an outlier within its own group. Unlike fixed percentiles, outlier
fences around the median reject nothing in a clean group, and remain robust when almost half of a
group is low quality.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.documents import (
    ASCII_SPACE,
    row_key,
    split_on,
    text_or_empty,
    anti_join_rejected,
)
from tillworks.operators.joins import lookup
from tillworks.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOL = "[#*$%&|<>]"

# Sketches are exact up to this many values, and have a rank error of about 0.2% beyond that.
SKETCH_SIZE = 2048

# When a quartile equals the median, the distance to this quantile is used as the spread.
TAIL_RANK = 0.95


class QualityRule(NamedTuple):
    """A quality signal defined as the ratio of two counts.

    `min_spread` is a floor on the spread for low-variance groups, so that a single symbol is not an
    outlier when most documents have none. A `two_sided` signal is log-transformed, so that half and
    double the typical value are equally anomalous. `step` is the amount that one occurrence adds
    to the count.
    """

    count: str
    per: str
    min_spread: float
    two_sided: bool = False
    step: int = 1

    def signal(self) -> Column:
        ratio = F.try_divide(self.count, self.per)
        return F.log(ratio) if self.two_sided else ratio

    def accepts(self, fences: Column) -> Column:
        """Check whether the signal is within the outlier fences. The `tail` fence may be null.

        A text may exceed `tail` by twice the maximum standard error of a proportion at its length,
        so that a few occurrences are not an outlier even when no other document has any.
        """
        margin_of_error = F.sqrt(F.try_divide(F.lit(self.step), self.per))
        high = F.least(fences["high"], fences["tail"] + margin_of_error)
        return self.signal().between(fences["low"], high)


RULES = {
    "word_length": QualityRule("word_chars", "n_words", 0.22, two_sided=True),
    "symbols": QualityRule("n_symbols", "n_words", 0.035),
    "capitals": QualityRule("n_capitals", "word_chars", 0.08),
    "duplicate_lines": QualityRule("n_dup_lines", "n_lines", 0.15),
    "repeated_words": QualityRule(
        "n_repeat_words", "n_words", 0.15, step=2 * REPEAT_WINDOW
    ),
}


def measure_quality(docs_df: DataFrame) -> DataFrame:
    """Return each row's `key`, its `group` (language and source), and the counts the rules use.

    Words are delimited by ASCII whitespace. `n_lines` counts non-blank lines, and `n_dup_lines`
    counts those that duplicate an earlier line. `n_repeat_words` counts the words covered by any
    word trigram that occurs more than once in the text. All counts are 0 for null or empty text.
    The result is materialized.
    """
    text = F.col("text")
    non_space_pattern = f"[^{ASCII_SPACE[1:]}"
    tokenized_df = docs_df.select(row_key(), _group_key(), text_or_empty()).withColumns(
        {
            "words": split_on(text, ASCII_SPACE),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(non_space_pattern)
            ),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _n_repeated_words(F.col("windows")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    metrics_df = tokenized_df.withColumn(
        "windows", _sorted_windows(F.col("words"))
    ).select(
        "key",
        "group",
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )
    # Materialize to block predicate pushdown, which would re-sort the n-grams once per word.
    return materialize(metrics_df)


def sketch_signals(metrics_df: DataFrame) -> DataFrame:
    """Build one sketch per rule and `group` over the `n_docs` documents that pass the base rules.

    Sketches from different crawls can be stored and later passed to `fit_thresholds` together.
    """
    sketch_aggs = [
        F.kll_sketch_agg_double(rule.signal(), SKETCH_SIZE).alias(name)
        for name, rule in RULES.items()
    ]
    valid_df = metrics_df.filter(~_fails_base_rules())
    return valid_df.groupBy("group").agg(F.count("*").alias("n_docs"), *sketch_aggs)


def fit_thresholds(
    sketches_df: DataFrame, spread_factor: float = 3.0, min_docs: int = 100
) -> DataFrame:
    """Compute the lower and upper bounds of every signal for each `group`, as `fences`.

    The fences are `spread_factor` times the spread from the median. The spread is twice the
    distance to the nearer quartile, so outliers on the other side cannot inflate it. A group with
    fewer than `min_docs` documents falls back to the merged sketch for its language, or for the
    whole corpus if the language is also too small.

    When most documents have the same value, such as zero duplicate lines, the quartile-based spread
    is zero. An additional fence, `tail`, then derives the spread from the group's `TAIL_RANK`
    quantile. A large number of outliers inflates that quantile, so `high` still applies.
    """
    scopes = {
        "group": F.col("group"),
        "language": F.struct("group.lang"),
        "corpus": F.lit("corpus"),
    }
    scoped_df = sketches_df.withColumns(scopes)
    merge_aggs = [
        F.kll_merge_agg_double(name, SKETCH_SIZE).alias(name) for name in RULES
    ]
    fences = F.struct(*[_compute_outlier_fences(name, spread_factor) for name in RULES])

    def add_fences(groups_df: DataFrame, scope: str) -> DataFrame:
        merged_df = scoped_df.groupBy(scope).agg(
            F.sum("n_docs").alias("n_docs"), *merge_aggs
        )
        eligible_df = (
            merged_df
            if scope == "corpus"
            else merged_df.filter(F.col("n_docs") >= min_docs)
        )
        return lookup(
            groups_df, eligible_df.select(scope, fences.alias(f"{scope}_fences")), scope
        )

    scoped_df = materialize(scoped_df)
    groups_df = reduce(add_fences, scopes, scoped_df.select(*scopes).distinct())
    return groups_df.select(
        "group", F.coalesce(*[f"{scope}_fences" for scope in scopes]).alias("fences")
    )


def evaluate_quality(
    docs_df: DataFrame,
    spread_factor: float = 3.0,
    min_docs: int = 100,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return the `measure_quality` columns plus `base_failed`, `kept` and `broken_rules` (names).

    The base rules reject texts with fewer than 50 words, including null and empty ones, and texts
    in which more than half the words are repeats. A null language or source forms a regular group.
    Every row is evaluated, including duplicates, and the fences are inclusive.

    `earlier` holds `sketch_signals` output from previous crawls. It is merged with the current
    sketches, so that a source whose quality has degraded is still compared with its history.
    """
    metrics_df = measure_quality(docs_df)
    sketches_df = sketch_signals(metrics_df)
    if earlier is not None:
        sketches_df = sketches_df.unionByName(earlier)
    # KLL sketches are non-deterministic, so materialize to give all consumers the same thresholds.
    thresholds_df = materialize(fit_thresholds(sketches_df, spread_factor, min_docs))
    fences = F.col("fences")
    rule_checks = [
        F.when(~rule.accepts(fences[name]), name) for name, rule in RULES.items()
    ]
    failed_rules = F.array_compact(F.array(*rule_checks))
    return lookup(metrics_df, thresholds_df, "group").select(
        *metrics_df.columns,
        _fails_base_rules().alias("base_failed"),
        (~_fails_base_rules() & (F.size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("broken_rules"),
    )


def drop_low_quality(
    docs_df: DataFrame,
    spread_factor: float = 3.0,
    min_docs: int = 100,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns."""
    evaluated_df = evaluate_quality(docs_df, spread_factor, min_docs, earlier)
    rejected_df = evaluated_df.filter(~F.col("kept")).select(
        F.struct("key", "group").alias("key")
    )
    return anti_join_rejected(
        docs_df, materialize(rejected_df.distinct()), F.struct(row_key(), _group_key())
    )


def _group_key() -> Column:
    group_cols = [F.col(name).cast("string").alias(name) for name in ("lang", "source")]
    return F.struct(*group_cols).alias("group")


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)


def _sorted_windows(words: Column) -> Column:
    """Return every word n-gram with its `start`, sorted so that duplicates are adjacent."""
    n_windows = F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    shifted = [F.slice(words, shift + 1, n_windows) for shift in range(REPEAT_WINDOW)]
    starts = F.slice(F.sequence(F.lit(0), n_windows), 1, n_windows)
    return F.sort_array(
        F.arrays_zip(F.arrays_zip(*shifted).alias("words"), starts.alias("start"))
    )


def _n_repeated_words(windows: Column) -> Column:
    def get_word_positions(index: Column) -> Column:
        start = windows[index]["start"]
        return F.sequence(start, start + (REPEAT_WINDOW - 1))

    duplicate_indices = F.filter(
        F.sequence(F.lit(0), F.size(windows)),
        lambda i: F.get(windows, i)["words"] == F.get(windows, i + 1)["words"],
    )
    positions = F.transform(
        duplicate_indices,
        lambda i: F.concat(get_word_positions(i), get_word_positions(i + 1)),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _compute_outlier_fences(name: str, spread_factor: float) -> Column:
    rule = RULES[name]
    q1, median, q3, tail_quantile = [
        F.kll_sketch_get_quantile_double(name, F.lit(rank))
        for rank in (0.25, 0.5, 0.75, TAIL_RANK)
    ]
    raw_spread = 2 * F.least(median - q1, q3 - median)
    spread = F.greatest(raw_spread, F.lit(rule.min_spread))
    tail = F.when(
        (raw_spread == 0) & F.lit(not rule.two_sided),
        median + spread_factor * (tail_quantile - median),
    )
    low = median - spread_factor * spread if rule.two_sided else F.lit(0.0)
    high = median + spread_factor * spread
    return F.struct(low.alias("low"), high.alias("high"), tail.alias("tail")).alias(
        name
    )
