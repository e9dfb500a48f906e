"""Quality rules with adaptive thresholds per language and source."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.corpus import Corpus
from paysieve.llm.expressions import has_word, indices, let, words
from paysieve.llm.thresholds import compute_inlier_ranges
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import materialize, materialize_as_parquet

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_START_BITS = 32


@dataclass(frozen=True)
class QualityRule:
    """Rejects documents whose ratio of two `COUNT_COLUMNS` is an outlier within their group.

    Attributes:
        unit: the minimum that one occurrence adds to the count. One occurrence is always tolerated, since it would
            be enough to make a short document an outlier.
        two_sided: whether low values are rejected as well as high ones.
    """

    name: str
    count: str
    per: str
    unit: int = 1
    two_sided: bool = False

    def fails(self, low: Column, high: Column) -> Column:
        numerator = F.col(self.count)
        denominator = F.col(self.per)
        return (numerator - self.unit > high * denominator) | (
            F.lit(self.two_sided) & (numerator + self.unit < low * denominator)
        )


QUALITY_RULES = (
    QualityRule("word_length", "word_chars", "n_words", two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words"),
    QualityRule("capitals", "n_capitals", "word_chars"),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines"),
    QualityRule("repeated_words", "n_repeat_words", "n_words", unit=6),
)


@dataclass(frozen=True)
class ThresholdPolicy:
    """Settings for deriving thresholds from a corpus; see the `thresholds` module.

    Attributes:
        by: the grouping columns, from coarsest to finest.
        reach: the distance from a group's median to its thresholds, in multiples of the group's spread. Unlike a
            percentile cutoff, this rejects nothing in a clean group.
        prior_docs: the group size at which a group's own documents carry the same weight as its parent group.
    """

    by: Sequence[str] = ("lang", "source")
    rules: Sequence[QualityRule] = QUALITY_RULES
    reach: float = 3.0
    prior_docs: float = 20

    @property
    def levels(self) -> list[str]:
        return [f"group{depth}" for depth in range(len(self.by) + 1)]


def judge_quality(
    docs: DataFrame,
    policy: ThresholdPolicy = ThresholdPolicy(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add the `COUNT_COLUMNS`, `base_failed`, `failed_rules` and `kept` to every row.

    A document fails the base check if it has fewer than 50 words or more than half of its words are in repeated
    trigrams. The remaining documents feed per-group quantile sketches, and each is then checked against its group's
    thresholds (see `compute_quality_thresholds`).

    Null or empty text has counts of 0 and fails the base check. Long texts are not truncated. Null is a valid group
    key, thresholds are inclusive, and duplicate rows are counted and evaluated individually. Empty input returns no
    rows, and existing columns with the same names as the added ones are overwritten.
    """
    corpus = Corpus.of(docs, id_column, text_column)
    added_columns = [*COUNT_COLUMNS, "base_failed", "failed_rules", "kept"]

    def evaluate_rules() -> DataFrame:
        counts_df = _materialize_counts(corpus, policy)
        group_column = policy.levels[-1]
        bounds_by_rule = F.map_from_entries(
            F.collect_list(F.struct("rule", F.struct("low", "high")))
        )
        thresholds_df = (
            _derive_thresholds(counts_df, policy)
            .groupBy(F.col("group").alias(group_column))
            .agg(bounds_by_rule.alias("thresholds"))
        )
        evaluated_df = lookup_join(
            counts_df, materialize(thresholds_df), [group_column]
        ).withColumn("failed_rules", _failed_rules(policy.rules))
        return evaluated_df.withColumn(
            "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
        ).select("doc", *added_columns)

    return corpus.restore(
        corpus.decided(evaluate_rules), {name: F.col(name) for name in added_columns}
    )


def compute_quality_thresholds(
    docs: DataFrame,
    policy: ThresholdPolicy = ThresholdPolicy(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the `low` and `high` thresholds that `judge_quality` applies, per `group` (a JSON array) and `rule`."""
    return _derive_thresholds(
        _materialize_counts(Corpus.of(docs, id_column, text_column), policy), policy
    )


def compute_text_counts(texts_df: DataFrame) -> DataFrame:
    """Replace the non-null `text` column with the `COUNT_COLUMNS`. Lines that contain no word are ignored.

    Each array has its own projection, so it is evaluated once and can use codegen unless it needs a lambda.
    """
    text = F.col("text")
    tokens = F.col("words")
    lines = F.col("lines")
    tokenized_df = texts_df.withColumns(
        {"words": words(text), "lines": F.filter(F.split(text, "\n"), has_word)}
    )
    tokenized_df = tokenized_df.withColumn("windows", _hashed_windows(tokens))
    count_exprs = {
        "n_words": F.size(tokens),
        "word_chars": F.char_length(F.concat_ws("", tokens)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(
            tokens, _duplicate_hash_starts(F.col("windows"))
        ),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    return tokenized_df.select(
        *texts_df.drop("text").columns,
        *[count_exprs[name].cast("bigint").alias(name) for name in COUNT_COLUMNS],
    )


def _hashed_windows(tokens: Column) -> Column:
    """Return the word trigrams as sorted bigints, with the hash in the high bits and the start index in the low bits."""

    def pack_trigram(start: Column) -> Column:
        return (
            F.shiftleft(
                F.hash(tokens[start], tokens[start + 1], tokens[start + 2]).cast(
                    "bigint"
                ),
                _START_BITS,
            )
            + start
        )

    return F.sort_array(F.transform(indices(F.size(tokens) - 2), pack_trigram))


def _duplicate_hash_starts(trigrams: Column) -> Column:
    """Return the start indices of the `_hashed_windows` that share a hash. Only these can be duplicates."""

    def has_same_hash_as_next(i: Column) -> Column:
        return F.shiftright(trigrams[i].bitwiseXOR(trigrams[i + 1]), _START_BITS) == 0

    match_indices = F.filter(indices(F.size(trigrams) - 1), has_same_hash_as_next)
    candidate_indices = F.array_distinct(
        F.flatten(F.transform(match_indices, lambda i: F.array(i, i + 1)))
    )
    return F.transform(
        candidate_indices,
        lambda i: trigrams[i].bitwiseAND((1 << _START_BITS) - 1).cast("int"),
    )


def _count_repeated_words(tokens: Column, starts: Column) -> Column:
    """Count the words covered by duplicate trigrams among those at `starts`, comparing content rather than hashes."""

    def build_trigram(start: Column) -> Column:
        content = F.concat_ws(" ", tokens[start], tokens[start + 1], tokens[start + 2])
        return F.struct(content.alias("content"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        match_indices = F.filter(
            indices(F.size(trigrams) - 1),
            lambda i: trigrams[i]["content"] == trigrams[i + 1]["content"],
        )
        duplicate_starts = F.flatten(
            F.transform(
                match_indices,
                lambda i: F.array(trigrams[i]["start"], trigrams[i + 1]["start"]),
            )
        )
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(
                        duplicate_starts, lambda start: F.sequence(start, start + 2)
                    )
                )
            )
        )

    return let(F.sort_array(F.transform(starts, build_trigram)), count_covered_words)


def _group_key(corpus: Corpus, group_columns: Sequence[str]) -> Column:
    """Build a non-null join key that cannot collide across grouping levels."""
    return F.to_json(
        F.array(*[corpus.column(name).cast("string") for name in group_columns]).cast(
            "array<string>"
        )
    )


def _materialize_counts(corpus: Corpus, policy: ThresholdPolicy) -> DataFrame:
    """Materialize each `doc` with its group key at every level and its `COUNT_COLUMNS`, then add `base_failed`."""
    group_keys = {
        level: _group_key(corpus, policy.by[:depth])
        for depth, level in enumerate(policy.levels)
    }
    texts_df = corpus.rows.withColumns({**group_keys, "text": corpus.text}).select(
        "doc", *group_keys, "text"
    )
    counts_df = materialize_as_parquet(compute_text_counts(texts_df)).rows
    is_too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return counts_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_too_repetitive
    )


def _derive_thresholds(counts_df: DataFrame, policy: ThresholdPolicy) -> DataFrame:
    def build_metric(rule: QualityRule) -> Column:
        value, step = (
            F.try_divide(numerator, rule.per)
            for numerator in (F.col(rule.count), F.lit(rule.unit))
        )
        return F.struct(
            F.lit(rule.name).alias("rule"), value.alias("value"), step.alias("step")
        )

    metrics_df = counts_df.where("NOT base_failed").select(
        *policy.levels, F.inline(F.array(*map(build_metric, policy.rules)))
    )
    return compute_inlier_ranges(
        metrics_df, policy.levels, policy.reach, policy.prior_docs
    )


def _failed_rules(rules: Sequence[QualityRule]) -> Column:
    def get_name_if_failed(rule: QualityRule) -> Column:
        bounds = F.col("thresholds")[rule.name]
        return F.when(rule.fails(bounds["low"], bounds["high"]), rule.name)

    return F.array_compact(F.array(*map(get_name_if_failed, rules)))
