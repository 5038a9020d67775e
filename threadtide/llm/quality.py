"""Heuristic text quality rules, with results recorded in a ledger of failure bitmasks.

Text metrics are computed once, and each failed rule sets one bit. A policy is a mask over those
bits, so changing the policy or running rule ablations never rescans the text. Rules are evaluated
per row with built-in expressions and need no shuffle.
"""

import operator
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    col,
    concat_ws,
    count,
    flatten,
    get,
    getbit,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from threadtide.functions.arrays import with_optimizer_barrier, bind_once
from threadtide.llm.common.documents import WORD_PATTERN, string_or_empty

NGRAM_SIZE = 3
SYMBOL = r"[#*$%&|<>]"
CAPITAL_RUN = r"\p{Lu}{2,}"
LETTER = r"\p{L}"
# The Unicode replacement character and non-whitespace control characters.
INVALID_CHARACTER = r"[\ufffd\x00-\x08\x0E-\x1F]"
BULLET_START = r"^\s*[-*•‣◦]"
ELLIPSIS_END = r"(\.\.\.|…)\s*$"
LINE_END_CHARS = 8


@dataclass(frozen=True)
class Rule:
    """A text quality rule.

    Persisted ledgers depend on `bit`: assign a new bit when a rule changes, and never reuse one.
    """

    bit: int
    name: str
    fails: Callable[[Column], Column]


RULES = (
    Rule(0, "too_few_words", lambda m: m.n_words < 50),
    Rule(1, "repeated_windows", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
    Rule(2, "symbols", lambda m: 100 * m.n_symbols > 10 * m.n_words),
    Rule(3, "repeated_lines", lambda m: 100 * m.n_dup_lines > 50 * m.n_lines),
    Rule(4, "short_words", lambda m: m.word_chars < 3 * m.n_words),
    Rule(5, "long_words", lambda m: m.word_chars > 12 * m.n_words),
    Rule(6, "few_letters", lambda m: 100 * m.n_letter_words < 70 * m.n_words),
    Rule(7, "shouting", lambda m: 100 * m.n_capital_runs > 25 * m.n_words),
    Rule(
        8,
        "bullet_list",
        lambda m: 100 * m.n_bullet_lines > 90 * greatest(m.n_lines, lit(5)),
    ),
    Rule(
        9,
        "cut_off_lines",
        lambda m: 100 * m.n_ellipsis_lines > 30 * greatest(m.n_lines, lit(10)),
    ),
    Rule(10, "broken_encoding", lambda m: 100 * m.n_broken_chars > m.word_chars),
)


@dataclass(frozen=True)
class Policy:
    """A versioned rule set that rejects documents failing any of its `rules`."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bit_by_name = {rule.name: rule.bit for rule in RULES}
        return sum({1 << bit_by_name[name] for name in self.rules})

    def extended(self, version: str, *rules: str) -> "Policy":
        return Policy(version, self.rules + rules)

    def rejects(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask) != 0


BASE_POLICY = Policy("v1", ("too_few_words", "repeated_windows"))
WORD_POLICY = BASE_POLICY.extended(
    "v2", "symbols", "short_words", "long_words", "few_letters", "shouting"
)
CURRENT_POLICY = WORD_POLICY.extended(
    "v3", "repeated_lines", "bullet_list", "cut_off_lines", "broken_encoding"
)
POLICIES = {
    policy.version: policy for policy in (BASE_POLICY, WORD_POLICY, CURRENT_POLICY)
}


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. N-grams are sorted so that duplicates are adjacent."""

    def build_ngram(first_word: Column, start: Column) -> Column:
        text = concat_ws(
            " ", first_word, *(words[start + offset] for offset in range(1, NGRAM_SIZE))
        )
        return struct(text.alias("text"), start.alias("start"))

    def find_repeated_positions(ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram.text == get(ngrams, index - 1).text) | (
                ngram.text == get(ngrams, index + 1).text
            )

        starts = F.filter(ngrams, has_duplicate)["start"]
        return array_distinct(
            flatten(
                transform(starts, lambda start: sequence(start, start + NGRAM_SIZE - 1))
            )
        )

    first_words = F.slice(words, 1, greatest(size(words) - NGRAM_SIZE + 1, lit(0)))
    return size(
        bind_once(
            sort_array(transform(first_words, build_ngram)), find_repeated_positions
        )
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of count metrics for the full `text`. Lines without any words are not counted."""

    def count_matching(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, predicate))

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": size(lines),
            "n_letter_words": count_matching(words, lambda word: word.rlike(LETTER)),
            "n_capital_runs": regexp_count(text, lit(CAPITAL_RUN)),
            "n_bullet_lines": count_matching(
                lines, lambda line: line.rlike(BULLET_START)
            ),
            "n_ellipsis_lines": count_matching(
                lines, lambda line: right(line, lit(LINE_END_CHARS)).rlike(ELLIPSIS_END)
            ),
            "n_broken_chars": regexp_count(text, lit(INVALID_CHARACTER)),
        }
        return struct(
            *(metric.cast("bigint").alias(name) for name, metric in metrics.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        all_words,
        lambda words: bind_once(all_lines, lambda lines: build_metrics(words, lines)),
    )


def _evaluate_rules(docs: DataFrame, passthrough_column: Column | str) -> DataFrame:
    metrics_df = docs.select(
        passthrough_column,
        with_optimizer_barrier(compute_text_metrics(string_or_empty("text"))).alias(
            "measured"
        ),
    )
    rule_bits = (
        shiftleft(rule.fails(col("measured")).cast("bigint"), rule.bit)
        for rule in RULES
    )
    return metrics_df.withColumn("failure_bits", reduce(operator.add, rule_bits))


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the `compute_text_metrics` fields and `failure_bits` for every row, including duplicates.

    A null text is treated as empty: all counts are 0, and it fails `too_few_words`. Other
    columns are ignored.
    """
    return _evaluate_rules(docs, "doc_id").select(
        "doc_id", "measured.*", "failure_bits"
    )


def apply_policy(ledger_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the columns `kept`, `policy` (its version) and `failed_rules` (the policy's rules that the row fails)."""
    bits = col("failure_bits")
    failed_rules = (
        when(getbit(bits, lit(rule.bit)) == 1, rule.name)
        for rule in RULES
        if rule.name in policy.rules
    )
    return ledger_df.withColumns(
        {
            "kept": ~policy.rejects(bits),
            "policy": lit(policy.version),
            "failed_rules": concat_ws(",", *failed_rules),
        }
    )


def filter_by_policy(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows of `docs` that pass `policy`, preserving all columns."""
    evaluated_df = _evaluate_rules(docs, struct("*").alias("row"))
    return evaluated_df.where(~policy.rejects(col("failure_bits"))).select("row.*")


def compute_rule_ablations(
    ledger_df: DataFrame, policies: Iterable[Policy] = POLICIES.values()
) -> DataFrame:
    """Compute the effect of disabling each rule, or enabling it if the policy does not include it.

    Returns one row per policy and rule, with these metrics:
        failing: Number of documents that fail the rule.
        decided, decided_words: Document and word counts for those that fail no other rule in the policy.
        kept, kept_if_switched: Number of documents that pass the policy before and after toggling the rule.
        always_with: Failure bits shared by all failing documents, which reveal rules that imply others.

    The ledger is pre-aggregated to one row per distinct bitmask. An empty ledger returns no rows.
    """
    bits = col("failure_bits")
    bitmask_counts_df = ledger_df.groupBy(bits).agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule.name).alias("rule"),
            lit(policy.mask).cast("bigint").alias("mask"),
            lit(1 << rule.bit).cast("bigint").alias("bit"),
        )
        for policy in policies
        for rule in RULES
    ]
    mask, bit = col("mask"), col("bit")
    fails_rule = bits.bitwiseAND(bit) != 0
    passes_policy = bits.bitwiseAND(mask) == 0
    passes_if_toggled = bits.bitwiseAND(mask.bitwiseXOR(bit)) == 0

    def sum_if(condition: Column, column: str = "documents") -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        bitmask_counts_df.select("*", inline(array(*ablations)))
        .groupBy("policy", "rule", (mask.bitwiseAND(bit) != 0).alias("in_policy"))
        .agg(
            sum_if(fails_rule).alias("failing"),
            sum_if(passes_policy != passes_if_toggled).alias("decided"),
            sum_if(passes_policy != passes_if_toggled, "words").alias("decided_words"),
            sum_if(passes_policy).alias("kept"),
            sum_if(passes_if_toggled).alias("kept_if_switched"),
            bit_and(when(fails_rule, bits)).alias("always_with"),
        )
    )
