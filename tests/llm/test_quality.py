from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import WORD, generate_text
from threadtide.llm import jobs, quality

# Synthetic low-quality texts, one per rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 49),
    "repeated_windows": " ".join([generate_text(2, 20)] * 4),
    "symbols": generate_text(3, 100).replace(" ", "## ", 6),
    "repeated_lines": generate_text(4, 200)
    + "".join(f"\nhome\nmenu\n{generate_text(line, 1)}" for line in range(10, 20)),
    "short_words": " ".join(word[:2] for word in generate_text(5, 100).split()),
    "long_words": " ".join(word * 4 for word in generate_text(6, 100).split()),
    "few_letters": generate_text(7, 60) + " " + " ".join(map(str, range(1000, 1040))),
    "shouting": generate_text(8, 100).upper(),
    "bullet_list": "\n".join(f"• {generate_text(line, 10)}" for line in range(10)),
    "cut_off_lines": "\n".join(f"{generate_text(line, 10)}.." for line in range(10)),
    "broken_encoding": generate_text(9, 100).replace("é", "\ufffd"),
}


def reference_base_metrics(doc_id, text):
    words = WORD.findall(text or "")
    lines = list(filter(WORD.search, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_base_metrics_match_reference(spark, corpus):
    rows = jobs.quality_verdicts(spark, corpus).collect()
    assert_same_rows(
        [row[:7] for row in rows],
        [reference_base_metrics(*doc) for doc in corpora.read(corpus, "documents")],
    )
    assert not any(row.base_failed and row.kept for row in rows)


def test_each_low_quality_text_fails_only_its_own_rule(spark):
    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in quality.RULES]
    docs_df = corpora.frame(
        spark,
        "documents",
        enumerate([*LOW_QUALITY_TEXTS.values(), generate_text(0, 50)]),
    )
    verdicts_df = quality.apply_policy(quality.build_ledger(docs_df)).orderBy("doc_id")
    assert [(row.failed_rules, row.kept) for row in verdicts_df.collect()] == [
        *((name, False) for name in LOW_QUALITY_TEXTS),
        ("", True),
    ]


def test_verdicts_match_labels(spark, sample_corpus):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_corpus}/labels.parquet").to_pylist()
    }
    verdicts = (
        jobs.quality_verdicts(spark, sample_corpus).where("not base_failed").collect()
    )
    assert all(
        row.kept == bool(labels[row.doc_id]) for row in verdicts if row.doc_id in labels
    )


def test_saved_ledger_supports_other_policies_and_ablations_without_source_text(
    spark, sample_corpus, tmp_path
):
    ledger_path = str(tmp_path / "ledger")
    ledger = jobs.quality_verdicts(
        spark, sample_corpus, output_dir=ledger_path
    ).collect()
    lenient_verdicts = jobs.quality_verdicts(
        spark, "nowhere", policy="v1", ledger_path=ledger_path
    ).collect()
    assert all(row.kept != row.base_failed for row in lenient_verdicts)

    rule_masks = {rule.name: 1 << rule.bit for rule in quality.RULES}
    ablations = jobs.quality_rule_ablations(
        spark, "nowhere", ledger_path=ledger_path
    ).collect()
    assert len(ablations) == len(rule_masks) * len(quality.POLICIES)
    for row in ablations:
        rules = set(quality.POLICIES[row.policy].rules)
        retained, retained_if_toggled = (
            {
                doc
                for doc in ledger
                if not any(doc.failure_bits & rule_masks[name] for name in names)
            }
            for names in (rules, rules ^ {row.rule})
        )
        assert (row.kept, row.kept_if_switched, row.decided) == (
            len(retained),
            len(retained_if_toggled),
            len(retained ^ retained_if_toggled),
        )
        assert row.decided_words == sum(
            doc.n_words for doc in retained ^ retained_if_toggled
        )
        assert row.failing == sum(
            bool(doc.failure_bits & rule_masks[row.rule]) for doc in ledger
        )


def test_filter_preserves_columns_without_shuffle_or_python_udf(spark):
    docs_df = corpora.with_conflicting_columns(
        corpora.frame(spark, "documents", corpora.EDGE_CASE_DOCUMENTS)
    )
    filtered_df = quality.filter_by_policy(docs_df)
    assert Counter(row.doc_id for row in filtered_df.collect()) == {
        50: 3,
        None: 1,
        -(2**63): 1,
        2**63 - 1: 1,
    }
    corpora.assert_conflicting_columns_preserved(filtered_df)
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_policy_rejects_unknown_rule():
    with pytest.raises(KeyError):
        assert quality.Policy("v0", ("no_such_rule",)).mask
