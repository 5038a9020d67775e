"""All addresses, numbers and credentials in this module are synthetic test data."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, size

from tests.comparing import assert_same_rows
from tests.llm import corpora
from threadtide.llm import jobs
from threadtide.llm.pii import redaction
from threadtide.llm.pii.examples import generate_synthetic_examples
from threadtide.llm.pii.matches import replace_spans
from threadtide.llm.pii.model import Detector, TrainingConfig, default_detector

REDACTIONS = {
    "\U0001f600 mail jo.doe+x@mail.example.com, \ufeffthanks": "\U0001f600 mail [EMAIL], \ufeffthanks",
    "You can find me as jane [at] example [dot] org most days": "You can find me as [EMAIL] most days",
    "seen at 192.0.2.17 and 2001:db8:85a3::8a2e:370:7334 today": "seen at [IP] and [IP] today",
    "paid with 3782 822463 10005 yesterday": "paid with [CARD] yesterday",
    "my card number is 4111111111111112, I think": "my card number is [CARD], I think",
    "ring +1 (208) 555-1177 4111111111111111 now": "ring [PHONE] [CARD] now",
    "ring +1 (208) 555-1177 198.51.100.223 now": "ring [PHONE] [IP] now",
    "Please call 415-555-0132 or (020) 79460958.": "Please call [PHONE] or [PHONE].",
    "Her SSN is 219099999.": "Her SSN is [SSN].",
    "send it to GB82 WEST 1234 5698 7654 32 please": "send it to [IBAN] please",
    'set token = "0f3a9c1d2e4b5a69788796a5b4c3d2e1f0a1b2c3" first': 'set token = "[SECRET]" first',
    "then password=hunter2024 and go": "then password=[SECRET] and go",
}
NON_PII_TEXTS = [
    "the number 4111111111111112 is large",
    "Your order 4155550132 has shipped.",
    "It happened on 03.04.2021 at 12:30:45, about 123456789 bytes later.",
    "fixed in commit 0f3a9c1d2e4b5a69788796a5b4c3d2e1f0a1b2c3 by hand",
    "pi is 3.14159265358979 or so",
    "Licensed under the Example License, Version 2.0. Note: nothing here; see https://example.org/page",
    "999.1.1.1 is no address",
]


@pytest.fixture(scope="module")
def detector(spark) -> Detector:
    return default_detector(spark)


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 8 <= len(digits) <= 15,
    ),
}
# Without this character the reference regex cannot match, and takes quadratic time to fail.
REQUIRED_CHAR_BY_KIND = {"email": "@", "ip": "."}


def reference_base_spans(text):
    return {
        kind: [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(
                pattern, text if REQUIRED_CHAR_BY_KIND.get(kind, "") in text else ""
            )
            if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
        ]
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
    }


@pytest.fixture
def tangled_corpus(tmp_path):
    rng = random.Random(0)
    parts = [
        *"@.-+_ ()\na0\U0001f600",
        "a@b.c",
        "00",
        "255",
        "256",
        "1.2.3.4",
        "+49 30",
        "4111111111111111",
    ]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(400)]
    texts += [
        "7" * 100_000,
        "1 " * 30_000,
        "a@" + "b." * 30_000,
        "10.0.0.1 x@y.org, " * 3000,
        "0000255.0.00.01",
    ]
    return corpora.write(tmp_path, "documents", enumerate(texts))


@pytest.mark.parametrize(
    "tables", ["sample_corpus", "awkward_corpus", "tangled_corpus", "empty_corpus"]
)
def test_base_spans_match_reference_and_are_all_retained(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    spans_by_digest = {}
    for doc_id, text in corpora.read(data_dir, "documents"):
        base_spans = reference_base_spans(text or "")
        flat_spans = [span for spans in base_spans.values() for span in spans]
        digest = hashlib.sha256(",".join(flat_spans).encode()).hexdigest()
        spans_by_digest[digest] = flat_spans
        expected.append((doc_id, *map(len, base_spans.values()), digest))

    report = jobs.personal_data_report(spark, data_dir).collect()
    assert_same_rows([row[:6] for row in report], expected)
    for row in report:
        base_spans = set(spans_by_digest[row.base_sha256])
        assert [
            span for span in row.spans.split(",") if span in base_spans
        ] == spans_by_digest[row.base_sha256]


def test_redacts_pii_and_preserves_non_pii_text(spark, detector):
    texts = [*REDACTIONS, *NON_PII_TEXTS, *corpora.EDGE_CASE_TEXTS]
    redacted_df = redaction.redact(
        corpora.with_conflicting_columns(
            corpora.frame(spark, "documents", enumerate(texts))
        ),
        detector,
    )
    assert [row.text for row in sorted(redacted_df.collect())] == [
        REDACTIONS.get(text, text) for text in texts
    ]
    corpora.assert_conflicting_columns_preserved(redacted_df)
    plan = redacted_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_accuracy_on_holdout_examples(spark, detector):
    holdout_df = generate_synthetic_examples(
        spark, 2000, first=TrainingConfig.max_texts
    )
    detected_spans = redaction.find_pii_spans(
        col("text"), Detector.from_json(detector.to_json())
    )
    rows = holdout_df.select(size("spans") > 0, detected_spans).collect()
    true_positives = sum(has_pii and bool(spans) for has_pii, spans in rows)
    assert true_positives / sum(has_pii for has_pii, _ in rows) > 0.95

    # Base spans are reported regardless of context, so measure the detector's precision on scored spans only.
    scored_spans = [
        (span.probability, has_pii)
        for has_pii, spans in rows
        for span in spans
        if span.probability
    ]
    probability_sum, num_correct = map(sum, zip(*scored_spans))
    assert num_correct / len(scored_spans) > 0.98 and probability_sum == pytest.approx(
        num_correct, rel=0.03
    )


def test_overlapping_spans_merge_into_one_placeholder(spark):
    spans = [("b", 2, 4), ("a", 1, 6), ("c", 5, 7), ("d", 7, 8), ("e", 1, 2)]
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    df = spark.createDataFrame([("0123456789", spans)], schema)
    assert df.select(replace_spans(col("text"), col("spans"))).first()[0] == "0[A][D]89"
