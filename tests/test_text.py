"""Tests for the text functions and their MLlib pipeline stages, using hand-checked examples."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, StopWordsRemover
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows
from threadtide.functions import text
from threadtide.operators.text.stages import NGramGenerator, WordFilter, WordTokenizer


def _value(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("written", "words"),
    [
        (None, []),
        (" ?!\t", []),
        ("Don't DON’T", ["dont", "don’t"]),
        ("a-b, c_d\r\n(e)", ["ab", "cd", "e"]),
        ("no break zero​width", ["no", "break", "zero​width"]),
        ("ÉCLAIR 🦆 42", ["éclair", "🦆", "42"]),
    ],
)
def test_clean_words_strips_ascii_punctuation_and_splits_on_unicode_whitespace(
    spark, written, words
):
    assert _value(spark, text.clean_words(lit(written).cast("string"))) == words


@pytest.mark.parametrize(
    ("written", "length", "runs"),
    [
        ("", 2, []),
        ("a", 2, []),
        ("a b", 2, ["a b"]),
        ("a b", 3, []),
        ("a b c d", 3, ["a b c", "b c d"]),
    ],
)
def test_ngrams_require_at_least_n_words(spark, written, length, runs):
    assert _value(spark, text.ngrams(text.clean_words(lit(written)), length)) == runs


def test_text_pipeline_can_be_saved_and_loaded(spark, tmp_path):
    texts_df = spark.createDataFrame(
        [("The old owl, a 2nd OWL!",), ("Old owl",), ("the",), (None,)], "text string"
    )
    stages = [
        WordTokenizer(inputCol="text", outputCol="tokens"),
        StopWordsRemover(inputCol="tokens", outputCol="kept", stopWords=["the"]),
        WordFilter(
            inputCol="kept",
            outputCol="words",
            minLength=2,
            lettersOnly=True,
            placeholder="none",
        ),
        NGramGenerator(inputCol="words", outputCol="terms", maxWords=3),
        CountVectorizer(inputCol="terms", outputCol="features", minDF=2),
    ]
    Pipeline(stages=stages).fit(texts_df).save(str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))

    assert sorted(model.stages[-1].vocabulary) == ["none", "old", "old owl", "owl"]
    expected_terms = [
        ["old", "owl", "owl", "old owl", "owl owl", "old owl owl"],
        ["old", "owl", "old owl"],
        ["none"],
        ["none"],
    ]
    assert_same_rows(
        model.transform(texts_df).select("terms"),
        [(terms,) for terms in expected_terms],
    )
