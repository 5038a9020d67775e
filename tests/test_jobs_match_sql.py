"""Check that jobs expressible in SQL return the same rows as their reference queries in DuckDB."""

import pytest

from tests.comparing import assert_matches_sql
from threadtide.plans import (
    keywords,
    texts,
    texts_sql,
)
from threadtide.streaming import comments


def test_lemmatized_comments_match_sql_and_have_unique_ids(spark, forum):
    lemmatized_df = texts.lemmatize_comments(spark, forum)
    assert_matches_sql(lemmatized_df.drop("doc_id"), texts_sql.COMMENT_LEMMAS, forum)
    doc_ids = [row.doc_id for row in lemmatized_df.collect()]
    assert len(set(doc_ids)) == len(doc_ids)
