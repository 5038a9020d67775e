"""Forum archive and word list inputs, and the base DataFrames that jobs build on."""

import math
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from threadtide import storage
from threadtide.functions.times import WeekAxis
from threadtide.operators.forum import posts
from threadtide.operators.text import terms, tokens
from threadtide.operators.text.tokens import TokenRule
from threadtide.operators.text.vocabulary import MIN_TOTAL
from threadtide.operators.text.word_lists import WordList
from threadtide.operators.timeseries import series
from threadtide.scaling.checkpoints import Stored, store
from threadtide.scaling.limits import MAX_PARTITIONS, TEXT_BYTES_PER_TASK
from threadtide.sources import csv_files, exports, tables


@dataclass
class Corpus:
    """Options accepted as extra keyword arguments by every job that reads the archive.

    start_year, weeks: first year of posts to include and length of each term series, for weekly jobs
        that have no `first_year` parameter of their own
    min_total: minimum occurrences for a term to be considered frequent and get a time series
    terms: explicit terms to use instead of the frequent terms in time series jobs
    comments_path, submissions_path: nested directories to read instead of the tables in `data_dir`
    file_format: "parquet", or "csv" for exports with a header and quoted multi-line values
    stop_words_path, watch_terms_path: files with one entry per line that override the corresponding tables
    sample_fraction, sample_seed: fraction and seed for deterministic sampling of the posts
    """

    spark: SparkSession
    data_dir: str
    _: KW_ONLY
    start_year: int = 2013
    weeks: int = 574
    min_total: int = MIN_TOTAL
    terms: Sequence[str] | str | None = None
    comments_path: str | None = None
    submissions_path: str | None = None
    file_format: str = "parquet"
    stop_words_path: str | None = None
    watch_terms_path: str | None = None
    sample_fraction: float = 1.0
    sample_seed: int = 1

    def __post_init__(self):
        if self.file_format not in ("parquet", "csv"):
            raise ValueError(
                f"file_format must be 'parquet' or 'csv', not {self.file_format!r}"
            )

    @property
    def axis(self) -> WeekAxis:
        return WeekAxis.since(self.start_year, self.weeks)

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    def path(self, post_type: str) -> str:
        override_path = (
            self.comments_path if post_type == "comments" else self.submissions_path
        )
        return str(
            override_path or tables.table_path(self.data_dir, f"forum_{post_type}")
        )

    def _sampled(self, df: DataFrame, post_type: str) -> DataFrame:
        if self.file_format == "csv":
            return posts.sample(
                df,
                [monotonically_increasing_id()],
                self.sample_fraction,
                self.sample_seed,
            )
        sample_keys = [
            tables.relative_file_path(self.spark, self.path(post_type)),
            "_metadata.row_index",
        ]
        return posts.sample(df, sample_keys, self.sample_fraction, self.sample_seed)

    def _archive(self, post_type: str) -> DataFrame:
        source = exports if self.file_format == "csv" else tables
        return self._sampled(
            source.read_archive(self.spark, self.path(post_type), post_type), post_type
        )

    def as_found(self, post_type: str) -> DataFrame:
        """Read posts using the source files' own schema."""
        read_fn = (
            csv_files.read_by_header
            if self.file_format == "csv"
            else tables.read_parquet
        )
        return self._sampled(read_fn(self.spark, self.path(post_type)), post_type)

    def arriving_comments(self, files_per_batch: int | None) -> DataFrame:
        """Return `comments` as a streaming DataFrame."""
        if self.file_format != "parquet":
            raise ValueError("streams read only Parquet files")
        stream_df = tables.stream_table(
            self.spark, self.path("comments"), "forum_comments", files_per_batch
        )
        return self._sampled(stream_df, "comments")

    @cached_property
    def comments(self) -> DataFrame:
        return self._archive("comments")

    @cached_property
    def submissions(self) -> DataFrame:
        return self._archive("submissions")

    @property
    def stop_lists(self) -> DataFrame:
        """Stop words as (word, list_name). A stop word file is a single list, with its path as the name."""
        if self.stop_words_path is None:
            return self.table("stop_words")
        path = str(self.stop_words_path)
        return tables.read_word_file(self.spark, path).withColumn(
            "list_name", lit(path)
        )

    @cached_property
    def stop_words(self) -> WordList:
        return WordList(self.stop_lists.select("word"))

    @cached_property
    def watched(self) -> WordList:
        path = self.watch_terms_path
        return WordList(
            self.table("watch_terms")
            if path is None
            else tables.read_word_file(self.spark, str(path))
        )

    @cached_property
    def all_posts(self) -> DataFrame:
        """The union of comments and submissions, with no date filter."""
        return posts.union_posts(self.comments, self.submissions)

    @cached_property
    def all_texts(self) -> DataFrame:
        """One row per body, selftext or title, with no date filter."""
        return posts.unpivot_texts(self.comments, self.submissions)

    @cached_property
    def posts(self) -> DataFrame:
        """Posts from `start_year` onward, with a `week` column."""
        return posts.filter_to_axis(self.all_posts, self.axis)

    @property
    def bodies(self) -> DataFrame:
        """Non-null comment bodies as (id, text)."""
        return self.comments.where(col("body").isNotNull()).select(
            "id", col("body").alias("text")
        )

    def spread(self, df: DataFrame, post_type: str = "comments") -> DataFrame:
        """Repartition `df` if `post_type` has too few input files to use all cores."""
        return tables.spread(
            df, self.path(post_type), splittable=self.file_format == "parquet"
        )

    def tokenize(
        self,
        texts_df: DataFrame,
        rule: TokenRule = tokens.ALL_WORDS,
        post_type: str = "comments",
        *,
        tasks: int = 1,
    ) -> DataFrame:
        """Tokenize `texts_df` across all cores. `post_type` identifies the files most of its rows come from."""
        return tokens.tokenize(
            self.spread(texts_df, post_type), self.stop_words, rule, tasks=tasks
        )

    def titled_submissions(self, year: int | None = None) -> DataFrame:
        """Return submissions with a non-null title, optionally filtered to `year`."""
        titled_df = self.submissions.where(col("title").isNotNull())
        return (
            titled_df
            if year is None
            else titled_df.where(
                WeekAxis.of_years(year, year).covers(col("created_utc"))
            )
        )

    def titles(self, rule: TokenRule, year: int | None = None) -> Stored:
        """Return tokenized titles as (id, title, words), deduplicated by submission id."""
        deduped_df = posts.deduplicate_titles(self.titled_submissions(year)).withColumn(
            "text", col("title")
        )
        titles_df = self.tokenize(deduped_df, rule, "submissions").select(
            "id", "title", "words"
        )
        # Seeded models sample rows by position, so sort to keep their results reproducible.
        return store(titles_df.sortWithinPartitions("id"))

    def lemmatized_bodies(self) -> DataFrame:
        """Return the lemmatized alphabetic words of each non-null comment body as (id, words)."""
        tokenized_df = self.tokenize(self.bodies, tokens.ALPHABETIC_WORDS).select(
            "id", "words"
        )
        return tokens.lemmatize(tokenized_df, self.table("lemmas"))

    @cached_property
    def tokenized_posts(self) -> DataFrame:
        return self.tokenize(self.posts, tasks=self.term_tasks)

    @cached_property
    def term_tasks(self) -> int:
        """Task count for term processing, scaled by archive size to limit the terms per task."""
        size_bytes = sum(
            storage.total_bytes(self.spark, self.path(post_type))
            for post_type in ("comments", "submissions")
        )
        return min(
            math.ceil(size_bytes / TEXT_BYTES_PER_TASK.of(self.spark)), MAX_PARTITIONS
        )

    @property
    def series_tasks(self) -> int:
        """Task count for `frequent_series`. An explicit term list is small regardless of archive size."""
        return self.term_tasks if self.terms is None else 1

    def weekly_counts(self, *, min_total: int = 1, min_weeks: int = 1) -> DataFrame:
        """Return (week, term, occurrences) for terms that meet the `min_total` and `min_weeks` thresholds."""
        thresholds = {"min_total": min_total, "min_weeks": min_weeks}
        return terms.weekly_counts(
            self.tokenized_posts, **thresholds, tasks=self.term_tasks
        )

    @cached_property
    def named_terms(self) -> WordList | None:
        if self.terms is None:
            return None
        term_list = [self.terms] if isinstance(self.terms, str) else list(self.terms)
        return WordList(self.spark.createDataFrame(term_list, "string"))

    def series_of(self, word_list: WordList) -> DataFrame:
        """Return (term, counts) for the terms in `word_list` that occur, filtering before aggregation."""
        matched_df = word_list.keep_rows(
            terms.occurrences(self.tokenized_posts, ["week"]), "term"
        )
        counts_df = matched_df.groupBy("week", "term").agg(
            count("*").alias("occurrences")
        )
        return series.from_counts(counts_df, self.axis).select("term", "counts")

    def frequent_series(self) -> DataFrame:
        """Return (term, counts) for `terms` if set, otherwise for every frequent term."""
        if self.named_terms is not None:
            return self.series_of(self.named_terms)
        return terms.weekly_series(
            self.tokenized_posts,
            self.axis,
            min_total=self.min_total,
            tasks=self.term_tasks,
        )
