"""Streaming jobs over incoming comments.

Comments are assigned to weeks by event time, however late they arrive. Weekly windows never close,
so each micro-batch upserts its counts into stored tables to avoid unbounded state store growth.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, lit, max_by, struct

from threadtide import storage
from threadtide.functions.thread_ids import strip_fixed_prefix
from threadtide.operators.forum import posts, threads
from threadtide.operators.text import terms, tokens
from threadtide.operators.timeseries import series, zscore
from threadtide.operators.timeseries.zscore import SignalRule
from threadtide.plans.corpus import Corpus
from threadtide.plans.term_series import PEAK_RULE
from threadtide.scaling.checkpoints import store
from threadtide.scaling.joins import salted_join
from threadtide.sources.upsert_table import UpsertTable
from threadtide.streaming import runner
from threadtide.streaming.runner import AVAILABLE_NOW, TriggerConfig

WEEKLY_COUNTS_SCHEMA = "week int, term string, occurrences bigint"
THREAD_COUNTS_SCHEMA = (
    "term string, thread string, week int, occurrences bigint, comment_rows bigint"
)
TERM_ALERTS_SCHEMA = (
    "term string, batch int, alerts array<struct<week:int,x:bigint,baseline:double>>"
)


def _sum_by_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def _get_latest_alerts(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.max("batch").alias("batch"), max_by("alerts", "batch").alias("alerts")
    )


def weekly_counts_table(
    spark: SparkSession, output_dir: str, name: str = "weekly_counts"
) -> UpsertTable:
    """Return the table that `stream_weekly_term_counts` maintains in `output_dir`."""
    return UpsertTable(
        spark,
        f"{output_dir}/{name}",
        WEEKLY_COUNTS_SCHEMA,
        ["week", "term"],
        _sum_by_key,
    )


def watchlist_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table that `stream_watchlist_threads` maintains in `output_dir`."""
    return UpsertTable(
        spark,
        f"{output_dir}/watchlist_threads",
        THREAD_COUNTS_SCHEMA,
        ["term", "thread", "week"],
        _sum_by_key,
    )


def alerts_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table that `stream_burst_alerts` maintains in `output_dir`."""
    return UpsertTable(
        spark, f"{output_dir}/alerts", TERM_ALERTS_SCHEMA, ["term"], _get_latest_alerts
    )


def _process_comment_stream(
    corpus: Corpus,
    output_dir: str,
    name: str,
    pace: TriggerConfig,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Call `handler` on each micro-batch of tokenised comments, with `thread` and `week` columns."""
    comments_df = posts.filter_to_axis(
        corpus.arriving_comments(pace.files_per_batch), corpus.axis
    ).select(
        strip_fixed_prefix(col("link_id")).alias("thread"),
        "week",
        col("body").alias("text"),
    )
    runner.run_foreach_batch(
        comments_df,
        output_dir,
        name,
        pace,
        lambda df, batch_id: handler(tokens.tokenize(df, corpus.stop_words), batch_id),
    )


def stream_weekly_term_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    **options,
) -> DataFrame:
    """Incrementally update the `weekly_counts` table as comments arrive, without reprocessing the archive.

    Columns: week, term, occurrences
    """
    corpus = Corpus(spark, data_dir, **options)
    output_dir = storage.resolve_output_dir(spark, output_dir)
    table = weekly_counts_table(spark, output_dir)

    def upsert_counts(tokenized_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            terms.occurrences(tokenized_df, ["week"]).withColumn("occurrences", lit(1)),
            batch_id,
        )

    _process_comment_stream(corpus, output_dir, "weekly_counts", pace, upsert_counts)
    return table.read()


def stream_watchlist_threads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    **options,
) -> DataFrame:
    """Maintain the `watchlist_threads` table of watchlist term counts per thread and week.

    Titles are joined at read time, so a submission archived after its comments is not missed.

    Columns: term, thread, week, occurrences, comment_rows, title
    """
    corpus = Corpus(spark, data_dir, **options)
    output_dir = storage.resolve_output_dir(spark, output_dir)
    table = watchlist_table(spark, output_dir)

    def upsert_counts(tokenized_df: DataFrame, batch_id: int) -> None:
        matches_df = terms.counts_per_text(
            tokenized_df, ["thread", "week"], only=corpus.watched
        )
        table.upsert(matches_df.withColumn("comment_rows", lit(1)), batch_id)

    _process_comment_stream(
        corpus, output_dir, "watchlist_threads", pace, upsert_counts
    )
    counts_df = table.read()
    titles_df = threads.least_per_thread(corpus.submissions, "title")
    return salted_join(counts_df, titles_df, "thread", "left").select(
        *counts_df.columns, "title"
    )


def stream_burst_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rule: SignalRule = PEAK_RULE,
    pace: TriggerConfig = AVAILABLE_NOW,
    **options,
) -> DataFrame:
    """Maintain the `alerts` table of weeks in which a watchlist term deviates from its smoothed baseline.

    A late comment changes every subsequent baseline for its term, so each micro-batch recomputes and
    replaces all alerts for the affected terms. This retracts alerts that are no longer valid.

    Columns: term, week, x, baseline
    """
    corpus = Corpus(spark, data_dir, **options)
    output_dir = storage.resolve_output_dir(spark, output_dir)
    counts = weekly_counts_table(spark, output_dir, "watched_counts")
    alerts = alerts_table(spark, output_dir)

    def update_alerts(tokenized_df: DataFrame, batch_id: int) -> None:
        matches_df = corpus.watched.keep_rows(
            terms.occurrences(tokenized_df, ["week"]), "term"
        )
        batch_counts_df = store(
            matches_df.groupBy("week", "term").agg(count("*").alias("occurrences"))
        ).frame
        counts.upsert(batch_counts_df, batch_id)

        affected_terms_df = batch_counts_df.select("term").distinct()
        series_df = series.from_counts(
            counts.read().join(affected_terms_df, "term", "left_semi"), corpus.axis
        )
        peaks_df = zscore.detect_peaks(series_df, corpus.axis, rule)
        updated_alerts_df = (
            peaks_df.select("term", struct("week", "x", "baseline").alias("alert"))
            .unionByName(affected_terms_df, allowMissingColumns=True)
            .groupBy("term")
            .agg(lit(batch_id).alias("batch"), collect_list("alert").alias("alerts"))
        )
        alerts.upsert(updated_alerts_df, batch_id)

    _process_comment_stream(corpus, output_dir, "alerts", pace, update_alerts)
    return alerts.read().select("term", inline("alerts"))
