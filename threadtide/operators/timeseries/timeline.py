"""Reporting views of bursts: a calendar, a paginated timeline, and the contributing threads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, floor, max_by, posexplode

from threadtide.functions.arrays import collect_sorted_structs
from threadtide.functions.times import epoch_to_utc_date
from threadtide.operators.forum.threads import least_per_thread
from threadtide.scaling.checkpoints import Stored, store
from threadtide.scaling.joins import salted_join
from threadtide.scaling.ranking import with_row_number


def week_dates(posts: DataFrame) -> DataFrame:
    """Return (week, date), where `date` is the UTC date of the week's earliest post."""
    return posts.groupBy("week").agg(
        epoch_to_utc_date(F.min("created_utc")).alias("date")
    )


def explode_peaks(bursts: DataFrame) -> DataFrame:
    """Explode `peak_weeks` into one row per `week`, with a 1-based `peak_number`."""
    exploded_df = bursts.select(
        "*", posexplode("peak_weeks").alias("peak_number", "week")
    )
    return exploded_df.withColumn("peak_number", col("peak_number") + 1).drop(
        "peak_weeks"
    )


def pages(bursts: Stored, dates: DataFrame, terms_per_page: int) -> DataFrame:
    """Paginate terms in order of first peak, returning one (batch, terms, date_from, date_to) row per page.

    A page's date range runs from the first peak of its first term to the last peak of its last term.
    """
    peak_ranges = bursts.select(
        "term",
        array_min("peak_weeks").alias("first_peak"),
        array_max("peak_weeks").alias("last_peak"),
    )
    page_idx = floor((col("place") - 1) / terms_per_page).cast("int")
    return (
        with_row_number(peak_ranges, ["first_peak", "term"])
        .groupBy(page_idx.alias("batch"))
        .agg(
            collect_sorted_structs("place", "term")["term"].alias("terms"),
            F.min("first_peak").alias("week_from"),
            max_by("last_peak", "place").alias("week_to"),
        )
        .join(dates.toDF("week_from", "date_from"), "week_from", "left")
        .join(dates.toDF("week_to", "date_to"), "week_to", "left")
        .select("batch", "terms", "date_from", "date_to")
    )


def with_thread_details(df: DataFrame, submissions: DataFrame) -> DataFrame:
    """Add each thread's `title` and `permalink`, filling missing values with empty strings."""
    thread_details = least_per_thread(submissions, "title", "permalink")
    return salted_join(store(df).frame, thread_details, "thread", "left").fillna(
        "", ["title", "permalink"]
    )


def aggregate_stories(thread_counts: DataFrame) -> DataFrame:
    """Aggregate to one row per week and term, listing its threads in descending order of occurrences.

    Row size grows with the number of threads that used the term that week. If that can reach
    millions, use `thread_counts` directly.
    """
    sorted_threads = collect_sorted_structs(
        -col("occurrences"), "thread", "occurrences", "title", "permalink"
    )
    return (
        thread_counts.groupBy("week", "term")
        .agg(F.sum("occurrences").alias("total"), sorted_threads.alias("listed"))
        .select(
            "week",
            "term",
            "total",
            "listed.thread",
            "listed.occurrences",
            "listed.title",
            "listed.permalink",
        )
        .toDF(
            "week", "term", "occurrences", "threads", "counts", "titles", "permalinks"
        )
    )
