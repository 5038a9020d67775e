"""Archive profiling: column completeness, top authors and activity over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    inline,
    lit,
    month,
    sequence,
    struct,
    trunc,
    year,
)

from threadtide.functions.text import parse_digits
from threadtide.functions.times import epoch_to_utc_date
from threadtide.scaling.ranking import top_n


def column_fill(table: DataFrame) -> DataFrame:
    """Return (column_name, row_count, non_null) for every column, computed in a single pass."""
    non_null_counts = [
        struct(
            lit(name).alias("column_name"), count(table[f"`{name}`"]).alias("non_null")
        )
        for name in table.columns
    ]
    counts_df = table.agg(
        count("*").alias("row_count"), array(*non_null_counts).alias("columns")
    )
    return counts_df.select("row_count", inline("columns")).select(
        "column_name", "row_count", "non_null"
    )


def top_authors(table: DataFrame, limit: int) -> DataFrame:
    """Return (place, author, posts) for the authors with the most rows."""
    post_counts = (
        table.where(col("author").isNotNull())
        .groupBy("author")
        .agg(count("*").alias("posts"))
    )
    return top_n(post_counts, [desc("posts"), "author"], limit)


def build_calendar(
    days: DataFrame, grain: str, group_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Generate a `period_start` for every day or month from each group's first `day` through its last."""
    first_day = col("first")
    last_day = col("last")
    offset = col("step")
    if grain == "day":
        max_offset = datediff(last_day, first_day)
        period_start = date_add(first_day, offset)
    else:
        max_offset = (
            (year(last_day) - year(first_day)) * 12 + month(last_day) - month(first_day)
        )
        period_start = add_months(trunc(first_day, "month"), offset)
    return (
        days.groupBy(*group_cols)
        .agg(F.min("day").alias("first"), F.max("day").alias("last"))
        .withColumn("step", explode(sequence(lit(0), max_offset)))
        .select(*group_cols, period_start.alias("period_start"))
    )


def _period_start(grain: str) -> Column:
    return (col("day") if grain == "day" else trunc("day", "month")).alias(
        "period_start"
    )


def active_seconds_per_day(posts: DataFrame) -> DataFrame:
    """Return (post_type, day, posts), where `posts` is the number of distinct seconds with a `counted` row."""
    per_second_df = posts.groupBy("post_type", "created_utc").agg(
        bool_or("counted").alias("counted")
    )
    day = epoch_to_utc_date(col("created_utc")).alias("day")
    return per_second_df.groupBy("post_type", day).agg(
        count_if("counted").alias("posts")
    )


def resample(daily_counts: DataFrame, grain: str) -> DataFrame:
    """Sum daily `posts` per post type and day or month, filling gaps with 0."""
    zero_counts = build_calendar(daily_counts, grain, ("post_type",)).withColumn(
        "posts", lit(0)
    )
    return (
        daily_counts.select("post_type", _period_start(grain), "posts")
        .unionByName(zero_counts)
        .groupBy("post_type", lit(grain).alias("grain"), "period_start")
        .agg(F.sum("posts").alias("posts"))
    )


def subscribers_per_month(submissions: DataFrame) -> DataFrame:
    """Return (month_start, subscribers) with each month's peak count; null for months without submissions."""
    subscriber_count = coalesce(parse_digits(col("forum_subscribers")), lit(0))
    dated_df = submissions.select(
        epoch_to_utc_date(col("created_utc")).alias("day"),
        subscriber_count.alias("members"),
    )
    return (
        dated_df.select(_period_start("month"), "members")
        .unionByName(build_calendar(dated_df, "month"), allowMissingColumns=True)
        .groupBy(col("period_start").alias("month_start"))
        .agg(F.max("members").alias("subscribers"))
    )
