"""Find pairs and groups of documents with similar TF-IDF vectors.

Documents with equal weights on all words that occur in more than one document are interchangeable, and
are deduplicated into one *profile*. This covers exact duplicates and those with a unique typo or code.
Only profiles are compared, by `signature_join`, so duplicates add no comparisons.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
    unhex,
    xxhash64,
)

from threadtide.operators.mining.components import connected_components
from threadtide.operators.mining.signature_join import SignatureJoin, cosine
from threadtide.operators.text.tallies import where_not_empty
from threadtide.scaling.checkpoints import store
from threadtide.scaling.joins import lookup_join
from threadtide.scaling.limits import TILE_ROWS


def _members(tfidf: DataFrame) -> DataFrame:
    """Return (id, vector, profile), dropping words unique to one document since they cannot add to any cosine."""
    entries = sort_array(
        F.filter(arrays_zip("dfs", "words", "weights"), lambda entry: entry["dfs"] > 1)
    )
    word_ids = transform("entries.words", lambda word: xxhash64(word))
    return (
        where_not_empty(tfidf.select("id", entries.alias("entries")), "entries")
        .select("id", map_from_arrays(word_ids, "entries.weights").alias("vector"))
        .withColumn("profile", unhex(sha2(to_json("vector"), 256)))
    )


def _summarize_components(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("component").agg(
        F.min("least_id").alias("group_id"), F.sum("copies").alias("group_size")
    )


class SimilarDocuments:
    """Finds documents with cosine similarity above `threshold`, given unit vectors (id, words, dfs, weights)."""

    def __init__(self, tfidf: DataFrame, threshold: float):
        if not 0 < threshold < 1:
            raise ValueError(f"threshold must lie between 0 and 1, not {threshold}")
        self.threshold = threshold
        self._side = TILE_ROWS.of(tfidf.sparkSession)
        self._members = store(_members(tfidf)).frame
        profiles = self._members.groupBy("profile").agg(
            count("*").alias("copies"),
            F.min("id").alias("least_id"),
            any_value("vector").alias("vector"),
        )
        # `similarity` is the cosine similarity between any two members of the profile.
        profiles = profiles.withColumn(
            "similarity", cosine(col("vector"), col("vector"))
        )
        self._profiles = store(profiles, longest=F.max(size("vector")))
        self._join = SignatureJoin(
            self._profiles, self._profiles.figures["longest"] or 0, threshold
        )

    def pairs(self, min_reach: float | None = None) -> DataFrame:
        """Return similar pairs as (id_a, id_b, similarity), with id_a < id_b.

        The result is complete by default. A `min_reach` above the threshold prunes the lowest-norm and
        most skewed signatures: every pair above it is still found, and so are the pairs below it
        unless one document has most of its weight in words rarer than any that they share.

        Duplicates of a document are all paired with each other. `groups` represents them in fewer rows.
        """
        duplicate_profiles = self._profiles.frame.where(self._copies_match())
        matches = self._join.matches(max(min_reach or 0.0, self.threshold)).union(
            duplicate_profiles.select(
                "profile", "profile", "copies", "copies", "similarity"
            )
        )
        # Salt profiles with many duplicates to spread pair generation across tasks.
        skewed_profiles = self._profiles.frame.where(col("copies") > self._side)
        salted_members = lookup_join(
            self._members,
            skewed_profiles.select("profile", "copies"),
            "profile",
            "left",
        ).select(
            "profile",
            pmod(F.hash("id"), coalesce(self._slices("copies"), lit(1))),
            "id",
        )
        for side in "ab":
            matches = matches.withColumn(
                f"slice_{side}",
                explode(sequence(lit(0), self._slices(f"copies_{side}") - 1)),
            )
        matches = matches.repartition(self._join.tasks, "a", "b", "slice_a", "slice_b")
        for side in "ab":
            matches = matches.join(
                salted_members.toDF(side, f"slice_{side}", f"id_{side}"),
                [side, f"slice_{side}"],
            )
        return matches.where(
            (col("a") != col("b")) | (col("id_a") < col("id_b"))
        ).select(
            least("id_a", "id_b").alias("id_a"),
            greatest("id_a", "id_b").alias("id_b"),
            "similarity",
        )

    def groups(self) -> DataFrame:
        """Return (group_id, group_size) per connected component, keyed by its minimum id, without listing pairs."""
        return _summarize_components(self._linked_profiles()).drop("component")

    def memberships(self) -> DataFrame:
        """Return (id, group_id, group_size) for every document that is similar to another."""
        profiles = store(self._linked_profiles()).frame
        profile_groups = lookup_join(
            profiles, _summarize_components(profiles), "component"
        ).select("profile", "group_id", "group_size")
        return lookup_join(self._members, profile_groups, "profile").select(
            "id", "group_id", "group_size"
        )

    def _slices(self, count_col: str) -> Column:
        return ceil(col(count_col) / self._side).cast("int")

    def _copies_match(self) -> Column:
        return (col("copies") > 1) & (col("similarity") > self.threshold)

    def _linked_profiles(self) -> DataFrame:
        """Return (profile, copies, least_id, component) for profiles whose members have at least one match."""
        components = connected_components(self._join.connecting_edges()).toDF(
            "profile", "component"
        )
        return (
            self._profiles.frame.join(components, "profile", "left")
            .where(col("component").isNotNull() | self._copies_match())
            .select(
                "profile",
                "copies",
                "least_id",
                coalesce("component", "profile").alias("component"),
            )
        )
