"""Exact cosine similarity self-join that avoids comparing every pair of vectors that share a word.

A vector is a map from word id to weight, with an L2 norm of at most 1 and words ordered from rare to common.

1. If u and v are the first two words that two vectors share, all other shared words come after v.
   By Cauchy-Schwarz, their cosine is then at most the product of their partial norms (`reach`):
   each vector's norm over u, v and the words after v. So a vector only emits the *signatures* (u, v)
   whose partial norm is above the threshold, and the signature is the join key. (u, u) means that
   u is the only shared word.
2. If the product of two partial norms is above the threshold, one is above its square root. Only
   those rows *probe* for matches (`seeking`); the others appear only on the other side of the join.
3. A long vector would have too many word pairs, so it probes on the first shared word alone.
4. A *skewed* signature, one that many vectors share, is salted into tiles of probes by members, so
   no single task processes all of it.
5. Most signatures have one member or no probe. They are dropped before the vectors are joined in.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_prepend,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    get,
    least,
    lit,
    map_keys,
    map_values,
    max_by,
    pmod,
    posexplode_outer,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from threadtide.functions.arrays import with_optimizer_barrier, total
from threadtide.scaling.checkpoints import Stored, store
from threadtide.scaling.joins import lookup_join
from threadtide.scaling.limits import TILE_ROWS

# Vectors with more words than this probe with single-word signatures.
LONG_VECTOR_THRESHOLD = 48
# Keeps floating-point error from pruning a pair that is just above the threshold.
EPSILON = 1e-9
# Estimated number of signatures per vector, used to size tasks.
TYPICAL_SIGNATURES = 30


def _shared_words(left: Column, right: Column) -> Column:
    return array_intersect(map_keys(left), map_keys(right))


def cosine(left: Column, right: Column) -> Column:
    products = transform(
        _shared_words(left, right), lambda word: left[word] * right[word]
    )
    return least(total(products), lit(1.0))


def _filter_skewed_tilings(tilings: DataFrame) -> DataFrame:
    return tilings.where(col("tile_columns") > 1)


def _in_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
    """Hash each row into one of its signature's `salt_col` buckets and replicate it to every `replica_col` bucket."""
    num_salts, num_replicas = (
        coalesce(f"{name}s", lit(1)) for name in (salt_col, replica_col)
    )
    return (
        df.where(num_replicas > 0)
        .withColumn(salt_col, pmod(F.hash("profile"), num_salts))
        .withColumn(replica_col, explode(sequence(lit(0), num_replicas - 1)))
    )


class SignatureJoin:
    """Similarity self-join on `profiles` (profile, copies, vector). `longest` is the maximum words per vector."""

    def __init__(self, profiles: Stored, longest: int, threshold: float):
        self.threshold = threshold
        self.tasks = profiles.tasks(growth=TYPICAL_SIGNATURES)
        self._profiles = profiles.frame.select("profile", "copies", "vector")
        self._has_long_vectors = longest > LONG_VECTOR_THRESHOLD
        self._side = TILE_ROWS.of(profiles.frame.sparkSession)

    def matches(self, min_reach: float) -> DataFrame:
        """Return (a, b, copies_a, copies_b, similarity), one row per matching pair. The result is
        complete unless `min_reach` is above the threshold.
        """
        return self._compare(*self._meetings(min_reach))

    def connecting_edges(self) -> DataFrame:
        """Return a subset of the matches, as edges (a, b), that preserves their connected components."""
        candidates, skewed_tilings = self._meetings(self.threshold)
        if not skewed_tilings.rows:
            return self._compare(candidates, skewed_tilings).select("a", "b")
        with_tilings = lookup_join(candidates, skewed_tilings, "signature", "left")
        is_skewed = col("tile_rows").isNotNull()
        leader_edges, skewed_rows = self._follow_leaders(
            store(with_tilings.where(is_skewed).select(*candidates.columns)).frame
        )
        all_rows = (
            with_tilings.where(~is_skewed)
            .select(*candidates.columns)
            .unionByName(skewed_rows)
        )
        return (
            self._compare(
                all_rows, store(_filter_skewed_tilings(self._tilings(skewed_rows)))
            )
            .select("a", "b")
            .union(leader_edges)
        )

    def _signatures(self, min_reach: float) -> DataFrame:
        """Return one row per profile and signature, with its partial norm (`reach`) and probe flag (`seeking`)."""
        first, second = col("first"), col("second")
        words = map_keys("vector")
        squares = col("squares")
        suffix_sums = col("tails")
        is_long = size(words) > LONG_VECTOR_THRESHOLD
        is_single = second < 0
        min_squared_norm = min_reach**2 - EPSILON
        second_indices = when(is_long, array()).otherwise(
            sequence(first, size(words) - 1)
        )
        if self._has_long_vectors:
            second_indices = array_prepend(second_indices, -1)
        squared_norm = (
            when(is_single, suffix_sums[first])
            .when(second == first, squares[first])
            .otherwise(squares[first] + get(suffix_sums, second))
        )
        return (
            self._profiles.repartition(self.tasks, "profile")
            .withColumn(
                "squares",
                transform(map_values("vector"), lambda weight: weight * weight),
            )
            .withColumn(
                "tails",
                transform(
                    squares, lambda _, i: total(F.slice(squares, i + 1, size(squares)))
                ),
            )
            .select("*", posexplode_outer(suffix_sums).alias("first", "tail"))
            .where(col("tail") > min_squared_norm)
            .withColumn("second", explode(second_indices))
            .where(squared_norm > min_squared_norm)
            .select(
                xxhash64(words[first], get(words, second)).alias("signature"),
                "profile",
                sqrt(squared_norm).alias("reach"),
                is_single.alias("is_single"),
                when(is_single, is_long)
                .otherwise(squared_norm > self.threshold - EPSILON)
                .alias("seeking"),
            )
        )

    def _tilings(self, signatures: DataFrame) -> DataFrame:
        """Return (signature, tile_rows, tile_columns), the probe and member bucket counts of each shared signature."""
        row_counts = {"tile_rows": count_if("seeking"), "tile_columns": F.count("*")}
        tile_counts = [
            ceil(count / self._side).cast("int").alias(name)
            for name, count in row_counts.items()
        ]
        tilings = signatures.groupBy("signature").agg(
            *tile_counts, F.count("*").alias("members")
        )
        return tilings.where(col("members") > 1).drop("members")

    def _meetings(self, min_reach: float) -> tuple[DataFrame, Stored]:
        """Return the candidate signature rows, with `copies` and `vector`, and the tilings of skewed signatures."""
        signatures = store(self._signatures(min_reach)).frame
        tilings = store(self._tilings(signatures).where(col("tile_rows") > 0))
        candidates = lookup_join(signatures, tilings.select("signature"), "signature")
        return candidates.join(self._profiles, "profile"), store(
            _filter_skewed_tilings(tilings.frame)
        )

    def _follow_leaders(self, skewed_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return edges from matching members to each skewed signature's leader, and the rows with fewer probes.

        Members that match the leader are already connected through it, so only unmatched members need to
        probe. A group of near-duplicates then costs one comparison per member instead of one per pair.
        """
        leader = max_by(struct("profile", "vector"), struct("reach", "profile")).alias(
            "leader"
        )
        matches_leader = cosine(col("vector"), col("leader.vector")) > self.threshold
        with_leaders = lookup_join(
            skewed_rows, skewed_rows.groupBy("signature").agg(leader), "signature"
        )
        with_leaders = store(
            with_leaders.withColumn(
                "leader", when(matches_leader, col("leader.profile"))
            )
        ).frame

        is_unmatched = col("leader").isNull()
        strategies = with_leaders.groupBy("signature").agg(
            (count_if(is_unmatched) < count_if("seeking")).alias("fewer_alone")
        )
        is_probe = when(col("fewer_alone"), is_unmatched).otherwise(col("seeking"))
        edges = (
            with_leaders.where(col("leader") != col("profile"))
            .select("profile", "leader")
            .toDF("a", "b")
        )
        return edges, lookup_join(with_leaders, strategies, "signature").withColumn(
            "seeking", is_probe
        ).select(*skewed_rows.columns)

    def _compare(self, candidates: DataFrame, skewed_tilings: Stored) -> DataFrame:
        """Return matching pairs, deduplicated by keeping each only under the signature of its first shared words."""
        join_keys = ["signature", "tile_row", "tile_column"]
        with_tilings = lookup_join(candidates, skewed_tilings, "signature", "left")
        probes = _in_tiles(
            with_tilings.where("seeking"), "tile_row", "tile_column"
        ).repartition(self.tasks, *join_keys)
        members = _in_tiles(with_tilings, "tile_column", "tile_row").repartition(
            self.tasks, *join_keys
        )
        left, right = col("a.vector"), col("b.vector")
        shared_words = col("shared")
        second_word = when(
            ~col("a.is_single"), coalesce(get(shared_words, 1), get(shared_words, 0))
        )
        return (
            probes.alias("a")
            .join(members.alias("b").hint("merge"), join_keys)
            .where((col("a.profile") < col("b.profile")) | ~col("b.seeking"))
            .where(col("a.reach") * col("b.reach") > self.threshold - EPSILON)
            .withColumn("shared", with_optimizer_barrier(_shared_words(left, right)))
            .where(xxhash64(get(shared_words, 0), second_word) == col("signature"))
            .select(
                "a.profile", "b.profile", "a.copies", "b.copies", cosine(left, right)
            )
            .toDF("a", "b", "copies_a", "copies_b", "similarity")
            .where(col("similarity") > self.threshold)
        )
