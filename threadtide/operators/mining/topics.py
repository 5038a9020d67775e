"""Topic modeling with latent Dirichlet allocation, with results exposed as DataFrames."""

from pyspark.ml import Estimator
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    arrays_zip,
    col,
    collect_list,
    desc,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from threadtide.functions.arrays import with_optimizer_barrier
from threadtide.operators.mining.features import Features
from threadtide.operators.mining.model_fits import (
    FitSettings,
    fit_best_model,
    in_even_tasks,
    in_tasks,
)
from threadtide.operators.mining.online_lda import OnlineLda, OnlineLdaModel
from threadtide.scaling.joins import lookup_join
from threadtide.scaling.ranking import top_n_per_group


def _build_estimator(optimizer: str, topics: int, vocab_size: int) -> Estimator:
    if optimizer.lower() == "online":
        return OnlineLda(topics, vocab_size)
    # MLlib's default prior is equivalent to 50 words, more than most posts contain.
    return LDA(k=topics, optimizer=optimizer, docConcentration=[1 + 1 / topics])


class TopicModel:
    """An LDA model fitted on construction. `optimizer` is "online" or "em". A corpus without words has empty topics."""

    def __init__(
        self,
        features: Features,
        topics: int,
        settings: FitSettings,
        optimizer: str = "online",
    ):
        self.features = features
        self.topics = topics
        self._spark = features.vectors.sparkSession
        self._model = None
        if features.documents:
            lda = _build_estimator(optimizer, topics, features.size)
            # EM is randomly initialized per partition, so reshuffling the rows would change its topics.
            partition_fn = in_even_tasks if isinstance(lda, OnlineLda) else in_tasks
            self._model = fit_best_model(
                lda,
                features,
                settings,
                lambda model: -model.logLikelihood(features.vectors),
                partition_fn,
            )

    def _numbers(self) -> DataFrame:
        return self._spark.range(self.topics, numPartitions=1).select(
            col("id").cast("int").alias("topic")
        )

    def word_weights(self, words_per_topic: int | None = None) -> DataFrame:
        """Return (topic, word, total, weight) for each topic's most probable words, or all words by default."""
        if self._model is None:
            return self._spark.createDataFrame(
                [], "topic int, word string, total bigint, weight double"
            )
        topic_terms = self._model.describeTopics(words_per_topic or self.features.size)
        entries = topic_terms.select(
            "topic", inline(arrays_zip("termIndices", "termWeights"))
        )
        with_words = lookup_join(
            entries.toDF("topic", "index", "weight"), self.features.vocabulary, "index"
        )
        return with_words.select("topic", "word", "total", "weight")

    def leading_words(self, words_per_topic: int) -> DataFrame:
        """Return (topic, words, weights) for every topic, with words sorted by descending probability."""
        entry = when(col("word").isNotNull(), struct(-col("weight"), "word", "weight"))
        return (
            self.word_weights(words_per_topic)
            .unionByName(self._numbers(), allowMissingColumns=True)
            .groupBy("topic")
            .agg(sort_array(collect_list(entry)).alias("leading"))
            .select(
                "topic",
                col("leading.word").alias("words"),
                col("leading.weight").alias("weights"),
            )
        )

    def mixtures(self) -> DataFrame:
        """Return each document's topic distribution (`shares`), dominant `topic` and that topic's `contribution`."""
        documents = self.features.vectors
        if self._model is None:
            distribution = vector_to_array(col("features"))
        elif isinstance(self._model, OnlineLdaModel):
            distribution = self._model.shares()
        else:
            documents = self._model.transform(documents)
            distribution = vector_to_array(col("topicDistribution"))
        return (
            documents.withColumn("shares", with_optimizer_barrier(distribution))
            .drop("features", "topicDistribution")
            .withColumn("contribution", array_max("shares"))
            .withColumn(
                "topic", (array_position("shares", col("contribution")) - 1).cast("int")
            )
        )

    def dominant_topics(self, num_keywords: int) -> DataFrame:
        """Return each document's `shares` with the index, `contribution` and `keywords` of its dominant topic."""
        topic_keywords = self.leading_words(num_keywords).select(
            "topic", array_join("words", ", ").alias("keywords")
        )
        return lookup_join(self.mixtures(), topic_keywords, "topic").select(
            *self.features.vectors.drop("features").columns,
            "shares",
            col("topic").alias("dominant_topic"),
            F.round("contribution", 4).alias("contribution"),
            "keywords",
        )

    def typical_titles(self, mixtures: DataFrame, limit: int) -> DataFrame:
        """Return each topic's `documents` count and the `ids`, `titles` and `contributions` of its top documents."""
        doc_counts = mixtures.groupBy("topic").count()
        top_docs = top_n_per_group(
            mixtures, ["topic"], [desc("contribution"), "id"], limit
        )
        return (
            top_docs.select(
                "topic", struct("place", "id", "title", "contribution").alias("member")
            )
            .unionByName(doc_counts, allowMissingColumns=True)
            .unionByName(
                self._numbers().withColumn("count", lit(0)), allowMissingColumns=True
            )
            .groupBy("topic")
            .agg(
                F.sum("count").alias("documents"),
                sort_array(collect_list("member")).alias("members"),
            )
            .select(
                "topic",
                "documents",
                "members.id",
                "members.title",
                "members.contribution",
            )
            .toDF("topic", "documents", "ids", "titles", "contributions")
        )
