"""Gradient-boosted tree classifier that separates PII from false positives.

The model is trained with MLlib, exported as literals and evaluated by a SQL expression, so candidates
are scored within their document's row and never need to be exploded and joined back.
"""

import dataclasses
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    desc,
    exists,
    exp,
    greatest,
    inline,
    lead,
    least,
    lit,
    pmod,
    sequence,
    try_element_at,
    when,
    xxhash64,
)

from threadtide.functions.arrays import nested_literal
from threadtide.llm.common.documents import string_or_empty
from threadtide.llm.pii.candidates import generate_candidates
from threadtide.llm.pii.examples import generate_synthetic_examples
from threadtide.scaling.checkpoints import store

NODES_TYPE = "array<struct<feature int, cut double, left int, right int, value double>>"
SPLIT_LINE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")
LEAF_PREFIX = "Predict: "
# A span is never redacted unless it is more likely than not to be PII.
MIN_THRESHOLD = 0.5
CALIBRATION_PENALTY = 0.001


@dataclass(frozen=True)
class TrainingConfig:
    """Training and calibration settings for the PII detector.

    Attributes:
        max_texts: Maximum number of labelled texts to use.
        held_out_every: One in this many texts is held out for calibration.
        precision: Minimum precision required for each PII kind on the held-out texts.
    """

    max_texts: int = 8000
    held_out_every: int = 4
    trees: int = 20
    depth: int = 6
    step: float = 0.4
    precision: float = 0.95


@dataclass(frozen=True)
class Detector:
    """Tree ensemble that scores PII candidates with Spark SQL expressions.

    Attributes:
        nodes: Flattened nodes of all trees. A leaf's child indices point to the leaf itself.
        roots: Index of each tree's root in `nodes`.
        slope, intercept: Platt scaling parameters that convert the margin to log odds.
        thresholds: Minimum probability at which a span is redacted, by PII kind.
    """

    nodes: list[dict]
    roots: list[int]
    depth: int
    slope: float = 1.0
    intercept: float = 0.0
    thresholds: dict[str, float] = dataclasses.field(default_factory=dict)

    def margin(self, features: Column) -> Column:
        nodes = nested_literal(self.nodes, NODES_TYPE)

        def select_child(node_index: Column, _level: Column) -> Column:
            node = nodes[node_index]
            return when(
                features[node["feature"]] <= node["cut"], node["left"]
            ).otherwise(node["right"])

        def add_tree_score(acc: Column, root: Column) -> Column:
            return (
                acc
                + nodes[
                    aggregate(sequence(lit(1), lit(self.depth)), root, select_child)
                ]["value"]
            )

        return aggregate(
            nested_literal(self.roots, "array<int>"), lit(0.0), add_tree_score
        )

    def probability(self, features: Column) -> Column:
        return 1 / (1 + exp(-(self.slope * self.margin(features) + self.intercept)))

    def threshold(self, kind: Column) -> Column:
        """Return the threshold for `kind`, or null (never redact) if it did not reach the target precision."""
        return try_element_at(
            nested_literal(self.thresholds, "map<string, double>"), kind
        )

    def to_json(self) -> str:
        return json.dumps(dataclasses.asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Detector":
        return cls(**json.loads(text))


def _export_detector(model: GBTClassificationModel) -> Detector:
    """Build a detector by parsing the trees' debug strings, as MLlib exposes their structure to Python no other way."""
    nodes: list[dict] = []

    def parse_node(lines: Iterator[str], weight: float) -> int:
        node_index, line = len(nodes), next(lines)
        nodes.append(
            {
                "feature": 0,
                "cut": 0.0,
                "left": node_index,
                "right": node_index,
                "value": 0.0,
            }
        )
        if split := SPLIT_LINE_PATTERN.match(line):
            left = parse_node(lines, weight)
            _else_line = next(lines)
            right = parse_node(lines, weight)
            nodes[node_index].update(
                feature=int(split[1]), cut=float(split[2]), left=left, right=right
            )
        else:
            nodes[node_index].update(
                value=weight * float(line.removeprefix(LEAF_PREFIX))
            )
        return node_index

    tree_lines = (
        map(str.strip, tree.toDebugString.splitlines()[1:]) for tree in model.trees
    )
    return Detector(
        nodes, list(map(parse_node, tree_lines, model.treeWeights)), model.getMaxDepth()
    )


def _label_candidates(labelled_df: DataFrame, config: TrainingConfig) -> DataFrame:
    """Return (kind, features, label, is_held_out). A candidate is positive if it covers most of a labelled span."""

    def is_covered(span: Column) -> Column:
        overlap = least(span["end"], col("end")) - greatest(span["start"], col("start"))
        return 2 * overlap > span["end"] - span["start"]

    text_hash = xxhash64("text")
    texts_df = (
        labelled_df.select(string_or_empty("text").alias("text"), "spans")
        .orderBy(text_hash)
        .limit(config.max_texts)
    )
    is_held_out = (pmod(text_hash, lit(config.held_out_every)) == 0).alias(
        "is_held_out"
    )
    label = (
        coalesce(exists("spans", is_covered), lit(False)).cast("double").alias("label")
    )
    candidates_df = texts_df.select(
        "spans", is_held_out, inline(generate_candidates(col("text")))
    )
    return candidates_df.select("kind", "features", label, "is_held_out")


def _select_thresholds(
    held_out_df: DataFrame, detector: Detector, min_precision: float
) -> dict[str, float]:
    """Return the lowest threshold that meets `min_precision` for each PII kind.

    Thresholds are midpoints between consecutive probabilities, or `MIN_THRESHOLD` for the lowest one.
    """
    scored_df = held_out_df.groupBy(
        "kind", detector.probability(col("features")).alias("probability")
    ).agg(F.sum("label").alias("right"), count("*").alias("all"))
    descending_window = Window.partitionBy("kind").orderBy(desc("probability"))
    midpoint = (col("probability") + lead("probability").over(descending_window)) / 2
    thresholds_df = scored_df.where(col("probability") >= MIN_THRESHOLD).select(
        "kind",
        coalesce(midpoint, lit(MIN_THRESHOLD)).alias("cut"),
        (
            F.sum("right").over(descending_window)
            / F.sum("all").over(descending_window)
        ).alias("precision"),
    )
    return dict(
        thresholds_df.where(col("precision") >= min_precision)
        .groupBy("kind")
        .min("cut")
        .collect()
    )


def train_detector(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Detector:
    """Train a detector on `labelled_df` (text, spans) and calibrate it on a held-out split with Platt scaling."""
    candidates_df = store(_label_candidates(labelled_df, config)).frame
    train_df = candidates_df.where(~col("is_held_out"))
    held_out_df = candidates_df.where("is_held_out")
    classifier = GBTClassifier(
        maxIter=config.trees, maxDepth=config.depth, stepSize=config.step, seed=0
    )
    detector = _export_detector(
        classifier.setMinInstancesPerNode(5).fit(
            train_df.withColumn("features", array_to_vector("features"))
        )
    )

    margins_df = held_out_df.withColumn(
        "features", array_to_vector(array(detector.margin(col("features"))))
    )
    platt_model = LogisticRegression(regParam=CALIBRATION_PENALTY).fit(margins_df)
    calibrated = dataclasses.replace(
        detector,
        slope=float(platt_model.coefficients[0]),
        intercept=platt_model.intercept,
    )
    return dataclasses.replace(
        calibrated,
        thresholds=_select_thresholds(held_out_df, calibrated, config.precision),
    )


@cache
def default_detector(spark: SparkSession) -> Detector:
    """Return a detector trained on synthetic examples. It needs no input data, so it is cached per session."""
    return train_detector(generate_synthetic_examples(spark, TrainingConfig.max_texts))
