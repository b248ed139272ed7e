"""Boosted trees as plain SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Tree = float | tuple[int, float, "Tree", "Tree"]


def _tree(lines: list[str]) -> Tree:
    """Reads the printed form of a tree, one line at a time."""
    line = lines.pop(0)
    if "Predict" in line:
        return float(line.split(":")[1])
    feature, cut = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
    low = _tree(lines)
    lines.pop(0)  # the line that begins with Else
    return int(feature), float(cut), low, _tree(lines)


def train(rows: DataFrame, features: Sequence[str], trees: int = 10, depth: int = 3) -> list[tuple[float, Tree]]:
    """Weight and tree of each round, fitted to ``label`` (0 or 1)."""
    data = VectorAssembler(inputCols=list(features), outputCol="_features").transform(rows)
    model = GBTClassifier(labelCol="label", featuresCol="_features", maxIter=trees, maxDepth=depth, seed=1).fit(data)
    return [
        (weight, _tree(tree.toDebugString.strip().split("\n")[1:]))
        for weight, tree in zip(model.treeWeights, model.trees, strict=True)
    ]


def probability(trees: list[tuple[float, Tree]], features: Sequence[Column]) -> Column:
    """The chance of label 1."""

    def value(tree: Tree) -> Column:
        if isinstance(tree, float):
            return F.lit(tree)
        feature, cut, low, high = tree
        return F.when(features[feature] <= cut, value(low)).otherwise(value(high))

    margin = F.lit(0.0)
    for weight, tree in trees:
        margin = margin + weight * value(tree)
    return 1 / (1 + F.exp(-2 * margin))
