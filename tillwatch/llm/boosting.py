"""Gradient-boosted trees, fitted by MLlib and applied as a plain SQL expression."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

TREE_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def fit_margin(rows: DataFrame, features: Sequence[str], trees: int, depth: int) -> str:
    """Fit `label` on numeric columns, and return the SQL of the trees' weighted sum.

    The expression runs inside generated code, needs no vectors, and can be stored as text.
    """
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows
    )
    booster = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.5, minInstancesPerNode=3
    )
    model = booster.setSeed(0).fit(vectors)
    return " + ".join(
        f"{weight!r}D * {_tree_to_sql(TREE_NODE_PATTERN.finditer(tree.toDebugString), features)}"
        for weight, tree in zip(model.treeWeights, model.trees)
    )


def _tree_to_sql(nodes: Iterator[re.Match], features: Sequence[str]) -> str:
    """MLlib lists each split before its two sides."""
    feature, threshold, prediction = next(nodes).groups()
    if prediction is not None:
        return f"{prediction}D"
    low = _tree_to_sql(nodes, features)
    high = _tree_to_sql(nodes, features)
    return f"IF({features[int(feature)]} <= {threshold}D, {low}, {high})"
