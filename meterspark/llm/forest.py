"""Train a random forest with Spark MLlib and compile it to a plain SQL expression."""

import re
from collections.abc import Iterator, Sequence

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

# Matches the split and leaf lines of a tree's debug string, which lists nodes in preorder.
_TREE_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<limit>\S+)\)|Predict: (?P<vote>\S+)"
)


def _tree_to_sql(nodes: Iterator[re.Match], feature_cols: Sequence[str]) -> str:
    node = next(nodes)
    if node["vote"]:
        return f"{node['vote']}D"
    left_sql = _tree_to_sql(nodes, feature_cols)
    right_sql = _tree_to_sql(nodes, feature_cols)
    return f"CASE WHEN {feature_cols[int(node['feature'])]} <= {node['limit']}D THEN {left_sql} ELSE {right_sql} END"


def forest_to_sql(
    forest: RandomForestClassificationModel, feature_cols: Sequence[str]
) -> str:
    """Build a SQL expression over the numeric ``feature_cols`` for the fraction of trees that predict label 1."""
    votes = ", ".join(
        _tree_to_sql(_TREE_NODE_PATTERN.finditer(tree.toDebugString), feature_cols)
        for tree in forest.trees
    )
    return f"aggregate(array({votes}), 0D, (total, vote) -> total + vote) / {forest.getNumTrees}"


def fit_forest(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    n_trees: int,
    max_depth: int,
    seed: int,
) -> str:
    """Fit a random forest to the ``label`` column and return its :func:`forest_to_sql` expression."""
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=seed
    ).fit(assembled_df)
    return forest_to_sql(forest, feature_cols)
