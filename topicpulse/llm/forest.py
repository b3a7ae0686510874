"""Train random forests with MLlib and compile them to SQL expressions for inference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.storage.workspace import materialize, scratch_folder

_TRAINING_PARTITIONS = 8


def train_forest(
    examples: DataFrame,
    feature_cols: Sequence[str],
    num_trees: int,
    max_depth: int,
    seed: int = 0,
) -> str:
    """Train a forest and return SQL for the probability that the boolean `label` is true."""
    # Bootstrap sampling is per partition, so fix partitioning and row order for reproducibility.
    numeric_df = examples.select(*feature_cols, F.col("label").cast("double"))
    partitioned_df = numeric_df.repartition(_TRAINING_PARTITIONS, *numeric_df.columns)
    training_df = materialize(partitioned_df.sortWithinPartitions(*numeric_df.columns))
    if training_df.select("label").distinct().count() < 2:
        raise ValueError("training needs examples with both labels")
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(training_df)
    model = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed
    ).fit(assembled_df)

    spark = examples.sparkSession
    with scratch_folder(spark, "forest") as folder:
        # Saving the model is the only public way to access its nodes. At most
        # num_trees * 2 ** (max_depth + 1) rows are collected.
        model.save(f"{folder.path}/model")
        nodes_df = spark.read.parquet(f"{folder.path}/model/data").select(
            "treeID", "nodeData.*"
        )
        nodes = {(node.treeID, node.id): node for node in nodes_df.collect()}

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{node.impurityStats[1] / max(sum(node.impurityStats), 1)!r}D"
        [threshold] = node.split.leftCategoriesOrThreshold
        condition = f"{feature_cols[node.split.featureIndex]} <= {threshold!r}D"
        return f"IF({condition}, {node_to_sql(tree_id, node.leftChild)}, {node_to_sql(tree_id, node.rightChild)})"

    return f"({' + '.join(node_to_sql(tree_id, 0) for tree_id in range(num_trees))}) / {num_trees}"
