"""MLlib estimators with the study's settings.

Classifiers predict ``label`` (0 on time, 1 delayed, 2 cancelled);
regressors predict ``DEP_DELAY_NEW`` minutes and are only trained and scored
on flights that were not cancelled and have a target (a target is never
filled). Seeds are fixed so fits repeat.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame

from tarmac.models.perceptron import SparsePerceptronClassifier

SEED = 42
LABEL = "label"
TARGET = "DEP_DELAY_NEW"


def with_ordered_slots(rows: DataFrame, max_bins: int, features: str = "features") -> DataFrame:
    """``rows`` whose 0/1 slots are described as categories with a few more, unused values.

    With three or more classes, MLlib tries every subset of a category with few values, and looks
    each row's value up in a set for every slot and tree. Categories with more values are sorted
    and counted by plain index. A slot has one possible split either way; only its left and right
    side may change places, after which a forest draws the slots of its next nodes in another order.
    """
    described = rows.schema[features].metadata
    attrs = described.get("ml_attr", {}).get("attrs", {})
    values = int(math.log2(max_bins // 2 + 1) + 1) + 1
    if "binary" not in attrs or len(rows.select(features).take(values)) < values:
        return rows  # a category may not have more values than there are rows
    slots = [{k: v for k, v in a.items() if k in ("idx", "name")} | {"num_vals": values} for a in attrs["binary"]]
    others = {kind: a for kind, a in attrs.items() if kind != "binary"}
    group = described["ml_attr"] | {"attrs": others | {"nominal": [*attrs.get("nominal", []), *slots]}}
    return rows.withMetadata(features, described | {"ml_attr": group})


class SlotTreeClassifier(DecisionTreeClassifier):
    """Decision tree classifier that counts one-hot slots by index."""

    def _fit(self, dataset: DataFrame):
        return super()._fit(with_ordered_slots(dataset, self.getMaxBins(), self.getFeaturesCol()))


class SlotForestClassifier(RandomForestClassifier):
    """Random forest classifier that counts one-hot slots by index."""

    def _fit(self, dataset: DataFrame):
        return super()._fit(with_ordered_slots(dataset, self.getMaxBins(), self.getFeaturesCol()))


def logistic_regression(maxIter: int = 10, regParam: float = 0.0, elasticNetParam: float = 0.0):
    """Multinomial logistic regression; the baseline is 10 unregularised iterations."""
    return LogisticRegression(featuresCol="features", labelCol=LABEL, maxIter=maxIter, regParam=regParam,
                              elasticNetParam=elasticNetParam, family="multinomial")


def tree_classifier(maxDepth: int = 5, impurity: str = "gini", maxBins: int = 32, minInfoGain: float = 0.0):
    """Decision tree classifier."""
    return SlotTreeClassifier(featuresCol="features", labelCol=LABEL, maxDepth=maxDepth, impurity=impurity,
                              maxBins=maxBins, minInfoGain=minInfoGain, seed=SEED)


def forest_classifier(numTrees: int = 50, maxDepth: int = 5, impurity: str = "gini", maxBins: int = 32,
                      minInfoGain: float = 0.0):
    """Random forest of classification trees."""
    return SlotForestClassifier(featuresCol="features", labelCol=LABEL, numTrees=numTrees, maxDepth=maxDepth,
                                impurity=impurity, maxBins=maxBins, minInfoGain=minInfoGain, seed=SEED)


def mlp_classifier(n_inputs: int, hidden: tuple[int, ...] = (5, 4), n_classes: int = 3, maxIter: int = 10,
                   blockSize: int = 128, stepSize: float = 0.03, tol: float = 1e-6, solver: str = "l-bfgs"):
    """Multilayer perceptron; the input width is the feature vector length.

    Few iterations: on small training sets more of them fit noise in the airport slots, and the
    result then depends on the order of rows.
    """
    return SparsePerceptronClassifier(featuresCol="features", labelCol=LABEL,
                                      layers=[n_inputs, *hidden, n_classes], maxIter=maxIter,
                                      blockSize=blockSize, stepSize=stepSize, tol=tol, solver=solver, seed=SEED)


def linear_regression(maxIter: int = 10, regParam: float = 0.2, elasticNetParam: float = 0.8):
    """Linear regression of delay minutes; its inputs are scaled already, so rare slots stay penalised."""
    return LinearRegression(featuresCol="features", labelCol=TARGET, maxIter=maxIter, regParam=regParam,
                            elasticNetParam=elasticNetParam, standardization=False)


def tree_regressor(maxDepth: int = 5, minInfoGain: float = 0.0, minInstancesPerNode: int = 200):
    """Regression tree (variance impurity)."""
    return DecisionTreeRegressor(featuresCol="features", labelCol=TARGET, maxDepth=maxDepth,
                                 minInfoGain=minInfoGain, minInstancesPerNode=minInstancesPerNode,
                                 impurity="variance", seed=SEED)


def forest_regressor(numTrees: int = 20, maxDepth: int = 5, minInfoGain: float = 0.0, minInstancesPerNode: int = 200):
    """Random forest of regression trees."""
    return RandomForestRegressor(featuresCol="features", labelCol=TARGET, numTrees=numTrees, maxDepth=maxDepth,
                                 minInfoGain=minInfoGain, minInstancesPerNode=minInstancesPerNode, seed=SEED)


def gbt_regressor(maxIter: int = 20, maxDepth: int = 5, stepSize: float = 0.1, minInfoGain: float = 0.0,
                  minInstancesPerNode: int = 200):
    """Gradient-boosted regression trees."""
    return GBTRegressor(featuresCol="features", labelCol=TARGET, maxIter=maxIter, maxDepth=maxDepth,
                        stepSize=stepSize, minInfoGain=minInfoGain, minInstancesPerNode=minInstancesPerNode,
                        seed=SEED)
