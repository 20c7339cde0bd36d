"""Poisson regression of daily crash counts on daily conditions.

Spark ML fits the generalised linear model by iteratively reweighted least
squares: every iteration is one distributed pass that aggregates the normal
equations, so the cost grows with the rows while the driver only solves a
system the size of the feature list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def poisson_fit(rows: DataFrame, label: str, features: Sequence[str],
                max_iter: int = 100, tol: float = 1e-10) -> DataFrame:
    """Unregularised maximum-likelihood fit of ``label ~ Poisson(exp(b0 + sum b_i x_i))``.

    Returns ``term, coefficient, n_rows`` with the intercept first, then one row
    per feature in the given order.
    """
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(
        rows.select(*[rows[c].cast("double").alias(c) for c in [label, *features]]))
    # Every iteration passes over the training rows; keep them instead of recomputing
    # their whole lineage each time (a lost block is rebuilt from lineage).
    assembled = assembled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = GeneralizedLinearRegression(
            family="poisson", link="log", regParam=0.0, fitIntercept=True, maxIter=max_iter,
            tol=tol, labelCol=label, featuresCol="_features").fit(assembled)
        n_rows = int(model.summary.numInstances)
    finally:
        assembled.unpersist()
    terms = [("intercept", float(model.intercept), n_rows)]
    terms += [(name, float(value), n_rows) for name, value in zip(features, model.coefficients)]
    schema = T.StructType([T.StructField("term", T.StringType()),
                           T.StructField("coefficient", T.DoubleType()),
                           T.StructField("n_rows", T.LongType())])
    return rows.sparkSession.createDataFrame(terms, schema)
