"""MLlib stages configured with precomputed parameters.

Two helpers call the JVM directly because the Python equivalent is missing or slow.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.common import _py2java
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def count_vectors(
    df: DataFrame, terms: Column, vocabulary: Sequence[str], output_col: str
) -> DataFrame:
    """Add a sparse vector with the count of each ``vocabulary`` entry in the array ``terms``."""
    if not vocabulary:
        return df.withColumn(
            output_col, array_to_vector(F.array().cast("array<double>"))
        )
    vectorizer = _count_vectorizer(df.sparkSession, vocabulary).setInputCol("_items")
    vectorized_df = vectorizer.setOutputCol(output_col).transform(
        df.withColumn("_items", terms)
    )

    # Replace the per-feature column metadata, which would slow down all downstream query planning.
    return vectorized_df.drop("_items").withMetadata(
        output_col, {"ml_attr": {"num_attrs": len(vocabulary)}}
    )


def multiply_vectors(
    df: DataFrame, input_col: str, factors: np.ndarray, output_col: str
) -> DataFrame:
    """Add the element-wise product of the vector column ``input_col`` and ``factors``."""
    if not factors.size:
        return df.withColumn(output_col, F.col(input_col))
    return ElementwiseProduct(
        scalingVec=factors, inputCol=input_col, outputCol=output_col
    ).transform(df)


def start_from(
    spark: SparkSession,
    estimator: LogisticRegression,
    weights: np.ndarray,
    intercept: float,
) -> None:
    """Warm-start the estimator's next fit from the given coefficients instead of zero."""
    coefficients = _py2java(spark.sparkContext, Vectors.dense(weights))
    model_class = spark._jvm.org.apache.spark.ml.classification.LogisticRegressionModel
    estimator._java_obj.setInitialModel(
        model_class(estimator.uid, coefficients, float(intercept))
    )


def _count_vectorizer(
    spark: SparkSession, vocabulary: Sequence[str]
) -> CountVectorizerModel:
    """Build the same model as ``CountVectorizerModel.from_vocabulary``.

    The vocabulary is sent to the JVM in a single call instead of two calls per term.
    """
    jvm = spark._jvm
    string_array_class = spark.sparkContext._gateway.new_array(
        jvm.java.lang.String, 0
    ).getClass()
    mapper = jvm.com.fasterxml.jackson.databind.ObjectMapper()
    terms = mapper.readValue(json.dumps(list(vocabulary)), string_array_class)
    return CountVectorizerModel(
        jvm.org.apache.spark.ml.feature.CountVectorizerModel(terms)
    )
