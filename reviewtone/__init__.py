"""Sentiment classification of film reviews on Apache Spark.

``functions``  column expressions: text normalization, tokens, labels, metrics
``operators``  DataFrame operators: cleaning, TF-IDF, phrases, embeddings, fitting, evaluation
``models``     sparse (TF-IDF) and dense (word embedding) models, the model store and ML stages
``sources``    input tables, CSV files and published outputs
``plans``      batch jobs, each a function of ``(spark, data_dir)``
``streaming``  Structured Streaming jobs
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the few NumPy routines used in tasks are serialized with them, and executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
