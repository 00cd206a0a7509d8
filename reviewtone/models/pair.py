"""Score the same rows with both models in one pass, without joining the results."""

from pyspark.sql import DataFrame

from reviewtone.models.dense import DenseModel
from reviewtone.models.sparse import SparseModel
from reviewtone.operators.classifier import with_predictions
from reviewtone.operators.cleaning import NORMALIZED, with_normalized


def with_model_margins(
    df: DataFrame, sparse: SparseModel, dense: DenseModel
) -> DataFrame:
    """Add each model's margin for the ``review`` text as the columns ``sparse`` and ``dense``.

    The text is normalized once for both models, and the normalized column is kept in the output.
    """
    scored_df = sparse.margins(
        with_normalized(df), NORMALIZED if sparse.cleaner else "review"
    )
    scored_df = scored_df.withColumnRenamed("margin", "sparse")
    return dense.margins(scored_df, NORMALIZED).withColumnRenamed("margin", "dense")


def unpivot_margins(margins: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the two margin columns into rows of ``(model, margin, p_positive, predicted)``."""
    return with_predictions(
        margins.unpivot(list(id_cols), ["sparse", "dense"], "model", "margin")
    )
