"""Binary classifier shared by several models."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit, zeroifnull

from forgelake.sources.scratch import Scratch

PRIOR_STRENGTH = 10.0
"""L2 penalty, divided by the training set size so that it stabilizes small sets and barely affects large ones."""


def fit_predict_probability(
    df: DataFrame,
    output_col: str,
    train_df: DataFrame,
    label_col: str,
    features: Mapping[str, Column],
) -> DataFrame:
    """Fit a logistic regression on ``train_df``, and add the predicted probability to ``df`` as ``output_col``.

    ``label_col`` is a boolean column. Null features are treated as zero. If the training data lacks
    either class, no model is fitted and every row gets the smoothed base rate.
    """
    vector = array_to_vector(
        array(*(zeroifnull(value.cast("double")) for value in features.values()))
    )
    with Scratch(df.sparkSession) as scratch:
        assembled = scratch.table(
            train_df.select(
                vector.alias("features"), col(label_col).cast("double").alias("label")
            )
        )
        total, positives = assembled.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if positives in (0, total):
            return df.withColumn(output_col, lit((positives + 1) / (total + 2)))
        model = LogisticRegression(
            regParam=PRIOR_STRENGTH / total, maxIter=50, tol=1e-4
        ).fit(assembled)
    scored = model.transform(df.withColumn("features", vector))
    return scored.select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )
