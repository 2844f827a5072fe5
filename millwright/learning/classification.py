"""Predict an order's maintenance type from its full description with a bag-of-words naive Bayes classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.text import words
from millwright.models.current import Orders, current_orders
from millwright.schema import labels

# Feature hashing keeps the model size independent of the vocabulary size.
NUM_HASH_FEATURES = 1 << 16


def described_orders(orders: Orders) -> DataFrame:
    """Return the current orders whose description is non-empty after trimming spaces."""
    current = current_orders(
        orders, "id", "tipo_manutencao", "data_abertura", "descricao_servico"
    )
    return current.filter(F.trim("descricao_servico") != "")


def has_valid_type() -> Column:
    return F.col("tipo_manutencao").isin(*labels.MAINTENANCE_TYPES)


def train(orders: DataFrame, model_dir: str) -> None:
    """Fit and save the model. Requires at least one order with a description and a valid maintenance type.

    Term frequencies are binary, so a word repeated throughout a long shift log gets no extra weight.
    """
    labeled = orders.filter(has_valid_type())
    classes = sorted(
        row.tipo_manutencao
        for row in labeled.select("tipo_manutencao").distinct().collect()
    )
    train_df = _with_words(labeled).withColumn(
        "label", F.array_position(F.lit(classes), F.col("tipo_manutencao")) - 1.0
    )
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.1),
        IndexToString(
            inputCol="prediction", outputCol="predicted_type", labels=classes
        ),
    ]
    Pipeline(stages=stages).fit(train_df).save(model_dir)


def score(orders: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``predicted_type`` column using the saved model."""
    return (
        PipelineModel.load(model_dir)
        .transform(_with_words(orders))
        .select(*orders.columns, "predicted_type")
    )


def _with_words(orders: DataFrame) -> DataFrame:
    return orders.withColumn("words", words(F.col("descricao_servico")))
