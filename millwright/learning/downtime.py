"""Predict a work order's asset downtime from the features available when it is opened.

Downtime is multiplicative and skewed, so the model fits log downtime, whose mean gives the median that minimizes
absolute error. The model is additive and fitted stagewise: each effect is the regularized mean residual of the
previous stages. Effects are stored as tables, so it scales to any number of categories, assets and technicians.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.orders import repair_hours
from millwright.models.current import Orders, current_orders, enrich_orders
from millwright.operators.lookup import lookup
from millwright.sources.scratch import materialize, temporary_results, write_new_parquet

CATEGORICAL_COLUMNS = (
    "tipo_manutencao",
    "prioridade",
    "nome_equipamento",
    "criticidade",
    "especialidade",
    "nivel_experiencia",
)
ID_COLUMNS = ("equipamento_id", "tecnico_id")
# Maps each stage's grouping columns to a smoothing pseudocount: extra orders per group with a residual of zero.
# Priority depends strongly on maintenance type, so the two also get an interaction stage.
STAGES = {
    ("everything",): 0,
    **{(column,): 20 for column in CATEGORICAL_COLUMNS},
    ("tipo_manutencao", "prioridade"): 50,
    ("equipamento_id",): 5,
    ("tecnico_id",): 10,
}
# Clipping bound that keeps exp(prediction) finite and positive.
_LOG_LIMIT = 700.0


def timed_repairs(
    orders: Orders, equipment: DataFrame, technicians: DataFrame
) -> DataFrame:
    """Return completed orders that have an opening date and positive downtime, with all model features."""
    base_cols = ("id", *ID_COLUMNS, "data_abertura", "horas_parada")
    current = current_orders(
        orders, *base_cols, "tipo_manutencao", "prioridade", "status"
    )
    repairs = current.filter((repair_hours() > 0) & F.col("data_abertura").isNotNull())
    return enrich_orders(repairs, equipment, technicians).select(
        *base_cols, *CATEGORICAL_COLUMNS
    )


def train(repairs: DataFrame, model_dir: str) -> None:
    """Fit and save the model. Requires at least one row from :func:`timed_repairs`.

    The categorical stages use one pre-aggregated row per category combination. Only the ID stages use all orders.
    """
    train_df = repairs.withColumns(
        {
            "everything": F.lit(True),
            "orders": F.lit(1),
            "log_hours": F.ln("horas_parada"),
        }
    )
    train_df = train_df.filter(F.col("log_hours") < float("inf")).withColumn(
        "prediction", F.lit(0.0)
    )
    combinations = train_df.groupBy(
        "everything", *CATEGORICAL_COLUMNS, "prediction"
    ).agg(F.count("*").alias("orders"), F.avg("log_hours").alias("log_hours"))

    def fit_stage(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        residual_sum = F.sum(
            (F.col("log_hours") - F.col("prediction")) * F.col("orders")
        )
        effects = df.groupBy(*columns).agg(
            (residual_sum / (F.sum("orders") + STAGES[columns])).alias("effect")
        )
        return _with_effect(
            df, write_new_parquet(effects, _location(model_dir, columns)), columns
        )

    with temporary_results(repairs.sparkSession):
        for columns in (columns for columns in STAGES if columns[0] not in ID_COLUMNS):
            combinations = fit_stage(
                materialize(combinations, "label-combinations"), columns
            )
        predictions = combinations.select(*CATEGORICAL_COLUMNS, "prediction")
        train_df = materialize(
            lookup(
                train_df.drop("prediction"),
                predictions,
                CATEGORICAL_COLUMNS,
                match_nulls=True,
            ),
            "residuals",
        )
        for id_col in ID_COLUMNS:
            train_df = fit_stage(train_df, (id_col,))


def score(orders: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_hours`` using the saved model. Unseen categories, assets and technicians get a zero effect."""
    scored = orders.withColumns({"everything": F.lit(True), "prediction": F.lit(0.0)})
    for columns in STAGES:
        schema = scored.select(*columns, F.col("prediction").alias("effect")).schema
        scored = _with_effect(
            scored,
            orders.sparkSession.read.schema(schema).parquet(
                _location(model_dir, columns)
            ),
            columns,
        )
    log_hours = F.least(F.greatest("prediction", F.lit(-_LOG_LIMIT)), F.lit(_LOG_LIMIT))
    return scored.select(*orders.columns, F.exp(log_hours).alias("predicted_hours"))


def _with_effect(
    df: DataFrame, effects: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    joined = lookup(df, effects, join_keys, match_nulls=True)
    return joined.withColumn(
        "prediction", F.col("prediction") + F.zeroifnull("effect")
    ).drop("effect")


def _location(model_dir: str, columns: Sequence[str]) -> str:
    return f"{model_dir}/{'-'.join(columns)}"
