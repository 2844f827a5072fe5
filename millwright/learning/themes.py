"""Extract recurring themes from the failure descriptions of each equipment type.

A theme is a recurring phrase that is more frequent in one type's failures than in failures overall, which filters
boilerplate without a manual blocklist. Each failure is assigned to the highest-scoring theme it mentions, so a type's
downtime is split across its themes without double counting.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.orders import is_corrective
from millwright.functions.text import phrases
from millwright.models.current import Orders, current_orders, with_equipment
from millwright.operators.latest import top_n_per_key
from millwright.operators.lookup import lookup, with_group_totals
from millwright.sources.scratch import materialize

EQUIPMENT_TYPE_COLUMN = "nome_equipamento"


def compute_downtime_by_theme(
    orders: Orders, equipment: DataFrame, min_mentions: int = 3
) -> DataFrame:
    """Aggregate failure counts, asset counts and downtime by equipment type and theme.

    ``lift`` is the theme's frequency in the type's failures relative to its frequency in all failures, and
    ``worst_order_id`` identifies the order with the longest downtime. The theme is null if a failure has no
    description, or if its top phrase is assigned to fewer than ``min_mentions`` failures of that type.
    """
    current = current_orders(
        orders,
        "id",
        "equipamento_id",
        "tipo_manutencao",
        "horas_parada",
        "descricao_servico",
    )
    phrases_col = phrases(
        F.col("descricao_servico"), StopWordsRemover.loadDefaultStopWords("portuguese")
    )
    failures = materialize(
        with_equipment(
            current.filter(is_corrective()), equipment, EQUIPMENT_TYPE_COLUMN
        ).select(
            "id",
            "equipamento_id",
            EQUIPMENT_TYPE_COLUMN,
            "horas_parada",
            phrases_col.alias("phrases"),
        ),
        "failure-phrases",
    )
    mentions = failures.withColumn("phrase", F.explode_outer("phrases")).drop("phrases")
    scored = lookup(
        mentions,
        _find_recurring_phrases(failures, min_mentions),
        [EQUIPMENT_TYPE_COLUMN, "phrase"],
        match_nulls=True,
    )
    sort_order = [
        F.desc_nulls_last("strength"),
        F.desc("mentions"),
        F.length("phrase").desc(),
        F.col("phrase"),
    ]
    top_phrases = top_n_per_key(scored, ["id"], sort_order, 1)
    assignments = with_group_totals(
        top_phrases, [EQUIPMENT_TYPE_COLUMN, "phrase"], filed=F.count("strength")
    )
    is_theme = F.col("filed") >= min_mentions
    theme_cols = [
        F.when(is_theme, F.col("phrase")).alias("theme"),
        F.when(is_theme, F.col("lift")).alias("lift"),
    ]
    themes = assignments.groupBy(EQUIPMENT_TYPE_COLUMN, *theme_cols).agg(
        F.count("*").alias("total_os"),
        F.count_distinct("equipamento_id").alias("equipment"),
        F.sum("horas_parada").alias("horas_parada_total"),
        F.avg("horas_parada").alias("mean_hours"),
        F.max_by("id", F.struct("horas_parada", "id")).alias("worst_order_id"),
    )
    with_totals = with_group_totals(
        themes, [EQUIPMENT_TYPE_COLUMN], kind_hours=F.sum("horas_parada_total")
    )
    return with_totals.select(
        *themes.columns,
        F.try_divide("horas_parada_total", "kind_hours").alias("downtime_share"),
    )


def _find_recurring_phrases(failures: DataFrame, min_mentions: int) -> DataFrame:
    """Return each equipment type's recurring phrases, scored as ``strength = mentions * ln(lift)``."""
    with_phrases = failures.filter(F.size("phrases") > 0)
    phrase_counts = (
        with_phrases.select(EQUIPMENT_TYPE_COLUMN, F.explode("phrases").alias("phrase"))
        .groupBy(EQUIPMENT_TYPE_COLUMN, "phrase")
        .agg(F.count("*").alias("mentions"))
    )
    recurring_phrases = with_group_totals(
        phrase_counts, ["phrase"], all_mentions=F.sum("mentions")
    ).filter(F.col("mentions") >= min_mentions)
    type_shares = with_phrases.groupBy(EQUIPMENT_TYPE_COLUMN).agg(
        (F.count("*") / max(with_phrases.count(), 1)).alias("kind_share")
    )
    lift = F.col("mentions") / F.col("all_mentions") / F.col("kind_share")
    return lookup(
        recurring_phrases, type_shares, [EQUIPMENT_TYPE_COLUMN], match_nulls=True
    ).select(
        EQUIPMENT_TYPE_COLUMN,
        "phrase",
        "mentions",
        lift.alias("lift"),
        (F.col("mentions") * F.ln(lift)).alias("strength"),
    )
