"""Score in-transit order items for late delivery risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.operators.least_squares import LinearModel
from feira.operators.preparation import Preparation
from feira.plans.delivery.features import IN_TRANSIT, UNIT_KEY, shipped_units
from feira.plans.delivery.regressors import fit_linear
from feira.plans.delivery.training import TrainingSet
from feira.sources.parameters import read_parameters, write_parameters
from feira.sources.scratch import resolve_output_folder
from feira.sources.tables import Shop, Source
from feira.sources.versions import VersionedFolder


def score_open_deliveries(
    spark: SparkSession, source: Source, target: str | None = None, refit: bool = False
) -> DataFrame:
    """Predict delivery days for each in-transit unit and flag it ``at_risk`` if they exceed the estimate.

    Uses the linear model saved under ``target``. A new model is fitted and saved first only if none
    exists or ``refit`` is set.
    """
    shop = Shop(spark, source)
    model_store = VersionedFolder(
        spark, f"{resolve_output_folder(spark, target)}/delivery/linear/model"
    )
    if refit or not model_store.versions():
        training_set = TrainingSet(shop)
        with model_store.publish() as folder:
            write_parameters(
                spark,
                folder,
                {
                    "preparation": vars(training_set.preparation),
                    "model": vars(fit_linear(training_set)),
                },
            )

    params = read_parameters(spark, model_store.current())
    in_transit = Preparation(**params["preparation"]).apply(
        shipped_units(shop, IN_TRANSIT)
    )
    return in_transit.selectExpr(
        *UNIT_KEY,
        f"{LinearModel(**params['model']).formula} AS predicted_days",
        "estimated_delivery_time AS estimated_days",
    ).selectExpr("*", "predicted_days > estimated_days AS at_risk")
