"""Commands that train and apply models on the fact table. Month arguments refer to the pickup month."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.commands.opening import Months, open_gold
from flagfall.models import duration, tipping
from flagfall.models.additive import AdditiveModel
from flagfall.models.forecast import forecast_month
from flagfall.sources.storage import Location

# Each module provides ``labelled`` to select its trips, along with ``fit`` and ``predict``.
MODELS = {"duration": duration, "tipping": tipping}


def train(
    spark: SparkSession, model: str, gold: str, model_folder: str, months: Months
) -> None:
    """Train a model on trips from the given months and save it."""
    MODELS[model].fit(_read_labelled_trips(spark, model, gold, months)).save(
        Location(spark, model_folder)
    )


def predict(
    spark: SparkSession, model: str, gold: str, model_folder: str, months: Months
) -> DataFrame:
    """Apply a saved model to trips from the given months."""
    fitted_model = AdditiveModel.load(Location(spark, model_folder))
    return MODELS[model].predict(
        fitted_model, _read_labelled_trips(spark, model, gold, months)
    )


def forecast(spark: SparkSession, gold: str, month: str) -> DataFrame:
    """Forecast daily pickups per zone for a month, based on earlier trips."""
    return forecast_month(open_gold(spark, gold).fact_trips.read(), month)


def _read_labelled_trips(
    spark: SparkSession, model: str, gold: str, months: Months
) -> DataFrame:
    return MODELS[model].labelled(
        open_gold(spark, gold).fact_trips.picked_up_in(months)
    )
