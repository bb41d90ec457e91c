"""Monthly business metrics and checks against their configured thresholds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, try_divide, when

from flagfall.functions.money import sum_money, to_money
from flagfall.operators.facts import is_valid_trip

ERROR = "error"


def _metric_expressions() -> dict[str, Column]:
    return {
        "reject_rate": F.expr("count_if(fact_total IS NULL) / count(*)"),
        "null_passenger_rate": F.expr("count_if(passenger_count IS NULL) / count(*)"),
        "negative_total_rate": F.expr("count_if(total_amount < 0) / count(*)"),
        # Divide exact integers once, so that floating-point error can't make a mean equal to a threshold breach it.
        "avg_total_amount": try_divide(
            (sum_money("fact_total") * 100).cast("double"), count("fact_total") * 100
        ),
    }


def monthly_metrics(bronze: DataFrame) -> DataFrame:
    """Return one row per non-null ingestion month, with one column per metric."""
    fact_total = when(is_valid_trip(), to_money("total_amount"))
    with_fact_total = bronze.dropna(subset="ingestion_month").withColumn(
        "fact_total", fact_total
    )
    return with_fact_total.groupBy("ingestion_month").agg(
        *(expr.alias(name) for name, expr in _metric_expressions().items())
    )


def breaches(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return one row per month and rule whose metric is strictly outside its thresholds, marked ``low`` or ``high``."""
    side_sql = "CASE WHEN metric_value < min_value THEN 'low' WHEN metric_value > max_value THEN 'high' END AS side"
    with_thresholds = metrics.unpivot(
        "ingestion_month", None, "metric", "metric_value"
    ).join(thresholds, "metric")
    return with_thresholds.selectExpr(
        "ingestion_month", "rule_id", "metric", "severity", "metric_value", side_sql
    ).dropna(subset="side")


def unknown_rules(thresholds: DataFrame) -> DataFrame:
    """Return the rules that can never fire because their metric is null or unknown."""
    return thresholds.filter(
        isnull("metric") | ~col("metric").isin(list(_metric_expressions()))
    )


def strictest_error_limit(thresholds: DataFrame, metric: str) -> float | None:
    """Return the lowest ``max_value`` among a metric's ``error`` rules, or ``None`` if none sets an upper bound."""
    error_rules = thresholds.filter(
        (col("metric") == metric) & (col("severity") == ERROR)
    )
    return error_rules.agg(F.min("max_value")).first()[0]
