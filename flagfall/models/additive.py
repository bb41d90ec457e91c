"""Additive models, fitted on aggregated trips, stored as an effects table plus coefficients, and applied by joins."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, stack

from flagfall.functions.digests import row_hash
from flagfall.schemas import TRIP_IDENTITY
from flagfall.sources.scratch import materialize, materialize_with_metrics
from flagfall.sources.storage import Location


@dataclass(frozen=True)
class AdditiveModel:
    """A model whose score is an intercept plus one term per feature.

    Features are identified by their SQL expressions over the fact table, so a saved model can't be applied with
    different feature definitions.

    Attributes:
        effects: one row per ``feature`` and ``category`` seen in training, including null, with its ``effect``.
        factors: the coefficient applied to each categorical feature's effect. Unseen categories contribute 0.
        slopes: the coefficient of each numeric feature.
    """

    effects: DataFrame
    intercept: float = 0.0
    factors: Mapping[str, float] = field(default_factory=dict)
    slopes: Mapping[str, float] = field(default_factory=dict)

    def with_score(self, facts: DataFrame, output_col: str) -> DataFrame:
        """Add the model's score as the column ``output_col``."""
        effect_cols = {
            f"_effect_{i}": feature for i, feature in enumerate(self.factors)
        }
        terms = [
            f"{self.factors[feature]}D * {col_name}"
            for col_name, feature in effect_cols.items()
        ]
        terms += [f"{slope}D * ({feature})" for feature, slope in self.slopes.items()]
        score = expr(" + ".join([f"{self.intercept}D", *terms]))
        features_df = facts.withColumns(
            {col_name: expr(feature) for col_name, feature in effect_cols.items()}
        )
        return (
            encode_categories(features_df, effect_cols, self.effects)
            .withColumn(output_col, score)
            .drop(*effect_cols)
        )

    def save(self, model_dir: Location) -> None:
        """Save the model to a new directory. Never overwrites, since predictions may depend on the existing model."""
        if model_dir.exists():
            raise FileExistsError(f"there already is a model at {model_dir}")
        self.effects.write.parquet(str(model_dir / "effects"))
        (model_dir / "terms.json").write_json(
            {name: getattr(self, name) for name in ("intercept", "factors", "slopes")}
        )

    @classmethod
    def load(cls, model_dir: Location) -> AdditiveModel:
        return cls(
            model_dir.spark.read.parquet(str(model_dir / "effects")),
            **(model_dir / "terms.json").read_json(),
        )


def aggregate_to_cells(
    facts: DataFrame,
    categorical_exprs: Mapping[str, str],
    numeric_exprs: Mapping[str, str],
) -> DataFrame:
    """Aggregate facts to one cell per combination of categories, with a ``weight`` and the means of ``numeric_exprs``.

    Both mappings are from column name to SQL expression. The number of cells stays bounded as trips are added, so a
    model can be fitted on them after a single pass over the trips. A cell's weight is its number of distinct trips:
    trips are deduplicated so that repeated records don't bias the model.
    """
    select_exprs = [f"{sql} AS {name}" for name, sql in categorical_exprs.items()]
    select_exprs += [f"double({sql}) AS {name}" for name, sql in numeric_exprs.items()]
    grouped = (
        facts.select(row_hash(TRIP_IDENTITY), *map(expr, select_exprs))
        .distinct()
        .groupBy(*categorical_exprs)
    )
    return grouped.agg(
        expr("double(count(*)) AS weight"),
        *(avg(name).alias(name) for name in numeric_exprs),
    )


@dataclass(frozen=True)
class EncodedCells:
    """Target-encoded ``cells``, the ``effects`` used to encode them, and their total ``weight`` and mean label."""

    cells: DataFrame
    effects: DataFrame
    weight: float
    mean_label: float


def encode(
    cells: DataFrame,
    categorical_exprs: Mapping[str, str],
    prior_weight: float,
    link: Callable[[str], str],
) -> EncodedCells:
    """Target-encode each category as its mean ``label`` minus the global mean, on the scale of the SQL ``link``.

    Category means are shrunk toward the global mean, which is weighted as ``prior_weight`` additional trips.
    """
    cells, totals = materialize_with_metrics(
        cells, weight=F.sum("weight"), label=expr("sum(weight * label)")
    )
    global_mean = totals["label"] / (totals["weight"] or 1)
    stacked = stack(
        lit(len(categorical_exprs)),
        *(c for name, sql in categorical_exprs.items() for c in (lit(sql), name)),
    )
    grouped = cells.select(
        "weight", "label", stacked.alias("feature", "category")
    ).groupBy("feature", "category")
    means = grouped.agg(
        expr(
            f"(sum(weight * label) + {prior_weight * global_mean}D) / (sum(weight) + {prior_weight}D) AS mean"
        )
    )
    effects = materialize(
        means.selectExpr(
            "feature",
            "category",
            f"{link('mean')} - {link(f'{global_mean}D')} AS effect",
        )
    )
    return EncodedCells(
        encode_categories(cells, categorical_exprs, effects),
        effects,
        totals["weight"],
        global_mean,
    )


def encode_categories(
    df: DataFrame, feature_by_col: Mapping[str, str], effects: DataFrame
) -> DataFrame:
    """Replace the category in each mapped column with its effect for that column's feature, or 0 if it is unseen."""
    for col_name, feature in feature_by_col.items():
        lookup_df = effects.filter(col("feature") == feature).selectExpr(
            "category AS _category", "effect AS _effect"
        )
        joined = df.join(lookup_df, expr(f"{col_name} <=> _category"), "left")
        df = joined.withColumn(col_name, expr("coalesce(_effect, 0D)")).drop(
            "_category", "_effect"
        )
    return df
