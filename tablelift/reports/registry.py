"""Reports on the symbolic name registry: ownership, fuzzy name matching and model prediction."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelift.database import Database
from tablelift.operators.decision_list import learn_rules, predict
from tablelift.operators.joins import join_on_keys
from tablelift.operators.mutations import union_all
from tablelift.operators.references import SYMBOLIC_NAME_KEY, filter_resolvable_entries
from tablelift.operators.similarity import find_closest_matches
from tablelift.ownership import get_registry_entries, get_module_states
from tablelift.schema import table_of
from tablelift.workspace import (
    materialize,
    materialize_partitioned,
    materialize_with_aggregates,
)

# Display name column for each model that has a table.
TITLE_COLUMNS = {
    "ir.ui.view": "name",
    "ir.model.fields": "name",
    "res.users": "login",
    "uom.uom": "name",
    "hr.leave.type": "name",
}


class ModelPredictions(NamedTuple):
    """Predicted models and their accuracy on the holdout set (`None` if it is empty)."""

    predictions: DataFrame
    accuracy: float | None


def get_record_owners(
    database: Database, title_columns: Mapping[str, str] = TITLE_COLUMNS
) -> DataFrame:
    """Return registry rows whose record and module exist, with record name and module state."""
    records = union_all(
        database[table_of(model)].select(
            F.lit(model).alias("model"),
            F.col("id").alias("res_id"),
            F.col(title_col).alias("record_name"),
        )
        for model, title_col in title_columns.items()
    )
    entries = join_on_keys(
        get_registry_entries(database, *title_columns), records, ["model", "res_id"]
    )
    return join_on_keys(entries, get_module_states(database), ["module"]).select(
        F.col("id").alias("registry_id"),
        "model",
        "res_id",
        "record_name",
        "module",
        "state",
    )


def suggest_names(
    refs: DataFrame, registry: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest name in the same module and model for each unresolved reference.

    Ties are broken by code point order. If no name is within edit distance `max_distance`,
    `suggestion`, `distance` and `res_id` are null.
    """
    entries = filter_resolvable_entries(registry).select(*SYMBOLIC_NAME_KEY, "res_id")
    combined = entries.unionByName(
        refs.select(*SYMBOLIC_NAME_KEY), allowMissingColumns=True
    )
    # One aggregation yields both the known names and the unresolved references (null res_id).
    all_names = (
        combined.dropna(subset=SYMBOLIC_NAME_KEY)
        .groupBy(*SYMBOLIC_NAME_KEY)
        .agg(F.min("res_id").alias("res_id"))
        .withColumn("missed", F.col("res_id").isNull().cast("int"))
    )
    group_cols = ["module", "model"]
    # Sorting by group improves compression in the materialized files and the fuzzy match shuffle.
    all_names = all_names.sortWithinPartitions("missed", *group_cols)
    known_names, unresolved = materialize_partitioned(all_names, "missed", 2)
    unresolved_keys = unresolved.drop("res_id")

    matches = find_closest_matches(
        unresolved_keys,
        known_names,
        "name",
        within=group_cols,
        max_distance=max_distance,
    )
    suggestions = matches.selectExpr(
        "probe.*", "match.name AS suggestion", "distance", "match.res_id"
    )
    return unresolved_keys.join(suggestions, SYMBOLIC_NAME_KEY, "left")


def predict_models(registry: DataFrame, hold_out: Column) -> ModelPredictions:
    """Predict missing `model` values in the registry from each row's module and name.

    Labeled rows that match `hold_out` form the holdout set: they are excluded from training but
    still predicted, to measure accuracy.
    """
    is_training = F.col("model").isNotNull() & ~hold_out
    rules = materialize(
        learn_rules(registry.filter(is_training), "model", _build_name_features())
    )
    scored = predict(
        registry.filter(~is_training),
        rules,
        _build_name_features(),
        key=["id", "model"],
    )
    scored, accuracy = materialize_with_aggregates(
        scored, F.avg((F.col("prediction") == F.col("model")).cast("double"))
    )
    predictions = scored.selectExpr(
        "id", "model IS NOT NULL AS held_out", "prediction AS predicted_model"
    )
    return ModelPredictions(predictions, accuracy)


def _build_name_features() -> list[Column]:
    """Build name features: prefixes usually indicate the record type, suffixes often a view type."""
    prefix = F.substring_index("name", "_", 1)
    suffix = F.substring_index("name", "_", -1)
    first_word = F.regexp_extract(F.lower("name"), r"\p{L}+", 0)
    return [prefix, first_word, suffix, F.concat_ws(".", "module", prefix)]
