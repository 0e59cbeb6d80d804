"""Decision list classifier for categorical features (Yarowsky, ACL 1994).

Training counts labels per feature value and prediction is a join, so neither the rows nor the
distinct feature values have to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelift.operators.joins import join_on_keys

# Z-score for the Wilson lower bound applied to secondary features.
_Z_SCORE = 2.0


def learn_rules(
    examples: DataFrame, label_col: str, features: Sequence[Column]
) -> DataFrame:
    """Learn the most frequent `label` and its `confidence` per feature index (`cue`) and `value`.

    The first feature is the primary one, and its confidence is the rule's training precision.
    Secondary features use the Wilson lower bound of their precision, so they override it only with
    strong evidence. A final default rule predicts the most frequent label overall.
    """
    feature_labels = examples.select(
        _explode_features([*features, F.lit("")]), F.col(label_col).alias("label")
    )
    counts = feature_labels.groupBy("cue", "value", "label").count()
    rules = counts.groupBy("cue", "value").agg(
        F.min_by("label", F.struct(-F.col("count"), "label")).alias("label"),
        (F.max("count") / F.sum("count")).alias("share"),
        F.sum("count").cast("double").alias("support"),
    )
    precision = F.col("share")
    confidence = F.when(F.col("cue") == 0, precision).otherwise(
        _wilson_lower_bound(precision, F.col("support"))
    )
    return rules.select("cue", "value", "label", confidence.alias("confidence"))


def predict(
    df: DataFrame, rules: DataFrame, features: Sequence[Column], key: Sequence[str]
) -> DataFrame:
    """Return each row's `key` and `prediction`, the label of its most confident matching rule.

    The default rule is applied as a scalar subquery to avoid skewing the join on a single key.
    """
    rule_rank = F.struct("confidence", (-F.col("cue")).alias("precedence"), "label")
    default_rule = (
        rules.filter(F.col("cue") == len(features)).agg(F.max(rule_rank)).scalar()
    )
    matched_rules = join_on_keys(
        df.select(*key, _explode_features(features)), rules, ["cue", "value"], "left"
    )
    best_rules = matched_rules.groupBy(*key).agg(F.max(rule_rank).alias("_best"))
    return best_rules.select(
        *key, F.greatest("_best", default_rule)["label"].alias("prediction")
    )


def _explode_features(features: Sequence[Column]) -> Column:
    return F.posexplode(F.array(*features)).alias("cue", "value")


def _wilson_lower_bound(proportion: Column, support: Column) -> Column:
    z2_over_n = _Z_SCORE**2 / support
    margin = F.sqrt(
        z2_over_n * proportion * (1 - proportion) + z2_over_n * z2_over_n / 4
    )
    return (proportion + z2_over_n / 2 - margin) / (1 + z2_over_n)
