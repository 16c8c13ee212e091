"""Late-delivery prediction from features available at order time."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfcast.errors import JobError
from shelfcast.functions.columns import all_not_null, expr_map, aliased_exprs
from shelfcast.functions.dates import date_literal
from shelfcast.operators.cleaning import with_order_date
from shelfcast.operators.filters import compute_delivery_lateness
from shelfcast.sources.scratch import materialize

# All features are categorical. Nulls are ignored, and unseen values have no learned coefficient.
_FEATURES = {
    "_service": "concat_ws('/', shipping_mode, string(days_for_shipment_scheduled))",
    "_scheduled_days": "string(days_for_shipment_scheduled)",
    "_site": "string(site_id)",
    "_market": "market",
    "_category": "category_name",
    "_month": "string(month(order_date))",
}
# Prior variance of each log-odds coefficient; shrinks the coefficients of rare values towards zero.
_EFFECT_VARIANCE = 0.25
# Convergence tolerance on the relative change in loss, typically reached in about 100 iterations.
_TOLERANCE = 1e-6
HASH_BITS = 16
MAX_ITERATIONS = 2000


def filter_labelled_deliveries(lines: DataFrame) -> DataFrame:
    """Return delivered lines with an order date and both actual and scheduled shipping days."""
    return with_order_date(compute_delivery_lateness(lines)).filter(
        all_not_null("order_date", "days_late")
    )


def predict_lateness(
    training_lines: DataFrame,
    lines: DataFrame,
    hash_bits: int = HASH_BITS,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add ``late_probability`` to lines with an order date, using logistic regression.

    ``training_lines`` should come from ``filter_labelled_deliveries``. Identical training examples
    are first aggregated into one weighted row. Feature hashing fixes the model size at
    ``2**hash_bits`` coefficients regardless of site and category cardinality. The probability is
    null if the training set is empty. Raises ``JobError`` if the fit has not converged after
    ``max_passes`` iterations.
    """
    weighted_examples = materialize(
        training_lines.groupBy(
            *aliased_exprs(**_FEATURES, label="double(is_late)")
        ).agg(*aliased_exprs(lines="count(*)"))
    )
    total_weight, late_rate = weighted_examples.selectExpr(
        "sum(lines)", "sum(lines * label) / sum(lines)"
    ).first()
    if late_rate in (None, 0, 1):
        return lines.withColumn("late_probability", lit(late_rate).cast("double"))

    num_features = 2**hash_bits
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="_features", numFeatures=num_features
    )
    model = LogisticRegression(
        featuresCol="_features",
        weightCol="lines",
        probabilityCol="_chances",
        rawPredictionCol="",
        predictionCol="",
        regParam=1 / (_EFFECT_VARIANCE * total_weight),
        standardization=False,
        tol=_TOLERANCE,
        maxIter=max_passes,
    ).fit(hasher.transform(weighted_examples))
    if model.summary.totalIterations >= max_passes:
        raise JobError(
            f"the lateness model has not converged after {max_passes} passes"
        )
    predictions = model.transform(
        hasher.transform(lines.withColumns(expr_map(**_FEATURES)))
    )
    late_probability = vector_to_array(col("_chances"))[1]
    return predictions.withColumn("late_probability", late_probability).drop(
        *_FEATURES, "_features", "_chances"
    )


def backtest_lateness(lines: DataFrame, split_date: date) -> DataFrame:
    """Train on deliveries ordered before ``split_date`` and score those ordered on or after it."""
    deliveries = filter_labelled_deliveries(lines)
    is_before_split = f"order_date < {date_literal(split_date)}"
    return predict_lateness(
        deliveries.filter(is_before_split), deliveries.filter(f"NOT {is_before_split}")
    )
