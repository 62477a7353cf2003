"""Per-case predictions: risk of death, ICU length of stay and likely cause.

Unlabelled cases form the ``open`` split. Labelled cases whose ``case_id`` is divisible by five are
held out as ``test`` and the rest are ``train``. Features are hashed into a fixed-width vector, so
dirty text cannot inflate the model size and unseen categories cannot break scoring.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    avg,
    col,
    count,
    exp,
    get,
    getbit,
    isnotnull,
    isnull,
    lit,
    ln,
    month,
    when,
)

from casewatch.cases import (
    AGE_COLUMNS,
    ICU_DATE_COLUMNS,
    age,
    get_first_rows,
    stay_days,
)
from casewatch.codebook import SIGNS, died, is_closed
from casewatch.functions.columns import alias_columns, zero_if_null
from casewatch.functions.dates import month_of
from casewatch.models.result import ModelResult
from casewatch.scratch import materialize

KNOWN_CAUSES = (1, 2, 3, 5)

_CATEGORICAL_COLUMNS = ("sex", "covid_vaccinated", "flu_vaccinated")
_PATIENT_COLUMNS = (*_CATEGORICAL_COLUMNS, *AGE_COLUMNS, "sign_mask")
_NUM_FEATURES = 2**13
# Ridge penalty strength as an equivalent number of cases; its effect shrinks as the data grows.
_PRIOR_CASES = 30


def predict_death_risk(raw_df: DataFrame) -> ModelResult:
    """Predict each case's ``risk`` of death with logistic regression trained on closed cases."""
    extra_features = ("icu", "classification", "care_state")
    cases = get_first_rows(raw_df, *_PATIENT_COLUMNS, *extra_features, "outcome")
    examples = _build_examples(
        cases.withColumn("died", when(is_closed(), died())), "died", *extra_features
    )
    label = col("died").cast("double")
    predictions = _predict_class_probabilities(examples, label, classes=2).select(
        "case_id", "split", "died", get("probabilities", 1).alias("risk")
    )

    metrics = _compute_test_metrics(
        predictions, mean_risk=avg("risk"), death_share=avg(label)
    )
    test_df = _filter_split(predictions, "test").withColumn("label", label)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    metrics["area_under_roc"] = (
        evaluator.evaluate(test_df) if metrics["cases"] else None
    )
    return ModelResult("death risk", predictions, metrics)


def predict_icu_stay(raw_df: DataFrame) -> ModelResult:
    """Predict the typical length of stay for every ICU admission, including ongoing stays.

    No training outliers are dropped. Huber loss limits the influence of stays with a mistyped year.
    """
    extra_features = ("classification", "care_state")
    cases = get_first_rows(
        raw_df, *_PATIENT_COLUMNS, *extra_features, *ICU_DATE_COLUMNS
    ).filter(isnotnull("icu_from"))
    examples = _build_examples(
        cases.withColumn("stay_days", stay_days()), "stay_days", *extra_features
    )
    training = _filter_split(examples, "train")
    log_stay = ln("stay_days")
    n_train, mean_log_stay, has_variance = training.select(
        count("*"), zero_if_null(avg(log_stay)), F.min(log_stay) < F.max(log_stay)
    ).first()
    if has_variance:
        centred_df = training.withColumn("label", log_stay - mean_log_stay)
        scored_df = _fit(LinearRegression(loss="huber"), centred_df, n_train).transform(
            examples
        )
    else:
        scored_df = examples.withColumn("prediction", lit(0.0))
    predicted_days = exp(col("prediction") + mean_log_stay).alias("predicted_days")
    predictions = scored_df.select("case_id", "split", "stay_days", predicted_days)
    error = avg(F.abs(ln(col("predicted_days") / col("stay_days"))))
    return ModelResult(
        "ICU stay",
        predictions,
        _compute_test_metrics(predictions, mean_log_error=error),
    )


def predict_cause(raw_df: DataFrame) -> ModelResult:
    """Predict one of the ``KNOWN_CAUSES`` for every case, training on cases with a known cause."""
    causes = lit(list(KNOWN_CAUSES)).cast("array<bigint>")
    code = col("cause_code")
    cases = get_first_rows(
        raw_df, *_PATIENT_COLUMNS, "notified_on", "state", "cause_code"
    ).withColumns(
        {
            "known_code": when(code.isin(*KNOWN_CAUSES), code),
            "month": month_of("notified_on"),
            "season": month("notified_on"),
        }
    )
    examples = _build_examples(cases, "known_code", "month", "season", "state")
    label = array_position(causes, col("known_code")) - 1.0
    max_probability = array_max("probabilities")
    predictions = _predict_class_probabilities(
        examples, label, classes=len(KNOWN_CAUSES)
    ).select(
        "case_id",
        "split",
        "known_code",
        causes[array_position("probabilities", max_probability) - 1].alias(
            "predicted_code"
        ),
        max_probability.alias("probability"),
    )
    accuracy = avg((col("predicted_code") == col("known_code")).cast("int"))
    return ModelResult(
        "likely cause",
        predictions,
        _compute_test_metrics(predictions, accuracy=accuracy),
    )


def _build_examples(cases: DataFrame, target: str, *extra_features: str) -> DataFrame:
    """Return ``case_id``, the target, ``split`` and the hashed patient and extra ``features``."""
    years = col("age")
    # Combining fine and coarse age bands lets sparse bands share signal with adjacent ones.
    feature_exprs = {
        "age_band": when(years < 3, years).otherwise(years - years % 10 + 5),
        "age_class": years - years % 30,
        "is_elderly": years >= 70,
        **{name: col(name) for name in (*_CATEGORICAL_COLUMNS, *extra_features)},
    }
    signs = (when(getbit("sign_mask", lit(bit)) == 1, bit) for bit in range(len(SIGNS)))
    terms = array(
        *signs, *(F.hash(lit(name), value) for name, value in feature_exprs.items())
    )
    split = when(isnull(target), "open").when(col("case_id") % 5 == 0, "test")
    terms_df = cases.withColumn("age", age()).select(
        "case_id",
        target,
        split.otherwise("train").alias("split"),
        array_compact(terms).alias("terms"),
    )
    hasher = HashingTF(
        numFeatures=_NUM_FEATURES, inputCol="terms", outputCol="features"
    )
    return materialize(hasher.transform(terms_df).drop("terms"))


def _filter_split(examples: DataFrame, split: str) -> DataFrame:
    return examples.filter(col("split") == split)


def _fit(estimator: Estimator, training: DataFrame, size: int) -> Model:
    return estimator.setParams(regParam=_PRIOR_CASES / size, tol=1e-4).fit(training)


def _predict_class_probabilities(
    examples: DataFrame, label: Column, classes: int
) -> DataFrame:
    """Add per-class ``probabilities``, which are constant if training has under two classes."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": classes}}
    training = _filter_split(examples, "train").select(
        "features", label.alias("label", metadata=label_metadata)
    )
    class_counts = dict(training.groupBy("label").count().collect())
    if len(class_counts) < 2:
        priors = (
            float(index in class_counts) if class_counts else 1 / classes
            for index in range(classes)
        )
        return examples.withColumn("probabilities", lit(list(priors)))
    model = _fit(LogisticRegression(), training, sum(class_counts.values()))
    return model.transform(examples).withColumn(
        "probabilities", vector_to_array("probability")
    )


def _compute_test_metrics(
    predictions: DataFrame, **metric_exprs: Column
) -> dict[str, float | None]:
    metrics = _filter_split(predictions, "test").agg(
        count("*").alias("cases"), *alias_columns(metric_exprs)
    )
    return metrics.first().asDict()
