"""Marketing contacts: the success form's inputs, a logistic success model, the grid.

The model is Spark ML's logistic regression on the seven form inputs, trained
only on contacts whose call has a result.  A light penalty on the weights makes the
fit unique where inputs move together; the intercept carries none, so the fitted
probabilities average to the training success rate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.missing import number_or_null
from lotwise.operators.browse import table_page, table_sort

# The form's inputs, in the form's order.
FORM_INPUTS = (
    "nr_employed",
    "poutcome_success",
    "emp_var_rate",
    "pdays",
    "cons_conf_idx",
    "euribor3m",
    "job_transformed_no_income",
)

CALL_SUCCESS = "Success"
CALL_FAILURE = "Failure"
NOT_CALLED = "Not Called"


def _form_input_columns() -> list:
    """The seven form inputs as columns, in the form's order."""
    return [
        F.coalesce(number_or_null(F.col("nr_employed")), F.lit(0.0)).alias("nr_employed"),
        F.when(F.col("poutcome") == F.lit("success"), 1).otherwise(0).cast("int").alias("poutcome_success"),
        F.coalesce(number_or_null(F.col("emp_var_rate")), F.lit(0.0)).alias("emp_var_rate"),
        F.coalesce(F.col("pdays"), F.lit(0)).cast("int").alias("pdays"),
        F.coalesce(number_or_null(F.col("cons_conf_idx")), F.lit(0.0)).alias("cons_conf_idx"),
        F.coalesce(number_or_null(F.col("euribor3m")), F.lit(0.0)).alias("euribor3m"),
        F.when(F.col("job_transformed") == F.lit("no_income"), 1)
        .otherwise(0)
        .cast("int")
        .alias("job_transformed_no_income"),
    ]


def _label_column():
    """1.0 for a successful call, 0.0 for a failed one, else null."""
    return (
        F.when(F.col("is_called") == F.lit(CALL_SUCCESS), F.lit(1.0))
        .when(F.col("is_called") == F.lit(CALL_FAILURE), F.lit(0.0))
        .alias("label")
    )


def success_form_inputs(contacts: DataFrame) -> DataFrame:
    """The seven inputs per contact; a missing input becomes 0, as the form does."""
    return contacts.select("customer_id", *_form_input_columns())


def labelled_inputs(contacts: DataFrame) -> DataFrame:
    """Form inputs with the call label (null for contacts without a result).

    One projection of each contact row: no join, so repeated customer ids keep
    one row each and the scan is not shuffled.
    """
    return contacts.select("customer_id", *_form_input_columns(), _label_column())


def success_pipeline(contacts: int, max_iter: int = 1000) -> Pipeline:
    """Assemble the seven inputs and fit a logistic regression to ``contacts`` rows.

    The penalty is half the sum of the squared weights, for all rows together.
    """
    assembler = VectorAssembler(inputCols=list(FORM_INPUTS), outputCol="features")
    logistic = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=max_iter, tol=1e-13,
        regParam=1.0 / contacts, standardization=False,
    )
    return Pipeline(stages=[assembler, logistic])


def train_success_model(inputs: DataFrame) -> PipelineModel | None:
    """Fit the success model on labelled rows only; None unless both results occur."""
    labelled = inputs.where(F.col("label").isNotNull())
    results = [row["count"] for row in labelled.groupBy("label").count().collect()]
    return success_pipeline(sum(results)).fit(labelled) if len(results) == 2 else None


def _with_success(model: PipelineModel | None, inputs: DataFrame) -> DataFrame:
    if model is None:
        return inputs.withColumn("prob_success", F.lit(None).cast("double"))
    return model.transform(inputs).withColumn("prob_success", vector_to_array(F.col("probability")).getItem(1))


def score_contacts(model: PipelineModel | None, inputs: DataFrame) -> DataFrame:
    """``customer_id, prob_success`` for every contact, labelled or not; null without a model."""
    return _with_success(model, inputs).select("customer_id", "prob_success")


def call_list(model: PipelineModel | None, contacts: DataFrame) -> DataFrame:
    """The contacts not called yet, the likeliest successes first, ties by customer."""
    shown = ("customer_id", "age", "job_transformed", "poutcome", "is_called")
    uncalled = contacts.where(F.col("is_called") == F.lit(NOT_CALLED)).select(*shown, *_form_input_columns())
    scored = _with_success(model, uncalled).select(*shown[:-1], "prob_success", "is_called")
    return table_sort(scored, [("prob_success", "desc")], "customer_id")


def model_coefficients(model: PipelineModel) -> list[tuple[str, float]]:
    """(term, weight) of the fitted model: the intercept, then one per input."""
    logistic = model.stages[-1]
    weights = list(logistic.coefficients.toArray())
    return [("intercept", float(logistic.intercept))] + [
        (name, float(w)) for name, w in zip(FORM_INPUTS, weights)
    ]


def contacts_grid_page(contacts: DataFrame, page: int = 0, size: int = 250) -> DataFrame:
    """A page of uncalled contacts sorted by age desc, income class, id; nulls last."""
    uncalled = contacts.where(F.col("is_called") == F.lit(NOT_CALLED)).select(
        "customer_id", "age", "job_transformed", "poutcome", "is_called"
    )
    spec = [("age", "desc"), ("job_transformed", "asc"), ("customer_id", "asc")]
    return table_page(uncalled, spec, "customer_id", page, size)
