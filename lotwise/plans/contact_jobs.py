"""Jobs over the marketing contacts: form inputs, the success model, the grid."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import contacts
from lotwise.session import table_path
from lotwise.sources import versions
from lotwise.sources.tables import read_contacts, table_location


def form_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The success form's seven inputs per contact, missing values as 0."""
    return contacts.success_form_inputs(read_contacts(spark, data_dir))


SUCCESS_FORM_INPUTS_SQL = """SELECT customer_id, coalesce(nr_employed, 0.0) AS nr_employed,
  CAST(CASE WHEN poutcome = 'success' THEN 1 ELSE 0 END AS INTEGER) AS poutcome_success,
  coalesce(emp_var_rate, 0.0) AS emp_var_rate, CAST(coalesce(pdays, 0) AS INTEGER) AS pdays,
  coalesce(cons_conf_idx, 0.0) AS cons_conf_idx, coalesce(euribor3m, 0.0) AS euribor3m,
  CAST(CASE WHEN job_transformed = 'no_income' THEN 1 ELSE 0 END AS INTEGER) AS job_transformed_no_income
FROM campaign_contacts"""


def _model_root(spark: SparkSession, data_dir: str) -> str:
    return table_path(spark, data_dir, "contact_success_model")


def _contacts_state(spark: SparkSession, data_dir: str) -> str:
    return versions.state_of(spark, table_location(spark, data_dir, "campaign_contacts"))


def load_success_model(spark: SparkSession, data_dir: str) -> PipelineModel | None:
    """The published success model of the contacts as they are now, or None."""
    folder = versions.latest(spark, _model_root(spark, data_dir), _contacts_state(spark, data_dir))
    return None if folder is None else PipelineModel.load(f"{folder}/model")


def train_and_publish(spark: SparkSession, data_dir: str) -> PipelineModel | None:
    """Train the success model on called contacts and publish it as a new version.

    Nothing is published unless both call results occur.
    """
    state = _contacts_state(spark, data_dir)
    model = contacts.train_success_model(contacts.labelled_inputs(read_contacts(spark, data_dir)))
    if model is not None:
        folder = versions.new_version(_model_root(spark, data_dir))
        model.save(f"{folder}/model")
        versions.publish(spark, folder, state)
    return model


def current_success_model(spark: SparkSession, data_dir: str) -> PipelineModel | None:
    """The published model; it is trained first if the contacts changed since, or none exists."""
    return load_success_model(spark, data_dir) or train_and_publish(spark, data_dir)


def success_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish the success model; return its terms and weights as saved."""
    trained = train_and_publish(spark, data_dir)
    terms = [] if trained is None else contacts.model_coefficients(load_success_model(spark, data_dir))
    return spark.createDataFrame(terms, "term string, weight double")


def success_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a call succeeds, for every contact, by the published model."""
    inputs = contacts.labelled_inputs(read_contacts(spark, data_dir))
    return contacts.score_contacts(current_success_model(spark, data_dir), inputs)


def contacts_to_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """All contacts still to be called, ranked by the probability that the call succeeds."""
    return contacts.call_list(current_success_model(spark, data_dir), read_contacts(spark, data_dir))


def uncalled_contacts_page(spark: SparkSession, data_dir: str, page: int = 0, size: int = 250) -> DataFrame:
    """A page of the uncalled contacts in the grid's sort order."""
    rows = contacts.contacts_grid_page(read_contacts(spark, data_dir), page, size)
    return rows.withColumn("position", F.col("position").cast("int"))


CONTACTS_GRID_PAGE_SQL = """SELECT CAST(row_number() OVER (ORDER BY age DESC NULLS LAST,
         job_transformed ASC NULLS LAST, customer_id ASC NULLS LAST) AS INTEGER) AS position,
       customer_id, age, job_transformed, poutcome, is_called
FROM campaign_contacts WHERE is_called = 'Not Called'
ORDER BY position LIMIT 250"""
