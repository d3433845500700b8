"""Marketing contacts: form inputs, the success model's quality, the grid page."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from lotwise.plans import contact_jobs


def _auc(labels: np.ndarray, scores: np.ndarray) -> float:
    pos, neg = scores[labels == 1], scores[labels == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_success_scores_rank_and_calibrate(spark, medium_dir):
    scores = contact_jobs.success_scores(spark, medium_dir).toPandas()
    contacts = pd.read_parquet(f"{medium_dir}/campaign_contacts.parquet")
    assert len(scores) == len(contacts) and scores.customer_id.is_unique
    assert scores.prob_success.between(0.0, 1.0).all()
    joined = scores.merge(contacts, on="customer_id")
    labelled = joined[joined.is_called.isin(["Success", "Failure"])]
    labels = (labelled.is_called == "Success").astype(int).to_numpy()
    assert _auc(labels, labelled.prob_success.to_numpy()) >= 0.60
    assert abs(labelled.prob_success.mean() - labels.mean()) <= 0.03


def test_equal_inputs_give_equal_scores(spark, medium_dir):
    inputs = contact_jobs.form_inputs(spark, medium_dir).toPandas()
    scores = contact_jobs.success_scores(spark, medium_dir).toPandas()
    merged = inputs.merge(scores, on="customer_id")
    spread = merged.groupby(list(inputs.columns[1:]))["prob_success"].agg(lambda s: s.max() - s.min())
    assert spread.max() == pytest.approx(0.0, abs=1e-12)


def test_model_is_saved_and_reloads(spark, small_dir):
    terms = contact_jobs.success_model(spark, small_dir).toPandas()
    assert list(terms.term)[0] == "intercept" and len(terms) == 8
    model = contact_jobs.load_success_model(spark, small_dir)
    assert model.stages[-1].coefficients.size == 7


def test_scoring_uses_the_published_model_until_contacts_change(spark, tmp_path):
    # Made-up contacts whose only telling input is the employment figure.
    def write(name: str, flipped: bool) -> None:
        rows = [(i, 5000.0 + i, "failure", 1.0, 999, -40.0, 4.0, "mid_income", "Success" if (i > 20) != flipped else "Failure") for i in range(40)]
        names = "customer_id nr_employed poutcome emp_var_rate pdays cons_conf_idx euribor3m job_transformed is_called".split()
        table = pd.DataFrame(rows, columns=names).astype({"pdays": "int32"})
        table.to_parquet(f"{tmp_path}/{name}", index=False)

    write("campaign_contacts.parquet", flipped=False)
    folder = str(tmp_path)
    assert contact_jobs.load_success_model(spark, folder) is None
    first = contact_jobs.current_success_model(spark, folder)
    again = contact_jobs.current_success_model(spark, folder)
    assert first.stages[-1].uid == again.stages[-1].uid
    held = contact_jobs.success_scores(spark, folder)
    (tmp_path / "campaign_contacts.parquet").rename(tmp_path / "earlier.parquet")
    write("campaign_contacts.parquet", flipped=True)
    newer = contact_jobs.current_success_model(spark, folder)
    assert newer.stages[-1].coefficients[0] < 0 < first.stages[-1].coefficients[0]
    assert held.count() == 40


def test_form_inputs_have_no_nulls(spark, small_dir):
    inputs = contact_jobs.form_inputs(spark, small_dir).toPandas()
    assert not inputs.isna().any().any()


def test_repeated_customer_ids_keep_one_row_each(spark):
    from lotwise.operators import contacts

    # Made-up contacts: the same id twice with different call results, and nulls.
    rows = [
        (7, 5099.1, "success", -1.8, 3, -46.2, 1.3, "no_income", "Success"),
        (7, 5228.1, "failure", 1.4, None, -36.4, 4.9, "income", "Failure"),
        (8, None, None, None, None, None, None, None, "Not Called"),
    ]
    frame = spark.createDataFrame(
        rows,
        "customer_id int, nr_employed double, poutcome string, emp_var_rate double, pdays int, "
        "cons_conf_idx double, euribor3m double, job_transformed string, is_called string",
    )
    out = contacts.labelled_inputs(frame).orderBy("customer_id", "nr_employed").toPandas()
    assert len(out) == 3
    assert list(out.label.fillna(-1.0)) == [1.0, 0.0, -1.0]
    assert out[out.customer_id == 8].iloc[0].nr_employed == 0.0


def _newton_logistic(features: np.ndarray, labels: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic weights (intercept first) with half their squares as penalty, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    penalty = np.array([0.0] + [1.0] * features.shape[1])
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-(x @ w)))
        gradient = x.T @ (labels - p) - penalty * w
        hessian = (x * (p * (1.0 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        w += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def test_success_model_matches_a_direct_likelihood_fit(spark, medium_dir):
    from lotwise.operators import contacts
    from lotwise.sources.tables import read_contacts

    terms = contact_jobs.success_model(spark, medium_dir).toPandas()
    rows = contacts.labelled_inputs(read_contacts(spark, medium_dir)).toPandas()
    rows = rows[rows.label.notna()]
    features = rows[list(contacts.FORM_INPUTS)].to_numpy(dtype=float)
    direct = _newton_logistic(features, rows.label.to_numpy(dtype=float))
    # Compare predicted log-odds, which stay well defined when inputs are
    # nearly collinear and single weights are not pinned down.
    x = np.column_stack([np.ones(len(features)), features])
    spark_odds = x @ terms.weight.to_numpy()
    assert np.max(np.abs(spark_odds - x @ direct)) <= 1e-3 * max(1.0, np.max(np.abs(x @ direct)))
    assert terms.weight.to_numpy()[1:] == pytest.approx(direct[1:], abs=1e-4)


def test_call_list_ranks_uncalled_contacts_by_success(spark, small_dir):
    ranked = contact_jobs.contacts_to_call(spark, small_dir).toPandas().sort_values("position")
    scores = contact_jobs.success_scores(spark, small_dir).toPandas().set_index("customer_id").prob_success
    contacts = pd.read_parquet(f"{small_dir}/campaign_contacts.parquet")
    uncalled = contacts[contacts.is_called == "Not Called"].customer_id
    expected = sorted(uncalled, key=lambda customer: (-scores[customer], customer))
    assert list(ranked.customer_id) == expected
    assert list(ranked.position) == list(range(1, len(expected) + 1))
