"""Test the models against holdout data, reference implementations and synthetic patterns."""

from __future__ import annotations

import json
import math
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.compare import assert_rows_equal, collect_rows
from tests.made_up import DAY, HOUR, MINUTE, at, transaction
from tillwatch import CURRENT_RULES, Rules
from tillwatch.models import anomalies, categories, forecast, risk_factors, segments
from tillwatch.models.classifier import FraudModel
from tillwatch.plans import learned, streams
from tillwatch.plans.inputs import Inputs


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root) -> str:
    return str(data_root / request.param)


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def log_loss(probabilities, labels: pd.Series) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def assert_beats_baseline(scored_pdf: pd.DataFrame, train_pdf: pd.DataFrame) -> None:
    labels = scored_pdf.is_fraud_candidate
    probabilities = scored_pdf.fraud_probability
    assert probabilities.between(0, 1, inclusive="neither").all()
    assert area_under_roc(probabilities, labels) > area_under_roc(
        scored_pdf.amount, labels
    )
    baseline_loss = log_loss(train_pdf.is_fraud_candidate.mean(), labels)
    assert log_loss(probabilities, labels) <= 0.9 * baseline_loss


def test_classifier_beats_baselines_on_holdout(spark, data_dir, tmp_path):
    path = str(tmp_path / "model")
    scored_pdf = table(learned.fraud_flag_classifier(spark, data_dir, model_path=path))
    silver_pdf = table(Inputs(spark, data_dir).silver_core())
    is_train = silver_pdf.transaction_timestamp < learned.HOLDOUT_START
    assert len(scored_pdf) == (~is_train).sum()
    assert_beats_baseline(scored_pdf, silver_pdf[is_train])

    (metrics_file,) = Path(path, "quality").glob("part-*")
    metrics = json.loads(metrics_file.read_text())
    labels = scored_pdf.is_fraud_candidate
    assert metrics["log_loss"] == pytest.approx(
        log_loss(scored_pdf.fraud_probability, labels)
    )
    exact_auc = area_under_roc(scored_pdf.fraud_probability, labels)
    assert metrics["area_under_roc"] == pytest.approx(exact_auc, abs=0.005)


def test_stream_scoring_beats_baselines(spark, data_dir):
    scored_pdf = table(streams.stream_model_scoring(spark, data_dir))
    assert scored_pdf.message_id.is_unique
    assert_beats_baseline(scored_pdf, table(Inputs(spark, data_dir).silver_core()))


def test_reloaded_model_gives_same_scores_without_labels(spark, awkward_dir, tmp_path):
    silver_df = Inputs(spark, awkward_dir).silver_core()
    model = FraudModel.train(silver_df)
    model.save(str(tmp_path / "model"))
    unseen_rows = [
        transaction("t", at("03:00"), user_id="new", merchant="new", amount=amount)
        for amount in (-1e300, 0.0, 1e300)
    ]
    df = (
        made_up.silver(spark, unseen_rows)
        .select(silver_df.columns)
        .union(silver_df.limit(50))
    )
    scored_df = model.score(df).drop("is_fraud_candidate")
    loaded_model = FraudModel.load(spark, str(tmp_path / "model"))
    assert_rows_equal(loaded_model.score(df.drop("is_fraud_candidate")), scored_df)
    assert all(0 < row["fraud_probability"] < 1 for row in collect_rows(scored_df))


def test_model_filtered_to_batch_gives_same_scores(spark, awkward_dir, as_if_huge):
    silver_df = Inputs(spark, awkward_dir).silver_core()
    model = FraudModel.train(silver_df)
    batch_df = silver_df.where(F.col("user_id") == "hot")
    filtered_model = model.narrowed_to(batch_df)
    assert filtered_model.users.count == 1
    assert_rows_equal(filtered_model.score(batch_df), model.score(batch_df))


@pytest.mark.parametrize("flags", [[], [False] * 5, [True] * 5, [True, False]])
def test_training_succeeds_on_degenerate_rows(spark, flags):
    rows = [transaction("t", at("10:00"), is_fraud_candidate=flag) for flag in flags]
    model = FraudModel.train(made_up.silver(spark, rows))
    (scored,) = collect_rows(
        model.score(made_up.silver(spark, [transaction("t", at("11:00"))]))
    )
    assert 0 < scored["fraud_probability"] < 1


def odds_ratios_by_newton(silver_pdf: pd.DataFrame) -> dict[str, float]:
    pdf = silver_pdf[np.isfinite(silver_pdf.amount)]
    terms = {"intercept": np.ones(len(pdf)), "log_amount": np.log1p(pdf.amount.abs())}
    terms["night"] = pdf.hour_of_day < 6
    terms |= {name: pdf.merchant_category == name for name in CURRENT_RULES.categories}
    x = np.column_stack(list(terms.values())).astype(float)
    y = pdf.is_fraud_candidate.to_numpy()
    penalty = np.diag([0.0] + [0.001] * 6)
    weights = np.zeros(7)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * (p * (1 - p))) @ x / len(x) + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(x) + penalty @ weights)
    return dict(zip(terms, np.exp(weights)))


def test_odds_ratios_match_newton_solver(spark, data_dir, awkward_dir):
    edge_case_df = Inputs(spark, awkward_dir).silver()
    retail_df = edge_case_df.where(F.col("merchant_category") == "Retail")
    for silver_df in (Inputs(spark, data_dir).silver(), edge_case_df, retail_df):
        fitted = dict(risk_factors.odds_ratios(silver_df).collect())
        assert fitted == pytest.approx(
            odds_ratios_by_newton(table(silver_df)), rel=1e-8
        )


def test_odds_ratios_are_empty_for_single_class(spark):
    unflagged_df = made_up.silver(spark, [transaction("t", at("10:00"))])
    assert risk_factors.odds_ratios(unflagged_df).isEmpty()


def test_segments_are_compact_and_converged(spark, data_dir):
    users_pdf = (
        table(learned.user_spending_segments(spark, data_dir))
        .set_index("user_id")
        .sort_index()
    )
    silver_pdf = table(Inputs(spark, data_dir).silver())
    silver_pdf = silver_pdf.assign(
        size=np.log1p(silver_pdf.amount.abs()), night=silver_pdf.hour_of_day < 6
    )
    expected = silver_pdf.groupby("user_id").agg(
        n=("size", "size"), s=("size", "mean"), h=("night", "mean")
    )
    features = users_pdf[list(segments.FEATURES)]
    assert np.allclose(features, expected.assign(n=np.log(expected.n)))

    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    assert sorted(users_pdf.segment.unique()) == [0, 1, 2, 3, 4]
    centroids = np.array(
        [points[users_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.95
    assert (
        distances[range(len(users_pdf)), users_pdf.segment].sum()
        <= 0.45 * (points**2).sum()
    )


def test_users_with_identical_features_share_a_segment(spark):
    rows = [
        transaction("t", at("10:00"), user_id=user_id, amount=0.1) for user_id in "abc"
    ]
    rows.append(transaction("t", at("10:00"), user_id="unusable", amount=math.nan))
    result = collect_rows(segments.spending_segments(made_up.silver(spark, rows)))
    assert len(result) == 3 and len({row["segment"] for row in result}) == 1


def test_forecast_beats_mean_baseline(spark, data_dir):
    result_pdf = table(learned.hourly_volume_forecast(spark, data_dir))
    silver_pdf = table(Inputs(spark, data_dir).silver())
    start = learned.HOLDOUT_START
    timestamps = silver_pdf.transaction_timestamp
    train_pdf = silver_pdf[
        timestamps.between(start - 21 * DAY, start, inclusive="left")
    ]
    holdout_pdf = silver_pdf[
        timestamps.between(start, start + 3 * DAY, inclusive="left")
    ]
    counts = holdout_pdf.groupby(
        [holdout_pdf.merchant_category, timestamps.dt.floor("h")]
    ).size()
    keys = list(zip(result_pdf.merchant_category, result_pdf.metric_timestamp))
    assert len(set(keys)) == len(keys) == 360
    assert list(result_pdf.actual_count) == [counts.get(key, 0) for key in keys]

    means = result_pdf.merchant_category.map(
        train_pdf.merchant_category.value_counts() / 504
    )
    errors = [
        ((result_pdf.actual_count - pred) ** 2).sum()
        for pred in (result_pdf.forecast_count, means)
    ]
    assert errors[0] <= 0.7 * errors[1]
    assert (result_pdf.forecast_count >= 0).all()


def test_holdout_data_does_not_leak_into_forecast(spark, awkward_dir):
    silver_df = Inputs(spark, awkward_dir).silver()
    start = learned.HOLDOUT_START
    train_df = silver_df.where(F.col("transaction_timestamp") < start)
    forecasts = (
        forecast.forecast_hourly_volume(df, start).drop("actual_count")
        for df in (silver_df, train_df)
    )
    assert_rows_equal(*forecasts)


def test_injected_anomalies_rank_first_with_expected_reasons(spark, as_if_huge):
    rng = random.Random(4)

    def make_row(txn_id: str, user_id: str, day: int, **overrides) -> dict:
        timestamp = at("12:00") + day * DAY + rng.randrange(300) * MINUTE
        row = transaction(
            txn_id, timestamp, user_id=user_id, amount=rng.lognormvariate(3, 0.1)
        )
        return row | overrides

    rows = [
        make_row("usual", f"user{user}", day) for user in range(10) for day in range(60)
    ]
    rows += [make_row("dear", "user0", 70, amount=9000.0)]
    rows += [make_row("skipped", "user0", 71, amount=math.nan)]
    rows += [
        make_row("night", "user1", 0, transaction_timestamp=at("15:00") - 12 * HOUR)
    ]
    rows += [
        make_row("rush", "user2", 0, transaction_timestamp=at("17:30"))
        for _ in range(6)
    ]
    ranked = collect_rows(
        anomalies.anomaly_scores(made_up.silver(spark, rows)).orderBy("anomaly_rank")
    )
    assert len(ranked) == len(rows) - 1
    assert {(row["transaction_id"], row["main_reason"]) for row in ranked[:8]} == {
        ("dear", "amount_for_merchant"),
        ("night", "time_of_day"),
        ("rush", "rush"),
    }
    scores = [row["anomaly_score"] for row in ranked]
    assert [row["anomaly_rank"] for row in ranked] == [
        1 + scores.index(s) for s in scores
    ]
    assert len(set(scores)) == len(scores)


def test_unsupervised_anomaly_scores_beat_amount_baseline(spark, sample_dir):
    scored_pdf = table(learned.transaction_anomaly_scores(spark, sample_dir))
    labels = scored_pdf.is_fraud_candidate
    assert area_under_roc(scored_pdf.anomaly_score, labels) > area_under_roc(
        scored_pdf.amount, labels
    )


CATEGORY_PROFILES = {
    "Food & Beverage": (2.0, "07:00"),
    "Fuel": (4.0, "19:00"),
    "Retail": (3.0, "14:00"),
}


def get_category_suggestions(
    spark, profiles: dict[str, tuple], rules: Rules = CURRENT_RULES
) -> dict:
    rng = random.Random(6)
    rows = [
        transaction(
            "t",
            at(time_of_day) + day * DAY,
            merchant=name,
            amount=rng.lognormvariate(log_mean, 0.3),
        )
        for name, (log_mean, time_of_day) in profiles.items()
        for day in range(42)
    ]
    suggestions = collect_rows(categories.suggest(made_up.silver(spark, rows), rules))
    return {
        row["merchant"]: (row["suggested_category"], row["basis"])
        for row in suggestions
    }


def test_suggestions_use_spelling_and_name_but_ignore_uninformative_patterns(spark):
    expected = {
        " wal MART": ("Retail", "spelling"),
        "Old_Bakery": ("Food & Beverage", "name"),
        "Pump_Petrol": ("Fuel", "name"),
        **dict.fromkeys(["Petrol_Cafe", "Vegas", "Far_Travel", ""], ("Other", "none")),
    }
    mapped = [name for names in CURRENT_RULES.categories.values() for name in names]
    assert (
        get_category_suggestions(
            spark, dict.fromkeys([*mapped, *expected], CATEGORY_PROFILES["Fuel"])
        )
        == expected
    )


def test_spending_patterns_classify_held_out_merchants(spark):
    labels = {
        f"Nameless{n}": category for n, category in enumerate([*CATEGORY_PROFILES] * 10)
    }
    mapped = list(labels)[:15]
    held_out = list(labels)[15:]
    rules = Rules(
        {
            category: [n for n in mapped if labels[n] == category]
            for category in CATEGORY_PROFILES
        }
    )
    profiles = {name: CATEGORY_PROFILES[category] for name, category in labels.items()}
    suggestions = get_category_suggestions(
        spark, profiles | {"Unlike_Any": (9.0, "03:00")}, rules
    )
    assert suggestions.pop("Unlike_Any") == ("Other", "none")
    assert suggestions == {name: (labels[name], "pattern") for name in held_out}
