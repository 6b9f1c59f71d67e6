"""Evaluate approximate aggregates and ML models against exact values or held-out rows."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tallyhouse import Warehouse
from tallyhouse.plans.bank import estimates, failure_model
from tallyhouse.plans.bank.anomalies import score_unusual_transactions
from tallyhouse.plans.bank.segments import segment_customers
from tallyhouse.plans.workforce.salary_model import predict_salaries
from tests.support.rows import account, at, customer, employee, transaction
from tests.support.world import World, bag, by_key, read_tables, records


@pytest.fixture(params=["sample", "awkward"])
def source(request):
    return request.getfixturevalue(f"{request.param}_source")


def completed(source: str) -> list[dict]:
    transactions = read_tables(source, "bank_transactions")["bank_transactions"]
    return [row for row in transactions if row["status"] == "completed"]


def test_approx_account_counts_are_within_five_percent(spark, source):
    groups = defaultdict(list)
    for row in completed(source):
        if row["created_at"]:
            groups[row["created_at"].date().replace(day=1), row["type"]].append(row)

    for estimate in records(estimates.approx_active_accounts(spark, source)):
        rows = groups.pop((estimate["month"], estimate["type"]))
        assert estimate["tx_count"] == len(rows)
        for metric, account_col in (
            ("senders", "from_account_id"),
            ("receivers", "to_account_id"),
        ):
            exact_count = len({row[account_col] for row in rows} - {None})
            assert estimate[metric] == pytest.approx(exact_count, rel=0.05)
    assert not groups


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, source):
    groups = defaultdict(list)
    for row in completed(source):
        if row["amount_kzt"] is not None:
            groups[row["type"], row["currency"]].append(row["amount_kzt"])

    for estimate in records(estimates.approx_amount_quantiles(spark, source)):
        amounts = groups.pop((estimate["type"], estimate["currency"]))
        for name, quantile in estimates.QUANTILES.items():
            assert estimate[name] in amounts
            assert (
                np.mean([amount < estimate[name] for amount in amounts])
                <= quantile + 0.002
            )
            assert (
                np.mean([amount <= estimate[name] for amount in amounts])
                >= quantile - 0.002
            )
    assert not groups


def test_failure_model_meets_auc_threshold_on_held_out_month(
    spark, sample_source, tmp_path
):
    scores_df = failure_model.predict_failed_transactions(
        spark, sample_source, str(tmp_path)
    )
    warehouse = Warehouse(spark, sample_source, str(tmp_path))
    test_df = warehouse.read("bank_transactions").where("created_at >= '2024-06-01'")

    probabilities = (
        test_df.join(scores_df, "transaction_id")
        .toPandas()
        .set_index("status")
        .failure_probability
    )
    margins = np.subtract.outer(
        probabilities["failed"].values, probabilities["completed"].values
    )
    assert (np.sign(margins).mean() + 1) / 2 >= 0.68

    assert bag(
        failure_model.score(warehouse, test_df.drop("status", "completed_at"))
    ) == bag(scores_df)


def test_failure_model_scores_without_training_history(world):
    world.add(bank_transactions=[transaction("t", None, None, None)])
    scores_df = world.run(failure_model.predict_failed_transactions)
    assert by_key(scores_df, "transaction_id", "failure_probability") == {
        "t": pytest.approx(0.5)
    }


def test_salary_model_beats_median_baseline_on_held_out_rows(spark, sample_source):
    salaries_pdf = predict_salaries(spark, sample_source).where("salary > 0").toPandas()
    salaries_pdf = salaries_pdf.astype({"salary": float})
    test_pdf = salaries_pdf[salaries_pdf.held_out]
    train_median = salaries_pdf[~salaries_pdf.held_out].salary.median()
    mae = (test_pdf.salary - test_pdf.predicted_salary).abs().mean()
    assert mae <= 0.85 * (test_pdf.salary - train_median).abs().mean()


def test_held_out_salaries_do_not_leak_into_training(spark, tmp_path):
    def get_predictions(held_out_salary: int) -> dict:
        employees = [
            employee(1, age=30),
            employee(2, None, -1),
            employee(5, salary=held_out_salary),
        ]
        world = World(spark, tmp_path / str(held_out_salary)).add(employees=employees)
        return by_key(world.run(predict_salaries), "emp_id", "predicted_salary")

    expected = pytest.approx(dict.fromkeys([1, 2, 5], 50_000))
    assert get_predictions(1) == get_predictions(9_000_000) == expected


def test_segments_are_compact_and_match_nearest_centroid(spark, sample_source):
    customers_pdf = (
        segment_customers(spark, sample_source).toPandas().set_index("customer_id")
    )
    accounts = read_tables(sample_source, "bank_accounts")["bank_accounts"]
    customer_by_account = {row["account_id"]: row["customer_id"] for row in accounts}
    for direction, account_col in (
        ("sent", "from_account_id"),
        ("received", "to_account_id"),
    ):
        amounts = defaultdict(list)
        for row in completed(sample_source):
            amounts[customer_by_account.get(row[account_col])].append(
                row["amount_kzt"] or 0
            )
        for customer_id, count, total_kzt in customers_pdf[
            [f"{direction}_count", f"{direction}_kzt"]
        ].itertuples():
            assert (count, total_kzt) == (
                len(amounts[customer_id]),
                sum(amounts[customer_id]),
            )

    log_features = np.log1p(
        customers_pdf.drop(columns="segment").astype(float).clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers_pdf.segment).mean()
    sq_distances = pd.DataFrame(
        {
            label: ((scaled_features - centroid) ** 2).sum(axis=1)
            for label, centroid in centroids.iterrows()
        }
    )
    assigned_sq_distances = sq_distances.values[
        np.arange(len(scaled_features)), customers_pdf.segment
    ]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= (scaled_features**2).values.sum() / 5


def test_identical_customers_share_a_segment(world):
    world.add(bank_customers=[customer("a"), customer("b")])
    assert by_key(world.run(segment_customers), "customer_id", "segment") == {
        "a": 0,
        "b": 0,
    }


def test_anomalies_score_highest_with_expected_main_reason(world):
    baseline = [
        transaction(f"t{n}", "a", "shop", 1_000 + n, created_at=at(days=-n))
        for n in range(90)
    ]
    anomalies = [
        transaction("amount", "a", "shop", 900_000),
        transaction("hour", "a", "shop", 1_000, created_at=at(hours=-9)),
        transaction("counterparty", "a", "stranger", 1_000),
    ]
    row_with_nulls = transaction("unknown", "a", "shop", None, created_at=None)
    world.add(
        bank_accounts=[account("A", "ann")],
        bank_transactions=[*baseline, *anomalies, row_with_nulls],
    )

    scored = sorted(
        records(world.run(score_unusual_transactions)), key=lambda row: -row["score"]
    )
    assert len(scored) == 94
    assert all(row["main_reason"] == row["transaction_id"] for row in scored[:3])
    assert [row["transaction_id"] for row in scored if row["is_unusual"]] == ["amount"]
