from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from tests.support import (
    run_reference_query,
    create_df,
    make_raw_order_line,
    collect_sorted,
)
from tillhouse.jobs.training import train_and_score
from tillhouse.plans.silver import clean_orders
from tillhouse.queries import models
from tillhouse.sources.schemas import RAW_ORDERS

CUTOFF = datetime(2026, 1, 5)


def area_under_roc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    mean_rank_sum = sum(
        np.searchsorted(negatives, positives, side).mean() for side in ("left", "right")
    )
    return mean_rank_sum / 2 / len(negatives)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_holdout_auc_is_comparable_to_category_rate_baseline(spark, samples, scale):
    orders_pdf = (
        run_reference_query("orders_silver", samples / scale)
        .to_pandas()
        .dropna(subset="order_ts")
    )
    orders_pdf["label"] = (orders_pdf["order_status"] == "Devolución").astype(int)
    orders_pdf["category"] = (
        orders_pdf["item_category"].fillna("").str.split(" > ").str[0]
    )
    train_pdf = orders_pdf[orders_pdf["order_ts"] < CUTOFF]
    test_pdf = orders_pdf[orders_pdf["order_ts"] >= CUTOFF]
    return_rates = test_pdf["category"].map(
        train_pdf.groupby("category")["label"].mean()
    )
    baseline_auc = area_under_roc(
        test_pdf["label"], return_rates.fillna(train_pdf["label"].mean())
    )

    scored_pdf = (
        models.return_model_train(spark, str(samples / scale)).toArrow().to_pandas()
    )
    assert sorted(zip(scored_pdf["order_id"], scored_pdf["label"])) == sorted(
        zip(test_pdf.order_id, test_pdf.label)
    )
    assert scored_pdf["prediction_score"].between(0, 1).all()
    assert (
        area_under_roc(scored_pdf["label"], scored_pdf["prediction_score"])
        >= baseline_auc - 0.02
    )


def test_scoring_avoids_label_leakage_and_handles_unseen_categories(spark, path):
    def score_orders(status: str) -> list[tuple]:
        before_cutoff = {"order_time": "Jan 1 2026  9:00AM"}
        records = [
            *5 * [make_raw_order_line(**before_cutoff)],
            make_raw_order_line(
                **before_cutoff, s_item_category="Ropa", s_order_status="Devolución"
            ),
            make_raw_order_line(
                order_ref="risky", s_item_category="Ropa > Batas", s_order_status=status
            ),
            make_raw_order_line(order_ref="safe", s_order_status=status),
            make_raw_order_line(
                order_ref="unseen", s_item_category=None, s_sales_channel="new"
            ),
        ]
        orders_df = clean_orders(create_df(spark, RAW_ORDERS, records))
        return collect_sorted(
            train_and_score(orders_df, CUTOFF, path), "prediction_score", "order_id"
        )

    sale_scores = score_orders("Venta")
    assert [order_id for _, order_id in sale_scores] == ["safe", "unseen", "risky"]
    assert score_orders("Devolución") == sale_scores


def test_calibration_matches_isotonic_regression(spark, data_dir):
    labels = defaultdict(lambda: defaultdict(list))
    for row in run_reference_query("judged_scorings", data_dir).to_pylist():
        labels[row["model_id"]][row["score"]].append(row["label"])

    expected = []
    for model_id, by_score in sorted(labels.items()):
        scores = sorted(by_score)
        cum_count, cum_sum = (
            np.cumsum([0, *(agg(by_score[s]) for s in scores)]) for agg in (len, sum)
        )
        for i, score in enumerate(scores):
            # Max-min formula: the fit is the max over starts of the min over ends of a range's mean label.
            means = (
                (cum_sum[i + 1 :] - cum_sum[j]) / (cum_count[i + 1 :] - cum_count[j])
                for j in range(i + 1)
            )
            fit = pytest.approx(max(mean.min() for mean in means))
            expected.append(
                (model_id, score, len(by_score[score]), sum(by_score[score]), fit)
            )
    assert collect_sorted(models.score_calibration(spark, data_dir)) == expected
