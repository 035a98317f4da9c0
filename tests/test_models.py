"""Test the models on held-out data and with little or no training data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from sobremesa import models
from sobremesa.models.recommendations import fit, recommend
from sobremesa.operators.sql import SALES, SOLD_DISHES, money_sum
from sobremesa.session import get_shuffle_partitions
from sobremesa.sources import Store, open_source
from tests.awkward import generate_edge_case_tables
from tests.tables import at, items, run_query, rows

EARLY = datetime(2023, 1, 1)
LATE = datetime(2025, 12, 10)


def test_cancellation_risk_meets_auc_and_calibration_thresholds(spark, sample, output):
    risks = dict(rows(models.cancellation_risk(spark, sample, output)))
    statuses = dict(
        rows(
            run_query(
                sample,
                "SELECT id, lower(estado) FROM food_orders WHERE fecha_creacion >= '2025-10-01'",
            )
        )
    )
    assert risks.keys() == statuses.keys()
    cancelled, delivered = (
        np.array([risks[n] for n in statuses if statuses[n] == s])
        for s in ("cancelado", "entregado")
    )
    auc = (np.sign(cancelled[:, None] - delivered).mean() + 1) / 2
    closed = np.concatenate([cancelled, delivered])
    assert auc >= 0.63
    assert closed.mean() == pytest.approx(len(cancelled) / len(closed), abs=0.04)
    assert Store(spark, output).read_report("cancellation_risk")[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.002)


def test_saved_risk_model_scores_without_training_data_or_label_leakage(
    spark, source, output
):
    orders = generate_edge_case_tables(seed=1)["food_orders"]
    initial_risks = rows(
        models.cancellation_risk(spark, source(food_orders=orders), output)
    )
    assert initial_risks and all(0 <= risk <= 1 for _, risk in initial_risks)
    relabeled = {
        n: orders[n - 1] | {"id": n, "estado": "CANCELADO", "fecha_actualizacion": LATE}
        for n, _ in initial_risks
    }
    inference_df = models.cancellation_risk(
        spark, source(food_orders=list(relabeled.values())), output, train=False
    )
    assert rows(inference_df) == initial_risks
    updated_orders = [
        relabeled.get(n, order) for n, order in enumerate(orders, start=1)
    ]
    retrained_df = models.cancellation_risk(spark, source(food_orders=updated_orders))
    assert dict(rows(retrained_df)) == pytest.approx(dict(initial_risks), abs=1e-5)


@pytest.mark.parametrize(
    "past", [[], [{"estado": "CANCELADO"}]], ids=["no class", "one class"]
)
def test_risk_is_constant_with_fewer_than_two_classes(spark, source, past):
    holdout_orders = [
        {"fecha_creacion": LATE},
        {"fecha_creacion": LATE, "usuario_id": 2, "total": 99.0},
    ]
    (_, first_risk), (_, second_risk) = rows(
        models.cancellation_risk(spark, source(food_orders=past + holdout_orders))
    )
    assert 0 < first_risk == second_risk < 1


def test_category_suggestions_meet_accuracy_threshold(spark, sample, output):
    predictions = rows(models.category_suggestions(spark, sample, output))
    unseen_dishes_query = "SELECT id FROM menus WHERE coalesce(trim(categoria), '') = '' OR fecha_creacion >= '2023-12-20'"
    assert [row[:1] for row in predictions] == rows(
        run_query(sample, unseen_dishes_query)
    )
    assert all(
        suggested and 0 <= confidence <= 1 for *_, suggested, confidence in predictions
    )
    accuracy = np.mean(
        [label == suggested for _, label, suggested, _ in predictions if label]
    )
    assert accuracy >= 0.75
    assert Store(spark, output).read_report("category_suggestions")[
        "accuracy"
    ] == pytest.approx(accuracy)


def test_saved_category_model_ignores_case_and_existing_label(spark, source, output):
    examples = [
        ("Flan", " Postre"),
        ("Sopa de ajo", "sopa"),
        ("Caldo", "SOPA"),
        ("🌶", "picante"),
    ]
    menus = [
        {"nombre": name, "categoria": label, "fecha_creacion": EARLY}
        for name, label in examples
    ]
    assert rows(models.category_suggestions(spark, source(menus=menus), output)) == []
    inference_dir = source(
        menus=[
            {"nombre": "FLAN", "categoria": "sopa"},
            {"nombre": "flan"},
            {"nombre": "???"},
        ]
    )
    predictions = rows(
        models.category_suggestions(spark, inference_dir, output, train=False)
    )
    assert [row[:3] for row in predictions] == [
        (1, "sopa", "postre"),
        (2, None, "postre"),
        (3, None, "sopa"),
    ]
    assert predictions[0][3] == predictions[1][3]


def test_categories_per_word_are_bounded(spark, source, output):
    examples = [
        {"nombre": f"plato de tipo{n}", "categoria": f"c{n}", "fecha_creacion": EARLY}
        for n in range(300)
    ]
    source_dir = source(
        menus=[*examples * 3, {"nombre": "tipo77"}, {"nombre": "plato de tipo77"}]
    )
    assert (
        rows(models.category_suggestions(spark, source_dir, output), "suggested")
        == [("c77",)] * 2
    )
    vectors = rows(
        Store(spark, output).read("models/category_suggestions/words"), "lifts"
    )
    assert max(len(lifts) for (lifts,) in vectors) <= 16


def test_suggestions_match_exact_naive_bayes_with_many_imbalanced_categories(
    spark, source, output
):
    examples = [
        (f"plato casero tipo{n} " + " ".join(f"extra{m}" for m in range(30)), f"c{n}")
        for n in range(40)
    ]
    examples = [dish for n, dish in enumerate(examples) for _ in range(4 + n % 3)] + [
        ("plato casero", "small")
    ] * 3
    unlabeled = ["plato casero", "plato tipo7", "casero extra3 tipo20"]
    menus = [
        {
            "nombre": name,
            "descripcion": None,
            "categoria": category,
            "fecha_creacion": EARLY,
        }
        for name, category in examples
    ]
    source_dir = source(
        menus=[*menus, *({"nombre": name, "descripcion": None} for name in unlabeled)]
    )
    predictions = rows(models.category_suggestions(spark, source_dir, output))

    class_counts = Counter(category for _, category in examples)
    vocabulary = {word for name, _ in examples for word in name.split()}

    def compute_joint_prob(name: str, label: str) -> float:
        word_counts = Counter(
            word
            for text, category in examples
            if category == label
            for word in text.split()
        )
        return class_counts[label] * np.prod(
            [
                (word_counts[w] + 0.5) / (word_counts.total() + 0.5 * len(vocabulary))
                for w in name.split()
            ]
        )

    assert predictions[0][2] == "small"
    for name, (*_, suggested, confidence) in zip(unlabeled, predictions, strict=True):
        scores = {label: compute_joint_prob(name, label) for label in class_counts}
        assert suggested == max(scores, key=scores.get)
        assert confidence == pytest.approx(scores[suggested] / sum(scores.values()))


def test_no_suggestion_without_training_examples(spark, source):
    assert rows(
        models.category_suggestions(spark, source(menus=[{"categoria": "sopa"}]))
    ) == [(1, "sopa", None, None)]


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, sample, source
):
    cutoff = datetime(2025, 12, 4)
    forecasts = rows(models.demand_forecast(spark, sample))
    hourly_query = (
        f"SELECT lower(tipo_entrega), date_trunc('hour', fecha_creacion) FROM {SALES}"
    )
    counts = Counter(rows(run_query(sample, hourly_query)))
    order_types = sorted({order_type for order_type, hour in counts if hour < cutoff})
    assert [row[:2] for row in forecasts] == [
        (order_type, cutoff + timedelta(hours=n))
        for order_type in order_types
        for n in range(672)
    ]
    assert all(
        forecast >= 0 and actual == counts[order_type, hour]
        for order_type, hour, forecast, actual in forecasts
    )
    week = timedelta(weeks=1)
    baseline_sse = sum(
        (counts[order_type, cutoff - week + (hour - cutoff) % week] - actual) ** 2
        for order_type, hour, _, actual in forecasts
    )
    assert (
        sum((forecast - actual) ** 2 for *_, forecast, actual in forecasts)
        <= baseline_sse
    )

    history_dir = source()
    history = run_query(sample, f"FROM food_orders WHERE fecha_creacion < '{cutoff}'")
    pq.write_table(history, Path(history_dir, "food_orders.parquet/0.parquet"))
    history_only_forecasts = rows(models.demand_forecast(spark, history_dir))
    assert [row[2] for row in history_only_forecasts] == pytest.approx(
        [row[2] for row in forecasts]
    )


def test_forecast_with_single_training_order(spark, source):
    orders = [
        {"fecha_creacion": datetime(2025, 12, 3, 23)},
        {"fecha_creacion": LATE, "tipo_entrega": "DRONE"},
    ]
    forecasts = rows(
        models.demand_forecast(spark, source(food_orders=orders)), "forecast"
    )
    assert forecasts == [(0.0,)] * 668 + [(1.0,)] * 4


def test_segments_have_low_inertia_and_are_ordered_by_spend(spark, sample, output):
    rfm_query = f"""
        SELECT usuario_id, count(*), {money_sum("total")}, DATE '2026-01-01' - max(fecha_creacion)::DATE FROM {SALES}
        WHERE usuario_id IN (SELECT id FROM users WHERE lower(rol) = 'cliente') GROUP BY usuario_id"""
    assignments = rows(models.customer_segments(spark, sample, output))
    assert [row[:4] for row in assignments] == rows(run_query(sample, rfm_query))
    table = np.array(assignments)
    log_rfm = np.log1p(table[:, 1:4].clip(0))
    features = (log_rfm - log_rfm.mean(0)) / log_rfm.std(0)
    masks = [table[:, 4] == segment for segment in range(1, 6)]
    assert (
        sum(((features[m] - features[m].mean(0)) ** 2).sum() for m in masks)
        <= 0.32 * (features**2).sum()
    )
    assert np.all(np.diff([table[m, 2].mean() for m in masks]) >= 0)
    sizes = rows(Store(spark, output).read("segment_profiles"), "segment", "customers")
    assert sizes == [(segment, m.sum()) for segment, m in enumerate(masks, start=1)]


@pytest.mark.parametrize(
    "totals", [[], [5.0, 1.0], [3.0] * 9, [1.0] * 200 + [2.0, 3.0, 4.0, 5.0]]
)
def test_few_distinct_customer_profiles_get_one_segment_each(spark, source, totals):
    orders = [
        {"usuario_id": n, "total": total} for n, total in enumerate(totals, start=1)
    ]
    segments_df = models.customer_segments(
        spark, source(users=[{}] * len(totals), food_orders=orders)
    )
    assert sorted(set(rows(segments_df, "segment", "spend"))) == list(
        enumerate(sorted(set(totals)), start=1)
    )


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, sample, output
):
    train_dishes = defaultdict(set)
    holdout_dishes = defaultdict(set)
    recommendations = defaultdict(list)
    purchases_query = (
        f"SELECT usuario_id, menu_id, fecha_creacion < '2025-10-01' FROM {SOLD_DISHES}"
    )
    for user, dish, is_train in rows(run_query(sample, purchases_query)):
        (train_dishes if is_train else holdout_dishes)[user].add(dish)
    buyer_counts = Counter(dish for dishes in train_dishes.values() for dish in dishes)
    available = [
        dish
        for (dish,) in rows(run_query(sample, "SELECT id FROM menus WHERE disponible"))
    ]
    popular = sorted(available, key=lambda dish: -buyer_counts[dish])
    for user, *entry in rows(models.dish_recommendations(spark, sample, output)):
        recommendations[user].append(entry)

    assert recommendations.keys() == train_dishes.keys()
    hits = baseline_hits = 0
    for user, entries in recommendations.items():
        ranks, dishes, scores = zip(*entries, strict=True)
        candidates = [dish for dish in popular if dish not in train_dishes[user]]
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(dishes).intersection(candidates)) == 10
        hits += not holdout_dishes[user].isdisjoint(dishes)
        baseline_hits += not holdout_dishes[user].isdisjoint(candidates[:10])
    assert hits >= 1.2 * baseline_hits
    report = Store(spark, output).read_report("dish_recommendations")
    assert (report["hits"], report["baseline_hits"]) == (hits, baseline_hits)


def test_purchase_and_candidate_partitions_are_not_coalesced(
    spark, source, output, capsys
):
    source_dir = source(
        menus=[{}] * 3, food_orders=[{"usuario_id": n} for n in range(400)]
    )
    tables = open_source(spark, source_dir)
    store = Store(spark, output)
    fit(tables["food_orders"], tables["menus"], store)
    assert len(
        store.read("models/dish_recommendations/tried").inputFiles()
    ) == get_shuffle_partitions(spark)
    recommendations_df = recommend(store, 1)
    recommendations_df.explain()
    assert capsys.readouterr().out.count("REPARTITION_BY_NUM") == 2
    assert rows(recommendations_df, "usuario_id", "menu_id") == [
        (n, 2) for n in range(400)
    ]


def test_recommends_all_remaining_dishes_when_few_are_unpurchased(
    spark, source, empty, output
):
    menus = [{}] * 30 + [{"restaurante_id": 2}, {"disponible": False}]
    source_dir = source(
        menus=menus,
        food_orders=[{"items": items(*range(2, 31))}, {"fecha_creacion": at(days=300)}],
    )
    expected = [(1, 1), (1, 31)]
    assert (
        rows(
            models.dish_recommendations(spark, source_dir, output),
            "usuario_id",
            "menu_id",
        )
        == expected
    )
    assert (
        rows(
            models.dish_recommendations(spark, empty, output, train=False),
            "usuario_id",
            "menu_id",
        )
        == expected
    )
