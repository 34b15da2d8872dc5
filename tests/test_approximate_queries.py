"""Tests that approximate query results are within their documented error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest
from tastegrid.queries import model, ratings
from tastegrid.queries.model_sql import SCORED
from tastegrid.queries.shared_sql import RATED
from tests import brute_force as plain
from tests.compare import collect_sorted_rows


def test_growth_estimates(spark, data_dir):
    columns = "date_trunc('month', rated_on)::DATE, user_id, item_id"
    dated_rows = plain.fetch_rows(
        data_dir, f"WITH {RATED} SELECT {columns} FROM rated WHERE rated_on IS NOT NULL"
    )
    actual = collect_sorted_rows(ratings.approx_matrix_growth(spark, data_dir))
    assert [row[0] for row in actual] == sorted({month for month, _, _ in dated_rows})
    for month, n_ratings, *estimates in actual:
        pairs = [
            (user, item)
            for rated_month, user, item in dated_rows
            if rated_month <= month
        ]
        assert n_ratings == len(pairs)
        exact_counts = [
            len({user for user, _ in pairs}),
            len({item for _, item in pairs}),
            len(set(pairs)),
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_user_caps_retain_target_percentage(spark, data_dir):
    users = np.array([user for user, _, _ in plain.ratings(data_dir)])
    actual = collect_sorted_rows(ratings.approx_user_caps(spark, data_dir))
    assert [row[0] for row in actual] == (
        list(range(10, 100, 10)) if len(users) else []
    )
    for pct, cap, n_ratings, n_users in actual:
        assert (
            100 * np.mean(users < cap) <= pct + 0.5
            and 100 * np.mean(users <= cap) >= pct - 0.5
        )
        assert (n_ratings, n_users) == (
            np.sum(users <= cap),
            len(set(users[users <= cap])),
        )


def test_residual_quantiles(spark, data_dir):
    residuals_by_rating = dict(
        plain.fetch_rows(
            data_dir,
            f"WITH {SCORED} SELECT rating, list(residual) FROM scored GROUP BY rating",
        )
    )
    actual = collect_sorted_rows(model.approx_residual_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (rating, pct)
        for rating in sorted(residuals_by_rating)
        for pct in (1, 10, 50, 90, 99)
    ]
    for rating, pct, n_scored, residual in actual:
        residuals = np.array(residuals_by_rating[rating])
        assert n_scored == len(residuals) and np.abs(residuals - residual).min() < 1e-9
        assert 100 * np.mean(residuals < residual - 1e-9) <= pct + 1
        assert 100 * np.mean(residuals <= residual + 1e-9) >= pct - 1


def test_sampled_error_is_within_five_standard_errors(spark, data_dir):
    residuals = plain.compute_residuals(
        plain.ratings(data_dir),
        plain.vectors(data_dir, "user"),
        plain.vectors(data_dir, "item"),
    )
    ((n_sampled, estimate),) = model.sampled_squared_error(spark, data_dir).collect()
    assert abs(n_sampled - 0.05 * len(residuals)) <= 5 * math.sqrt(
        0.05 * len(residuals)
    )
    assert abs(estimate - np.sum(residuals**2)) <= 5 * math.sqrt(
        19 * np.sum(residuals**4)
    )


def test_taste_clusters_are_compact_converged_and_deterministic(spark, data_dir):
    users = plain.vectors(data_dir, "user")
    actual = collect_sorted_rows(model.user_taste_clusters(spark, data_dir))
    assert [user for user, _, _ in actual] == sorted(users)
    if users:
        vectors = np.array([users[user] for user in sorted(users)])
        clusters = np.array([row[1] for row in actual])
        assert set(clusters) == set(range(8))
        centroids = np.array(
            [vectors[clusters == cluster].mean(axis=0) for cluster in range(8)]
        )
        distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(vectors)), clusters]
        np.testing.assert_allclose(
            [row[2] for row in actual], assigned_distances, atol=1e-9
        )
        assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
        assert np.sum(assigned_distances**2) <= 0.65 * np.sum(
            (vectors - vectors.mean(axis=0)) ** 2
        )
        assert [
            row[1]
            for row in collect_sorted_rows(model.user_taste_clusters(spark, data_dir))
        ] == list(clusters)


def validate_and_compute_recall(
    rankings_df, true_scores: dict[int, dict[int, float]]
) -> float:
    """Validate the length, order and scores of each ranking, and return recall@10."""
    by_query, hits = defaultdict(list), []
    for query, position, candidate, score in collect_sorted_rows(rankings_df):
        assert (
            position == len(by_query[query]) + 1
            and abs(score - true_scores[query][candidate]) < 1e-9
        )
        by_query[query].append((-round(score, 9), candidate))
    for query, scores in true_scores.items():
        top_scores = sorted(scores.values())[-10:]
        assert by_query[query] == sorted(set(by_query[query])) and len(
            by_query[query]
        ) == len(top_scores)
        hits += [
            scores[candidate] >= top_scores[0] - 1e-9
            for _, candidate in by_query[query]
        ]
    return np.mean(hits) if hits else 1.0


def compute_item_scores(data_dir: str) -> dict[int, dict[int, float]]:
    users = plain.vectors(data_dir, "user")
    items = plain.vectors(data_dir, "item")
    item_matrix = np.reshape(list(items.values()), (-1, 50))
    scores = {
        user: dict(zip(items, (item_matrix @ vector).tolist()))
        for user, vector in users.items()
    }
    for user, item, _ in plain.ratings(data_dir):
        scores.get(user, {}).pop(item, None)
    return scores


def compute_user_cosines(data_dir: str) -> dict[int, dict[int, float]]:
    users = {
        user: vector / np.linalg.norm(vector)
        for user, vector in plain.vectors(data_dir, "user").items()
        if vector.any()
    }
    user_matrix = np.reshape(list(users.values()), (-1, 50))
    cosines = {
        user: dict(zip(users, (user_matrix @ vector).tolist()))
        for user, vector in users.items()
    }
    for user in users:
        del cosines[user][user]
    return cosines
