"""Tests that training and evaluation limit peak disk usage from shuffle files and checkpoints."""

import os
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from pathlib import Path
from threading import Event, Thread

import numpy as np
import pytest
from pyspark.sql import SparkSession
from tastegrid.model import SIDES, Hyperparameters
from tastegrid.operators.training import fit, fit_candidates
from tastegrid.plans import sizing
from tastegrid.session import scoped_settings
from tests.compare import collect_sorted_rows

N_USERS = 20_000
USER_BYTES = N_USERS * 50 * 8


@dataclass
class PeakDiskUsage:
    """Peak size in bytes of new shuffle files and new checkpoints, tracked separately."""

    shuffles: int = 0
    checkpoints: int = 0


@contextmanager
def disk_peaks(spark: SparkSession) -> Iterator[PeakDiskUsage]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    locations = {
        "shuffles": (list(local_dirs), "*/shuffle_*.data"),
        "checkpoints": ([spark.conf.get("spark.checkpoint.dir")], "*/rdd-*/part-*"),
    }

    def list_files(kind: str) -> set[Path]:
        directories, pattern = locations[kind]
        return {
            file for directory in directories for file in Path(directory).glob(pattern)
        }

    peaks = PeakDiskUsage()
    stop_event = Event()
    existing_files = {kind: list_files(kind) for kind in locations}

    def poll_disk_usage() -> None:
        while not stop_event.wait(0.02):
            for kind in locations:
                with suppress(FileNotFoundError):
                    size = sum(
                        map(os.path.getsize, list_files(kind) - existing_files[kind])
                    )
                    setattr(peaks, kind, max(size, getattr(peaks, kind)))

    monitor_thread = Thread(target=poll_disk_usage)
    monitor_thread.start()
    try:
        yield peaks
    finally:
        stop_event.set()
        monitor_thread.join()


@pytest.fixture
def ratings(spark):
    """Generate three ratings per user, with 10% of all ratings on one hot item."""
    item_expr = "if(id % 10 = 0, -7, pmod(xxhash64(id), 1500)) AS item_id"
    return spark.range(0, 3 * N_USERS, 1, 2).selectExpr(
        "id div 3 AS user_id", item_expr, "double(id % 5 + 1) AS rating"
    )


@pytest.mark.parametrize("heavy_ratings", [90, 4000])
def test_waves_reduce_peak_shuffle_size_without_changing_model(
    spark, ratings, heavy_ratings
):
    with scoped_settings(spark, {sizing.HEAVY_RATINGS.setting: str(heavy_ratings)}):
        with disk_peaks(spark) as baseline_peaks:
            expected = fit(
                ratings, Hyperparameters(rank=30), max_iterations=3, tolerance=10
            )
        with scoped_settings(
            spark, {"spark.tastegrid.waveRatings": "40000"}
        ), disk_peaks(spark) as wave_peaks:
            actual = fit(
                ratings, Hyperparameters(rank=30), max_iterations=3, tolerance=10
            )
    assert wave_peaks.shuffles < 0.7 * baseline_peaks.shuffles
    assert [step.cost for step in actual.history] == pytest.approx(
        [step.cost for step in expected.history], rel=1e-9
    )
    assert len(actual.history) == 2
    for side in SIDES:
        actual_vectors, expected_vectors = (
            [vector for _, vector in collect_sorted_rows(result.model.table(side))]
            for result in (actual, expected)
        )
        np.testing.assert_allclose(actual_vectors, expected_vectors, atol=1e-8)


def test_released_user_vectors_are_recomputed_on_read(ratings):
    (snapshot,) = fit_candidates(
        ratings.limit(300), [Hyperparameters(rank=2)], iterations=1
    )
    expected = collect_sorted_rows(snapshot.model.users)
    snapshot.release_users()
    assert collect_sorted_rows(snapshot.model.users) == expected
