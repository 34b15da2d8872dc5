"""Tests that the output store publishes versions atomically."""

import pytest

from tastegrid.session import create_local_df
from tastegrid.sources import store as store_module
from tests.compare import collect_sorted_rows


@pytest.fixture
def table(spark):
    return lambda *rows: create_local_df(spark, rows, "key bigint, value string")


def test_read_from_empty_store_raises(store):
    with pytest.raises(FileNotFoundError):
        store.read("words")


def test_publish_is_atomic_and_retains_previous_versions(store, table):
    store.replace("words", table((1, "old")))
    with store.publish(note=5) as version:
        version.replace("words", table((2, "new")))
        version.append("more", table((3, "more")))
        assert collect_sorted_rows(store.read("words")) == [(1, "old")]
    assert (store.current().number, store.current().notes) == (2, {"note": 5})
    assert collect_sorted_rows(store.read("words")) + collect_sorted_rows(
        store.read("more")
    ) == [(2, "new"), (3, "more")]
    assert collect_sorted_rows(store.version(1).read("words")) == [(1, "old")]


def test_interrupted_publish_leaves_current_version_unchanged(store, table):
    store.replace("words", table((1, "old")))
    with pytest.raises(InterruptedError), store.publish() as version:
        version.upsert("words", table((1, "lost")), ["key"])
        raise InterruptedError
    assert collect_sorted_rows(store.read("words")) == [(1, "old")]


def test_concurrent_publish_of_same_version_raises(store, table):
    with pytest.raises(FileExistsError), store.publish():
        store.replace("words", table((1, "first")))
    assert collect_sorted_rows(store.read("words")) == [(1, "first")]


def test_compaction_preserves_rows(store, table, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    changes = [(step % 3, f"step {step}") for step in range(7)]
    base_rows = [(key, f"base {key}") for key in range(2000)]
    store.replace("keyed", table(*base_rows))
    for change in changes:
        with store.publish() as version:
            version.upsert("keyed", table(change), ["key"])
            version.append("log", table(change))
    assert collect_sorted_rows(store.read("keyed")) == sorted(
        dict(base_rows + changes).items()
    )
    assert collect_sorted_rows(store.read("log")) == sorted(changes)
    assert (
        len(version.paths("keyed")) <= 3
        and version.paths("keyed")[0] == store.version(1).paths("keyed")[0]
    )
