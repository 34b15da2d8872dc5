"""Incremental maintenance jobs for stored tables. Each job is safe to rerun."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tastegrid.model import ITEMS, SIDES, USERS
from tastegrid.operators import latest
from tastegrid.operators.indexing import index_new_ids, build_rating_dictionaries
from tastegrid.operators.ratings import (
    PAIR_KEYS,
    union_sources,
    filter_complete,
    deduplicate_events,
)
from tastegrid.operators.solving import refit, solve_side
from tastegrid.plans.lineage import checkpoint
from tastegrid.plans.skew import join_lookup
from tastegrid.sources.models import load_model
from tastegrid.sources.store import VersionedStore, Version

RATINGS = "ratings"
CURRENT_RATINGS = "current_ratings"
DICTIONARIES = "dictionaries"


def store_current_ratings(ratings: DataFrame, store: VersionedStore) -> None:
    """Publish a table with the latest rating for each user-item pair."""
    store.replace(CURRENT_RATINGS, latest.latest_ratings_from_table(ratings))


def merge_feed(feed: DataFrame, store: VersionedStore) -> DataFrame:
    """Upsert new and updated ratings from the feed into the current ratings table; return the changed rows."""
    with store.publish() as version:
        changes = latest.filter_new_or_updated(
            latest.latest_ratings_from_feed(feed), version.read(CURRENT_RATINGS)
        )
        return version.upsert(CURRENT_RATINGS, changes, PAIR_KEYS)


def store_dictionaries(ratings: DataFrame, store: VersionedStore) -> DataFrame:
    """Publish and return the id dictionaries of a rating table. ``added_in`` is the version that added an entry."""
    with store.publish() as version:
        return version.replace(
            DICTIONARIES,
            build_rating_dictionaries(ratings).withColumn(
                "added_in", lit(version.number)
            ),
        )


def extend_dictionaries(ratings: DataFrame, store: VersionedStore) -> DataFrame:
    """Append new ids to the stored dictionaries, leaving existing entries unchanged; return the new entries."""
    with store.publish() as version:
        new_entries = index_new_ids(version.read(DICTIONARIES), ratings)
        return version.append(
            DICTIONARIES, new_entries.withColumn("added_in", lit(version.number))
        )


def fold_in_users(feed: DataFrame, store: VersionedStore, reg: float) -> DataFrame:
    """Fit vectors for feed users without a valid one, upsert them into the stored model, and return them."""
    with store.publish() as version:
        model = load_model(version)
        events = checkpoint(
            join_lookup(
                deduplicate_events(feed), model.usable(USERS), USERS.key, "left_anti"
            )
        )
        return version.upsert(
            USERS.table,
            solve_side(events, USERS, model.items, reg, model.rank),
            [USERS.key],
        )


def refresh_items(
    ratings: DataFrame, feed: DataFrame, store: VersionedStore, reg: float
) -> DataFrame:
    """Refit the items that known users rated in the feed, upsert them into the stored model, and return them."""
    with store.publish() as version:
        model = load_model(version)
        events = checkpoint(
            join_lookup(
                deduplicate_events(feed), model.usable(USERS), USERS.key, "left_semi"
            )
        )
        history = union_sources({"table": ratings, "feed": events})
        return version.upsert(
            ITEMS.table,
            refit(history, events, ITEMS, model.users, reg, model.rank),
            [ITEMS.key],
        )


def expire_ratings(
    store: VersionedStore, cutoff_date: datetime.date, reg: float
) -> Version:
    """Delete stored ``ratings`` dated before ``cutoff_date`` and refit the affected model vectors.

    Affected users are refitted on their remaining ratings first, followed by affected items. An id with no usable
    ratings left loses its vector, and no new vectors are added. The ratings and model are published in the same
    version; if nothing expires, no version is created. Undated ratings are kept.
    """
    snapshot = store.current()
    is_expired = coalesce(col("rated_on") < cutoff_date, lit(False))
    expired = snapshot.read(RATINGS).filter(is_expired)
    model = load_model(snapshot)
    if expired.isEmpty():
        return snapshot
    with store.publish(keep_from=cutoff_date.isoformat()) as version:
        retained, fixed_factors = (
            version.replace(RATINGS, snapshot.read(RATINGS).filter(~is_expired)),
            model.items,
        )
        for side in SIDES:
            candidate_ids = filter_complete(expired).select(side.key).distinct()
            affected_ids = checkpoint(
                candidate_ids.join(model.usable(side), side.key, "left_semi")
            )
            refitted = refit(
                retained, affected_ids, side, fixed_factors, reg, model.rank
            )
            fixed_factors = version.replace(
                side.table,
                model.table(side)
                .join(affected_ids, side.key, "left_anti")
                .union(refitted),
            )
    return version
