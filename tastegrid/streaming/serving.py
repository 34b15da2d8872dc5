"""Streaming queries that score requests and ratings with a fixed model. Each batch shuffles only the vectors it needs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tastegrid.model import RATING_COLUMNS, FactorModel
from tastegrid.operators.ratings import PAIR_KEYS
from tastegrid.operators.scoring import (
    prune_model_to_pairs,
    with_residuals,
    with_vectors,
)
from tastegrid.plans.lineage import checkpoint
from tastegrid.plans.salting import salted_join
from tastegrid.session import union_all
from tastegrid.sources.store import PendingVersion
from tastegrid.streaming.feed import first_deliveries
from tastegrid.streaming.ledger import HashClusteredTable
from tastegrid.streaming.sink import Sink

ANSWERS = "answers"
DAILY_ERROR = "daily_error"
OUTCOMES = "outcomes"


def serve_predictions(
    requests: DataFrame, model: FactorModel, sink: Sink
) -> StreamingQuery:
    """Append each request's ``status`` to ``answers``, with a ``prediction`` when the status is ``ok``."""
    status = (
        when(isnull("user_id") | isnull("item_id"), "invalid")
        .when(isnull("user_vector"), "no_user_vector")
        .when(isnull("item_vector"), "no_item_vector")
        .otherwise("ok")
    )

    def score_requests(batch: DataFrame) -> DataFrame:
        batch = checkpoint(batch)
        return with_vectors(batch, prune_model_to_pairs(batch, model)).select(
            "request_id", status.alias("status"), "prediction"
        )

    return sink.append(requests, ANSWERS, score_requests)


def maintain_daily_error(
    feed: DataFrame, model: FactorModel, sink: Sink
) -> StreamingQuery:
    """Maintain ``daily_error``: event count, scored event count, mean residual and RMSE per arrival date.

    The table also stores the running sums behind the mean and RMSE, so each batch can update them incrementally.
    """
    sum_exprs = {
        "n_events": "1L",
        "n_scored": "bigint(residual IS NOT NULL)",
        "total": "residual",
        "squares": "pow(residual, 2)",
    }

    def process_batch(version: PendingVersion, batch: DataFrame) -> None:
        batch = checkpoint(batch)
        scored = with_residuals(batch, prune_model_to_pairs(batch, model), "left")
        metric_rows = scored.selectExpr(
            "date(received_at) AS received_on",
            *(f"{expr} AS {name}" for name, expr in sum_exprs.items()),
        )
        if DAILY_ERROR in version.tables:
            metric_rows = metric_rows.unionByName(
                version.read(DAILY_ERROR).select(*metric_rows.columns)
            )
        daily_totals = metric_rows.groupBy("received_on").agg(
            *(F.sum(name).alias(name) for name in sum_exprs)
        )
        error_exprs = [
            "try_divide(total, n_scored) AS mean_residual",
            "sqrt(try_divide(squares, n_scored)) AS rmse",
        ]
        version.replace(DAILY_ERROR, daily_totals.selectExpr("*", *error_exprs))

    return sink.each_batch(first_deliveries(feed), process_batch)


def join_request_outcomes(
    requests: DataFrame, feed: DataFrame, model: FactorModel, sink: Sink
) -> StreamingQuery:
    """Join each request to its user-item pair's ratings received in the next 24 hours and append to ``outcomes``.

    Both inputs are stored clustered by day, so a batch reads only the days it affects. New requests are joined to all
    events, and new events to requests from earlier batches. The joins are salted to spread hot keys across tasks.
    """
    request_date = col("requested_at").cast("date")
    requests_by_day = requests.dropna(subset=PAIR_KEYS).withColumn(
        "day", explode(array(request_date, date_add(request_date, 1)))
    )
    events = first_deliveries(feed).selectExpr(
        "event_id", *RATING_COLUMNS, "received_at", "date(received_at) AS day"
    )
    within_window = col("received_at").between(
        col("requested_at"), col("requested_at") + F.expr("INTERVAL 24 HOURS")
    )

    def process_batch(version: PendingVersion, batch: DataFrame) -> None:
        batch = checkpoint(batch)
        new_requests = batch.filter(isnull("event_id")).select(
            *requests_by_day.columns, lit(version.number).alias("added_in")
        )
        new_events = batch.filter(isnotnull("event_id")).select(*events.columns)
        request_table = HashClusteredTable(version, "requests", "day")
        event_table = HashClusteredTable(version, "events", "day")
        request_table.add(new_requests)
        event_table.add(new_events)
        earlier_requests = request_table.rows_for(new_events).filter(
            col("added_in") < version.number
        )
        joined_dfs = [
            salted_join(
                event_table.rows_for(new_requests),
                new_requests,
                [*PAIR_KEYS, "day"],
                "event_id",
            ),
            salted_join(
                earlier_requests, new_events, [*PAIR_KEYS, "day"], "request_id"
            ),
        ]
        matches = checkpoint(union_all(joined_dfs).filter(within_window))
        scored = with_residuals(matches, prune_model_to_pairs(matches, model), "left")
        version.append(
            OUTCOMES,
            scored.select("request_id", "event_id", "rating", "prediction", "residual"),
        )

    return sink.each_batch(union_all([requests_by_day, events]), process_batch)
