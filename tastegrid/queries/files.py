"""Queries on the lines of flat and item-blocked rating files."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.jobs.conversion import export_ratings
from tastegrid.operators.ratings import union_sources, deduplicate_events
from tastegrid.queries import get_output_store
from tastegrid.sources.blocked import list_blocks, parse_blocked_lines
from tastegrid.sources.flat import parse_flat_lines, valid_ratings
from tastegrid.sources.tables import read_table
from tastegrid.sources.text_files import faulty_lines, in_chunks, read_lines


def flat_line_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the flat-file lines that are invalid for training; return them with location and reject reason."""
    parsed = parse_flat_lines(read_table(spark, data_dir, "flat_lines"))
    return get_output_store(spark, output).replace("rejects", faulty_lines(parsed))


def blocked_line_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid headers and orphaned or malformed detail lines; return their location and reject reason."""
    parsed = parse_blocked_lines(
        in_chunks(read_table(spark, data_dir, "blocked_lines"))
    )
    return (
        get_output_store(spark, output)
        .replace("rejects", faulty_lines(parsed))
        .drop("line")
    )


def blocked_item_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the location of each item block, with counts that identify empty blocks and duplicate items."""
    return list_blocks(in_chunks(read_table(spark, data_dir, "blocked_lines")))


def export_flat_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the rating table as text files in the trainer's input format and return their lines."""
    version = export_ratings(
        read_table(spark, data_dir, "ratings"), get_output_store(spark, output)
    )
    return read_lines(spark, version.paths("ratings")).select("line")


def combine_rating_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the union of the flat files, rating table and feed as training input.

    Duplicate ratings are kept, and each row is tagged with its source.
    """
    sources = {
        "flat": valid_ratings(
            parse_flat_lines(read_table(spark, data_dir, "flat_lines"))
        ),
        "table": read_table(spark, data_dir, "ratings"),
        "feed": deduplicate_events(read_table(spark, data_dir, "rating_feed")),
    }
    return get_output_store(spark, output).replace("ratings", union_sources(sources))
