"""Build training shards from raw documents: toxicity filtering, deduplication, decontamination, mixing and sharding.

Every stage takes the Spark session, the previous stage's output and the data directory. All but the last preserve
their input columns, regardless of column names. Null text is treated as empty, a null id or source is treated as
a regular value, text is never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tastegrid.llm.decontamination import drop_contaminated
from tastegrid.llm.mixing import mix_sources
from tastegrid.llm.queries import (
    N_SHARDS,
    read_table,
    fit_default_lexicon,
    default_mixture,
)
from tastegrid.llm.sharding import assign_shards, write_shards
from tastegrid.llm.simhash import drop_near_duplicates
from tastegrid.llm.toxicity import drop_toxic
from tastegrid.plans.lineage import make_unique_path
from tastegrid.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows flagged by a toxicity lexicon fitted on the labels table. Empty texts and duplicates are kept."""
    return drop_toxic(docs, fit_default_lexicon(spark, data_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per SimHash cluster. Duplicate rows collapse to one, as do all empty texts."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with the benchmark table. Empty texts and duplicates are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each row appears 0 to 3 times; rows without words are dropped."""
    return mix_sources(docs, default_mixture(docs))


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add or replace ``shard`` and ``slot``. Identical texts share a shard, and each duplicate gets its own slot."""
    return assign_shards(docs, n_shards=N_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents table, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, data_dir, "documents")
    staging_dir = make_unique_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


def main(argv: list[str] | None = None) -> None:
    """Turn the documents of a data folder into a folder of Parquet files per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(
        run_pipeline(build_session("corpus pipeline"), args.data_dir), args.output
    )


if __name__ == "__main__":
    main()
