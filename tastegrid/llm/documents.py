"""Shared helpers for corpus operators: document keys, tokenisation and attaching results.

A document table has the columns ``doc_id`` and ``text``. Both are nullable, and null text is treated as empty.
Rows that match on both are the same document; rows that share only the id are different documents. Other
columns are never read and may have any name, but are overwritten by result columns of the same name.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    inline,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tastegrid.plans.lineage import checkpoint
from tastegrid.plans.skew import broadcast_if_small
from tastegrid.plans.tasks import freeze_worker_gc
from tastegrid.session import make_temp_column_name

# Non-alphanumeric ASCII characters, for use inside a regex character class.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def document_key() -> Column:
    """Build the non-null ``document`` key, which sorts by id with null ids last."""
    fields = (
        isnull("doc_id").alias("unnamed"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )
    return F.struct(*fields).alias("document")


def text_or_empty() -> Column:
    """Return ``text``, with null replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def whitespace_tokens() -> Column:
    """Split the text on ASCII whitespace without normalising the tokens."""
    return regexp_extract_all(text_or_empty(), lit(WHITESPACE_TOKEN_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def normalised_words() -> Column:
    """Tokenise the text into runs of digits, ASCII letters and non-ASCII characters, lowercasing A to Z."""
    return regexp_extract_all(lower_ascii(text_or_empty()), lit(f"[^{SEPARATORS}]+"), 0)


def explode_words(docs: DataFrame) -> DataFrame:
    """Return one row per normalised ``word``, with its ``document``, position ``start`` and the full ``words`` array.

    A text without words yields one row, at start 0. Whole-stage codegen passes ``words`` by reference, so the
    column adds no cost as long as it is dropped before the next shuffle or lambda function.
    """
    tokenised = docs.select(
        inline(array(F.struct(document_key(), normalised_words().alias("words"))))
    )
    exploded = tokenised.select("*", posexplode_outer("words").alias("start", "word"))
    return exploded.withColumn("start", coalesce("start", lit(0)))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once per row, regardless of downstream filters."""
    temp_col = make_temp_column_name(df, "result")
    struct_df = df.withColumn(temp_col, explode(array(struct)))
    return struct_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def filter_documents(docs: DataFrame, keys: DataFrame, keep: bool) -> DataFrame:
    """Keep or drop the rows whose ``document`` is in ``keys``. No text is shuffled if ``keys`` can be broadcast."""
    key_col = make_temp_column_name(docs, "listed")
    keys = checkpoint(keys.select(col("document").alias(key_col)))
    return docs.join(
        broadcast_if_small(keys, keys.count()),
        document_key() == col(key_col),
        "semi" if keep else "anti",
    )


def join_findings(docs: DataFrame, findings: DataFrame, output_col: str) -> DataFrame:
    """Left-join ``findings`` on ``document`` as the struct column ``output_col``, which is null for unmatched rows."""
    nested = findings.select(F.struct("*").alias(output_col))
    return docs.join(nested, document_key() == col(output_col)["document"], "left")


def map_texts(
    function: Callable[[Iterator[bytes]], Iterable],
    texts: Column | str,
    result_type: str,
) -> Column:
    """Apply a function to batches of UTF-8 texts. It must return one value per text; null is passed as empty bytes."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_text_batch(batch: pa.Array) -> pa.Array:
        freeze_worker_gc()
        return pa.array(
            list(function(text.as_py() or b"" for text in batch)), arrow_type
        )

    return map_text_batch(coalesce(texts).cast("string").cast("binary"))


def map_rows(
    function: Callable[..., object], result_type: str, *columns: Column | str
) -> Column:
    """Apply a function row by row to the given columns, transferring the values in Arrow batches."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_row_batch(batch: pa.Array) -> pa.Array:
        freeze_worker_gc()
        return pa.array(
            list(map(function, *(column.to_pylist() for column in batch.flatten()))),
            arrow_type,
        )

    return map_row_batch(F.struct(*columns))
