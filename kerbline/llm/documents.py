"""Document schema and shared helpers for the text operators.

A document table has ``doc_id`` and ``text`` columns. Both are nullable and neither has to be unique. Operators that
return documents pass all other columns through, except that an added column replaces an existing one of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kerbline.functions.expressions import quoted, unique_column_name
from kerbline.operators.joins import LookupTable
from kerbline.sources.folders import size_bytes

# Join key that identifies a row without carrying its text. Rows with the same ID and text share a key.
ROW_KEY = "named_struct('id_hash', xxhash64(doc_id), 'text_hash', xxhash64(text))"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_READER = 3 * 2**20


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning it if it is too small for the scan to use all cores."""
    path = f"{input_dir}/{name}.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    return (
        df.repartition(parallelism)
        if size_bytes(spark, path) < parallelism * _BYTES_PER_READER
        else df
    )


def use_small_batches(docs: DataFrame) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    With Spark's 64 MB default, every task would hold several copies of that much text outside the executor heap.
    """
    if docs.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_BYTES_SETTING, "4m")


def join_results(
    docs: DataFrame, results: LookupTable, row_key: str = ROW_KEY
) -> tuple[DataFrame, str]:
    """Left join ``finding`` onto the documents by ``row_key``, and return the DataFrame and the new column's name."""
    key_col = unique_column_name(docs, "_row_key")
    result_col = unique_column_name(docs, "_finding")
    lookup = results.select(f"row_key AS {key_col}", f"finding AS {result_col}")
    return (
        lookup.join(docs.withColumn(key_col, expr(row_key)), key_col).select(
            *map(quoted, docs.columns), result_col
        ),
        result_col,
    )
