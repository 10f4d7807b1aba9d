"""Feature preparation with MLlib transformers, plus long-form views of them.

Vectors stay vectors inside models.  For reports they are turned into long
form (key, position, value) with ``vector_to_array`` + ``posexplode``, which
run on the JVM without Python.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, StandardScaler, StopWordsRemover, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.text import STOP_WORDS, tokens
from tally.operators.numbering import numbered


def binary_label(value: Column | str, positive: str) -> Column:
    """1.0 when the value equals ``positive`` exactly, 0.0 otherwise, NULL for NULL."""
    value = F.col(value) if isinstance(value, str) else value
    return (value == F.lit(positive)).cast("double")


def assemble(df: DataFrame, columns: list[str], output: str = "features") -> DataFrame:
    """Pack ``columns`` into one vector in the order given; rows with a NULL are left out."""
    return VectorAssembler(inputCols=columns, outputCol=output, handleInvalid="skip").transform(df)


def term_vectors(docs: DataFrame, text: str, buckets: int = 1000) -> DataFrame:
    """Add ``words`` (tokens), ``filtered`` (stop words removed) and ``tf``
    (their counts in hashed buckets) for each document."""
    remover = StopWordsRemover(inputCol="words", outputCol="filtered", stopWords=STOP_WORDS)
    counter = HashingTF(inputCol="filtered", outputCol="tf", numFeatures=buckets)
    return counter.transform(remover.transform(docs.withColumn("words", tokens(text))))


def long_form(df: DataFrame, key: str, vector: str) -> DataFrame:
    """(key, position, value) rows of a vector column."""
    return df.select(
        key, F.posexplode(vector_to_array(F.col(vector))).alias("position", "value")
    ).withColumn("position", F.col("position").cast("int"))


def standardize(df: DataFrame, column: str = "features", output: str = "scaled",
                fit_on: DataFrame | None = None) -> DataFrame:
    """Centre and scale each position by the mean and sample stddev of ``fit_on``.

    A position with stddev 0 becomes 0.0.
    """
    scaler = StandardScaler(inputCol=column, outputCol=output, withMean=True, withStd=True)
    return scaler.fit(fit_on if fit_on is not None else df).transform(df)


def index_frequencies(df: DataFrame, column: str, output: str = "label_index") -> DataFrame:
    """Each distinct non-NULL value with its row count and frequency index.

    Index 0 is the most frequent value, ties in ascending value order, as a
    ``StringIndexer`` numbers them, but no list of values reaches the driver.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    ranked = numbered(counts, [F.col("row_count").desc(), F.col(column).asc()], output)
    return ranked.withColumn(output, F.col(output).cast("double"))


def category_frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per string column and value: row count and frequency index, plus one NULL row per column.

    The same indexes as a multi-column ``StringIndexer`` with
    ``handleInvalid='keep'``, in one pass: every row is unpivoted to
    (column, value) pairs and counted; the non-NULL values of all columns are
    numbered together by column, descending count and ascending value, and each
    column's first number is taken off.  Each column's NULL row holds its NULL
    count (0 when it has none) and index = number of distinct non-NULL values,
    the bucket of NULL and unseen values.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]
    )
    counts = df.select(F.inline(pairs)).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    order = [F.col("column_name").asc(), F.col("value").isNull().asc(), F.col("row_count").desc(), F.col("value").asc()]
    places = numbered(counts, order, "place")
    sizes = places.groupBy("column_name").agg(
        F.min("place").alias("first"),
        F.count("value").cast("int").alias("n"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("row_count"))), F.lit(0)).alias("nulls"),
    )
    ranked = places.where(F.col("value").isNotNull()).join(sizes, "column_name").select(
        "column_name", "value", "row_count", (F.col("place") - F.col("first")).cast("int").alias("value_index")
    )
    all_columns = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    null_rows = all_columns.join(sizes, "column_name", "left").select(
        "column_name",
        F.lit(None).cast("string").alias("value"),
        F.coalesce("nulls", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("n", F.lit(0)).alias("value_index"),
    )
    return ranked.unionByName(null_rows)


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of the string columns, in stored order, except ``exclude``."""
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name not in exclude]
