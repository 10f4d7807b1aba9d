"""Streaming versions of the marks, payments and listens reports, and spam labels.

Each job reads its table as a file stream (new files are new input), keeps
its aggregation state in a checkpoint, writes the running result as a
versioned table, and returns the current result once all available input
has been processed.  Running the same job again with the same ``workspace``
picks up where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.split import is_test
from tally.operators.features import term_vectors
from tally.operators.loans import unique_customers
from tally.operators.similarity import item_sets
from tally.plans.text import spam_model
from tally.session import new_workspace, reliable_checkpoint
from tally.sources.tables import read_table
from tally.streaming.versioned import append_stream, compact, file_stream, latest, run_versioned, stored_model


def department_average(
    spark: SparkSession, folder: str, workspace: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Average marks per department, kept current as marks rows arrive.

    State per department is the running sum and count of non-NULL marks,
    so the average of all rows seen so far is exact at every batch.
    """
    root = workspace or new_workspace(spark, "marks_stream")
    totals = file_stream(spark, folder, "marks", max_files).groupBy("department").agg(
        F.sum("marks").alias("total"), F.count("marks").alias("n")
    )
    run_versioned(totals, f"{root}/running", f"{root}/checkpoint")
    compact(spark, f"{root}/running", ["department"], ["total", "n"])
    current = latest(spark, f"{root}/running", ["department"], ["total", "n"])
    if current is None:
        return spark.createDataFrame([], "department string, avg_marks double")
    return current.select(
        "department",
        F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("avg_marks"),
    )


def outstanding_per_city(
    spark: SparkSession, folder: str, workspace: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Outstanding balance per city as payments stream in against fixed customers.

    Each payment is joined to its customer (stream-static join; unknown
    payers drop out) and summed per city in the stream state.  The current
    balance is the customers' loan total per city minus the paid total.
    """
    root = workspace or new_workspace(spark, "payments_stream")
    # De-duplicated once and stored, so micro-batches join the stored copy
    # instead of re-reading and re-shuffling the whole customer table.
    customers = reliable_checkpoint(
        unique_customers(read_table(spark, folder, "loan_customers"))
        .where(F.col("loan_amount").isNotNull())
        .select("customer_id", "city")
    )
    paid = (
        file_stream(spark, folder, "loan_payments", max_files)
        .join(customers, "customer_id")
        .groupBy("city")
        .agg(F.sum("amount_paid").alias("paid"))
    )
    run_versioned(paid, f"{root}/running", f"{root}/checkpoint")
    compact(spark, f"{root}/running", ["city"], ["paid"])
    loans = unique_customers(read_table(spark, folder, "loan_customers")).groupBy("city").agg(
        F.sum("loan_amount").alias("loans")
    )
    current = latest(spark, f"{root}/running", ["city"], ["paid"])
    if current is None:
        current = spark.createDataFrame([], "city string, paid double")
    # NULL is one city group, so the two sides are matched null-safely.
    joined = loans.join(current, loans["city"].eqNullSafe(current["city"]), "left")
    return joined.select(
        loans["city"], (F.col("loans") - F.coalesce("paid", F.lit(0.0))).alias("total_outstanding")
    )


def user_song_sets(
    spark: SparkSession, folder: str, workspace: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Each user's distinct song set, kept current as listen events arrive.

    The state has an entry for each user and song, so a user who plays very much is
    spread over all tasks, and each batch only adds the pairs that are new to a table.
    No watermark: late events still count, and repeated ones never add anything.
    """
    root = workspace or new_workspace(spark, "listens_stream")
    plays = file_stream(spark, folder, "listens", max_files).select("user_id", "song_id")
    pairs = append_stream(plays.dropDuplicates(["user_id", "song_id"]), f"{root}/pairs", f"{root}/checkpoint")
    return item_sets(pairs, "user_id", "song_id", "songs").select("user_id", "n_songs", "songs")


def spam_labels(
    spark: SparkSession, folder: str, workspace: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Label messages as spam or ham as they arrive, with a model trained and stored before.

    The model learns from the labelled training messages; held-out and unlabelled
    ones arrive as a stream.  Labels are written to a table whose log makes each
    batch count once; a message that was sent repeatedly appears once.
    """
    root = workspace or new_workspace(spark, "spam_stream")
    model = stored_model(spark, f"{root}/model", lambda: spam_model(spark, folder))
    messages = file_stream(spark, folder, "spam_messages", max_files)
    arriving = messages.where(F.col("label").isNull() | is_test("msg_id")).select("msg_id", "text")
    labelled = model.transform(term_vectors(arriving, "text")).select("msg_id", "predicted")
    return append_stream(labelled, f"{root}/labels", f"{root}/checkpoint").distinct()
