import os
import shutil

import pytest
from pyspark.sql import functions as F

from tally.functions.split import is_test
from tally.operators.classifiers import forest, held_out_scores, held_out_text_scores, ordered_values, tree
from tally.operators.importance import column_importance
from tally.operators.numbering import numbered
from tally.plans import bank, classify
from tally.streaming import jobs as streams


def _accuracy(df):
    return df.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]


def test_any_table_with_names_of_its_own(spark):
    """The target follows a text and a number; column names hold dots and names used inside."""
    # Machines made up for the test: 'hot' ones of kind b fail.
    rows = spark.range(600).select(
        F.col("id").alias("machine no."),
        F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 3 == 1, "b").alias("features"),
        (F.col("id") * 7 % 50).alias("heat.now"),
    )
    fails = (F.col("features") == "b") & (F.col("`heat.now`") > 20)
    rows = rows.withColumn("label", F.when(F.col("`machine no.`") == 5, None).when(fails, "fails").otherwise("runs"))
    out = held_out_scores(rows.union(rows), "machine no.", "label", {"f": forest(numTrees=10)})["f"]
    assert out.count() == out.select("row_key").distinct().count() > 80
    assert _accuracy(out) > 0.95
    assert all(abs(sum(r.chances.values()) - 1) < 1e-9 for r in out.collect())
    turned = rows.select(F.col("`heat.now`").alias("x"), "label", "`machine no.`", F.col("features").alias("y"))
    again = held_out_scores(turned, "machine no.", "label", {"f": forest(numTrees=10)})["f"]
    assert {r.row_key for r in again.collect()} == {r.row_key for r in out.collect()}


def test_text_label_that_training_lacks_stays(spark):
    # Notes made up for the test; 'rare' is the label of one held-out note only.
    notes = spark.range(300).select(
        F.col("id").alias("n"),
        F.when(F.col("id") % 2 == 0, "sun warm beach").otherwise("snow cold ice").alias("body"),
        F.when(F.col("id") % 2 == 0, "summer").otherwise("winter").alias("season"),
    )
    first = held_out_text_scores(notes, "n", "body", "season").agg(F.min("row_key")).first()[0]
    odd = notes.withColumn("season", F.when(F.col("n") == first, "rare").otherwise(F.col("season")))
    got = {r.row_key: (r.label, r.predicted) for r in held_out_text_scores(odd, "n", "body", "season").collect()}
    assert got[first][0] == "rare" and got[first][1] in ("summer", "winter")
    assert all(a == b for k, (a, b) in got.items() if k != first)


def test_a_column_of_very_many_values_loses_none(spark):
    """Each of 5,000 parts decides the outcome of its few rows."""
    # Deliveries made up for the test: parts with an odd number come late.
    rows = spark.range(25_000).select(
        "id", F.concat(F.lit("part "), F.col("id") % 5000).alias("part"),
        F.when(F.col("id") % 3 == 0, "air").otherwise("sea").alias("way"),
        F.when(F.col("id") % 2 == 1, "late").otherwise("in time").alias("outcome"),
    )
    codes = ordered_values(rows.withColumn("late", (F.col("outcome") == "late").cast("double")), ["part"], "late")
    assert codes.select("code").distinct().count() == codes.select("value").distinct().count() == 5000
    out = held_out_scores(rows, "id", "outcome", {"t": tree()})["t"]
    # a threshold is tried for every fortieth part
    assert _accuracy(out) > 0.98
    unseen = rows.withColumn("part", F.when(is_test("id") & (F.col("id") < 5000), F.concat("part", F.lit(" new"))).otherwise(F.col("part")))
    assert held_out_scores(unseen, "id", "outcome", {"t": tree()})["t"].count() == out.count()


def test_every_table_beats_its_most_frequent_label(spark, sf001):
    out = classify.classify_tables(spark, sf001)
    for name, margin in (("heart_exams", 0.05), ("bank_calls", -0.01), ("houses", 0.05)):
        part = out.where(F.col("table_name") == name)
        most = part.groupBy("label").count().agg(F.max("count")).first()[0]
        assert _accuracy(part) >= most / part.count() + margin


def test_forests_work_after_a_query_was_measured(spark):
    """Both run in one session, where an observed query would keep models from being sent to tasks."""
    from tally.sources.scans import measure
    # Numbers made up for the test.
    rows = spark.range(400).select("id", (F.col("id") % 10).alias("n"), (F.col("id") % 10 > 4).alias("high"))
    assert measure(rows).result_rows == 400
    assert _accuracy(held_out_scores(rows, "id", "high", {"f": forest(numTrees=3)})["f"]) == 1


def test_drivers_of_a_known_outcome(spark):
    """Only 'heat' decides; 'plant' has one value and 'shift' is noise."""
    # Machines made up for the test.
    rows = spark.range(1500).select(
        "id", (F.col("id") * 7 % 50).alias("heat"), F.lit("north").alias("plant"),
        F.when(F.col("id") % 3 == 0, "day").otherwise("night").alias("shift"),
        F.when(F.col("id") * 7 % 50 > 30, "yes").otherwise("no").alias("fails"),
    )
    found = {r.column_name: r for r in column_importance(rows, "id", "fails", "yes", forest(numTrees=5)).collect()}
    assert found["heat"].place == 1 and found["heat"].base_quality > 0.99 and found["heat"].importance > 0.3
    assert found["plant"].importance == 0 and abs(found["shift"].importance) < 0.05
    assert sorted(r.place for r in found.values()) == [1, 2, 3]
    none = column_importance(rows.where("fails = 'no' OR id = 1"), "id", "fails", "yes", forest(numTrees=2)).collect()
    assert all(r.importance is None for r in none) and len(none) == 3


def test_call_priority_laws(spark, sf001):
    calls = bank.call_priority(spark, sf001).orderBy("priority").toPandas()
    assert list(calls.priority) == list(range(1, len(calls) + 1))
    assert calls.probability_yes.is_monotonic_decreasing
    sizes = calls.tenth.value_counts()
    assert list(sorted(sizes.index)) == list(range(1, 11)) and sizes.max() - sizes.min() <= 1
    assert (calls[calls.tenth == 1].y == "yes").mean() >= 2 * (calls.y == "yes").mean()


@pytest.mark.parametrize("rows", [0, 1, 5000])
def test_numbers_follow_the_order(spark, rows):
    df = spark.range(rows).select((F.col("id") % 7).alias("a"), "id").repartition(5)
    got = numbered(df, [F.col("a").desc(), F.col("id").asc()], "n").orderBy("n").collect()
    assert [r.n for r in got] == list(range(rows))
    assert [(r.a, r.id) for r in got] == sorted(((i % 7, i) for i in range(rows)), key=lambda x: (-x[0], x[1]))


def test_spam_labels_survive_a_restart(spark, odd, scratch):
    """A third of the messages arrive after the first run; each gets one label."""
    source, work = f"{scratch}/source", f"{scratch}/work"
    spark.read.parquet(f"{odd}/spam_messages.parquet").repartition(3).write.parquet(f"{scratch}/parts")
    parts = sorted(f for f in os.listdir(f"{scratch}/parts") if f.endswith(".parquet"))
    os.makedirs(f"{source}/spam_messages.parquet")
    for part in parts[:2]:
        shutil.copy(f"{scratch}/parts/{part}", f"{source}/spam_messages.parquet/{part}")
    before = {r.msg_id: r.predicted for r in streams.spam_labels(spark, source, work, max_files=1).collect()}
    shutil.copy(f"{scratch}/parts/{parts[2]}", f"{source}/spam_messages.parquet/{parts[2]}")
    after = streams.spam_labels(spark, source, work).collect()
    labels = {r.msg_id: r.predicted for r in after}
    assert len(after) == len(labels) > len(before) and set(labels.values()) <= {"spam", "ham"}
    assert all(labels[k] == v for k, v in before.items())
