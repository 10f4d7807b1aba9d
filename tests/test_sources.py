import os
import uuid

from pyspark.sql import functions as F

from tally.plans import marks
from tally.sources import catalog, delimited
from tally.sources.partitioned import partition_listing, read_partitioned, write_partitioned

MARKS_SCHEMA = "student_id bigint, name string, department string, marks int, semester int"


def test_delimited_load_and_append(spark, scratch):
    # Made-up upload files with the usual defects.
    first = os.path.join(scratch, "a.csv")
    second = os.path.join(scratch, "b.csv")
    with open(first, "w") as f:
        f.write("1,Alice,CSE,95,6\n2,Bob,ECE\n3,Carol,CSE,9O,6\n4,David,MECH,92,6,extra\n\n5,\\N,EEE,\\N,6\n")
    with open(second, "w") as f:
        f.write('6,"Frank",ECE,90,6\n')
    table = os.path.join(scratch, "table")
    delimited.append_delimited(spark, first, MARKS_SCHEMA, table)
    rows = {r.student_id: r for r in delimited.append_delimited(spark, second, MARKS_SCHEMA, table).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    assert rows[2].department == "ECE" and rows[2].marks is None and rows[2].semester is None
    assert rows[3].marks is None and rows[3].semester == 6
    assert rows[4].marks == 92 and rows[4].semester == 6
    assert rows[5].name is None and rows[5].marks is None
    assert rows[6].name == '"Frank"'
    assert os.path.exists(first) and os.path.exists(second)


def test_csv_with_header_round_trip(spark, sf001, scratch):
    calls = spark.read.parquet(f"{sf001}/bank_calls.parquet")
    path = os.path.join(scratch, "bank_csv")
    calls.write.option("header", True).csv(path)
    inferred = delimited.read_csv_header(spark, path)
    assert inferred.columns == calls.columns
    assert dict(inferred.dtypes)["age"] == "int" and dict(inferred.dtypes)["job"] == "string"
    assert inferred.exceptAll(calls).count() == 0 and calls.exceptAll(inferred).count() == 0
    typed = delimited.read_csv_header(spark, path, ", ".join(f"`{n}` {t}" for n, t in calls.dtypes))
    assert typed.exceptAll(calls).count() == 0


def test_catalog_namespace_and_partition_listing(spark, odd, scratch):
    path = os.path.join(scratch, "by_department")
    source = spark.read.parquet(f"{odd}/marks.parquet").select(*marks.PARTITIONED_COLUMNS)
    write_partitioned(source, path, "department")
    table = catalog.register_table(spark, "university", "marks_" + uuid.uuid4().hex, path, partitioned=True)
    listed = {r[0] for r in catalog.show_partitions(spark, table).collect()}
    expected = {
        r.partition
        for r in partition_listing(read_partitioned(spark, path, marks.PARTITIONED_SCHEMA), "department").collect()
    }
    assert listed == expected
    assert spark.table(table).count() == source.count()
    assert spark.sql(f"SELECT COUNT(*) FROM {table} WHERE department = 'CSE'").first()[0] == \
        source.where(F.col("department") == "CSE").count()


def test_rounded_presentation_keeps_other_columns(spark):
    from tally.functions.present import rounded
    df = spark.createDataFrame([(1, 0.408248290463863, "a")], "k long, score double, s string")
    row = rounded(df, 2).first()
    assert row.k == 1 and row.score == 0.41 and row.s == "a"
