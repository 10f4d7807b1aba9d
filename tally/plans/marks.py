"""Student marks jobs over a folder holding ``marks`` and ``mark_lines``.

Reports run on the flat marks table or on the same rows stored as a table
partitioned by department.  Upload jobs parse raw text lines into the typed
table, set aside lines that do not fit, and load files incrementally.
Jobs that store tables write under ``workspace`` (a new folder under the
shared root when not given) and return what they stored, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tally.operators import marks as ops
from tally.session import new_workspace
from tally.sources import delimited, incremental, versions
from tally.sources.partitioned import (
    partition_listing,
    read_partition,
    read_partitioned,
    write_partitioned,
)
from tally.sources.scans import Scan, measure
from tally.sources.tables import read_table, write_table

PARTITION_COLUMN = "department"
PARTITIONED_SCHEMA = StructType(
    [
        StructField("student_id", LongType()),
        StructField("name", StringType()),
        StructField("marks", IntegerType()),
        StructField("semester", IntegerType()),
        StructField("department", StringType()),
    ]
)
PARTITIONED_COLUMNS = [f.name for f in PARTITIONED_SCHEMA.fields]


def _marks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "marks")


def department_average(spark: SparkSession, folder: str) -> DataFrame:
    """Average marks per exact department value."""
    return ops.department_average(_marks(spark, folder))


def top_department(spark: SparkSession, folder: str) -> DataFrame:
    """The department with the highest average marks."""
    return ops.top_department(ops.department_average(_marks(spark, folder)))


def students_above_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Marks records strictly above 90, all columns unchanged."""
    return ops.above_threshold(_marks(spark, folder), 90)


def partitioned_load(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Store marks as a table partitioned by department and read it back.

    Columns are reordered with the partition key last; every row keeps its
    values and repeats stay repeated.
    """
    path = f"{workspace or new_workspace(spark, 'marks_partitioned')}/marks_by_department"
    write_partitioned(_marks(spark, folder).select(*PARTITIONED_COLUMNS), path, PARTITION_COLUMN)
    return read_partitioned(spark, path, PARTITIONED_SCHEMA)


def partition_list(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Partitions of the department-partitioned table with their row counts.

    Each is named after its exact value.  The counts come from one scan that reads
    partition values and Parquet row counts only.
    """
    return partition_listing(partitioned_load(spark, folder, workspace), PARTITION_COLUMN)


def cleaned_department(marks: DataFrame, department: str) -> DataFrame:
    """Distinct rows of one exact department with marks present and within 0..100."""
    return (
        marks.where(
            (F.col("department") == F.lit(department)) & F.col("marks").between(0, 100)
        )
        .select(*PARTITIONED_COLUMNS)
        .distinct()
    )


def partition_overwrite(
    spark: SparkSession, folder: str, department: str = "CSE", workspace: str | None = None
) -> DataFrame:
    """Replace one department's partition with a cleaned reload.

    Readers find the old partition until the new one is complete.  Every other one,
    including near-identical values such as 'cse' or ' CSE', stays untouched.
    If no row survives the cleaning, the partition ends up empty.
    """
    path = f"{workspace or new_workspace(spark, 'marks_partition_overwrite')}/marks_by_department"
    marks = _marks(spark, folder)
    versions.append_batch(marks, path, PARTITIONED_SCHEMA, "first load")
    versions.replace_partitions(cleaned_department(marks, department), path, PARTITIONED_SCHEMA, [department])
    return versions.read_current(spark, path, PARTITIONED_SCHEMA)


def reload_recovery(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Replace departments of a stored table by their uploads, with a stop on the way.

    The valid upload lines become the whole content of each department that they name.
    A first reload is ended on purpose when its rows are written but not yet part of the
    table; the same reload then runs twice more.  Returns each department's rows, students
    and average as readers find them before and after the stop and after both reloads.
    """
    path = f"{workspace or new_workspace(spark, 'marks_reload')}/marks_by_department"
    versions.append_batch(_marks(spark, folder), path, PARTITIONED_SCHEMA, "first load")
    uploads = delimited.typed_rows(_classified(spark, folder), []).select(*PARTITIONED_COLUMNS)
    steps = {
        "before": lambda: None,
        "stopped": lambda: versions.stage(uploads, path, PARTITION_COLUMN),
        "done": lambda: versions.replace_partitions(uploads, path, PARTITIONED_SCHEMA),
        "repeated": lambda: versions.replace_partitions(uploads, path, PARTITIONED_SCHEMA),
    }
    reports = []
    for stage, step in steps.items():
        step()
        found = versions.read_current(spark, path, PARTITIONED_SCHEMA)
        reports.append(ops.department_summary(found).select(F.lit(stage).alias("stage"), "*"))
    return reduce(DataFrame.unionByName, reports)


def scan_comparison(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """What two queries read from the flat and from the department-partitioned table, and how long they take.

    'average' is every department's average; 'cse_above_90' the CSE rows above 90.
    """
    root = workspace or new_workspace(spark, "marks_scans")
    marks = _marks(spark, folder)
    by_department = f"{root}/marks_by_department"
    write_partitioned(marks.select(*PARTITIONED_COLUMNS), by_department, PARTITION_COLUMN)
    flat = write_table(marks, f"{root}/marks_flat")
    tables = {
        "flat": (flat, flat.where(F.col(PARTITION_COLUMN) == "CSE")),
        "partitioned": (
            read_partitioned(spark, by_department, PARTITIONED_SCHEMA),
            read_partition(spark, by_department, PARTITIONED_SCHEMA, "CSE"),
        ),
    }
    rows = []
    for layout, (whole, cse) in tables.items():
        rows.append(("average", layout, *measure(ops.department_average(whole))))
        rows.append(("cse_above_90", layout, *measure(ops.above_threshold(cse, 90))))
    kinds = ", ".join(f"{name} {'double' if name == 'seconds' else 'bigint'}" for name in Scan._fields)
    return spark.createDataFrame(rows, f"query string, layout string, {kinds}")


def department_students_above_threshold(
    spark: SparkSession,
    folder: str,
    department: str = "CSE",
    threshold: float = 90,
    table_path: str | None = None,
) -> DataFrame:
    """One department's records above the threshold, read from its partition only.

    ``table_path`` names a department-partitioned table that exists already, which
    is then read as it is; without it one is written from the marks first.
    """
    if table_path is None:
        table_path = f"{new_workspace(spark, 'marks_partitioned')}/marks_by_department"
        write_partitioned(_marks(spark, folder).select(*PARTITIONED_COLUMNS), table_path, PARTITION_COLUMN)
    rows = read_partition(spark, table_path, PARTITIONED_SCHEMA, department)
    return ops.above_threshold(rows, threshold).select("student_id", "name", "marks", "semester")


def student_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Every student's marks through the semesters: change, average so far and place in the department."""
    return ops.student_progress(_marks(spark, folder))


def layout_comparison(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Department averages and the top department on the flat and the partitioned layout."""
    root = workspace or new_workspace(spark, "marks_layouts")
    marks = _marks(spark, folder)
    flat = write_table(marks, f"{root}/marks_flat")
    partitioned_path = f"{root}/marks_by_department"
    write_partitioned(marks.select(*PARTITIONED_COLUMNS), partitioned_path, PARTITION_COLUMN)
    partitioned = read_partitioned(spark, partitioned_path, PARTITIONED_SCHEMA)
    averages = ops.department_average(flat).withColumn("layout", F.lit("flat")).unionByName(
        ops.department_average(partitioned).withColumn("layout", F.lit("partitioned"))
    )
    return ops.flag_top(averages, "layout").select("layout", "department", "avg_marks", "is_top")


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return delimited.classify(read_table(spark, folder, "mark_lines"))


def file_load(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Parse every upload line into a typed marks table and quarantine the misfits.

    Stores ``marks`` (valid rows) and ``quarantine`` (rejected lines with
    file name, line number and reason); the source lines are only read.
    """
    root = workspace or new_workspace(spark, "marks_file_load")
    classified = _classified(spark, folder)
    write_table(delimited.rejected_lines(classified), f"{root}/quarantine")
    return write_table(delimited.typed_rows(classified, ["line_id"]), f"{root}/marks")


def partition_append(
    spark: SparkSession, folder: str, table_path: str | None = None, workspace: str | None = None
) -> DataFrame:
    """Add the valid upload lines to a stored department-partitioned table and report on it.

    ``table_path`` names the table; without it one is written from the marks first.
    Under ``workspace`` go the lines that do not fit (``quarantine``) and the CSE rows
    above 90 (``cse_above_90``), read from that partition only.  Returns each
    department's rows from before and from the uploads, its average and its rows above 90.
    """
    root = workspace or new_workspace(spark, "marks_append")
    if table_path is None:
        table_path = f"{root}/marks_by_department"
        write_partitioned(_marks(spark, folder).select(*PARTITIONED_COLUMNS), table_path, PARTITION_COLUMN)
    stored = read_partitioned(spark, table_path, PARTITIONED_SCHEMA)
    before = write_table(
        stored.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("old_rows")), f"{root}/rows_before"
    )
    classified = _classified(spark, folder)
    write_table(delimited.rejected_lines(classified), f"{root}/quarantine")
    uploads = delimited.typed_rows(classified, []).select(*PARTITIONED_COLUMNS)
    write_partitioned(uploads, table_path, PARTITION_COLUMN, mode="append")
    write_table(ops.above_threshold(read_partition(spark, table_path, PARTITIONED_SCHEMA, "CSE"), 90), f"{root}/cse_above_90")
    after = read_partitioned(spark, table_path, PARTITIONED_SCHEMA).groupBy(PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.avg("marks").alias("avg_marks"),
        F.count_if(F.col("marks") > 90).alias("above_90"),
    )
    # each department has one row on either side, so a grouping joins them, NULL included
    both = after.unionByName(before, allowMissingColumns=True).groupBy(PARTITION_COLUMN).agg(
        F.coalesce(F.max("old_rows"), F.lit(0)).alias("old_rows"),
        *[F.max(c).alias(c) for c in ("all_rows", "avg_marks", "above_90")],
    )
    return both.select(
        PARTITION_COLUMN, "old_rows", (F.col("all_rows") - F.col("old_rows")).alias("new_rows"), "avg_marks", "above_90"
    )


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Line count per upload file and validation outcome."""
    return delimited.outcome_counts(_classified(spark, folder))


def incremental_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append uploads to the marks table file by file, each file exactly once.

    Runs the load against ``target`` (a new folder when not given); a
    second call with the same target loads only files that appeared since.
    """
    target = target or new_workspace(spark, "marks_incremental")
    lines = read_table(spark, folder, "mark_lines")

    def to_rows(new: DataFrame) -> DataFrame:
        return delimited.typed_rows(delimited.classify(new), ["line_id", "file_name"])

    def to_rejects(new: DataFrame) -> DataFrame:
        return delimited.rejected_lines(delimited.classify(new))

    table = incremental.load_new_files(spark, lines, target, to_rows, to_rejects)
    if table is None:
        return to_rows(lines.limit(0))
    return table


DEPARTMENT_AVERAGE_SQL = """
SELECT department, AVG(marks) AS avg_marks FROM marks GROUP BY department
"""

TOP_DEPARTMENT_SQL = """
SELECT department, AVG(marks) AS avg_marks FROM marks GROUP BY department
HAVING AVG(marks) IS NOT NULL
ORDER BY avg_marks DESC, department ASC NULLS LAST LIMIT 1
"""

STUDENTS_ABOVE_THRESHOLD_SQL = """
SELECT student_id, name, department, marks, semester FROM marks WHERE marks > 90
"""

DEPARTMENT_STUDENTS_ABOVE_THRESHOLD_SQL = """
SELECT student_id, name, marks, semester FROM marks WHERE department = 'CSE' AND marks > 90
"""

MARKS_PARTITIONED_LOAD_SQL = """
SELECT student_id, name, marks, semester, department FROM marks
"""

MARKS_PARTITION_LIST_SQL = """
SELECT 'department=' || COALESCE(department, '__HIVE_DEFAULT_PARTITION__') AS partition,
       COUNT(*) AS row_count
FROM marks GROUP BY department
"""

MARKS_PARTITION_OVERWRITE_SQL = """
SELECT student_id, name, marks, semester, department FROM marks
WHERE department IS DISTINCT FROM 'CSE'
UNION ALL
SELECT DISTINCT student_id, name, marks, semester, department FROM marks
WHERE department = 'CSE' AND marks BETWEEN 0 AND 100
"""

STUDENT_PROGRESS_SQL = """
WITH m AS (SELECT DISTINCT student_id, semester, name, department, marks FROM marks)
SELECT student_id, semester, name, department, marks,
       CAST(marks AS BIGINT) - LAST_VALUE(marks IGNORE NULLS) OVER (
         PARTITION BY student_id ORDER BY semester ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS change,
       AVG(marks) OVER (PARTITION BY student_id ORDER BY semester) AS average_so_far,
       CASE WHEN marks IS NOT NULL THEN
         RANK() OVER (PARTITION BY semester, department ORDER BY marks DESC NULLS LAST) END AS place,
       COUNT(marks) OVER (PARTITION BY semester, department) AS rivals
FROM m
"""

#: The columns of ``scan_comparison`` that don't depend on files and machines.
SCAN_COMPARISON_SQL = """
WITH averages AS (SELECT 'average' AS query, COUNT(*) AS result_rows FROM (SELECT DISTINCT department FROM marks)),
above AS (SELECT 'cse_above_90' AS query, COUNT(*) AS result_rows FROM marks WHERE department = 'CSE' AND marks > 90),
results AS (SELECT * FROM averages UNION ALL SELECT * FROM above),
layouts AS (SELECT UNNEST(['flat', 'partitioned']) AS layout)
SELECT query, layout, result_rows,
       (SELECT COUNT(*) FROM marks WHERE query = 'average' OR layout = 'flat' OR department = 'CSE') AS rows_scanned
FROM results, layouts
"""

LAYOUT_COMPARISON_SQL = """
WITH a AS (SELECT department, AVG(marks) AS avg_marks FROM marks GROUP BY department),
top AS (SELECT department FROM a WHERE avg_marks IS NOT NULL
        ORDER BY avg_marks DESC, department ASC NULLS LAST LIMIT 1),
flagged AS (SELECT a.department, a.avg_marks,
                   COALESCE(a.department = (SELECT department FROM top), false) AS is_top
            FROM a)
SELECT 'flat' AS layout, * FROM flagged
UNION ALL
SELECT 'partitioned' AS layout, * FROM flagged
"""

_PARSED_LINES = r"""
parsed AS (
  SELECT *, string_split(line, ',') AS parts FROM mark_lines
),
classified AS (
  SELECT *,
    CASE
      WHEN line = 'student_id,name,department,marks,semester' THEN 'header'
      WHEN line = '' THEN 'blank'
      WHEN len(parts) <> 5 THEN 'field_count'
      WHEN NOT regexp_full_match(parts[1], '[0-9]{1,18}') THEN 'bad_student_id'
      WHEN NOT ((parts[4] = '\N' OR regexp_full_match(parts[4], '(-?[0-9]{1,9})?'))
            AND (parts[5] = '\N' OR regexp_full_match(parts[5], '(-?[0-9]{1,9})?')))
        THEN 'bad_number'
      ELSE 'valid'
    END AS outcome
  FROM parsed
)
"""

_TYPED_COLUMNS = r"""
  CAST(parts[1] AS BIGINT) AS student_id,
  CASE WHEN parts[2] IN ('', '\N') THEN NULL ELSE parts[2] END AS name,
  CASE WHEN parts[3] IN ('', '\N') THEN NULL ELSE parts[3] END AS department,
  CAST(CASE WHEN parts[4] IN ('', '\N') THEN NULL ELSE parts[4] END AS INTEGER) AS marks,
  CAST(CASE WHEN parts[5] IN ('', '\N') THEN NULL ELSE parts[5] END AS INTEGER) AS semester
"""

MARKS_FILE_LOAD_SQL = (
    "WITH " + _PARSED_LINES + "SELECT line_id," + _TYPED_COLUMNS
    + "FROM classified WHERE outcome = 'valid'"
)

MARKS_PARTITION_APPEND_SQL = (
    "WITH " + _PARSED_LINES + ", uploads AS (SELECT" + _TYPED_COLUMNS + """FROM classified WHERE outcome = 'valid'),
both_tables AS (SELECT department, marks, 1 AS old FROM marks UNION ALL SELECT department, marks, 0 FROM uploads)
SELECT department, CAST(SUM(old) AS BIGINT) AS old_rows, CAST(SUM(1 - old) AS BIGINT) AS new_rows,
       AVG(marks) AS avg_marks, COUNT(*) FILTER (marks > 90) AS above_90
FROM both_tables GROUP BY department"""
)

MARKS_RELOAD_RECOVERY_SQL = (
    "WITH " + _PARSED_LINES + ", uploads AS (SELECT" + _TYPED_COLUMNS + """FROM classified WHERE outcome = 'valid'),
old AS (SELECT student_id, marks, department FROM marks),
new AS (SELECT * FROM old WHERE NOT EXISTS (SELECT 1 FROM uploads WHERE uploads.department IS NOT DISTINCT FROM old.department)
        UNION ALL SELECT student_id, marks, department FROM uploads),
stages AS (SELECT UNNEST(['before', 'stopped']) AS stage, * FROM old
           UNION ALL SELECT UNNEST(['done', 'repeated']) AS stage, * FROM new)
SELECT stage, department, COUNT(*) AS row_count, COUNT(DISTINCT student_id) AS students, AVG(marks) AS avg_marks
FROM stages GROUP BY stage, department"""
)

MARKS_INCREMENTAL_LOAD_SQL = (
    "WITH " + _PARSED_LINES + "SELECT line_id, file_name," + _TYPED_COLUMNS
    + "FROM classified WHERE outcome = 'valid'"
)

MARKS_VALIDATION_REPORT_SQL = (
    "WITH " + _PARSED_LINES
    + "SELECT file_name, outcome, COUNT(*) AS line_count FROM classified GROUP BY 1, 2"
)
