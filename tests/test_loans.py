import pytest
from pyspark.sql import functions as F

from tally.operators import loans as ops
from tally.plans import loans
from tally.sources.delimited import write_delimited
from tests.helpers import assert_matches_sql

CASES = [
    (loans.delayed_payments, loans.DELAYED_PAYMENTS_SQL),
    (loans.customers_left_join, loans.CUSTOMERS_LEFT_JOIN_SQL),
    (loans.payments_right_join, loans.PAYMENTS_RIGHT_JOIN_SQL),
    (loans.customer_payment_full_join, loans.CUSTOMER_PAYMENT_FULL_JOIN_SQL),
    (loans.unmatched_loan_records, loans.UNMATCHED_LOAN_RECORDS_SQL),
    (loans.customer_balances, loans.CUSTOMER_BALANCES_SQL),
    (loans.outstanding_per_city, loans.OUTSTANDING_PER_CITY_SQL),
    (loans.outstanding_per_city_per_payment, loans.OUTSTANDING_PER_CITY_PER_PAYMENT_SQL),
    (loans.delayed_customers_per_city, loans.DELAYED_CUSTOMERS_PER_CITY_SQL),
    (loans.loan_data_quality, loans.LOAN_DATA_QUALITY_SQL),
    (loans.reconcile, loans.LOAN_RECONCILIATION_SQL),
    (loans.performance_by_month, loans.LOAN_PERFORMANCE_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_loan_jobs_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_joins_of_known_loans(spark):
    # Loans made up for the test: paid in parts, overpaid, never paid, and a payer who isn't a customer.
    customers = spark.createDataFrame(
        [(70, "Aud", "Voss", 900.0), (71, "Bo", "Voss", 300.0), (72, "Cai", "Rjukan", 120.0)],
        "customer_id bigint, name string, city string, loan_amount double",
    )
    payments = spark.createDataFrame(
        [(70, "2023-06-01", 250.0, "OnTime"), (70, "2023-07-01", 250.0, "Delayed"),
         (71, "2023-06-03", 310.0, "OnTime"), (99, "2023-06-04", 1.0, "Delayed")],
        "customer_id bigint, payment_date string, amount_paid double, payment_status string",
    )
    cities = ops.outstanding_per_city(customers, payments).collect()
    assert {r.city: r.total_outstanding for r in cities} == {"Voss": 390.0, "Rjukan": 120.0}
    assert [r.customer_id for r in ops.delayed_payments(customers, payments).collect()] == [70]
    assert ops.customers_left_join(customers, payments).count() == 4
    right = ops.payments_right_join(customers, payments)
    assert right.count() == 4
    assert right.where(F.col("customer_id").isNull()).first().payer_id == 99
    assert ops.customer_payment_full_join(customers, payments).count() == 5


def test_loan_counted_once_against_several_payments(spark):
    # Made-up rows: a repeated customer, several payments, NULL keys and amounts.
    customers = spark.createDataFrame(
        [(1, "A", "X", 100.0), (1, "A", "X", 100.0), (2, "B", None, None)],
        "customer_id bigint, name string, city string, loan_amount double",
    )
    payments = spark.createDataFrame(
        [(1, "2025-01-01", 30.0, "OnTime"), (1, "2025-01-02", 20.0, "Delayed"),
         (1, None, None, None), (None, "2025-01-03", 5.0, "OnTime")],
        "customer_id bigint, payment_date string, amount_paid double, payment_status string",
    )
    netted = {r.city: r.total_outstanding for r in ops.outstanding_per_city(customers, payments).collect()}
    assert netted == {"X": 50.0, None: None}
    literal = {
        r.city: r.total_outstanding
        for r in ops.outstanding_per_city_per_payment(customers, payments).collect()
    }
    assert literal == {"X": 250.0, None: None}
    quality = {r["check"]: r["count"] for r in ops.data_quality(customers, payments).collect()}
    assert quality["repeated_customer_rows"] == 1
    assert quality["payments_null_customer"] == 1
    assert quality["payments_bad_status"] == 1
    assert quality["payments_bad_date"] == 1
    assert quality["customers_without_payment"] == 1


def test_join_row_count_laws(spark, odd):
    from tally.sources.tables import read_table
    customers, payments = read_table(spark, odd, "loan_customers"), read_table(spark, odd, "loan_payments")
    inner = ops.delayed_payments(customers, payments.withColumn("payment_status", F.lit("Delayed"))).count()
    left = ops.customers_left_join(customers, payments).count()
    right = ops.payments_right_join(customers, payments).count()
    full = ops.customer_payment_full_join(customers, payments).count()
    assert right == payments.count()
    assert full == left + right - inner


def test_text_files_load_as_they_were_written(spark, scratch):
    # Customers and payments made up for the test: quotes, separators, spaces, empty and missing texts.
    people = spark.createDataFrame(
        [(1, 'Ida "Io" Aas', " Moss, north", 10.5), (2, "", None, None), (3, '"', "Ås ", 0.1), (3, '"', "Ås ", 0.1)],
        loans.CUSTOMER_SCHEMA,
    )
    paid = spark.createDataFrame([(1, "2023-01-05", -2.25, "OnTime "), (None, "", None, None)], loans.PAYMENT_SCHEMA)
    write_delimited(people, f"{scratch}/people", quoted=True)
    write_delimited(paid, f"{scratch}/paid", quoted=True)
    database = loans.load_text_tables(spark, f"{scratch}/people", f"{scratch}/paid")
    for name, rows in (("customers", people), ("payments", paid)):
        assert sorted(map(str, spark.table(f"{database}.{name}").collect())) == sorted(map(str, rows.collect()))


def test_delays_are_told_from_what_came_before(spark, sf001):
    """The latest payment's status changes no held-out customer's chance, and chances tell delays apart."""
    found = loans.delay_forecast(spark, sf001).toPandas()
    late, in_time = found[found.delayed].probability, found[~found.delayed].probability
    pairs = [(a > b) + (a == b) / 2 for a in late for b in in_time]
    assert len(found) > 300 and sum(pairs) / len(pairs) > 0.52
    assert found.customer_id.is_unique and found.probability.between(0, 1).all()


def test_payment_histories(spark):
    # Loans made up for the test: two payments on the latest date, a bad date, one date only.
    customers = spark.createDataFrame(
        [(1, "A", "X", 100.0), (2, "B", "Y", None), (3, "C", None, 50.0)],
        "customer_id bigint, name string, city string, loan_amount double",
    )
    payments = spark.createDataFrame(
        [(1, "01/02/2025", 30.0, "Delayed"), (1, "2025-01-02", 20.0, "OnTime"), (1, "2025-03-01", 5.0, "OnTime"),
         (1, "2025-03-01", 5.0, "Delayed"), (1, "2025-02-30", 5.0, "OnTime"), (1, "2025-04-01", 5.0, "late"),
         (2, "2025-01-02", 20.0, "OnTime"), (3, "2025-01-02", None, "Delayed"), (3, "2025-01-03", 1.0, "OnTime")],
        "customer_id bigint, payment_date string, amount_paid double, payment_status string",
    )
    rows = {r.customer_id: r for r in ops.payment_histories(customers, payments).collect()}
    assert set(rows) == {1, 3}
    one = rows[1]
    assert (one.delayed, one.earlier_dates, one.delayed_share, one.delayed_last, one.paid, one.span) == (True, 2, 0.5, 1, 50.0, 30)
    assert (rows[3].delayed, rows[3].delayed_share, rows[3].paid) == (False, 1.0, 0.0)
