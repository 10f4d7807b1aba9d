"""Loan jobs over a folder holding ``loan_customers`` and ``loan_payments``.

Each job reads the two tables and returns one report.  ``reconcile`` is
the whole job: it stores both inputs and every intermediate report as
tables, then returns the outstanding balance per city.

The ``*_SQL`` constants state each report in plain SQL over the same two
tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import loans, metrics
from tally.operators.classifiers import forest, held_out_scores
from tally.session import new_workspace
from tally.sources.catalog import register_table
from tally.sources.delimited import read_delimited
from tally.sources.tables import read_table, write_table


CUSTOMER_SCHEMA = "customer_id bigint, name string, city string, loan_amount double"
PAYMENT_SCHEMA = "customer_id bigint, payment_date string, amount_paid double, payment_status string"


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "loan_customers"), read_table(spark, folder, "loan_payments")


def delayed_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with a delayed payment, one row per delayed payment."""
    return loans.delayed_payments(*_inputs(spark, folder))


def customers_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer with each of its payments, keeping customers without any."""
    return loans.customers_left_join(*_inputs(spark, folder))


def payments_right_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment with its customer, keeping payments of unknown customers."""
    return loans.payments_right_join(*_inputs(spark, folder))


def customer_payment_full_join(spark: SparkSession, folder: str) -> DataFrame:
    """All customers and payments side by side, unmatched rows on both sides kept."""
    return loans.customer_payment_full_join(*_inputs(spark, folder))


def unmatched_loan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Customers without payments and payments without a known customer."""
    return loans.unmatched_records(*_inputs(spark, folder))


def customer_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Loan, total paid, payment counts and outstanding balance per customer."""
    return loans.customer_balances(*_inputs(spark, folder))


def performance_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's payments, delays, receipts and outstanding balance month by month."""
    return loans.performance_by_month(*_inputs(spark, folder))


def delay_forecast(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """The chance that held-out customers' latest payment comes delayed, from what came before it.

    A forest learns from the other customers.  Its accuracy and weighted F1 are stored
    under ``workspace``.
    """
    root = workspace or new_workspace(spark, "delay_forecast")
    histories = loans.payment_histories(*_inputs(spark, folder))
    scores = held_out_scores(histories, loans.KEY, "delayed", {"forest": forest()})["forest"]
    scored = write_table(
        scores.withColumn("probability", F.coalesce(F.element_at("chances", "true"), F.lit(0.0))).drop("chances"),
        f"{root}/test_predictions",
    )
    write_table(metrics.overall(metrics.confusion(scored, "label", "predicted"), "label", "predicted"), f"{root}/metrics")
    return scored.select(F.col("row_key").alias(loans.KEY), F.col("label").cast("boolean").alias("delayed"), "probability")


def load_text_tables(spark: SparkSession, customers: str, payments: str, workspace: str | None = None) -> str:
    """Load headerless customer and payment files into typed tables of a new database.

    ``customers`` and ``payments`` are paths of comma-separated files with quoted
    text.  The tables are called ``customers`` and ``payments``; returns the
    database's name.
    """
    root = workspace or new_workspace(spark, "loan_tables")
    database = "loans_" + root.rstrip("/").rsplit("-", 1)[-1]
    for name, path, schema in (("customers", customers, CUSTOMER_SCHEMA), ("payments", payments, PAYMENT_SCHEMA)):
        write_table(read_delimited(spark, path, schema, quoted=True), f"{root}/{name}")
        register_table(spark, database, name, f"{root}/{name}")
    return database


def outstanding_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Outstanding balance per city, each customer's payments netted once."""
    return loans.outstanding_per_city(*_inputs(spark, folder)).select(
        "city", "total_outstanding"
    )


def outstanding_per_city_per_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Outstanding balance per city with the loan counted once per payment."""
    return loans.outstanding_per_city_per_payment(*_inputs(spark, folder))


def delayed_customers_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each city have at least one delayed payment."""
    return loans.delayed_customers_per_city(*_inputs(spark, folder))


def loan_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every data-quality problem of the two loan tables."""
    return loans.data_quality(*_inputs(spark, folder))


def reconcile(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Whole reconciliation job.

    Stores the customers and payments as tables, then the delayed-payment
    list, the full customer/payment join and the outstanding balance per
    city, all under ``workspace`` (a new folder under the shared root when
    not given).  Returns the stored per-city table.
    """
    root = workspace or new_workspace(spark, "loan_reconciliation")
    customers, payments = _inputs(spark, folder)
    customers = write_table(customers, f"{root}/customers")
    payments = write_table(payments, f"{root}/payments")
    write_table(loans.delayed_payments(customers, payments), f"{root}/delayed_payments")
    write_table(
        loans.customer_payment_full_join(customers, payments), f"{root}/customer_payments"
    )
    per_city = loans.outstanding_per_city(customers, payments).select(
        "city", "customers", "total_outstanding"
    )
    return write_table(per_city, f"{root}/outstanding_per_city")


_CUSTOMERS = "c AS (SELECT DISTINCT * FROM loan_customers)"

DELAYED_PAYMENTS_SQL = f"""
WITH {_CUSTOMERS}
SELECT c.customer_id, c.name, c.city, p.payment_date, p.amount_paid, p.payment_status
FROM c JOIN loan_payments p ON c.customer_id = p.customer_id
WHERE p.payment_status = 'Delayed'
"""

CUSTOMERS_LEFT_JOIN_SQL = f"""
WITH {_CUSTOMERS}
SELECT c.customer_id, c.name, c.city, p.payment_date, p.amount_paid, p.payment_status
FROM c LEFT JOIN loan_payments p ON c.customer_id = p.customer_id
"""

PAYMENTS_RIGHT_JOIN_SQL = f"""
WITH {_CUSTOMERS}
SELECT c.customer_id, c.name, c.city, p.customer_id AS payer_id,
       p.payment_date, p.amount_paid, p.payment_status
FROM c RIGHT JOIN loan_payments p ON c.customer_id = p.customer_id
"""

CUSTOMER_PAYMENT_FULL_JOIN_SQL = f"""
WITH {_CUSTOMERS}
SELECT c.customer_id, c.name, c.city, p.customer_id AS payer_id,
       p.payment_date, p.amount_paid, p.payment_status
FROM c FULL JOIN loan_payments p ON c.customer_id = p.customer_id
"""

UNMATCHED_LOAN_RECORDS_SQL = f"""
WITH {_CUSTOMERS}
SELECT 'customer' AS side, c.customer_id, c.loan_amount AS amount,
       CAST(NULL AS VARCHAR) AS payment_date
FROM c WHERE NOT EXISTS (SELECT 1 FROM loan_payments p WHERE p.customer_id = c.customer_id)
UNION ALL
SELECT 'payment', p.customer_id, p.amount_paid, p.payment_date
FROM loan_payments p
WHERE p.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM c WHERE c.customer_id = p.customer_id)
"""

CUSTOMER_BALANCES_SQL = f"""
WITH {_CUSTOMERS},
t AS (SELECT customer_id, COUNT(*) AS n,
             COUNT(*) FILTER (WHERE payment_status = 'Delayed') AS d,
             SUM(amount_paid) AS paid
      FROM loan_payments GROUP BY customer_id)
SELECT c.customer_id, c.name, c.city, c.loan_amount,
       CAST(COALESCE(t.n, 0) AS BIGINT) AS payments,
       CAST(COALESCE(t.d, 0) AS BIGINT) AS delayed,
       COALESCE(t.paid, 0.0) AS total_paid,
       c.loan_amount - COALESCE(t.paid, 0.0) AS outstanding
FROM c LEFT JOIN t ON c.customer_id = t.customer_id
"""

OUTSTANDING_PER_CITY_SQL = f"""
WITH {_CUSTOMERS},
t AS (SELECT customer_id, SUM(amount_paid) AS paid FROM loan_payments GROUP BY customer_id)
SELECT c.city, SUM(c.loan_amount - COALESCE(t.paid, 0.0)) AS total_outstanding
FROM c LEFT JOIN t ON c.customer_id = t.customer_id
GROUP BY c.city
"""

OUTSTANDING_PER_CITY_PER_PAYMENT_SQL = f"""
WITH {_CUSTOMERS}
SELECT c.city, SUM(c.loan_amount - COALESCE(p.amount_paid, 0.0)) AS total_outstanding
FROM c LEFT JOIN loan_payments p ON c.customer_id = p.customer_id
GROUP BY c.city
"""

DELAYED_CUSTOMERS_PER_CITY_SQL = f"""
WITH {_CUSTOMERS},
d AS (SELECT DISTINCT customer_id FROM loan_payments WHERE payment_status = 'Delayed')
SELECT c.city, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(COUNT(d.customer_id) AS BIGINT) AS delayed_customers,
       COUNT(d.customer_id) / COUNT(*) AS delayed_share
FROM c LEFT JOIN d ON c.customer_id = d.customer_id
GROUP BY c.city
"""

LOAN_DATA_QUALITY_SQL = f"""
WITH {_CUSTOMERS}, p AS (SELECT * FROM loan_payments)
SELECT 'repeated_customer_rows' AS "check",
       CAST((SELECT COUNT(*) FROM loan_customers) - (SELECT COUNT(DISTINCT customer_id) FROM loan_customers) AS BIGINT) AS count
UNION ALL SELECT 'customers_null_loan', (SELECT COUNT(*) FROM c WHERE loan_amount IS NULL)
UNION ALL SELECT 'customers_null_city', (SELECT COUNT(*) FROM c WHERE city IS NULL)
UNION ALL SELECT 'customers_without_payment',
       (SELECT COUNT(*) FROM c WHERE customer_id NOT IN (SELECT customer_id FROM p WHERE customer_id IS NOT NULL))
UNION ALL SELECT 'payments_null_customer', (SELECT COUNT(*) FROM p WHERE customer_id IS NULL)
UNION ALL SELECT 'payments_unknown_customer',
       (SELECT COUNT(*) FROM p WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM c))
UNION ALL SELECT 'payments_null_amount', (SELECT COUNT(*) FROM p WHERE amount_paid IS NULL)
UNION ALL SELECT 'payments_negative_amount', (SELECT COUNT(*) FROM p WHERE amount_paid < 0)
UNION ALL SELECT 'payments_bad_status',
       (SELECT COUNT(*) FROM p WHERE payment_status IS NULL OR payment_status NOT IN ('OnTime', 'Delayed'))
UNION ALL SELECT 'payments_bad_date',
       (SELECT COUNT(*) FROM p WHERE payment_date IS NULL
           OR NOT regexp_full_match(payment_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))
UNION ALL SELECT 'repeated_payment_rows',
       (SELECT COUNT(*) FROM p) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM p))
"""

LOAN_RECONCILIATION_SQL = f"""
WITH {_CUSTOMERS},
t AS (SELECT customer_id, SUM(amount_paid) AS paid FROM loan_payments GROUP BY customer_id)
SELECT c.city, CAST(COUNT(*) AS BIGINT) AS customers,
       SUM(c.loan_amount - COALESCE(t.paid, 0.0)) AS total_outstanding
FROM c LEFT JOIN t ON c.customer_id = t.customer_id
GROUP BY c.city
"""


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of NULL values in each column of the payments table."""
    from tally.operators.profile import null_counts as count_nulls

    return count_nulls(read_table(spark, folder, "loan_payments"))


NULL_COUNTS_SQL = """
SELECT 'customer_id' AS column_name, COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_count FROM loan_payments
UNION ALL SELECT 'payment_date', COUNT(*) FILTER (WHERE payment_date IS NULL) FROM loan_payments
UNION ALL SELECT 'amount_paid', COUNT(*) FILTER (WHERE amount_paid IS NULL) FROM loan_payments
UNION ALL SELECT 'payment_status', COUNT(*) FILTER (WHERE payment_status IS NULL) FROM loan_payments
"""

LOAN_PERFORMANCE_BY_MONTH_SQL = r"""
WITH c AS (SELECT DISTINCT * FROM loan_customers),
d AS (SELECT *, CASE WHEN regexp_full_match(payment_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                     THEN payment_date[7:10] || '-' || payment_date[4:5] || '-' || payment_date[1:2]
                     WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN payment_date END AS iso
      FROM loan_payments),
p AS (SELECT c.city, c.loan_amount, strftime(TRY_CAST(iso AS DATE), '%Y-%m') AS month, amount_paid, payment_status
      FROM d JOIN c USING (customer_id)),
m AS (SELECT city, month, COUNT(*) AS payments, COUNT(*) FILTER (payment_status = 'Delayed') AS delayed,
             COALESCE(SUM(amount_paid), 0.0) AS received,
             COALESCE(SUM(amount_paid) FILTER (loan_amount IS NOT NULL), 0.0) AS repaid
      FROM p GROUP BY 1, 2),
l AS (SELECT city, SUM(loan_amount) AS loans FROM c GROUP BY 1)
SELECT l.city, m.month, COALESCE(m.payments, 0) AS payments, COALESCE(m.delayed, 0) AS delayed,
       COALESCE(m.received, 0.0) AS received,
       l.loans - COALESCE(SUM(m.repaid) OVER (PARTITION BY l.city ORDER BY m.month NULLS LAST), 0.0) AS outstanding
FROM l LEFT JOIN m ON l.city IS NOT DISTINCT FROM m.city
"""
