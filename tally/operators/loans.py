"""Loan and payment reconciliation.

Customers hold one loan each; payments reference customers by id.  Every
payment total is aggregated per customer *before* it meets the customer
table, so a loan is netted against all its payments once and the join
carries one row per customer instead of one per payment.  Joins name both
key columns explicitly: orphan payments keep their own payer id while the
customer side stays NULL, and NULL ids never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "customer_id"
DELAYED = "Delayed"
ON_TIME = "OnTime"

CUSTOMER_COLUMNS = ["customer_id", "name", "city"]
PAYMENT_COLUMNS = ["payment_date", "amount_paid", "payment_status"]


def unique_customers(customers: DataFrame) -> DataFrame:
    """One row per customer id.

    Repeated customer rows are whole-row copies, so ``distinct`` keeps
    exactly one row per id.  It plans as a hash aggregate on the row; a
    per-key ``dropDuplicates`` would keep ``first`` of string columns,
    which needs a sort-based aggregate.
    """
    return customers.distinct()


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per payer id: payment count, delayed count and sum of non-NULL amounts.

    Partial aggregation runs before the shuffle, so a customer with many
    payments costs one row per map task.
    """
    return (
        payments.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if(F.col("payment_status") == F.lit(DELAYED)).alias("delayed"),
            F.sum("amount_paid").alias("paid"),
        )
    )


def delayed_payments(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Customers with a payment whose status is exactly 'Delayed', one row per payment."""
    c = unique_customers(customers).select(*CUSTOMER_COLUMNS)
    p = payments.where(F.col("payment_status") == F.lit(DELAYED)).select(
        F.col(KEY).alias("payer_id"), *PAYMENT_COLUMNS
    )
    return c.join(p, c[KEY] == p["payer_id"], "inner").select(
        *CUSTOMER_COLUMNS, *PAYMENT_COLUMNS
    )


def _joined(customers: DataFrame, payments: DataFrame, how: str) -> DataFrame:
    c = unique_customers(customers).select(*CUSTOMER_COLUMNS)
    p = payments.select(F.col(KEY).alias("payer_id"), *PAYMENT_COLUMNS)
    return c.join(p, c[KEY] == p["payer_id"], how)


def customers_left_join(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Every customer with each of its payments; NULL payment columns when it has none."""
    return _joined(customers, payments, "left").select(
        *CUSTOMER_COLUMNS, *PAYMENT_COLUMNS
    )


def payments_right_join(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Every payment with its customer; NULL customer columns for unknown payers."""
    return _joined(customers, payments, "right").select(
        *CUSTOMER_COLUMNS, "payer_id", *PAYMENT_COLUMNS
    )


def customer_payment_full_join(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Matched pairs plus unmatched customers and unmatched payments.

    A payment without a payer matches nobody.  Such payments are added afterwards,
    because the join would send them all to one task.
    """
    columns = [*CUSTOMER_COLUMNS, "payer_id", *PAYMENT_COLUMNS]
    joined = _joined(customers, payments.where(F.col(KEY).isNotNull()), "full").select(*columns)
    nobody = payments.where(F.col(KEY).isNull()).select(F.col(KEY).alias("payer_id"), *PAYMENT_COLUMNS)
    return joined.unionByName(nobody, allowMissingColumns=True)


def unmatched_records(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Customers without any payment and payments without a known customer.

    Both sides are anti joins; a NULL payer id never matches, so those
    payments are reported too.
    """
    c = unique_customers(customers)
    payers = payments.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    lonely_customers = c.join(payers, KEY, "left_anti").select(
        F.lit("customer").alias("side"),
        F.col(KEY),
        F.col("loan_amount").alias("amount"),
        F.lit(None).cast("string").alias("payment_date"),
    )
    orphan_payments = payments.join(c.select(KEY), KEY, "left_anti").select(
        F.lit("payment").alias("side"),
        F.col(KEY),
        F.col("amount_paid").alias("amount"),
        F.col("payment_date"),
    )
    return lonely_customers.unionByName(orphan_payments)


def customer_balances(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Per customer: loan, total paid, payment and delayed counts, outstanding balance.

    All statuses count as paid, negative amounts (reversals) reduce the
    total, and overpayment gives a negative balance.
    """
    totals = payment_totals(payments)
    return (
        unique_customers(customers)
        .join(totals, KEY, "left")
        .select(
            KEY,
            "name",
            "city",
            "loan_amount",
            F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
            F.coalesce("delayed", F.lit(0)).cast("bigint").alias("delayed"),
            F.coalesce("paid", F.lit(0.0)).alias("total_paid"),
            (F.col("loan_amount") - F.coalesce("paid", F.lit(0.0))).alias("outstanding"),
        )
    )


def outstanding_per_city(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum of customer balances per exact city value.

    ``sum`` skips customers whose loan is NULL and gives NULL for a city
    where every loan is NULL.
    """
    return (
        customer_balances(customers, payments)
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("outstanding").alias("total_outstanding"),
        )
    )


def outstanding_per_city_per_payment(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """The literal per-payment form: a loan is counted once per payment.

    Summing ``loan - amount`` over a customer's n payment rows equals
    ``loan * n - paid``, with n = 1 for a customer without payments, so the
    per-customer totals give the same answer without joining raw payments.
    """
    totals = payment_totals(payments)
    pairs = F.greatest(F.coalesce("payments", F.lit(0)), F.lit(1))
    contribution = F.col("loan_amount") * pairs - F.coalesce("paid", F.lit(0.0))
    return (
        unique_customers(customers)
        .join(totals, KEY, "left")
        .groupBy("city")
        .agg(F.sum(contribution).alias("total_outstanding"))
    )


def delayed_customers_per_city(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Per city: customers, customers with at least one 'Delayed' payment, and their share."""
    delayed = F.coalesce(F.col("delayed"), F.lit(0)) > 0
    return (
        unique_customers(customers)
        .join(payment_totals(payments), KEY, "left")
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(delayed).alias("delayed_customers"),
        )
        .withColumn(
            "delayed_share", F.col("delayed_customers") / F.col("customers")
        )
    )


def _calendar_date(date: Column) -> Column:
    """A calendar date written YYYY-MM-DD or DD/MM/YYYY as YYYY-MM-DD, else NULL."""
    iso = F.regexp_replace(date, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    real = iso.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & iso.try_cast("date").isNotNull()
    return F.when(real, iso)


def _month(date: Column) -> Column:
    return F.substring(_calendar_date(date), 1, 7)


def performance_by_month(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Per city and month: payments, delayed ones, the sum received and what is still owed.

    Loans and payments are summed together per city and month, each loan in a row
    without a month; a running total over a city's months does the rest.  That
    row stays only for undated payments, or for a city without any payment.
    """
    people = unique_customers(customers)
    loans = people.select("city", F.lit(None).cast("string").alias("month"), F.col("loan_amount").alias("loan"))
    paid = payments.join(people.select(KEY, "city", "loan_amount"), KEY).select(
        "city",
        _month(F.col("payment_date")).alias("month"),
        F.lit(1).alias("payment"),
        (F.col("payment_status") == DELAYED).alias("is_delayed"),
        F.col("amount_paid").alias("amount"),
        F.when(F.col("loan_amount").isNotNull(), F.col("amount_paid")).alias("repaid"),
    )
    months = loans.unionByName(paid, allowMissingColumns=True).groupBy("city", "month").agg(
        F.count("payment").alias("payments"),
        F.count_if("is_delayed").alias("delayed"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("received"),
        F.coalesce(F.sum("repaid"), F.lit(0.0)).alias("repaid"),
        F.sum("loan").alias("loan"),
    )
    city = Window.partitionBy("city")
    so_far = city.orderBy(F.col("month").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        months.withColumn("outstanding", F.sum("loan").over(city) - F.sum("repaid").over(so_far))
        .withColumn("in_city", F.sum("payments").over(city))
        .where((F.col("payments") > 0) | (F.col("in_city") == 0))
        .select("city", "month", "payments", "delayed", "received", "outstanding")
    )


DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _as_rows(values: dict[str, Column]) -> Column:
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(name).alias("check"), value.cast("bigint").alias("count"))
                for name, value in values.items()
            ]
        )
    )


def data_quality(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per data-quality check of the loan tables with its count.

    Each table is grouped once by its whole row, which gives every distinct
    row with its number of copies.  All checks are sums over those grouped
    rows weighted by copies, repeated rows are the sum of (copies - 1), and
    the customer/payer matching is one outer join of per-key counts, never
    of raw rows.
    """
    copies = F.col("copies")

    def weighted(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, copies)), F.lit(0))

    customer_rows = customers.groupBy(*customers.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_customer = customer_rows.groupBy(KEY).agg(
        F.sum("copies").alias("rows"),
        F.max(F.col("loan_amount").isNull()).alias("null_loan"),
        F.max(F.col("city").isNull()).alias("null_city"),
    )
    payment_rows = payments.groupBy(*payments.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_payer = payment_rows.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.sum("copies").alias("n")
    )
    matched = per_customer.join(per_payer, KEY, "full")
    known = F.col("rows").isNotNull()
    customer_checks = matched.agg(
        F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).alias("repeated_customer_rows"),
        F.count_if(known & F.col("null_loan")).alias("customers_null_loan"),
        F.count_if(known & F.col("null_city")).alias("customers_null_city"),
        F.count_if(known & F.col("n").isNull()).alias("customers_without_payment"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias(
            "payments_unknown_customer"
        ),
    )
    status_ok = F.col("payment_status").isin(ON_TIME, DELAYED)
    payment_checks = payment_rows.agg(
        weighted(F.col(KEY).isNull()).alias("payments_null_customer"),
        weighted(F.col("amount_paid").isNull()).alias("payments_null_amount"),
        weighted(F.col("amount_paid") < 0).alias("payments_negative_amount"),
        weighted(F.coalesce(~status_ok, F.lit(True))).alias("payments_bad_status"),
        weighted(F.coalesce(~F.col("payment_date").rlike(DATE_PATTERN), F.lit(True))).alias(
            "payments_bad_date"
        ),
        F.coalesce(F.sum(copies - 1), F.lit(0)).alias("repeated_payment_rows"),
    )

    def rows(df: DataFrame) -> DataFrame:
        return df.select(_as_rows({n: F.col(n) for n in df.columns}))

    return rows(customer_checks).unionByName(rows(payment_checks))


def payment_histories(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """What is known of each customer before the latest payment, and whether that came ``delayed``.

    Payments count if they have a date and the status 'OnTime' or 'Delayed'.  Customers
    who paid on one date only are left out.  A history has an entry for each date.
    """
    dated = payments.withColumn("date", _calendar_date(F.col("payment_date")).cast("date")).where(
        F.col("date").isNotNull() & F.col("payment_status").isin(ON_TIME, DELAYED)
    )
    days = dated.groupBy(KEY, "date").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("payment_status") == DELAYED).alias("delayed"),
        F.coalesce(F.sum("amount_paid"), F.lit(0.0)).alias("paid"),
    )
    known = days.groupBy(KEY).agg(F.array_sort(F.collect_list(F.struct("date", "payments", "delayed", "paid"))).alias("days"))
    known = known.where(F.size("days") > 1).select(
        KEY, (F.element_at("days", -1)["delayed"] > 0).alias("delayed"), F.slice("days", 1, F.size("days") - 1).alias("days")
    )
    total = lambda field: F.aggregate("days", F.lit(0.0), lambda sum_, day: sum_ + day[field])
    loan = F.coalesce(F.col("loan_amount"), F.lit(-1.0))
    return unique_customers(customers).join(known, KEY).select(
        KEY, "delayed", "city",
        loan.alias("loan"),
        F.size("days").alias("earlier_dates"),
        (total("delayed") / total("payments")).alias("delayed_share"),
        (F.element_at("days", -1)["delayed"] > 0).cast("int").alias("delayed_last"),
        total("paid").alias("paid"),
        F.when(loan > 0, total("paid") / loan).otherwise(F.lit(-1.0)).alias("paid_share"),
        F.date_diff(F.element_at("days", -1)["date"], F.element_at("days", 1)["date"]).alias("span"),
    )
