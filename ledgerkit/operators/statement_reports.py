"""Reports that start from raw statement lines instead of a loaded ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit import schema
from ledgerkit.config import DEFAULT_CONFIG
from ledgerkit.sources import statements


def latest_loads(lines: DataFrame) -> DataFrame:
    """The lines of each file's last load, which replaces the file's earlier ones whole."""
    last = lines.groupBy("file_name").agg(F.max("run_id").alias("run_id"))
    return lines.join(last, ["file_name", "run_id"], "left_semi")


def statement_ledger(bank_lines: DataFrame, card_lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Ledger rows of the last loads of all files; ids name the kind, so no two lines share one."""
    def rows(kind: str, parsed: DataFrame) -> DataFrame:
        return parsed.withColumn("txn_id", F.concat(F.lit(f"{kind}:"), "txn_id")).select(*schema.LEDGER_COLUMNS)

    return rows("bank", statements.ingest_bank_lines(latest_loads(bank_lines), specs)).unionByName(
        rows("card", statements.ingest_card_lines(latest_loads(card_lines), specs)))


def statement_months(canonical: DataFrame, cashflow: DataFrame) -> DataFrame:
    """Each month's cashflow with its transactions and the money whose kind is still unknown."""
    def unresolved(direction: str):
        open_ = (F.col("transaction_kind") == "unknown") & (F.col("direction") == direction)
        return F.coalesce(F.sum(F.when(open_, F.col("amount_abs"))), F.lit(0.0)).alias(f"unresolved_{direction}")

    months = canonical.groupBy("year_month").agg(
        F.count("*").alias("transactions"), unresolved("inflow"), unresolved("outflow"))
    return months.join(cashflow, "year_month", "left").select(
        "year_month", "transactions", "income_amount", "real_spend_amount", "net_cashflow",
        "unresolved_inflow", "unresolved_outflow")


def card_statement_vs_ledger(card_lines: DataFrame, specs: DataFrame, canonical: DataFrame,
                             window_start: str = DEFAULT_CONFIG.window_start) -> DataFrame:
    """Per card and statement month: lines and totals of the statements against the ledger's card rows."""
    rows = statements.card_line_rows(latest_loads(card_lines), specs)
    read = F.col("reason").isNull() & (F.col("txn_date") >= F.lit(str(window_start)))
    statement = rows.groupBy(F.col("source_name").alias("s_card"), F.col("statement_month").alias("s_month")).agg(
        F.count_if(read).alias("s_lines"), F.sum(F.when(read, F.col("amount"))).alias("s_total"),
        F.count_if(F.col("reason").isNotNull()).alias("s_unreadable"))
    ledger = canonical.where(F.lower("source_type") == "card").groupBy(
        F.col("source_name").alias("l_card"), F.col("statement_month").alias("l_month")).agg(
        F.count("*").alias("l_rows"), (-F.sum("amount_signed")).alias("l_total"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    same = F.col("s_card").eqNullSafe(F.col("l_card")) & F.col("s_month").eqNullSafe(F.col("l_month"))
    ours = F.col("l_rows").isNotNull()
    # Unreadable lines alone make no row.
    return statement.join(ledger, same, "full_outer").where((zero("s_lines") > 0) | ours).select(
        F.when(ours, F.col("l_card")).otherwise(F.col("s_card")).alias("card"),
        F.when(ours, F.col("l_month")).otherwise(F.col("s_month")).alias("statement_month"),
        zero("s_lines").alias("statement_lines"), zero("l_rows").alias("ledger_rows"),
        (zero("s_lines") - zero("l_rows")).alias("missing_lines"),
        zero("s_total").cast("double").alias("statement_total"), zero("l_total").cast("double").alias("ledger_total"),
        (zero("s_total") - zero("l_total")).cast("double").alias("difference"),
        zero("s_unreadable").alias("unreadable_lines"))
