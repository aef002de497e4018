"""Ingesting raw bank and card statement lines into the 21-column ledger.

Raw lines arrive once per file line per load; a file may be loaded again in a later run and
a file loaded twice within one run gives exact copies, which count once. A line parses when
its date and amount are well formed; every other line is set aside with a reason so broken
exports can be fixed. Parsing is pure column expressions (no Python per line), and source
attributes come from the source catalogue by a join the planner sizes itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit import schema
from ledgerkit.functions.dates import iso_or_slash_date, slash_date

LINE_KEY = ["file_name", "line_no", "run_id"]
NULL_MARKER = "\\N"   # how NULL is spelled in CSV exports
AMOUNT_PATTERN = r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)$"
SIGNED_AMOUNT_PATTERN = r"^-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)$"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no, run_id); copies are identical, so any one is kept."""
    return lines.dropDuplicates(LINE_KEY)


def _number(text: Column) -> Column:
    return F.regexp_replace(text, ",", "").try_cast("double")


def _trimmed(col: str) -> Column:
    return F.coalesce(F.trim(F.col(col)), F.lit(""))


def _ledger_row(**values: Column) -> list[Column]:
    """All 21 ledger columns in order; unspecified ones are typed NULLs."""
    return [(values[f.name] if f.name in values else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.LEDGER.fields]


def _specs(specs: DataFrame) -> DataFrame:
    return specs.select(F.col("source_name").alias("_spec_name"), F.col("source_type").alias("_spec_type"),
                        F.col("owner_scope").alias("_spec_owner"), F.col("funding_account").alias("_spec_funding"))


def bank_line_status(lines: DataFrame) -> DataFrame:
    """Distinct bank lines with their parsed date and amount, and a reason when rejected."""
    w, d = _trimmed("withdrawal_text"), _trimmed("deposit_text")
    one_amount = (w != "") != (d != "")
    amount_text = F.when(w != "", w).otherwise(d)
    date = iso_or_slash_date(F.col("date_text"))
    reason = (F.when(date.isNull(), "bad_date")
               .when(~one_amount | ~amount_text.rlike(AMOUNT_PATTERN), "bad_amount"))
    return distinct_lines(lines).select(
        "*", date.alias("_date"),
        F.when(w != "", -_number(amount_text)).otherwise(_number(amount_text)).alias("_amount"),
        (w != "").alias("_outflow"), reason.alias("_reason"))


def card_line_status(lines: DataFrame) -> DataFrame:
    """Distinct card lines with their parsed date and amount, and a reason when rejected."""
    a = _trimmed("amount_text")
    date = slash_date(F.col("use_date_text"))
    reason = F.when(date.isNull(), "bad_date").when(~a.rlike(SIGNED_AMOUNT_PATTERN), "bad_amount")
    amount = _number(a)
    return distinct_lines(lines).select("*", date.alias("_date"), amount.alias("_amount"),
                                        (~(amount < 0)).alias("_outflow"), reason.alias("_reason"))


def payment_month(text: Column) -> Column:
    """``2025年10月`` or ``2025/10`` as ``2025-10``; anything else NULL."""
    kanji = F.regexp_extract(text, r"^([0-9]{4})年([0-9]{1,2})月$", 0) != ""
    slash = F.regexp_extract(text, r"^([0-9]{4})/([0-9]{1,2})$", 0) != ""
    year = F.when(kanji, F.regexp_extract(text, r"^([0-9]{4})年", 1)).when(slash, F.regexp_extract(text, r"^([0-9]{4})/", 1))
    month = (F.when(kanji, F.regexp_extract(text, r"年([0-9]{1,2})月$", 1))
              .when(slash, F.regexp_extract(text, r"/([0-9]{1,2})$", 1)).cast("int"))
    return F.when(month.between(1, 12), F.format_string("%s-%02d", year, month))


def _place(lines: DataFrame) -> list:
    """Where a line stands and, if it is rejected, why, and what it says."""
    raw = F.to_json(F.struct(*(c for c in lines.columns if c not in LINE_KEY)), {"ignoreNullFields": "false"})
    return ["file_name", "line_no", F.col("_reason").alias("reason"), F.when(F.col("_reason").isNotNull(), raw).alias("raw_line")]


def bank_line_rows(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Every distinct bank line as a ledger row, with its place and, if it is rejected, the reason and raw text."""
    joined = bank_line_status(lines).join(_specs(specs), F.col("account_label") == F.col("_spec_name"), "left")
    amount = F.col("_amount")
    return joined.select(*_place(lines), *_ledger_row(
        txn_id=F.concat_ws(":", "file_name", F.col("line_no").cast("string")),
        run_id=F.col("run_id"), source_name=F.col("account_label"),
        source_type=F.col("_spec_type"), owner_scope=F.col("_spec_owner"),
        txn_date=F.date_format("_date", "yyyy-MM-dd"), amount=amount,
        direction=F.when(F.col("_outflow"), "outflow").otherwise("inflow"),
        transaction_kind=F.lit("unknown"), description_raw=F.col("description_text"),
        data_completeness_status=F.lit("complete")))


def card_line_rows(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Every distinct card line as a ledger row, with its place and, if it is rejected, the reason and raw text."""
    joined = card_line_status(lines).join(_specs(specs), F.col("card_label") == F.col("_spec_name"), "left")
    amount = F.col("_amount")
    refund = amount < 0
    return joined.select(*_place(lines), *_ledger_row(
        txn_id=F.concat_ws(":", "file_name", F.col("line_no").cast("string")),
        run_id=F.col("run_id"), source_name=F.col("card_label"),
        source_type=F.col("_spec_type"), owner_scope=F.col("_spec_owner"),
        txn_date=F.date_format("_date", "yyyy-MM-dd"), amount=amount,
        direction=F.when(refund, "inflow").otherwise("outflow"),
        transaction_kind=F.when(refund, "refund").otherwise("expense"),
        merchant_raw=F.col("merchant_text"), description_raw=F.col("note_text"),
        statement_month=payment_month(F.col("payment_month_text")),
        funding_account=F.col("_spec_funding"),
        data_completeness_status=F.lit("complete")))


def ingest_bank_lines(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Parsed bank lines as ledger rows (one per distinct line per load)."""
    return bank_line_rows(lines, specs).where("reason IS NULL").select(*schema.LEDGER_COLUMNS)


def ingest_card_lines(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Parsed card lines as ledger rows (one per distinct line per load)."""
    return card_line_rows(lines, specs).where("reason IS NULL").select(*schema.LEDGER_COLUMNS)


def statement_parse_errors(bank_lines: DataFrame, card_lines: DataFrame) -> DataFrame:
    """Distinct raw lines the ingest jobs reject, with the first reason that applies."""
    def rejected(status: DataFrame, kind: str) -> DataFrame:
        return status.where(F.col("_reason").isNotNull()).select(
            F.lit(kind).alias("kind"), "file_name", "line_no", "run_id", F.col("_reason").alias("reason"))
    return rejected(bank_line_status(bank_lines), "bank").unionByName(rejected(card_line_status(card_lines), "card"))


def statement_file_summary(bank_lines: DataFrame, card_lines: DataFrame) -> DataFrame:
    """Per file and load: distinct lines, parsed lines, inflow/outflow totals, date span."""
    def summary(status: DataFrame, kind: str) -> DataFrame:
        ok = F.col("_reason").isNull()
        inflow = ~F.col("_outflow")
        amount = F.abs(F.col("_amount"))
        return status.groupBy("file_name", "run_id").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(ok).alias("parsed_lines"),
            F.coalesce(F.sum(F.when(ok & inflow, amount)), F.lit(0.0)).alias("inflow_total"),
            F.coalesce(F.sum(F.when(ok & ~inflow, amount)), F.lit(0.0)).alias("outflow_total"),
            F.min(F.when(ok, F.col("_date"))).alias("first_date"),
            F.max(F.when(ok, F.col("_date"))).alias("last_date"),
        ).select(F.lit(kind).alias("kind"), "*")
    return (summary(bank_line_status(bank_lines), "bank")
            .unionByName(summary(card_line_status(card_lines), "card")))


def _int_text(col: str) -> Column:
    text = _trimmed(col)
    return F.when(text == "", F.lit(0)).otherwise(F.regexp_replace(text, ",", "").try_cast("bigint"))


def bank_balance_gaps(bank_lines: DataFrame) -> DataFrame:
    """Parsed bank lines whose balance does not follow from the previous kept line."""
    parsed = bank_line_status(bank_lines).where(F.col("_reason").isNull()).select(
        "file_name", "run_id", "line_no", _int_text("withdrawal_text").alias("_w"),
        _int_text("deposit_text").alias("_d"), _int_text("balance_text").alias("_b"))
    w = Window.partitionBy("file_name", "run_id").orderBy("line_no")
    expected = F.lag("_b").over(w) - F.col("_w") + F.col("_d")
    out = parsed.select("file_name", "run_id", "line_no", expected.alias("expected_balance"),
                        F.col("_b").alias("actual_balance"))
    return out.where(F.col("expected_balance").isNotNull() & (F.col("expected_balance") != F.col("actual_balance")))



def read_statement_csv(spark, path: str, kind: str) -> DataFrame:
    """Read raw statement lines exported as CSV (header row) with the declared schema.

    ``kind`` is ``bank`` or ``card``. No schema is inferred: every column is read with its
    declared type, so a malformed export fails on its first read instead of drifting.
    NULL is written ``\\N`` so that it stays apart from empty text; surrounding spaces are kept.
    """
    declared = schema.BANK_LINES if kind == "bank" else schema.CARD_LINES
    return (spark.read.schema(declared).option("header", True).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", NULL_MARKER).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))


def write_statement_csv(lines: DataFrame, path: str) -> None:
    """Write raw statement lines as CSV with a header (the inverse of ``read_statement_csv``)."""
    (lines.write.mode("overwrite").option("header", True).option("nullValue", NULL_MARKER)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))


def ingest_statements(bank_lines: DataFrame, card_lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Both kinds of raw statement lines as one relation of 21-column ledger rows."""
    return ingest_bank_lines(bank_lines, specs).unionByName(ingest_card_lines(card_lines, specs))
