"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet`` (``ledger_txns``,
``bank_statement_lines``, ``card_statement_lines``, ``source_specs``, ``category_rules``,
``review_decisions``). Jobs whose output is a report of a version write it under the
storage root (see ``sources.warehouse``) and return the stored table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit import schema
from ledgerkit.config import CUTOFF_RUN
from ledgerkit.operators import (analytics, anomaly, classify, dedup, forecast, gate, household, merchants, mislabelled,
                                 overlaps, profile, refunds, reports, review, rule_keywords, rule_table,
                                 statement_reports, suggest, transfers, validate)
from ledgerkit.plans import batch, ledger_versions
from ledgerkit.plans.build import LedgerBuild
from ledgerkit.sources import statements
from ledgerkit.sources.parts import PART, read_parts, show_parts, write_parts
from ledgerkit.sources.tables import read_table
from ledgerkit.sources.warehouse import (ensure_checkpoint_dir, latest_build, new_build, storage_root, version_path,
                                          write_table)


def build_version(data_dir: str) -> str:
    """Version label for reports built from one data folder (stable across reruns)."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"build_{digest}"


def _build(spark: SparkSession, data_dir: str) -> LedgerBuild:
    return LedgerBuild.from_dir(spark, data_dir)


def _store_report(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Write a report to a folder of its own, so results returned earlier stay readable."""
    return write_table(df, version_path(storage_root(spark), new_build(build_version(data_dir)), name))


# Canonical chain stages.

def typed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).typed


def rejected_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table of rows with unreadable dates."""
    return _store_report(spark, data_dir, batch.QUARANTINE_TABLE, _build(spark, data_dir).rejected)


def deduped_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).deduped


def assign_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.assign_categories(_build(spark, data_dir).deduped)


def repair_transaction_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.repair_transaction_kind(_build(spark, data_dir).deduped)


def derive_spend_review_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.derive_spend_review_flags(_build(spark, data_dir).deduped)


def canonical_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).canonical


def qa_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.qa_issues(_build(spark, data_dir).canonical)


# The seven reports, each written as a table of the data folder's build version.

def _report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _store_report(spark, data_dir, name, _build(spark, data_dir).reports[name])


def monthly_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "monthly_cashflow")


def monthly_spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "monthly_spend_by_category")


def monthly_spend_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "monthly_spend_by_owner")


def monthly_savings_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "monthly_savings_estimate")


def data_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "data_completeness")


def review_queue_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "review_queue_count")


def review_queue_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "review_queue_detail")


# Validation views.

def month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.month_range(_build(spark, data_dir).reports["monthly_cashflow"])


def cashflow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.cashflow_reconciliation(_build(spark, data_dir).reports["monthly_cashflow"])


def other_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.other_category_share(_build(spark, data_dir).reports["monthly_spend_by_category"])


def duplicate_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return dedup.duplicate_key_count(b.typed, b.deduped)


def inflow_expense_count(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return validate.inflow_expense_count(b.deduped, b.canonical)


def excluded_spend_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return validate.excluded_spend_by_kind(b.deduped, b.canonical)


def review_reason_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.review_reason_distribution(_build(spark, data_dir).reports["review_queue_count"])


def _all_reports(b: LedgerBuild) -> dict[str, DataFrame]:
    """The seven reports of a build from one grouping-sets pass (aggregates checkpointed)."""
    canonical = b.materialize_canonical()
    return reports.reports_from_aggregates(reports.report_aggregates(canonical).checkpoint(), canonical)


def report_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    stored = {name: _store_report(spark, data_dir, name, df) for name, df in _all_reports(b).items()}
    return validate.report_contract_check(stored)


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.duplicate_profile(_build(spark, data_dir).typed)


def kind_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return reports.kind_distribution(b.deduped, b.canonical)


def run_lineage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.run_lineage_summary(_build(spark, data_dir).typed)


def shared_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.shared_id_collisions(_build(spark, data_dir).typed)


def monthly_flow_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_flow_by_kind(_build(spark, data_dir).canonical)


def income_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.income_by_type(_build(spark, data_dir).canonical)


def fallback_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.fallback_category_share(_build(spark, data_dir).deduped)


# Gate checks, each over the stage or report it scores.

def check_scope_min_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate.check_scope(_build(spark, data_dir).canonical)


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate.check_duplicates(_build(spark, data_dir).deduped)


def check_inflow_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate.check_inflow_expense(_build(spark, data_dir).canonical)


def check_excluded_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate.check_excluded_spend(_build(spark, data_dir).canonical)


def check_cashflow_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate.check_cashflow_formula(_build(spark, data_dir).reports["monthly_cashflow"])


def check_unclassified_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate.check_unclassified_share(_build(spark, data_dir).reports["monthly_spend_by_category"])


def check_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate.check_review_volume(_build(spark, data_dir).reports["review_queue_count"])


def check_owner_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate.check_owner_coverage(_build(spark, data_dir).reports["monthly_spend_by_owner"])


def check_completeness_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate.check_completeness_presence(_build(spark, data_dir).reports["data_completeness"])


def check_spend_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate.check_spend_scale(_build(spark, data_dir).reports["monthly_cashflow"])


def acceptance_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten checks over one build, written as the build's gate table."""
    b = _build(spark, data_dir)
    all_reports = _all_reports(b)
    checks = gate.gate_checks(b.canonical, b.canonical, all_reports)
    return _store_report(spark, data_dir, batch.GATE_TABLE, gate.acceptance_gate(checks))


def gate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate.gate_summary(acceptance_gate(spark, data_dir))


# Batch refresh and publishing.

def ledger_batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild, gate and (without a FAIL) publish the folder's ledger as version ``batch_…``."""
    ledger = read_table(spark, data_dir, "ledger_txns")
    return batch.run_batch(ledger, storage_root(spark), "batch_" + build_version(data_dir))


def publish_report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point the stable names at the folder's stored batch version if its gate allows, and list
    what each name shows. Only a folder without a stored version is built first."""
    root, version = storage_root(spark), "batch_" + build_version(data_dir)
    if latest_build(spark, root, version, batch.GATE_TABLE) is None:
        ledger_batch_refresh(spark, data_dir)
    return batch.publish_report_versions(spark, root, version, enforce=True)


# Analytics over the canonical ledger and its reports.

def _stored_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A report of this data folder's build, cut from its lineage; analytics store no report."""
    ensure_checkpoint_dir(spark)
    return _build(spark, data_dir).reports[name].checkpoint()


def top_spend_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_spend_categories(_build(spark, data_dir).reports["monthly_spend_by_category"])


def merchant_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.merchant_spend_ranking(_build(spark, data_dir).canonical)


def spend_rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.spend_rolling_average(_stored_report(spark, data_dir, "monthly_spend_by_category"))


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.month_over_month_change(_stored_report(spark, data_dir, "monthly_spend_by_category"))


def spend_pivot_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.spend_pivot_by_category(_build(spark, data_dir).reports["monthly_spend_by_category"])


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.spend_rollup(_build(spark, data_dir).canonical)


def cumulative_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cumulative_savings(_stored_report(spark, data_dir, "monthly_savings_estimate"))


def daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_spend(_build(spark, data_dir).canonical)


def large_spend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.large_spend_outliers(_build(spark, data_dir).canonical)


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.recurring_payments(_build(spark, data_dir).canonical)


def missing_source_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.missing_source_months(_build(spark, data_dir).canonical,
                                           read_table(spark, data_dir, "source_specs"))


def household_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    stored = _all_reports(b)
    return household.household_month_summary(stored, b.canonical, read_table(spark, data_dir, "source_specs"))


def refund_purchase_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return refunds.refund_purchase_matches(_build(spark, data_dir).materialize_canonical())


def card_settlement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.card_settlement_reconciliation(_build(spark, data_dir).canonical)


def near_duplicate_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.near_duplicate_suspects(_build(spark, data_dir).canonical)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.source_freshness(read_table(spark, data_dir, "ledger_txns"),
                                      read_table(spark, data_dir, "source_specs"))


def source_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.source_attribute_conflicts(_build(spark, data_dir).canonical,
                                                read_table(spark, data_dir, "source_specs"))


def late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_corrections(read_table(spark, data_dir, "ledger_txns"))


def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.ledger_profile(read_table(spark, data_dir, "ledger_txns"))


# Manual review.

def apply_review_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay the latest decisions, storing the result as a new canonical version."""
    canonical = _build(spark, data_dir).canonical
    decisions = read_table(spark, data_dir, "review_decisions")
    overlaid = review.overlay_decisions(canonical, decisions)
    path = version_path(storage_root(spark), new_build(build_version(data_dir) + "_reviewed"), batch.CANONICAL_TABLE)
    stored = write_table(overlaid, path)
    return stored.select("canonical_dedup_key", "transaction_kind", "category_lv1", "category_lv2",
                         "is_spend_target", "needs_review_flag", "decision_id", "reviewer")


def reviewed_monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ledger with the review decisions applied and its seven reports; compare each month's cashflow."""
    canonical = _build(spark, data_dir).materialize_canonical()
    root, build = storage_root(spark), new_build(build_version(data_dir) + "_reviewed")
    decided = write_table(review.overlay_decisions(canonical, read_table(spark, data_dir, "review_decisions")),
                          version_path(root, build, batch.CANONICAL_TABLE))
    aggregates = write_table(reports.report_aggregates(decided), version_path(root, build, batch.AGGREGATES_TABLE))
    stored = {name: write_table(df, version_path(root, build, name))
              for name, df in reports.reports_from_aggregates(aggregates, decided).items()}
    return review.reviewed_months(reports.monthly_cashflow(canonical), decided, stored["monthly_cashflow"])


def review_queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.review_queue_backlog(_build(spark, data_dir).canonical,
                                       read_table(spark, data_dir, "review_decisions"))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.review_sample(_build(spark, data_dir).canonical)


def reviewer_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.reviewer_workload(read_table(spark, data_dir, "review_decisions"))


# Merchants and estimates.

def merchant_name_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchants.merchant_name_normalization(_build(spark, data_dir).canonical)


def merchant_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchants.merchant_variant_clusters(merchant_name_normalization(spark, data_dir))


def approx_distinct_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchants.approx_distinct_merchants(_build(spark, data_dir).canonical)


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchants.approx_spend_quantiles(_build(spark, data_dir).canonical)


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchants.approx_heavy_merchants(read_table(spark, data_dir, "ledger_txns"))


# Rule table classification.

def classify_with_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_table.classify_with_rule_table(_build(spark, data_dir).canonical,
                                               read_table(spark, data_dir, "category_rules"))


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_table.rule_hit_counts(_build(spark, data_dir).canonical,
                                      read_table(spark, data_dir, "category_rules"))


def category_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_keywords.category_rule_accuracy(_build(spark, data_dir).canonical, read_table(spark, data_dir, "category_rules"),
                                                read_table(spark, data_dir, "review_decisions"))


def mislabelled_outflows(spark: SparkSession, data_dir: str) -> DataFrame:
    return mislabelled.mislabelled_outflows(_build(spark, data_dir).materialize_canonical())


def rule_keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_keywords.rule_keyword_candidates(_build(spark, data_dir).canonical, read_table(spark, data_dir, "category_rules"),
                                                 read_table(spark, data_dir, "review_decisions"))


# Raw statements.

def _ingest(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Parse one kind of statement lines into the build's table of statement rows.

    The table is stored by run. It holds every line of a run, rejected ones with their reason and raw
    text, so re-ingesting a run replaces all that was stored of it, also when no line parses any more.
    Results returned before stay readable. Returns the ledger rows of the input's runs.
    """
    lines = read_table(spark, data_dir, f"{kind}_statement_lines")
    parse = statements.bank_line_rows if kind == "bank" else statements.card_line_rows
    # Run ids may hold characters that folder names can't.
    run = F.hex(F.encode("run_id", "utf-8")).alias(PART)
    rows = parse(lines, read_table(spark, data_dir, "source_specs"))
    root, label = f"{storage_root(spark)}/statements/{build_version(data_dir)}", new_build("load")
    runs = {r[PART] for r in lines.select(run).distinct().collect()}
    write_parts(rows.select("*", run), root, label, kind, folders=False)
    show_parts(spark, root, label, {kind: runs})
    return read_parts(spark, root, kind, rows.schema, runs).where("reason IS NULL").select(*schema.LEDGER_COLUMNS)


def ingest_bank_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "bank")


def ingest_card_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "card")


def monthly_reports_from_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """From uploaded statement files to the seven monthly reports, stored together, and a summary by month."""
    bank, card, specs = (read_table(spark, data_dir, t) for t in ("bank_statement_lines", "card_statement_lines", "source_specs"))
    root, build = storage_root(spark), new_build("statements_" + build_version(data_dir))
    write_table(statements.statement_parse_errors(bank, card), version_path(root, build, "statement_quarantine"))
    ledger = write_table(statement_reports.statement_ledger(bank, card, specs), version_path(root, build, "statement_ledger"))
    canonical = write_table(LedgerBuild(ledger).canonical, version_path(root, build, batch.CANONICAL_TABLE))
    aggregates = write_table(reports.report_aggregates(canonical), version_path(root, build, batch.AGGREGATES_TABLE))
    stored = {name: write_table(df, version_path(root, build, name))
              for name, df in reports.reports_from_aggregates(aggregates, canonical).items()}
    return statement_reports.statement_months(canonical, stored["monthly_cashflow"])


def merge_overlapping_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One history per account or card from files that repeat each other, stored with a list of the overlaps."""
    specs, kinds = read_table(spark, data_dir, "source_specs"), []
    for kind, parse in (("bank", statements.bank_line_rows), ("card", statements.card_line_rows)):
        lines = statement_reports.latest_loads(read_table(spark, data_dir, f"{kind}_statement_lines"))
        kinds.append(parse(lines, specs).where("reason IS NULL").drop("reason", "raw_line").withColumn("statement_kind", F.lit(kind)))
    root, build = storage_root(spark), new_build("merged_" + build_version(data_dir))
    rows = write_table(kinds[0].unionByName(kinds[1]), version_path(root, build, "statement_rows"))
    merged = write_table(overlaps.merged_transactions(rows), version_path(root, build, "merged_transactions"))
    write_table(overlaps.once_each(rows, merged).select(*schema.LEDGER_COLUMNS), version_path(root, build, "statement_ledger"))
    write_table(overlaps.overlapping_files(rows), version_path(root, build, "overlapping_files"))
    return merged.select("statement_kind", "source_name", F.col("txn_date").cast("date").alias("txn_date"), "amount",
                         "merchant_raw", "description_raw", "transactions", "lines", "files")


def card_statement_vs_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return statement_reports.card_statement_vs_ledger(
        read_table(spark, data_dir, "card_statement_lines"), read_table(spark, data_dir, "source_specs"),
        LedgerBuild(read_table(spark, data_dir, "linked_ledger_txns")).canonical)


def statement_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.statement_parse_errors(read_table(spark, data_dir, "bank_statement_lines"),
                                             read_table(spark, data_dir, "card_statement_lines"))


def statement_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.statement_file_summary(read_table(spark, data_dir, "bank_statement_lines"),
                                             read_table(spark, data_dir, "card_statement_lines"))


def bank_balance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.bank_balance_gaps(read_table(spark, data_dir, "bank_statement_lines"))


# Version comparisons.

def roll_back_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and publish the loads up to the cutoff run as ``v1`` and all loads as ``v2``, then go back to ``v1``."""
    root = f"{storage_root(spark)}/{new_build('rollback')}"
    ledger = read_table(spark, data_dir, "ledger_txns")
    loaded_by_then = ledger.where(F.col("run_id").isNotNull() & (F.col("run_id") <= CUTOFF_RUN))
    for version, rows in (("v1", loaded_by_then), ("v2", ledger)):
        batch.run_batch(rows, root, version, enforce=False, register_views=False)
    return batch.roll_back_reports(spark, root, register_views=False)


def ledger_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the canonical ledger of the loads up to the cutoff run and that of all loads, and compare them."""
    root = f"{storage_root(spark)}/{new_build('ledgers')}"
    both = batch.canonical_before_and_after(read_table(spark, data_dir, "ledger_txns"), CUTOFF_RUN)
    for version, canonical in zip(("old", "new"), both):
        ledger_versions.store_ledger(canonical, f"{root}/{version}")
    return ledger_versions.ledger_version_changes(spark, f"{root}/old", f"{root}/new")


def cashflow_change_since_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.cashflow_change_since_run(read_table(spark, data_dir, "ledger_txns"), CUTOFF_RUN)


def compare_report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category report built from loads up to the cutoff run against the full build."""
    both = batch.canonical_before_and_after(read_table(spark, data_dir, "ledger_txns"), CUTOFF_RUN)
    old, new = map(reports.monthly_spend_by_category, both)
    return batch.compare_report_versions(old, new, ["year_month", "category_lv1", "category_lv2"])


# Learned and statistical views.

def internal_transfer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair transfers over both loads of the ledger, since a leg's counterpart may be in the other."""
    ledger = read_table(spark, data_dir, "ledger_txns").unionByName(read_table(spark, data_dir, "linked_ledger_txns"))
    return transfers.internal_transfer_pairs(LedgerBuild(ledger).canonical,
                                             read_table(spark, data_dir, "source_specs"))


def monthly_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.monthly_spend_forecast(_stored_report(spark, data_dir, "monthly_spend_by_category"))


def spend_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.spend_anomaly_scores(_build(spark, data_dir).canonical)


def category_suggestion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    canonical = b.materialize_canonical()
    return suggest.category_suggestions(b.deduped, canonical, read_table(spark, data_dir, "review_decisions"),
                                        read_table(spark, data_dir, "category_rules"))


def monthly_savings_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_savings_rate(_stored_report(spark, data_dir, "monthly_savings_estimate"))


def monthly_income_sources_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.income_by_owner(_build(spark, data_dir).canonical)
