"""One build of the canonical chain over a ledger, with its stages shared lazily.

``LedgerBuild`` names each stage once (typed, deduped, canonical, reports) so that a job
asking for several of them gets one logical plan per stage; Spark then reuses identical
exchanges within a query. Jobs that fan one stage out into many outputs materialise it
first (``materialize_canonical``), which cuts lineage through the session's checkpoint
folder so a lost executor recomputes from the stored stage, not from the raw loads.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.config import DEFAULT_CONFIG, LedgerConfig
from ledgerkit.operators import classify, dedup, reports, typed
from ledgerkit.sources.tables import conform, read_table
from ledgerkit.sources.warehouse import ensure_checkpoint_dir
from ledgerkit import schema


class LedgerBuild:
    """Stages of the canonical chain over one ledger relation."""

    def __init__(self, ledger: DataFrame, config: LedgerConfig = DEFAULT_CONFIG):
        self.ledger = conform(ledger, schema.LEDGER, "ledger")
        self.config = config
        self._canonical: DataFrame | None = None

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, config: LedgerConfig = DEFAULT_CONFIG) -> "LedgerBuild":
        return cls(read_table(spark, data_dir, "ledger_txns"), config)

    @property
    def spark(self) -> SparkSession:
        return self.ledger.sparkSession

    @cached_property
    def typed(self) -> DataFrame:
        return typed.typed_ledger(self.ledger, self.config.window_start)

    @cached_property
    def rejected(self) -> DataFrame:
        return typed.rejected_ledger_rows(self.ledger)

    @cached_property
    def deduped(self) -> DataFrame:
        return dedup.deduped_ledger(self.typed)

    @property
    def canonical(self) -> DataFrame:
        if self._canonical is None:
            self._canonical = classify.canonical_ledger(self.deduped, self.config.rules)
        return self._canonical

    def materialize_canonical(self) -> DataFrame:
        """Store the canonical ledger once (reliable checkpoint) and use that from now on."""
        ensure_checkpoint_dir(self.spark)
        self._canonical = self.canonical.checkpoint(eager=True)
        return self._canonical

    def use_canonical(self, stored: DataFrame) -> None:
        """Continue from a canonical ledger that was written elsewhere."""
        self._canonical = stored

    @cached_property
    def reports(self) -> dict[str, DataFrame]:
        return reports.build_reports(self.canonical)


def register_stages(build: LedgerBuild, prefix: str = "") -> dict[str, str]:
    """Expose the canonical stages as temporary views (unmaterialised; each use re-plans).

    Views: ``typed``, ``deduped``, ``reclassified`` and ``qa``, each with ``prefix``. Returns the
    view names by stage. They are session-scoped on purpose: durable published names point at
    stored report tables instead (see ``plans.batch``).
    """
    reclassified = classify.reclassify(build.deduped, build.config.rules)
    stages = {
        "typed": build.typed,
        "deduped": build.deduped,
        "reclassified": reclassified,
        "qa": reclassified.withColumn("qa_issue", classify.qa_issue()),
    }
    names = {}
    for stage, df in stages.items():
        names[stage] = f"{prefix}{stage}"
        df.createOrReplaceTempView(names[stage])
    return names
