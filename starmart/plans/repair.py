"""Repair the star schema's referential integrity so that it passes its audit, without data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.joins import lookup_join
from starmart.plans.warehouse import Warehouse
from starmart.quality.audit import with_broken_references
from starmart.schemas import FACTS
from starmart.sources.scratch import materialize

ORPHANED_FACTS = FACTS.derive("quarantine_facts", broken="string")


def quarantine_orphans(warehouse: Warehouse) -> DataFrame:
    """Move facts that reference a missing dimension member to quarantine_facts, and return them.

    Each orphan is copied only once, before it is deleted from the fact table, so an interrupted
    job can safely be rerun.
    """
    warehouse.create(ORPHANED_FACTS)
    facts = with_broken_references(warehouse.star())
    orphans = materialize(facts.where("broken != ''"))
    if not orphans.isEmpty():
        quarantined_facts = warehouse.read(ORPHANED_FACTS)
        warehouse.append(
            ORPHANED_FACTS, orphans.join(quarantined_facts, "fact_id", "left_anti")
        )
        valid_facts = facts.where("broken = ''")
        if orphans.where("fact_id IS NULL").isEmpty():
            orphan_ids = materialize(orphans.select("fact_id").distinct())
            warehouse.replace_facts(
                orphan_ids, lookup_join(valid_facts, orphan_ids, "fact_id", "left_semi")
            )
        else:
            warehouse.replace(FACTS, warehouse.laid_out(valid_facts))
    return ORPHANED_FACTS.conform(orphans)


def orphan_fact_repair(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine orphaned facts, and return them with their `broken` references."""
    orphans = quarantine_orphans(Warehouse(spark, root).starting_from(data_dir))
    return orphans.drop("source", "row_id")
