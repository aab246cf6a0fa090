"""Import a large fleet in batches of sites, so that an interrupted run loses at most one batch."""

from collections.abc import Iterator
from contextlib import closing
from dataclasses import asdict
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from meterspark.functions.numbers import exact
from meterspark.operators.relational import aggregate_by
from meterspark.operators.staging import DEFAULT_NOW
from meterspark.operators.timeline import ImportRules
from meterspark.operators.upsert import (
    backfill_hourly,
    first_free_id,
    find_import_anchors,
    last_non_null,
    shift_short_term,
    with_new_ids,
)
from meterspark.plans.publishing import union_grains
from meterspark.schemas import GRAIN_TABLES, SENSOR_KEYS
from meterspark.sources.tables import read_tables
from meterspark.sources.targets import Release, Target
from meterspark.workspace import scratch_scope


def _build_site_range_filters(sensors: DataFrame, batches: int) -> list[str]:
    """Return SQL predicates that split all site ids into ranges with roughly equal numbers of configured sensors."""
    fractions = ", ".join(f"{batch} / {batches}" for batch in range(1, batches + 1))
    quantiles = (
        sensors.selectExpr(f"approx_percentile(site_id, array({fractions}))").first()[0]
        or [0] * batches
    )
    return [
        f"{'true' if low is None else f'site_id > {low}'} AND {'true' if high is None else f'site_id <= {high}'}"
        for low, high in pairwise([None, *quantiles[:-1], None])
    ]


class BatchedImport:
    """A resumable import that checkpoints its progress in the target's releases.

    The first release stores the batch ranges and import rules, which are reused on restart. Each later
    release adds both tables for one batch of sites and marks that batch as committed.
    """

    def __init__(
        self,
        target: Target,
        data_dir: str,
        batches: int,
        rules: ImportRules = ImportRules(),
    ):
        if batches < 1:
            raise ValueError(f"An import needs at least one batch, not {batches}")
        if target.location == Target(target.spark, data_dir).location:
            raise ValueError(
                "A batched import needs a target apart from its input, which a restart reads again"
            )
        self.target = target
        self.readings, self.sensors, self.hourly, self.short_term = read_tables(
            target.spark,
            data_dir,
            "readings",
            "sensors",
            "hourly_stats",
            "short_term_stats",
        )
        draft = target.draft()
        if "batches" not in draft.notes:
            draft.withdraw(*GRAIN_TABLES.values())
            site_filters = _build_site_range_filters(self.sensors, batches)
            draft.commit(
                batches=site_filters,
                committed=[],
                rules=asdict(rules),
                next_id=first_free_id(self.hourly),
            )

    def steps(self) -> Iterator[tuple[int, str]]:
        """Process the uncommitted batches, yielding the batch number and status after each step."""
        checkpoint = self.target.release().notes
        for batch, sites in enumerate(checkpoint["batches"]):
            if batch not in checkpoint["committed"]:
                yield from self._import_batch(
                    batch, sites, ImportRules(**checkpoint["rules"])
                )

    def _import_batch(
        self, batch: int, sites: str, rules: ImportRules
    ) -> Iterator[tuple[int, str]]:
        readings, sensors, hourly, short_term = (
            table.filter(sites)
            for table in (self.readings, self.sensors, self.hourly, self.short_term)
        )
        draft = self.target.draft()
        next_id = draft.notes["next_id"]
        with scratch_scope(self.target.spark):
            imported = with_new_ids(
                backfill_hourly(readings, sensors, hourly, rules), next_id
            )
            written = draft.write("hourly_stats", imported, part=batch)
            yield batch, "half written"
            shifted = shift_short_term(
                short_term, find_import_anchors(written, sensors, short_term)
            )
            draft.write("short_term_stats", shifted, part=batch)
            draft.commit(
                committed=[*draft.notes["committed"], batch],
                next_id=max(next_id, first_free_id(written)),
            )
        yield batch, "committed"

    def run(self, stop_at: tuple[int, str] | None = None) -> Release:
        """Run the import until all batches are committed, or until :meth:`steps` yields ``stop_at``."""
        with closing(self.steps()) as steps:
            for step in steps:
                if step == stop_at:
                    break
        return self.target.release()


def summarize_sensors(release: Release) -> DataFrame:
    """Return control totals per grain and sensor, for reconciling two imports."""
    return aggregate_by(
        union_grains(release),
        ["grain", *SENSOR_KEYS],
        row_count="count(*)",
        first_ts="min(start_ts)",
        last_ts="max(start_ts)",
        last_sum=last_non_null("sum"),
        sum_total=f"coalesce(if(max(abs(sum)) < 1e15, double(try_sum({exact('sum')})), NULL), sum(sum))",
    )


def backfill_in_batches(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    now: int = DEFAULT_NOW,
    batches: int = 2,
) -> DataFrame:
    """Run a batched import, or resume an interrupted one in ``target``, and return control totals."""
    return summarize_sensors(
        BatchedImport(Target(spark, target), data_dir, batches, ImportRules(now)).run()
    )


def backfill_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    now: int = DEFAULT_NOW,
    batches: int = 2,
) -> DataFrame:
    """Test recovery by interrupting a batched import mid-batch, then resuming it to completion."""
    output_target = Target(spark, target)
    BatchedImport(output_target, data_dir, batches, ImportRules(now)).run(
        stop_at=(batches // 2, "half written")
    )
    return backfill_in_batches(spark, data_dir, output_target.location, now, batches)
