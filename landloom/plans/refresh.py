"""End-to-end pipeline that builds layers, tables and reports from the source files."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, struct

from landloom.folders import resolve_output_dir
from landloom.operators.columns import with_missing_columns
from landloom.operators.lineage import checkpoint
from landloom.plans import reports, standardize
from landloom.plans.ingest import land_layer
from landloom.plans.inputs import DEFAULT_COUNTRY, Country, union_layers
from landloom.session import run_concurrently
from landloom.sources.catalog import load_layer, register_table, read_saved_table
from landloom.sources.geoparquet import read_geoparquet
from landloom.sources.landing import LandingZone
from landloom.sources.outputs import OutputFolder, require_path
from landloom.sources.reports import read_report
from landloom.sources.stored import StoredTable
from landloom.sources.versions import VersionStore

log = logging.getLogger(__name__)

LAYER_TYPES = {"admin1": standardize.REGION_TYPES, "cities": standardize.CITY_TYPES}
REPORTS = ("qa_report", "area_ranking", "top_regions", "country_breakdown")

# Stages in execution order. Each stage maps its outputs to their upstream dependencies.
STAGES = (
    {"admin1_raw": [], "cities_raw": []},
    {"admin1_standardized": ["admin1_raw"], "cities_standardized": ["cities_raw"]},
    {
        "admin1_sample": ["admin1_standardized"],
        "cities_sample": ["cities_standardized"],
        "qa_report": ["admin1_raw", "admin1_standardized"],
        "tables/admin1": ["admin1_standardized"],
        "tables/cities": ["cities_standardized"],
    },
    {
        "area_ranking": ["tables/admin1"],
        "top_regions": ["tables/admin1", "tables/cities"],
    },
    {"country_breakdown": ["tables/admin1", "tables/cities"]},
)


class Refresh:
    """A single pipeline run. Each output is published under its name in ``out_dir``.

    A completed output records its own version and those of its inputs, and later runs skip it
    while those versions are unchanged. An interrupted run therefore resumes where it stopped, and
    new source files rebuild only downstream outputs. ``reused`` flags the outputs this run skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        country: Country = DEFAULT_COUNTRY,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.country = country
        self.out_dir = resolve_output_dir(spark, out_dir)
        self.reused: dict[str, bool] = {}
        self._counted_regions: DataFrame | None = None
        # Each writer is called with the input DataFrames followed by the output folder.
        # If it returns a dict of metrics, they are recorded with the output under "findings".
        self._writers: dict[str, Callable] = {
            "admin1_standardized": standardize.store_regions,
            "cities_standardized": standardize.store_cities,
            "admin1_sample": partial(standardize.store_sample, country.region_sample),
            "cities_sample": partial(standardize.store_sample, country.city_sample),
            "qa_report": self._write_checks,
            "tables/admin1": load_layer,
            "tables/cities": partial(load_layer, mostly_points=True, cleaned=True),
            "area_ranking": self._write_areas,
            "top_regions": self._write_busiest,
            "country_breakdown": self._write_provinces,
        }

    def run(self, stop_after: str | None = None) -> "Refresh":
        """Run the stages in order, optionally stopping after a given output. A failure aborts the run."""
        for stage in STAGES:
            tasks = []
            for output, inputs in stage.items():
                tasks.append(partial(self._bring_up_to_date, output, inputs))
                if output == stop_after:
                    break
            run_concurrently(self.spark, *tasks)
            if stop_after in stage:
                return self
        self._verify()
        return self

    def folder(self, output: str) -> str:
        return f"{self.out_dir}/{output}"

    def read(self, output: str) -> DataFrame:
        """Read a stored output as a DataFrame."""
        folder = self.folder(output)
        if output in REPORTS:
            return read_report(self.spark, folder)
        if output.endswith("_raw"):
            return LandingZone(self.spark, folder).features()
        if output.startswith("tables/"):
            layer = reports.table_to_layer(read_saved_table(self.spark, folder))
            return with_missing_columns(
                layer, LAYER_TYPES[output.removeprefix("tables/")]
            )
        return read_geoparquet(self.spark, folder)

    def _bring_up_to_date(self, output: str, inputs: list[str]) -> None:
        previous_version = self._version(output)
        if inputs:
            self._write_if_stale(output, inputs)
        else:
            land_layer(
                self.spark, self.data_dir, self.out_dir, output.removesuffix("_raw")
            )
        self.reused[output] = previous_version == self._version(output)
        log.info("%s %s", "Kept" if self.reused[output] else "Wrote", output)

    def _write_if_stale(self, output: str, inputs: list[str]) -> None:
        journal = self._journal(output)

        def get_current_state():
            versions = {name: self._version(name) for name in (*inputs, output)}
            return {
                "versions": versions,
                "country": [self.country.name, self.country.code],
            }

        saved_state = journal.record()
        if any(
            saved_state.get(name) != value
            for name, value in get_current_state().items()
        ):
            result = self._writers[output](*map(self.read, inputs), self.folder(output))
            journal.publish(
                **get_current_state(),
                findings=result if isinstance(result, dict) else None,
            )

    def _journal(self, output: str) -> VersionStore:
        return VersionStore(self.spark, self.folder(f"stages/{output}"))

    def _write_checks(
        self, features: DataFrame, regions: DataFrame, folder: str
    ) -> None:
        repair_metrics = self._journal("admin1_standardized").record().get("findings")
        standardize.write_qa_report(features, regions, folder, repair_metrics)

    def _write_areas(self, regions: DataFrame, folder: str) -> None:
        regions_with_id = regions.withColumn(
            "region_id", struct(*standardize.SOURCE_ORDER)
        )
        reports.publish_ranking(
            reports.rank_regions_by_area(regions_with_id, self.country), folder
        )

    def _write_busiest(
        self, regions: DataFrame, cities: DataFrame, folder: str
    ) -> None:
        self._counted_regions = checkpoint(
            reports.count_cities_per_region(regions, cities)
        )
        ranking = reports.publish_ranking(
            reports.rank_top_regions(self._counted_regions, None), folder
        )
        StoredTable(self.spark, self.folder("tables/top_regions")).replace(ranking)

    def _write_provinces(
        self, regions: DataFrame, cities: DataFrame, folder: str
    ) -> None:
        if self._counted_regions is not None:
            regions, cities = self._counted_regions, None
        reports.publish_ranking(
            reports.rank_country_regions(regions, cities, self.country), folder
        )

    def _version(self, output: str) -> int:
        store_cls = VersionStore if output.endswith("_raw") else OutputFolder
        return store_cls(self.spark, self.folder(output)).version

    def _verify(self) -> None:
        """Check that every report exists and that each table's row count matches its layer's."""
        for report in REPORTS:
            require_path(self.spark, self.folder(report), f"the {report} report")
        for layer in LAYER_TYPES:
            layer_count = OutputFolder(
                self.spark, self.folder(f"{layer}_standardized")
            ).record()["n_rows"]
            table_count = register_table(
                self.spark, self.folder(f"tables/{layer}")
            ).count()
            if table_count != layer_count:
                raise RuntimeError(
                    f"The {layer} table has {table_count} rows, its layer {layer_count}."
                )


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    country: Country = DEFAULT_COUNTRY,
) -> DataFrame:
    """Run the full pipeline from source files to reports, and return the top regions."""
    refresh = Refresh(
        spark, data_dir, resolve_output_dir(spark, out_dir), country
    ).run()
    return StoredTable(spark, refresh.folder("tables/top_regions")).read()


def resume_full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    country: Country = DEFAULT_COUNTRY,
) -> DataFrame:
    """Stop the pipeline after region standardization, resume it, and summarize its outputs.

    ``n_rows`` is counted from the stored data, and ``reused`` flags outputs the resumed run skipped.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    Refresh(spark, data_dir, out_dir, country).run(stop_after="admin1_standardized")
    resumed_run = Refresh(spark, data_dir, out_dir, country).run()
    summaries = {
        output: resumed_run.read(output).agg(count("*"), lit(reused))
        for output, reused in resumed_run.reused.items()
        if not output.startswith("tables/")
    }
    return union_layers(summaries).toDF("output", "n_rows", "reused")
