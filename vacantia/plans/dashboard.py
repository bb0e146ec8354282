"""Dashboard job that writes one table per panel, all computed from the same selection."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.operators import trends
from vacantia.operators.selection import SELECT_ALL, Selection
from vacantia.operators.summary import Summary
from vacantia.runtime import folders
from vacantia.runtime.outputs import replacing, save_table
from vacantia.runtime.scratch import releasing_scratch
from vacantia.runtime.session import run_concurrently

# Curated columns that no dashboard table reads.
UNUSED_COLUMNS = ("city", "qualifications")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Panel:
    """A panel's report function, metric columns and label columns.

    ``has_repeats`` is set if multiple rows can have the same labels and metric values.
    """

    report: Callable[[Summary], DataFrame]
    figures: tuple[str, ...]
    labels: tuple[str, ...] = ()
    has_repeats: bool = False


PANELS: Mapping[str, Panel] = {
    "kpi_summary": Panel(
        Summary.kpi_summary,
        (
            "total_job_titles",
            "total_companies",
            "min_salary",
            "max_salary",
            "avg_salary",
        ),
    ),
    "map_center": Panel(Summary.map_center, ("lat", "long")),
    "province_map": Panel(
        Summary.province_map, ("job_count",), ("prov",), has_repeats=True
    ),
    "daily_postings": Panel(
        Summary.daily_postings, ("total_postings",), ("posting_date",)
    ),
    "peak_day": Panel(Summary.peak_day, ("total_postings",), ("posting_date",)),
    "classification_trend": Panel(
        Summary.classification_trend, ("count",), ("posting_date", "classification")
    ),
    "work_type_share": Panel(Summary.work_type_share, ("percent",), ("type_work",)),
    "vacancies_by_classification": Panel(
        Summary.vacancies_by_classification, ("job_count",), ("classification",)
    ),
    "vacancies_by_company": Panel(
        Summary.vacancies_by_company, ("job_count",), ("company",)
    ),
    "vacancies_by_province_class": Panel(
        Summary.vacancies_by_province_class, ("job_count",), ("prov", "classification")
    ),
    "top_paying_groups": Panel(
        Summary.top_paying_groups, ("avg_salary",), ("dimension", "group_name")
    ),
}


@dataclass(frozen=True)
class Dashboard:
    """The panel tables written by a refresh, and whether any postings matched the selection."""

    panels: Mapping[str, DataFrame]
    has_rows: bool

    def figures(self) -> DataFrame:
        """Return all metrics as ``(panel, label, sublabel, figure)``; empty if nothing matched."""
        metric_dfs = [
            _extract_panel_metrics(name, df) for name, df in self.panels.items()
        ]
        return reduce(DataFrame.union, metric_dfs).filter(F.lit(self.has_rows))


@dataclass(frozen=True)
class Controls:
    """The saved filter options, salary slider bounds and wide-format classification trend."""

    filter_options: DataFrame
    salary_bounds: DataFrame
    wide_trend: list[DataFrame]

    def figures(self) -> DataFrame:
        """Return the metrics of all three outputs as ``(part, label, sublabel, figure)``."""
        bounds = self.salary_bounds.unpivot([], ["low", "high"], "end", "figure")
        parts = [
            ("choices", self.filter_options),
            ("slider", bounds.select("end", F.lit(""), "figure")),
            *(("trend", trends.unpivot_classes(block)) for block in self.wide_trend),
        ]
        metric_dfs = (
            df.toDF("label", "sublabel", "figure").selectExpr(
                f"'{part}' AS part", "string(label)", "sublabel", "double(figure)"
            )
            for part, df in parts
        )
        return reduce(DataFrame.union, metric_dfs)


@releasing_scratch()
def refresh_dashboard(
    postings: DataFrame, output_path: str, selection: Selection = SELECT_ALL
) -> Dashboard:
    """Overwrite the panel tables and the ``publish_controls`` tables under ``output_path``.

    A selection with no matches is not an error. It produces empty panels and is recorded in the
    ``selection`` table.
    """
    summary = _summarize(postings, selection)
    panel_jobs = [
        partial(_publish, summary, panel.report, output_path)
        for panel in PANELS.values()
    ]
    controls_job = partial(_publish_controls, summary, output_path)
    _, *tables = run_concurrently(postings.sparkSession, [controls_job, *panel_jobs])
    return Dashboard(dict(zip(PANELS, tables, strict=True)), summary.totals["has_rows"])


@releasing_scratch()
def publish_controls(
    postings: DataFrame, output_path: str, selection: Selection = SELECT_ALL
) -> Controls:
    """Overwrite only ``filter_options``, ``salary_bounds``, ``wide_trend`` and ``selection``."""
    return _publish_controls(_summarize(postings, selection), output_path)


def publish_class_trend(postings: DataFrame, output_path: str) -> DataFrame:
    """Write daily counts per classification as ``long`` and ``wide``, and return the long table."""
    grid = save_table(trends.classification_grid(postings), f"{output_path}/long")
    save_wide_trend(grid, f"{output_path}/wide")
    return grid


def save_wide_trend(
    grid: DataFrame, path: str, classes_per_block: int = 1000
) -> list[DataFrame]:
    """Pivot a date-by-classification grid, overwrite ``path`` and return the column blocks.

    Each classification becomes a column. To limit table width, the columns are always split into
    ``block=0``, ``block=1`` and so on. Each block contains all dates in ascending order.
    """
    replacing(grid.limit(0), path).parquet(path, partitionBy="classification")
    return [
        save_table(trends.pivot_classes(grid, classes), f"{path}/block={index}")
        for index, classes in enumerate(
            trends.iter_class_blocks(grid, classes_per_block)
        )
    ]


def read_wide_trend(spark: SparkSession, path: str) -> list[DataFrame]:
    """Read the blocks written by ``save_wide_trend``, in order."""
    num_blocks = sum(
        name.startswith("block=") for name in folders.children(spark, path)
    )
    return [spark.read.parquet(f"{path}/block={index}") for index in range(num_blocks)]


def _summarize(postings: DataFrame, selection: Selection) -> Summary:
    summary = Summary.of(postings, selection)
    if not summary.totals["has_rows"]:
        logger.warning("No postings match %s", selection)
    return summary


def _publish(
    summary: Summary, report: Callable[[Summary], DataFrame], path: str
) -> DataFrame:
    return save_table(report(summary), f"{path}/{report.__name__}")


def _publish_controls(summary: Summary, path: str) -> Controls:
    reports = Summary.selection, Summary.filter_options, Summary.salary_bounds
    jobs = [partial(_publish, summary, report, path) for report in reports]
    jobs.append(
        partial(save_wide_trend, summary.classification_trend(), f"{path}/wide_trend")
    )
    return Controls(*run_concurrently(summary.groups.sparkSession, jobs)[1:])


def _extract_panel_metrics(name: str, df: DataFrame) -> DataFrame:
    """Unpivot a panel's metrics, using the metric names as labels if it has no label columns."""
    panel = PANELS[name]
    metrics = df.select(
        *(F.col(label).cast("string") for label in panel.labels),
        *(F.col(metric).cast("double") for metric in panel.figures),
    )
    if panel.has_repeats:
        metrics = metrics.distinct()
    label = panel.labels[0] if panel.labels else "measure"
    sublabel = panel.labels[1] if len(panel.labels) > 1 else F.lit("")
    return (
        metrics.unpivot(list(panel.labels), list(panel.figures), "measure", "figure")
        .select(F.lit(name), label, sublabel, "figure")
        .toDF("panel", "label", "sublabel", "figure")
    )
