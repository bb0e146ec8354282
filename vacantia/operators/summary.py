"""All dashboard panels, computed in a single pass over the postings.

One grouping-sets aggregation produces a row for each group of each panel. The panels are then
derived from that small table, and match the reports of the same names.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from vacantia.operators import reports, trends
from vacantia.operators.clean import normalize_missing
from vacantia.operators.relational import add_row_numbers, filter_not_null
from vacantia.operators.selection import Selection, is_among, salary_between
from vacantia.runtime.scratch import materialize

_LOCATION_KEYS = ("prov", "lat", "long")
_TREND_KEYS = ("posting_date", "classification")
_GROUPINGS = (
    (),
    ("prov",),
    ("classification",),
    ("company",),
    ("type_work",),
    ("posting_date",),
    ("prov", "classification"),
    _TREND_KEYS,
    _LOCATION_KEYS,
)
_KEYS = (
    "posting_date",
    "prov",
    "classification",
    "company",
    "type_work",
    "lat",
    "long",
)
_FILTERS = ("prov", "classification")


@dataclass(frozen=True)
class Summary:
    """Materialized ``groups``, ranked within each grouping set, and a single row of ``totals``."""

    groups: DataFrame
    totals: Row
    _total_types: dict[str, str]

    @classmethod
    def of(cls, postings: DataFrame, selection: Selection) -> "Summary":
        """Summarize the postings that match ``selection``. Filter options ignore the selection."""
        groups = materialize(
            _rank_groups(_aggregate_groups(postings, selection)), "summary"
        )
        totals = groups.agg(*_totals())
        return cls(groups, totals.first(), dict(totals.dtypes))

    def selection(self) -> DataFrame:
        return self._one_row("has_rows")

    def filter_options(self) -> DataFrame:
        options = self.groups.filter("is_choice").select("grouping", "name", "position")
        return options.toDF("dimension", "choice", "position")

    def salary_bounds(self) -> DataFrame:
        """Return the slider bounds in whole rupiah, ignoring the salary filter.

        The result is empty if no postings match the other filters.
        """
        return filter_not_null(self._one_row("low", "high"), "low")

    def kpi_summary(self) -> DataFrame:
        kpis = self._one_row(
            "total_job_titles", "total_companies", *reports.SALARY_COLUMNS
        )
        return reports.format_rupiah(kpis, reports.SALARY_COLUMNS)

    def map_center(self) -> DataFrame:
        return self._one_row("lat", "long")

    def province_map(self) -> DataFrame:
        counts = self._by("prov").select("prov", F.col("postings").alias("job_count"))
        return reports.map_markers(
            self._by(*_LOCATION_KEYS).select(*_LOCATION_KEYS), counts
        )

    def daily_postings(self) -> DataFrame:
        daily_counts = self._by("posting_date").select("posting_date", "postings")
        return trends.add_date_labels(
            daily_counts.withColumnRenamed("postings", "total_postings")
        )

    def peak_day(self) -> DataFrame:
        return trends.get_busiest_day(self.daily_postings())

    def classification_trend(self) -> DataFrame:
        counts = self._by(*_TREND_KEYS).select(
            *_TREND_KEYS, F.col("postings").alias("count")
        )
        return trends.fill_grid(counts, self._total("dates"))

    def work_type_share(self) -> DataFrame:
        counts = self._by("type_work").withColumnRenamed("postings", "count")
        return reports.with_percent(counts, self._total("with_work_type"))

    def vacancies_by_classification(self) -> DataFrame:
        count = F.col("titled").alias("job_count")
        return self._by("classification").select("classification", count, "position")

    def vacancies_by_company(self) -> DataFrame:
        count = F.col("postings").alias("job_count")
        return self._by("company").select("company", count, "position")

    def vacancies_by_province_class(self) -> DataFrame:
        return self._by(*_FILTERS).select(*_FILTERS, F.col("titled").alias("job_count"))

    def top_paying_groups(self) -> DataFrame:
        means = self.groups.filter(F.col("grouping").isin(*reports.SALARY_DIMENSIONS))
        aliases = {"grouping": "dimension", "name": "group_name"}
        return reports.top_salary_groups(
            means.filter(~F.col("is_choice")).withColumnsRenamed(aliases)
        )

    def _by(self, *keys: str) -> DataFrame:
        return self.groups.filter(_is_grouped_by(*keys))

    def _total(self, name: str) -> Column:
        return F.lit(self.totals[name]).cast(self._total_types[name]).alias(name)

    def _one_row(self, *names: str) -> DataFrame:
        return self.groups.sparkSession.range(1, numPartitions=1).select(
            *map(self._total, names)
        )


def _aggregate_groups(postings: DataFrame, selection: Selection) -> DataFrame:
    """Aggregate the selected postings by grouping set, keeping groups that have none selected."""
    in_scope = is_among("prov", selection.provinces) & is_among(
        "classification", selection.classes
    )
    is_selected = in_scope & salary_between(selection.salary_low, selection.salary_high)
    selected_salaries = {
        name: F.when(is_selected, F.col(name)) for name in reports.SALARY_COLUMNS
    }
    flagged = normalize_missing(postings).withColumns(
        {
            "is_selected": is_selected,
            "is_titled": is_selected & F.isnotnull("job_titles"),
            "chosen_pay": F.when(
                in_scope, F.col("avg_salary") - F.col("avg_salary") % 1
            ),
        }
        | selected_salaries
    )
    grouping_keys = [F.when(F.grouping(key) == 0, key) for key in _KEYS]
    return flagged.groupingSets(_GROUPINGS, *_KEYS).agg(
        F.concat_ws(",", *grouping_keys).alias("grouping"),
        F.count_if("is_selected").alias("postings"),
        F.count_if("is_titled").alias("titled"),
        F.min("min_salary").alias("min_salary"),
        F.max("max_salary").alias("max_salary"),
        F.avg("avg_salary").alias("avg_salary"),
        F.min("chosen_pay").alias("low"),
        F.max("chosen_pay").alias("high"),
    )


def _rank_groups(groups: DataFrame) -> DataFrame:
    """Rank groups by descending count, and add separate filter option rows ranked by name."""
    grouping = F.col("grouping")
    is_choice = F.col("is_choice")
    for key in _KEYS:
        if key not in ("lat", "long"):
            groups = groups.filter(~grouping.contains(key) | F.isnotnull(key))
    groups_and_options = (
        groups.withColumn(
            "name", F.coalesce("prov", "classification", "company", "type_work")
        )
        .withColumn("is_choice", F.explode(F.lit([False, True])))
        .filter(
            F.when(is_choice, grouping.isin(*_FILTERS)).otherwise(
                (F.col("postings") > 0) | (grouping == "")
            )
        )
    )
    count = F.when(is_choice, 0).when(grouping == "classification", F.col("titled"))
    order = [count.otherwise(F.col("postings")).desc(), "name"]
    return add_row_numbers(groups_and_options, order, within=["grouping", "is_choice"])


def _totals() -> list[Column]:
    """Return the aggregates for the totals row. The date list has at most one entry per day."""

    def group_value(keys: tuple[str, ...], name: str) -> Column:
        return F.when(_is_grouped_by(*keys), F.col(name))

    return [
        (F.zeroifnull(F.max(group_value((), "postings"))) > 0).alias("has_rows"),
        F.zeroifnull(F.max(group_value((), "titled"))).alias("total_job_titles"),
        F.count(group_value(("company",), "company")).alias("total_companies"),
        *(
            F.max(group_value((), name)).alias(name)
            for name in (*reports.SALARY_COLUMNS, "low", "high")
        ),
        *(
            F.avg(group_value(_LOCATION_KEYS, name)).alias(name)
            for name in ("lat", "long")
        ),
        F.sum(group_value(("type_work",), "postings")).alias("with_work_type"),
        F.collect_set(group_value(_TREND_KEYS, "posting_date")).alias("dates"),
    ]


def _is_grouped_by(*keys: str) -> Column:
    return ~F.col("is_choice") & (F.col("grouping") == ",".join(keys))
