"""Physical plans: filters and columns reach the scan, top-k avoids a full sort,
per-file rankings limit before the shuffle, and nothing runs in Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from dockwatch.plans import reports

QUERIES = [
    name for name in dir(reports)
    if not name.startswith("_") and callable(getattr(reports, name))
    and getattr(getattr(reports, name), "__module__", "") == reports.__name__
    and name not in ("snapshot_rows", "live_rows")
]


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_installed_filter_and_columns_reach_the_scan(spark, sf0001):
    text = plan(reports.zone_report(spark, sf0001))
    assert "PushedFilters: [IsNotNull(is_installed), EqualTo(is_installed,OUI)]" in text
    schema = text.split("ReadSchema: ", 1)[1].splitlines()[0]
    assert schema == (
        "struct<name:string,is_installed:string,capacity:string,numbikesavailable:string,"
        "nom_arrondissement_communes:string>"
    )


@pytest.mark.parametrize("name", ["top_stations", "top_availability", "top_observations", "leading_zones"])
def test_top_k_plans_without_a_full_sort(spark, sf0001, name):
    assert "TakeOrderedAndProject" in plan(getattr(reports, name)(spark, sf0001), "simple")


def test_per_file_top_ten_limits_before_the_shuffle(spark, sf0001):
    text = plan(reports.file_top_observations(spark, sf0001), "simple")
    assert "WindowGroupLimit" in text and "Partial" in text


# Jobs built on the station directory compose Unicode text, which Spark has no function for.
COMPOSING = ("station_directory", "rebalancing_plan", "area_shortages")


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in COMPOSING])
def test_no_python_evaluation(spark, sf0001, name):
    text = plan(getattr(reports, name)(spark, sf0001), "simple")
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


@pytest.mark.parametrize("name", COMPOSING)
def test_only_counted_texts_reach_python(spark, sf0001, name):
    """Every Arrow step is fed by an aggregate: Python sees each distinct text of a station once."""
    text = plan(getattr(reports, name)(spark, sf0001), "simple")
    steps = text.split("ArrowEvalPython")[1:]
    assert steps and "BatchEvalPython" not in text
    assert all("HashAggregate" in step.splitlines()[1] for step in steps)


def test_history_reads_its_input_once(spark, sf0001):
    """The executed plans scan each table once and reuse its exchange."""
    tables = {reports.live_export_comparison: 2}
    for job in (reports.station_availability_changes, reports.station_daily_turnover, reports.station_outage_periods, *tables):
        result = job(spark, sf0001)
        result.collect()
        plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert plan.count("FileScan parquet") == tables.get(job, 1) and "ReusedExchange" in plan


def test_date_range_reaches_the_scan(spark, sf0001):
    plan = reports.hourly_series_between(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(duedate,2025-03-23)" in plan and "LessThan(duedate,2025-04-01)" in plan
