"""Every job runs over the smallest tables, materialising all its columns,
and plans no Python UDF and no cartesian or nested-loop join."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from biocatalog.operators.changes import name_crosswalk
from biocatalog.plans import jobs
from biocatalog.plans.reference_sql import all_reference_sql
from tests.helpers import rows

JOBS = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
)
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def test_all_jobs_are_listed():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("name", JOBS)
def test_job_plan_and_run(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"
    df.write.format("noop").mode("overwrite").save()


UNCHECKED_BY_SQL = sorted(set(JOBS) - set(all_reference_sql()))


@pytest.fixture()
def no_broadcasts(spark):
    """Joins as for tables too large to broadcast."""
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def final_plan(df) -> str:
    """The plan that ran, after the last change that was made while running it."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]


def test_crosswalk_works_out_both_catalogs_once(spark, data_dir, no_broadcasts):
    root = os.path.join(data_dir, "sf0.01")
    plans = {}

    def save(table, name):
        plans[name] = final_plan(table)
        return table

    name_crosswalk(jobs.catalog_v2(spark, root), jobs.catalog_v3(spark, root), save)
    # Both catalogs read the files as one shuffle left them.
    assert re.search(r"ReusedExchange \[.*file_name#", plans["names"])
    assert all("name-crosswalk" in path for path in jobs.catalog_name_crosswalk(spark, root).inputFiles())


def shuffled_columns(df, capsys, keys: str) -> list[str]:
    """The columns of each shuffle by ``keys`` in the plan made before running."""
    df.explain("formatted")
    by = "".join(rf"{key}#\d+, " for key in keys.split())
    return re.findall(rf"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\({by}\d+\)", capsys.readouterr().out)


def test_sample_names_move_no_file_names(spark, data_dir, no_broadcasts, capsys):
    """What a name takes from the file name is found before files meet aliquots."""
    df = jobs.name_samples_v2(spark, os.path.join(data_dir, "sf0.001"))
    moved = shuffled_columns(df, capsys, "case aliquot_submitter_id")
    assert len(moved) == 2 and not any("file_name#" in columns for columns in moved)


def test_orphans_are_found_before_repeats_go(spark, data_dir, no_broadcasts, capsys):
    """All files are shuffled once, to find orphans; only these are made distinct."""
    df = jobs.orphan_files(spark, os.path.join(data_dir, "sf0.001"))
    assert not shuffled_columns(df, capsys, "source uuid case aliquot_submitter_id")
    assert len(shuffled_columns(df, capsys, "case aliquot_submitter_id")) == 2


CASE_KEYED = ["catalog_v3", "catalog_v2", "storage_by_strategy", "rebuild_case_tables_from_flat_files", "order_files_by_case_list", "check_vocabulary"]
