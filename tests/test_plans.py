"""Physical plans of every job: no cartesian products, no unpartitioned windows,
and Python only where documents are parsed."""

import importlib
import inspect
import os
import pkgutil
import re

import pytest

import medlake.plans

# Jobs that parse documents in Python workers (label XML, HTML pages).
PARSING_JOBS = {
    "extract_labels", "label_headers", "label_ndcs", "label_interactions", "label_organizations",
    "label_organization_text", "label_organization_metrics", "label_panel_images", "label_panel_ndcs",
    "ndcs_to_label_images", "images_by_position", "label_changes", "atc_children_from_pages", "ddd_from_pages", "ingredient_ddd", "product_ddd",
    "current_shortages", "shortage_ndcs", "shortage_products_pricing", "shortage_alternatives", "daily_dose_costs", "supply_risk",
}
PYTHON_NODES = ("MapInArrow", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _jobs():
    out = []
    for info in pkgutil.iter_modules(medlake.plans.__path__):
        if info.name.endswith("_sql") or info.name in ("publish", "marts", "loads"):
            continue
        module = importlib.import_module(f"medlake.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                out.append(pytest.param(fn, id=name))
    return out


@pytest.mark.parametrize("job", _jobs())
def test_plan_shape(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    for window in re.findall(r"Window \[.*?\], \[(.*?)\]", plan):
        assert window.strip(), "window without partitioning"
    if job.__name__ not in PARSING_JOBS:
        assert not any(node in plan for node in PYTHON_NODES), job.__name__
