"""Every query with a DuckDB statement returns the same rows and columns as that statement.

Runs on the smallest scale and on the copy of the tables with nulls, repeated rows and repeated
keys, where the edge cases are densest.
"""

from __future__ import annotations

import importlib

import pytest

from bizlens.plans import DOMAIN_MODULES, reference_sql, reference_sql_names
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_connection

DATASETS = ("sf0.001", "odd")


DUCK_TO_SPARK = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
    "DATE": "date", "BOOLEAN": "boolean", "TIMESTAMP": "timestamp_ntz", "INTEGER[]": "array<int>",
}


def spark_type(duck_type: str) -> str:
    t = str(duck_type)
    if t.startswith("DECIMAL"):
        return t.lower().replace(" ", "")
    return DUCK_TO_SPARK.get(t, t.lower())


def job_for(name: str):
    modules = DOMAIN_MODULES[name.split("_", 1)[0]]
    for module_name in (modules,) if isinstance(modules, str) else modules:
        module = importlib.import_module(module_name)
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name, dataset):
    data_dir = data_root() / dataset
    result = job_for(name)(spark, str(data_dir))
    con = duck_connection(data_dir)
    rel = con.sql(reference_sql(name))
    assert result.columns == list(rel.columns), f"{name}: columns differ"
    assert [f.dataType.simpleString() for f in result.schema.fields] == [
        spark_type(t) for t in rel.types
    ], f"{name}: column types differ"
    assert_same_rows(result.collect(), rel.fetchall(), f"{name} on {dataset}")
