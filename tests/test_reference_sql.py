"""Every job with reference SQL matches it on the odd tables and at scale 0.01."""

import importlib
import os

import pytest

from tests.compare import assert_same_rows

DOMAINS = ["commerce", "engagement", "logs", "pipetext", "cells", "people", "vectors", "cluster", "bus"]


def _cases():
    for domain in DOMAINS:
        try:
            sql_module = importlib.import_module(f"lodestar.plans.{domain}_sql")
        except ModuleNotFoundError:
            continue
        for name in sql_module.REFERENCE_SQL:
            yield domain, name


CASES = list(_cases())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("domain,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, data_root, folder, domain, name):
    plans = importlib.import_module(f"lodestar.plans.{domain}")
    sql = importlib.import_module(f"lodestar.plans.{domain}_sql").REFERENCE_SQL[name]
    tables = os.path.join(data_root, folder)
    assert_same_rows(getattr(plans, name)(spark, tables), tables, sql)
