"""Results do not depend on how the input tables are split into files and partitions."""

import glob
import importlib
import os
import tempfile

import pytest

from tests.compare import rows_of_spark

DOMAINS = ["commerce", "engagement", "logs", "pipetext", "cells", "people", "vectors", "cluster", "bus"]
# Jobs that write to a fresh folder and read it back are covered by their own round-trip tests.
SKIP = {"docs_export_json", "docs_reindex", "collection_copy", "text_copy", "pair_text_write",
        "people_export_text"}


def _jobs():
    for domain in DOMAINS:
        module = importlib.import_module(f"lodestar.plans.{domain}_sql")
        for name in module.REFERENCE_SQL:
            if name not in SKIP:
                yield domain, name


JOBS = list(_jobs())


@pytest.fixture(scope="module")
def resplit(spark, data_root):
    """The odd tables rewritten as five files each, rows shuffled among them."""
    folder = tempfile.mkdtemp(prefix="lodestar-resplit-")
    for path in glob.glob(os.path.join(data_root, "odd", "*.parquet")):
        spark.read.parquet(path).repartition(5).write.parquet(os.path.join(folder, os.path.basename(path)))
    return folder


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


@pytest.mark.parametrize("domain,name", JOBS, ids=[n for _, n in JOBS])
def test_same_rows_whatever_the_split(spark, data_root, resplit, domain, name):
    job = getattr(importlib.import_module(f"lodestar.plans.{domain}"), name)
    original = sorted(rows_of_spark(job(spark, os.path.join(data_root, "odd"))), key=_key)
    assert sorted(rows_of_spark(job(spark, resplit)), key=_key) == original
