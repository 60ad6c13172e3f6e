"""The as-of join against a plain loop."""

import os
import random
from lodestar.plans import commerce

LEFT, RIGHT = "k string, at bigint, v string", "k string, at bigint, w string"


def test_job_reads_export_folders(spark, scratch):
    for name, lines in {"views": ["dates,time,storeid,catid_1,catid_2,userid", "2015-06-01,10:00:00,007,1,2,u"],
                        "orders": ["7,1,2,n1,20150601100130,5,u", "7,1,2,n2,20150601,5,u"]}.items():
        os.makedirs(os.path.join(scratch, name))
        with open(os.path.join(scratch, name, "a.csv"), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    out = commerce.run_last_view_job(spark, *[os.path.join(scratch, n) for n in ("views", "orders", "out")])
    assert {r.orderno: (r.view_catid_2, r.wait_seconds) for r in out.collect()} == {"n1": ("2", 90), "n2": (None, None)}
