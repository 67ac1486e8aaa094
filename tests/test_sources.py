"""Source readers: JSON lookup objects and default records written here,
and SQL views over a table folder."""

from __future__ import annotations

import json
import os
from benefitlens.sources.lookup import load_domain_lookup
from benefitlens.sources.tables import register_tables


def test_register_tables(spark, sf001):
    register_tables(spark, sf001)
    assert spark.sql("SELECT count(*) AS n FROM plans").collect()[0].n == \
        spark.read.parquet(os.path.join(sf001, "plans.parquet")).count()
