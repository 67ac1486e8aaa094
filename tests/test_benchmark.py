"""Cost comparison within industries against plain Python, with ties and one very large industry."""

from __future__ import annotations

import random
from statistics import median

from benefitlens.operators.benchmark import compare_costs


def test_equals_plain_ranks_and_medians(spark):
    rng = random.Random(9)
    members = [(f"E{i}", f"n{i}", "Mining" if i == 0 else "Trade" if i < 12 else "Health", rng.randint(1, 4)) for i in range(500)]
    yearly = [(f"E{i}", year, rng.randint(0, 30)) for i in range(520) for year in (2022, 2023) if rng.random() < 0.8]
    got = compare_costs(spark.createDataFrame(members, "company_ein string, company_name string, industry string, headcount int"),
                        spark.createDataFrame(yearly, "company_ein string, service_year long, claim_cost int"))
    cost = {(e, y): c for e, y, c in yearly}
    per_head = {(e, y): cost.get((e, y), 0) / n for e, _, _, n in members for y in (2022, 2023)}
    rows = {(r["company_ein"], r["service_year"]): r for r in got.collect()}
    assert set(rows) == set(per_head)
    for ein, _, industry, _ in members:
        for year in (2022, 2023):
            peers = [per_head[e, year] for e, _, i, _ in members if i == industry]
            own, row = per_head[ein, year], rows[ein, year]
            assert (row["cost_per_head"], row["industry_median"]) == (own, median(peers))
            assert row["cheaper_share"] == (sum(p < own for p in peers) / (len(peers) - 1) if len(peers) > 1 else None)
