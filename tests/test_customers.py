"""Jobs about customers that are tested by brute force or by how well they predict."""

import math
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ordermart.plans import refresh, release
from ordermart.plans.lines import open_lines
from tests.conftest import data_root


def _released(customers: dict, smallest: int) -> dict:
    """{(kept, attributes): customers}, by regrouping whoever is left with one attribute less each time."""
    groups, left = {}, dict(customers)
    width = len(next(iter(customers.values())))
    for kept in range(width, -1, -1):
        found = defaultdict(set)
        for customer, values in left.items():
            found[values[:kept] + (None,) * (width - kept)].add(customer)
        for values, members in found.items():
            if len(members) >= smallest:
                groups[kept, *values] = members
                for customer in members:
                    del left[customer]
    return groups


@pytest.mark.parametrize("folder,attributes,smallest", [
    ("sf0.001", release.ATTRIBUTES, 10), ("odd", release.ATTRIBUTES, 10), ("odd", ("Occupation", "Group"), 3)])
def test_release_equals_regrouping_one_by_one(spark, scratch, folder, attributes, smallest):
    source = os.path.join(data_root(), folder)
    lines = open_lines(spark, source).where("PersonType = 'IN'").select(
        "CustomerID", "OrderDate", "SalesOrderID", "SalesOrderDetailID", "Group", "LineTotal").collect()
    territory = {}
    for line in sorted(lines, key=lambda r: (r["OrderDate"], r["SalesOrderID"], r["SalesOrderDetailID"])):
        territory.setdefault(line["CustomerID"], line["Group"])
    members = refresh.run_dim_customer_b2c(spark, source).collect()
    customers = {m["CustomerID"]: tuple(territory[m["CustomerID"]] if a == "Group" else m[a] for a in attributes) for m in members}
    expected = {}
    for group, inside in _released(customers, smallest).items():
        own = [line for line in lines if line["CustomerID"] in inside]
        revenue = sum((line["LineTotal"].quantize(Decimal("0.01"), ROUND_HALF_UP) for line in own), Decimal(0))
        expected[group] = (len(inside), len({line["SalesOrderID"] for line in own}), revenue)
    rows = release.write_release(open_lines(spark, source), f"{scratch}/released", attributes, smallest).collect()
    assert {tuple(r)[:-3]: tuple(r)[-3:] for r in rows} == expected
    assert len(rows) == len(expected) > 0
