"""Sales, association rules, silhouettes and strict pivots against brute force on small made-up tickets."""

from itertools import combinations

import numpy as np
import pytest

from helpers import SIX_TICKETS, line_rows, lines_frame, menu_frame
from ticketlens.operators import kmeans as km
from ticketlens.operators.features import pivot_unrepeated
from ticketlens.plans.basket_jobs import association_rules, sales_by_segment


def test_silhouettes_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    x = np.concatenate([draw.integers(0, 5, (30, 3)), draw.integers(6, 12, (20, 3)), [[90, 90, 90]]]).astype(float)
    base = spark.createDataFrame([(row.tolist(),) for row in x], "features array<double>").cache()
    fit = km.lloyd(base, {0: km.FitSpec(x[[0, 35, 50]])}, 3)[0]
    labels = ((x[:, None] - fit.assign_centres[None]) ** 2).sum(2).argmin(1)
    far = ((x[:, None] - x[None]) ** 2).sum(2)
    want = []
    for i, own in enumerate(labels):
        if (labels == own).sum() == 1:
            want.append((own, 0.0))
            continue
        a = far[i][labels == own].sum() / ((labels == own).sum() - 1)
        b = min(far[i][labels == j].mean() for j in set(labels) - {own})
        want.append((own, (b - a) / max(a, b)))
    found = {r["cluster"]: (r["tickets"], r["total"]) for r in km.silhouette_sums(base, {0: fit}, 3).collect()}
    assert found.keys() == {own for own, _ in want}
    for j, (tickets, total) in found.items():
        values = [value for own, value in want if own == j]
        assert tickets == len(values) and total == pytest.approx(sum(values))


def test_association_rules_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    baskets = [[i for i in "abcde" if draw.random() < 0.45] for _ in range(100)]
    frame = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    held = {s: sum(set(s) <= set(b) for b in baskets) for n in range(1, 6) for s in combinations("abcde", n)}
    edge = held[("a", "b")] / 100  # a rule exactly at the bound counts
    want = {}
    for items, n in held.items():
        for one in items if len(items) > 1 else ():
            rest = tuple(i for i in items if i != one)
            if n / 100 >= edge and n / held[rest] >= 0.4:
                want[rest, one] = (n, n / 100, n / held[rest], n / held[rest] / (held[(one,)] / 100))
    found = {(tuple(r["antecedent"]), r["consequent"]): tuple(r)[2:] for r in association_rules(frame, edge, 0.4).collect()}
    assert found.keys() == want.keys() and want
    assert all(found[rule] == pytest.approx(want[rule]) for rule in want)


def test_sales_by_segment(spark):
    lines = lines_frame(spark, line_rows(SIX_TICKETS))
    labels = lines.select("ticket_id", "location", "order_timestamp", (lines.ticket_id > 3).cast("int").alias("cluster")).distinct()
    found = sales_by_segment(lines, labels, menu_frame(spark)).orderBy("cluster").collect()
    assert [tuple(r) for r in found] == [(0, "main", 15, 15.0, 1.0, 3, 5.0), (1, "main", 9, 9.0, 1.0, 3, 3.0)]


def test_pivot_of_unrepeated_items(spark):
    kind = "ticket_id long, item_name string, item_count long"
    rows = spark.createDataFrame([(1, "b", 2), (1, "a", None), (2, None, 5), (2, None, 5), (3, "a", 7)], kind)
    found = {r["ticket_id"]: r["counts"] for r in pivot_unrepeated(rows, ["a", "b"]).collect()}
    assert found == {1: [0, 2], 2: [0, 0], 3: [7, 0]}
    with pytest.raises(Exception, match="ticket 3 has the item 'a' more than once"):
        pivot_unrepeated(rows.unionByName(rows.where("ticket_id = 3")), ["a", "b"]).collect()
