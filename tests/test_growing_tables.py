"""Jobs whose tasks must stay small while their tables grow."""

import datetime as dt

from helpers import SIX_TICKETS, line_rows, lines_frame, menu_frame, sites_frame

from ticketlens.operators import joins
from ticketlens.operators.cleaning import check_lines, item_names
from ticketlens.operators.features import ticket_rows
from ticketlens.plans.segment_jobs import store_segment_map
from ticketlens.sources.shared import transactions_view


def write_order_tables(spark, folder, orders=200):
    day = dt.datetime(2026, 1, 1)
    tables = {
        "lineitem": ([(o, o % 7, 2.0) for o in range(orders) for _ in range(3)],
                     "l_orderkey long, l_partkey long, l_quantity double"),
        "part": ([(p, f"TYPE {p}") for p in range(7)], "p_partkey long, p_type string"),
        "orders": ([(o, o % 5, day) for o in range(orders)], "o_orderkey long, o_custkey long, o_orderdate timestamp_ntz"),
        "customer": ([(c, c) for c in range(5)], "c_custkey long, c_nationkey int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_more_order_lines_are_dealt_to_more_tasks(spark, tmp_path, monkeypatch):
    write_order_tables(spark, tmp_path)
    few = transactions_view(spark, str(tmp_path))
    expected = {tuple(r) for r in few.collect()}
    assert len(expected) == 200 and {r[2] for r in expected} == {6}
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(joins, "TASK_ROWS", 20)
    for limit in (1_000_000, 3):
        # The part table is broadcast under the first limit and dealt by its key under the second.
        monkeypatch.setattr(joins.bounded_broadcast, "__defaults__", (limit,))
        many = transactions_view(spark, str(tmp_path))
        assert many.rdd.getNumPartitions() == 30 > usual
        assert {tuple(r) for r in many.collect()} == expected


def test_lines_are_shuffled_once_on_their_way_to_ticket_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 5)
    # Made-up lines: one name is spelled with a combining accent and one line comes twice.
    tickets = [*SIX_TICKETS, (7, " Cafe\u0301 ", 2, "1", "2024-01-01 12:05:00"), (7, "tea", 1, "1", "2024-01-01 12:05:00"),
               (7, None, 1, "1", "2024-01-01 12:05:00")]
    rows = line_rows(tickets)
    lines, menu = lines_frame(spark, [*rows, rows[0]]), menu_frame(spark, ("burger", "caf\u00e9", "fries", "salad", "shake"))
    alone = check_lines(lines, menu, sites_frame(spark))
    looked_up = check_lines(lines, menu, sites_frame(spark), known=item_names(lines))
    assert sorted(looked_up.table.collect()) == sorted(alone.table.collect())
    assert looked_up.clean.count() == len(rows) - 2

    result = ticket_rows(looked_up.clean, ("burger", "caf\u00e9", "fries", "salad", "shake"))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(ticket_id") == 1
    assert "Exchange hashpartitioning(line_id" not in plan
    assert {r["ticket_id"]: r["counts"] for r in result.collect()}[7] == [0, 2, 0, 0, 0]


def test_the_written_store_map_is_not_worked_out_again(spark, tmp_path):
    tables = {"ticket_lines": lines_frame(spark, line_rows(SIX_TICKETS)), "menu_items": menu_frame(spark),
              "store_sites": sites_frame(spark)}
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    result = store_segment_map(spark, str(tmp_path), str(tmp_path / "out"))
    assert result.storageLevel.useMemory
    written = spark.read.csv(str(tmp_path / "out" / "store_locations"), header=True)
    assert written.count() == result.count() >= 3
