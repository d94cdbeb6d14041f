"""Small made-up inputs shared by the tests."""

import datetime as dt

from ticketlens.sources.tables import MENU_ITEMS_SCHEMA, STORE_SITES_SCHEMA, TICKET_LINES_SCHEMA

# Six invented tickets with known segments: (ticket, item, count, store, order time).
SIX_TICKETS = [
    (1, "burger", 2, "1", "2024-01-01 12:05:00"), (1, "fries", 2, "1", "2024-01-01 12:05:00"),
    (2, "burger", 2, "1", "2024-01-01 12:40:00"), (2, "fries", 4, "1", "2024-01-01 12:40:00"),
    (3, "burger", 2, "2", "2024-01-01 12:15:00"), (3, "salad", 3, "2", "2024-01-01 12:15:00"),
    (4, "shake", 2, "2", "2024-01-01 22:10:00"),
    (5, "fries", 1, "3", "2024-01-01 23:30:00"), (5, "shake", 1, "3", "2024-01-01 23:30:00"),
    (6, "fries", 2, "3", "2024-01-01 21:45:00"), (6, "shake", 3, "3", "2024-01-01 21:45:00"),
]
COORDS = {"1": (41.0, -87.0), "2": (42.0, -88.0), "3": (43.0, -89.0)}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def line_rows(tickets, start_id: int = 100):
    rows = []
    for i, (ticket, item, count, store, when) in enumerate(tickets):
        lat, long = COORDS.get(store, (None, None))
        rows.append((start_id + i, ticket, item, count, store, ts(when) if when else None, lat, long,
                     ts(when) + dt.timedelta(seconds=5) if when else ts("2024-01-02 00:00:00"), None))
    return rows


def lines_frame(spark, rows):
    return spark.createDataFrame(rows, TICKET_LINES_SCHEMA)


def menu_frame(spark, names=("burger", "fries", "salad", "shake")):
    return spark.createDataFrame([(n, "main", 1.0, dt.date(2020, 1, 1), None) for n in names], MENU_ITEMS_SCHEMA)


def sites_frame(spark, codes=("1", "2", "3")):
    rows = [(c, f"Store {c}", "Town", *COORDS.get(c, (None, None)), dt.date(2020, 1, 1), None, 10) for c in codes]
    return spark.createDataFrame(rows, STORE_SITES_SCHEMA)
