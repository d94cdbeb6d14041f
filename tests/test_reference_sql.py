"""Each job with a reference SQL statement gives the same rows as DuckDB running it."""

import math

import duckdb
import pytest

from ticketlens.plans import feature_jobs as fj
from ticketlens.plans import line_jobs as lj
from ticketlens.plans import segment_jobs as sj
from ticketlens.plans import shared_jobs as sh
from ticketlens.plans import wait_jobs as wj

TABLES = ["ticket_lines", "menu_items", "store_sites", "ticket_waits", "events",
          "lineitem", "part", "orders", "customer"]

CASES = {
    "ticket_lines_scan": (lj.ticket_lines_scan, lj.RAW_LINES_SQL),
    "ticket_lines_clean": (lj.ticket_lines_clean, lj.CLEAN_LINES_SQL),
    "ticket_lines_quarantine": (lj.ticket_lines_quarantine, lj.QUARANTINED_LINES_SQL),
    "redelivered_lines": (lj.redelivered_lines, lj.REDELIVERED_LINES_SQL),
    "repeated_ticket_items": (lj.repeated_ticket_items, lj.REPEATED_TICKET_ITEMS_SQL),
    "multi_header_tickets": (lj.multi_header_tickets, lj.MULTI_HEADER_TICKETS_SQL),
    "late_lines_report": (lj.late_lines_report, lj.LATE_LINES_SQL),
    "item_vocabulary": (lj.item_vocabulary, lj.ITEM_VOCABULARY_SQL),
    "store_vocabulary": (lj.store_vocabulary, lj.STORE_VOCABULARY_SQL),
    "store_coordinates": (lj.store_coordinates, lj.STORE_COORDINATES_SQL),
    "store_registry_mismatch": (lj.store_registry_mismatch, lj.STORE_REGISTRY_MISMATCH_SQL),
    "pivot_items": (fj.pivot_items, fj.PIVOT_ITEMS_SQL),
    "ticket_headers": (fj.ticket_headers, fj.TICKET_HEADERS_SQL),
    "attach_ticket_header": (fj.attach_ticket_header, fj.ATTACHED_HEADERS_SQL),
    "ticket_hour": (fj.ticket_hour, fj.HEADER_HOURS_SQL),
    "one_hot_store": (fj.one_hot_store, fj.STORE_FLAGS_SQL),
    "one_hot_decode_store": (fj.one_hot_decode_store, fj.DECODED_STORES_SQL),
    "ticket_features": (fj.ticket_features, fj.FEATURE_ROWS_SQL),
    "hour_profile": (fj.hour_profile, fj.HOUR_PROFILE_SQL),
    "store_profile": (fj.store_profile, fj.STORE_PROFILE_SQL),
}
for _name in ("train_test_split", "normal_density", "mixture_density", "em_e_step", "em_m_step",
              "em_log_likelihood", "em_fit", "em_parameter_trace"):
    _mod = sj if _name == "train_test_split" else wj
    _sql = getattr(_mod, _name.upper() + "_SQL", None)
    if _sql:
        CASES[_name] = (getattr(_mod, _name), _sql)
if getattr(sh, "SHARED_TRANSACTIONS_SQL", None):
    CASES["shared_transactions_view"] = (sh.shared_transactions_view, sh.SHARED_TRANSACTIONS_SQL)


def _norm(v):
    """Sort key: floats rounded to 6 significant digits."""
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.6g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    """Equal, with floats within 1e-9 relative or 1e-12 absolute (a difference of near-equal sums)."""
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, duck, name):
    job, sql = CASES[name]
    got = sorted((tuple(r) for r in job(spark, folder).collect()), key=lambda r: repr(_norm(r)))
    want = sorted((tuple(r) for r in duck.execute(sql).fetchall()), key=lambda r: repr(_norm(r)))
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, bad[:3]
