"""Archives of pages without a key. All pages are made up."""

from ticketlens.llm.storage import shared_folder
from ticketlens.llm.web_archive import read_archives, write_archives


def test_page_without_a_key_is_read_back(spark):
    rows = [(None if i == 5 else i, f"http://a/{i}", f"page {i}") for i in range(12)]
    path = shared_folder(spark, "keyless-archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), path)
    found = {r["address"]: (r["page"], bytes(r["payload"]).decode()) for r in read_archives(spark, path).collect()}
    assert found == {url: (None if key is None else str(key), html) for key, url, html in rows}
