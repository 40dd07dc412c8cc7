"""Tests for the corpus query CLI."""

from tests.support import write_input_rows, collect_rows
from wardstar.llm.__main__ import QUERIES, main
from wardstar.llm.tables import PAGES


def test_query_writes_result_and_warc_files_to_output_dir(spark, configured, tmp_path):
    write_input_rows(
        tmp_path, PAGES, [{"page_id": 1, "url": "https://example.com/", "html": "<p>"}]
    )
    with configured({"spark.sql.session.timeZone": "UTC"}):
        main(["archived_pages", str(tmp_path), str(tmp_path / "out")])
    result_df = spark.read.parquet(str(tmp_path / "out" / "result"))
    assert collect_rows(result_df, "page_id", "payload_bytes") == [(1, 3)]
    assert len(list(tmp_path.glob("out/warc/*.warc.gz"))) == 1 and len(QUERIES) == 10
