"""Corpus input tables. Each is a `<name>.parquet` file or folder in the data folder."""

from wardstar.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = InputTable("benchmark", "item_id bigint, text string")
PAGES = InputTable("pages", "page_id bigint, url string, html string")
EMBEDDINGS = InputTable("embeddings", "vec_id bigint, embedding array<float>")
