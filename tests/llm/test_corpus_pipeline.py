"""Pipeline tests on a corpus with injected defects. The insults and email address are synthetic."""

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import documents, odd_rows, generate_text
from tests.llm.test_classifiers import generate_toxic_text
from tests.support import write_input_rows, collect_rows
from wardstar.llm.queries import PIECE_MODEL, get_tokenizer_path
from wardstar.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from wardstar.sources.scratch import materialize

BENCHMARK_TEXT = generate_text(5000, 30)


def write_corpus(
    data_dir, texts: dict[int, str], toxicity_labels: dict[int, int]
) -> str:
    write_input_rows(
        data_dir,
        DOCUMENTS,
        [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()],
    )
    write_input_rows(data_dir, BENCHMARK, [{"item_id": 1, "text": BENCHMARK_TEXT}])
    label_columns = pa.array(toxicity_labels, pa.int64()), pa.array(
        toxicity_labels.values(), pa.int32()
    )
    write_input_rows(
        data_dir, LABELS, pa.table(label_columns, names=["doc_id", "toxic"])
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {n: generate_text(n) for n in range(400)}
    toxic_texts = {n: generate_toxic_text(n) for n in range(400, 620)}
    dirty_texts = {
        701: clean_texts[1],
        702: f"{clean_texts[2]} and more",
        703: f"{generate_text(703)} {BENCHMARK_TEXT}",
        704: f"{generate_text(704)} ana@example.org",
    }
    labels = {n: int(n in toxic_texts) for n in range(20, 600)}
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, clean_texts | toxic_texts | dirty_texts, labels)
    )

    decode = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL)).decode
    decoded_texts = {
        doc_id: decode(ids)
        for doc_id, ids in collect_rows(result_df, "doc_id", "piece_ids")
    }
    assert decoded_texts == clean_texts | {704: f"{generate_text(704)} [EMAIL]"}


@pytest.mark.parametrize(
    "rows, n_kept", [(odd_rows, 9), (list, 0)], ids=["odd", "empty"]
)
def test_stages_before_tokenization_preserve_schema(spark, tmp_path, rows, n_kept):
    data_dir = write_corpus(tmp_path, {}, {})
    docs = documents(spark, rows()).selectExpr("*", "bigint(length(text)) AS n_chars")
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert (
            docs.dtypes == input_dtypes
            and docs.filter("NOT n_chars <=> length(text)").isEmpty()
        )
        docs = materialize(stage(spark, docs, data_dir))
    assert collect_rows(docs, "round_trips") == [(True,)] * n_kept
