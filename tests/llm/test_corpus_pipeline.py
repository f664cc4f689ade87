import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import collect_sorted_rows, with_conflicting_columns
from tests.llm.test_language_id import generate_language_text
from webtally.llm.queries import SCHEMAS
from webtally.session import create_local_dataframe


def write_benchmark(corpus_dir, text):
    pq.write_table(
        pa.table({"item_id": [0], "text": [text]}), corpus_dir / "benchmark.parquet"
    )


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    question = generate_language_text("ze", 20, "question")
    write_benchmark(tmp_path, question)
    valid_rows = [
        (n, generate_language_text(lang, 120, n), lang)
        for n, lang in enumerate(["ka", "ze", "lu"] * 6)
    ]
    valid_rows += [
        (18, generate_language_text("ka", 9_000, 18), None),
        (None, generate_language_text("lu", 50, 19), "lu"),
    ]
    rows_to_drop = [
        (20, None, "ka"),
        (21, "404", "ka"),
        (-1, valid_rows[0][1].upper(), "ka"),
        valid_rows[1],
    ]
    rows_to_drop += [
        (22, f"{valid_rows[2][1]} luna", "lu"),
        (23, f"{generate_language_text('ze', 90, 23)} {question}", "ze"),
    ]
    docs = create_local_dataframe(
        spark,
        [(*row, None, None) for row in valid_rows + rows_to_drop],
        SCHEMAS["documents"],
    )
    docs = with_conflicting_columns(docs, "kept", "digest", "document", "length")

    expected_dtypes, dropped_ids = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_docs, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == expected_dtypes
        dropped_ids.append(
            [
                doc_id
                for doc_id, in collect_sorted_rows(
                    input_docs.exceptAll(docs).select("doc_id")
                )
            ]
        )
    assert dropped_ids == [[20, 21], [-1, 1], [22], [23]]
    assert docs.count() == len(valid_rows)

    packed_rows = corpus_pipeline.packing(spark, docs, str(tmp_path)).collect()
    assert {row.doc_id for row in packed_rows} == {row[0] for row in valid_rows}
    assert {row.doc_id for row in packed_rows if row.piece} == {18}
    assert max(row.offset + row.length for row in packed_rows) == 4096


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_benchmark(tmp_path, "anything")
    create_local_dataframe(spark, [], SCHEMAS["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
