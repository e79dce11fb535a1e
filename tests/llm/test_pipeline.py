"""Tests for the corpus pipeline. All documents, including low-quality and contaminated ones, are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.made_up import generate_text, table
from zonecast.llm.queries import BENCHMARK, DOCUMENTS, LABELS


def write_input_tables(spark, data_dir, documents, labels, items):
    for source, rows in ((DOCUMENTS, documents), (LABELS, labels), (BENCHMARK, items)):
        table(spark, rows, source.schema).write.parquet(source.path(data_dir))
    return str(data_dir)


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    item = generate_text(-999, 30)
    clean = [(n, generate_text(n, 80)) for n in range(150)] + [
        (None, generate_text(998, 80)),
        (150, generate_text(150, 6_000)),
    ]
    low_quality = [
        (n, generate_text(n, 80).upper().replace(" ", "!! ")) for n in range(200, 240)
    ] + [(240, None), (241, "")]
    duplicates = [
        (300, generate_text(0, 80)),
        (301, f"{generate_text(150, 6_000)} again"),
        (1, generate_text(1, 80)),
    ]
    contaminated = [(400, f"{generate_text(400, 500)} {item}")]
    texts = clean + low_quality + duplicates + contaminated
    rows = [
        (n, text, None, "small" if (n or 0) % 10 == 5 else None, len(text or ""))
        for n, text in texts
    ]
    labels = [(n, int(n < 200), 0) for n in range(0, 240, 2)]
    data_dir = write_input_tables(spark, tmp_path, rows, labels, [(1, item)])

    documents = current_df = DOCUMENTS.read_as_stored(spark, data_dir)
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == documents.dtypes
        stage(spark, current_df, data_dir).write.parquet(str(tmp_path / name))
        current_df = spark.read.parquet(str(tmp_path / name))
        id_counts[name] = Counter(
            row.doc_id for row in current_df.select("doc_id").collect()
        )

    assert id_counts["quality"] == Counter(
        n for n, _ in clean + duplicates + contaminated
    )
    assert id_counts["near_duplicates"] == Counter(n for n, _ in clean + contaminated)
    assert id_counts["decontamination"] == Counter(n for n, _ in clean)
    assert {n for n, count in id_counts["mixing"].items() if count == 3} == set(
        range(5, 150, 10)
    )
    assert (
        set(id_counts["mixing"]) < set(id_counts["decontamination"])
        and id_counts["token_ids"] == id_counts["mixing"]
    )


def test_empty_tables_produce_empty_token_store(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [], [], []))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32", "copy"]
        and result.count() == 0
    )
