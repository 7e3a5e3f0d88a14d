"""Stage-by-stage tests of the corpus pipeline on synthetic documents."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.made_up import documents, generate_words
from tests.support.compare import collect_rows

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def write_corpus(spark, corpus_dir, rows, labels):
    documents(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(LABEL_SCHEMA.names, row)) for row in labels], LABEL_SCHEMA
        ),
        corpus_dir / "labels.parquet",
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {
        n: " ".join(generate_words(n, 60) + ["nitwit"] * 2 * (n % 5 == 0))
        for n in range(200)
    }
    edge_case_rows = [
        (300, None, None),
        (None, "no id", "a"),
        (301, " ".join(generate_words(301, 3_000)), "a"),
    ]
    duplicate_rows = [
        (1, texts[1], "b"),
        (400, texts[2], "a"),
        (401, f"{texts[3]} and", "a"),
        (402, "", "c"),
    ]
    rows = (
        [(n, text, "abc"[n % 3]) for n, text in texts.items()]
        + edge_case_rows
        + duplicate_rows
    )
    write_corpus(spark, tmp_path, rows, [(n, int(n % 5 == 0)) for n in range(150)])
    docs_df, id_counts_per_stage = (
        spark.read.parquet(str(tmp_path / "documents.parquet")),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, str(tmp_path))
        assert result_df.dtypes == docs_df.dtypes or name == "packing"
        result_df.write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        id_counts_per_stage.append(
            Counter(
                row[0]
                for row in collect_rows(
                    docs_df.filter("piece = 0" if name == "packing" else "true")
                )
            )
        )
    filtered, deduplicated, mixed, packed = id_counts_per_stage
    assert filtered == Counter(
        doc_id for doc_id, text, _ in rows if "nitwit" not in (text or "")
    )
    assert deduplicated == Counter(filtered.keys() - {400, 401, 402})
    assert mixed.keys() < deduplicated.keys() and set(mixed.values()) == {1, 2}
    assert packed == mixed


def test_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
