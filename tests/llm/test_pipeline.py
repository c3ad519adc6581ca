from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from skerry.llm.corpus import SCHEMAS
from skerry.llm.queries import END_ID, PIECE_COLUMNS, TOKENIZER
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_corpus,
    make_reference_tokenizer,
    generate_text,
)
from tests.support import rows, table

# Synthetic benchmark item for these tests.
BENCHMARK_ITEM = generate_text(30, 25)


def write_input_tables(spark, data_dir, docs_df):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, SCHEMAS["benchmark"], [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, out):
    clean_text = generate_text(1, 3000)
    passage = generate_text(2, 100)
    records = [
        (1, clean_text),
        (2, "buy now " * 50),
        (3, clean_text + " The end."),
        (4, f"{generate_text(4, 80)} [{passage}]"),
        (5, f"({passage}) {generate_text(5, 80)}"),
        (6, f"{generate_text(6, 80)} {BENCHMARK_ITEM}"),
        (7, None),
    ]
    packed_df = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, make_corpus(spark, records)), out
    )
    stage_outputs = [
        rows(spark.read.parquet(f"{out}/{name}.parquet"), "doc_id")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [[doc_id for (doc_id,) in output] for output in stage_outputs] == [
        [1, 3, 4, 5, 6],
        [1, 4, 5, 6],
        [1, 4, 5, 6],
        [1, 4, 5],
    ]
    actual = defaultdict(list)
    tokenize = make_reference_tokenizer(TOKENIZER)
    for doc_id, _, token_ids in rows(packed_df, "doc_id", "start", "ids"):
        actual[doc_id] += np.frombuffer(token_ids, "<u4").tolist()
    expected_texts = {
        1: clean_text,
        4: f"{generate_text(4, 80)} []",
        5: f"() {generate_text(5, 80)}",
    }
    assert actual == {
        doc_id: [*tokenize(text), END_ID] for doc_id, text in expected_texts.items()
    }


def test_passage_dedup_removes_only_repeats_of_at_least_51_words_or_400_bytes(spark):
    passages = {
        "51 short words": " ".join(f"a{n:02d}" for n in range(51)),
        "50 words": " ".join(f"word{n:02d}" for n in range(50)),
        "400 bytes": "".join(f"b{n:03d}" for n in range(100)),
        "399 bytes": "".join(f"c{n:06d}" for n in range(57)),
    }
    texts = [
        f"{marker}{passage}{marker}" for passage in passages.values() for marker in "XY"
    ]
    actual = rows(
        corpus_pipeline.passage_dedup(spark, make_corpus(spark, enumerate(texts)), ""),
        "doc_id",
        "text",
    )
    assert [text for _, text in actual] == [
        "XX",
        "YY",
        *texts[2:4],
        "XX",
        "YY",
        *texts[6:],
    ]


def test_all_stages_handle_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    docs_df = input_df = make_edge_case_corpus(spark)
    data_dir = write_input_tables(spark, tmp_path, input_df)
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
    assert rows(docs_df.filter("start = 0"), "doc_id") == [
        (None,),
        (None,),
        (4,),
        (5,),
        (5,),
        (7,),
    ]


def test_rerun_resumes_from_failed_stage(spark, tmp_path, out, monkeypatch):
    data_dir = write_input_tables(
        spark, tmp_path, make_corpus(spark, [(1, "a"), (2, "b"), (3, "c")])
    )
    stage_calls = []

    def make_filter_stage(condition):
        def stage(spark, docs_df, sf_dir):
            stage_calls.append(condition)
            return docs_df.filter(condition)

        return stage

    first_stage = ("first", make_filter_stage("doc_id > 1"))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, ("second", make_filter_stage("raise_error(text) IS NULL"))],
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run(spark, data_dir, out)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, ("second", make_filter_stage("doc_id < 3"))],
    )
    for _ in range(2):
        assert rows(corpus_pipeline.run(spark, data_dir, out), "doc_id") == [(2,)]
    assert stage_calls == ["doc_id > 1", "raise_error(text) IS NULL", "doc_id < 3"]


def test_changed_input_or_config_invalidates_cached_output(
    spark, tmp_path, out, monkeypatch
):
    def lenient_filter(spark, docs_df, sf_dir):
        return docs_df.filter("doc_id > 0")

    def strict_filter(spark, docs_df, sf_dir):
        return docs_df.filter("doc_id > 2")

    def run(data_dir, first_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", lenient_filter)],
        )
        return [
            doc_id
            for (doc_id,) in rows(corpus_pipeline.run(spark, data_dir, out), "doc_id")
        ]

    dir_a = write_input_tables(spark, tmp_path / "one", make_corpus(spark, [(1, "a")]))
    dir_b = write_input_tables(
        spark, tmp_path / "other", make_corpus(spark, [(2, "b"), (3, "c")])
    )
    assert [
        run(dir_a, lenient_filter),
        run(dir_b, lenient_filter),
        run(dir_b, strict_filter),
    ] == [[1], [2, 3], [3]]
    make_corpus(spark, [(4, "d")]).write.parquet(
        f"{dir_b}/documents.parquet", mode="append"
    )
    assert run(dir_b, strict_filter) == [3, 4]


def test_handles_empty_input(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, make_corpus(spark, []))
    )
    assert packed_df.columns == [*PIECE_COLUMNS, "ids"] and rows(packed_df) == []
