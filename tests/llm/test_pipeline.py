"""Test the five pipeline stages on a corpus with injected defects. All text is synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millwright.sources.tables import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, replace_words, generate_prose
from tests.support import collect_dicts, collect_sorted_tuples

PASSAGE = generate_prose(1_000, 60)
ITEM = generate_prose(1_001, 30)
CLEAN_TEXTS = {doc_id: generate_prose(doc_id, 120 + doc_id) for doc_id in range(80)}
INJECTED_TEXTS = {
    **{
        doc_id: generate_prose(doc_id, 150).upper().replace(" ", "!! ")
        for doc_id in range(100, 130)
    },
    200: CLEAN_TEXTS[1],
    201: replace_words(CLEAN_TEXTS[2], [60]),
    202: f"{generate_prose(202, 100)} {PASSAGE}",
    203: f"{PASSAGE}|{generate_prose(203, 100)}",
    204: f"{generate_prose(204, 100)} {replace_words(ITEM, [9, 20])}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    docs_df = documents(spark, (CLEAN_TEXTS | INJECTED_TEXTS).items()).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [
        (doc_id, int(not 100 <= doc_id < 200))
        for doc_id in CLEAN_TEXTS | INJECTED_TEXTS
    ]
    create_small_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_small_dataframe(
        spark, [(1, ITEM)], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return corpus_dir


def test_each_stage_processes_previous_stage_output(spark, folder, tmp_path):
    packed_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{folder}/documents.parquet").dtypes
        for df in stage_dfs
    )
    quality_filtered, deduplicated, spans_removed, decontaminated = (
        dict(collect_sorted_tuples(df, "doc_id", "text")) for df in stage_dfs
    )

    assert quality_filtered.keys() == {*CLEAN_TEXTS, 200, 201, 202, 203, 204}
    assert deduplicated.keys() == {*CLEAN_TEXTS, 202, 203, 204}
    assert spans_removed == deduplicated | {203: f"|{generate_prose(203, 100)}"}
    assert decontaminated == {
        doc_id: text for doc_id, text in spans_removed.items() if doc_id != 204
    }
    assert all(
        row["n_chars"] == len(row["text"]) for row in collect_dicts(stage_dfs[-1])
    )
    assert collect_sorted_tuples(packed_df, "doc_id") == [
        (doc_id,) for doc_id in decontaminated
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    assert stage(spark, documents(spark, []), folder).count() == 0

    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 100_000)], start=500),
        (None, "no id"),
        (600, "twice"),
        (600, "twice"),
    ]
    result_df = stage(
        spark,
        documents(spark, rows).withColumn(
            "tags", F.create_map(F.lit(1), F.lit(None).cast("int"))
        ),
        folder,
    )
    output_ids = [
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            result_df.filter("piece = 0") if name == "best_fit_packing" else result_df,
            "doc_id",
        )
    ]
    unique_ids = [doc_id for doc_id, _ in rows[:-3]]
    assert output_ids == (
        [*unique_ids, 600] if name.endswith("dedup") else [None, *unique_ids, 600, 600]
    )
