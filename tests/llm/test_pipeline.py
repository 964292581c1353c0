"""Tests for the corpus pipeline. The toxic text and benchmark items are synthetic."""

from collections import Counter
from pathlib import Path

import corpus_pipeline
from tallyhouse.llm.records.files import read_index
from tallyhouse.operators.frames import create_small_df
from tests.comparing import rows_of, column_values
from tests.llm.corpora import random_text, with_clashing_columns


def write_tables(
    spark, folder: Path, documents: list, labels: list, benchmark_items: list
) -> str:
    tables = {
        "documents": create_small_df(
            spark, documents, "doc_id long, text string, source string"
        ),
        "labels": create_small_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_small_df(
            spark, benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        with_clashing_columns(df).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_removes_targeted_rows_and_preserves_the_rest(
    spark, chance, tmp_path
):
    benchmark_text = random_text(chance, 30)
    clean_rows = [
        (key, random_text(chance, 80), ("a", "b", None)[key % 3]) for key in range(30)
    ]
    bad_rows = [(40, "you stupid idiot", "a"), (41, clean_rows[0][1].upper(), "b")]
    bad_rows += [(42, f"{random_text(chance, 200_000)} {benchmark_text}", "a")]
    edge_cases = [
        clean_rows[1],
        (50, None, "a"),
        (51, "", None),
        (None, random_text(chance, 80), "a"),
    ]
    folder = write_tables(
        spark,
        tmp_path,
        clean_rows + bad_rows + edge_cases,
        [(0, 0), (40, 1), (1, None)],
        [(1, benchmark_text), (2, None)],
    )

    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        previous_df = docs_df
        docs_df = spark.read.parquet(f"{folder}/{name}")
        assert docs_df.dtypes == previous_df.dtypes and set(rows_of(docs_df)) <= set(
            rows_of(previous_df)
        )
        ids_by_stage[name] = column_values(docs_df, "doc_id")

    assert ids_by_stage["toxicity"] == [None, 0, 1, *range(1, 30), 41, 42, 50, 51]
    assert ids_by_stage["simhash_near_dedup"] == [None, *range(30), 42, 50]
    assert ids_by_stage["decontamination"] == [None, *range(30), 50]
    assert (
        abs(len(ids_by_stage["mixing"]) - 1.5 * 31) <= 1.5
        and max(Counter(ids_by_stage["mixing"]).values()) == 2
    )

    records_df = corpus_pipeline.run(spark, folder, f"{folder}/records")
    assert column_values(records_df, "doc_id") == ids_by_stage["mixing"]
    columns = ("doc_id", "start", "n_tokens")
    assert rows_of(records_df, *columns) == rows_of(
        read_index(spark, f"{folder}/records"), *columns
    )


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
