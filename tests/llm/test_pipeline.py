import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from paperloom.storage import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, rows


def write_tables(
    data_dir, records: list[tuple], labels: list[tuple], items: list[str]
) -> str:
    docs = with_conflicting_columns(documents(records)).withColumn(
        "source", (col("doc_id") % 2).cast("string")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_df("doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df("item_id bigint, text string", enumerate(items)).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    clean_rows = [(i, generate_text(i, 300)) for i in range(60)]
    # The low-quality text is synthetic.
    low_quality_rows = [
        (i, generate_text(i, 300).replace(" ", "### ")) for i in range(100, 130)
    ]
    item = generate_text(200, 25)
    long_text = generate_text(201, 20_000)
    injected_rows = [
        (200, clean_rows[0][1]),
        (201, long_text),
        (202, f"{long_text} more"),
        (203, f"{generate_text(202, 200)} {item}"),
    ]
    labels = [
        *((i, 1) for i, _ in clean_rows),
        *((i, 0) for i, _ in low_quality_rows[:25]),
    ]
    data_dir = write_tables(
        tmp_path, clean_rows + low_quality_rows + injected_rows, labels, [item]
    )

    docs, removed_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    *filters, (_, mix) = corpus_pipeline.PIPELINE_STAGES
    for _, stage in filters:
        filtered_docs = materialize(stage(spark, docs, data_dir))
        assert filtered_docs.schema == docs.schema
        removed_ids.append(
            [doc_id for doc_id, *_ in rows(docs.exceptAll(filtered_docs))]
        )
        docs = filtered_docs
    assert removed_ids == [list(range(100, 130)), [0], [202], [203]]
    assert (
        rows(corpus_pipeline.run(spark, data_dir))
        == rows(mix(spark, docs, data_dir))
        != []
    )


@pytest.mark.parametrize("values", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_empty_and_edge_case_tables(spark, tmp_path, values):
    mixed = corpus_pipeline.run(spark, write_tables(tmp_path, values, [], []))
    first_copies = rows(mixed.filter("copy_no = 0").select("doc_id", "text"))
    assert set(first_copies) <= set(values) and len(set(first_copies)) == len(
        first_copies
    ) >= min(len(values), 1)
