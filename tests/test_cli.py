"""End-to-end tests that chain CLI commands against a shared warehouse."""

import json
from string import Template

import pytest

from paperloom.cli import main
from paperloom.plans import blocks_sql, files_sql
from paperloom.sources.stores import GraphStore, NewsIndex
from tests.support import assert_matches_sql, rows


@pytest.fixture
def run(warehouse, awkward_dir):
    def run_command(name: str, **options: str) -> None:
        paths = {"data": awkward_dir, "topics": warehouse.path("topics")}
        flags = (
            f"--{flag}={Template(value).substitute(paths)}"
            for flag, value in options.items()
        )
        main([name, f"--warehouse={warehouse.root}", *flags])

    return run_command


def test_uploads_populate_graph_via_topics(warehouse, awkward_dir, run, capsys):
    run("intake", uploads="$data/uploads.parquet")
    layout_inputs = {
        "detections": "$data/detections.parquet",
        "words": "$data/ocr_words.parquet",
    }
    run(
        "layout-stream", source="$topics/new-document", threshold="0.5", **layout_inputs
    )
    run("entities", tagger="$data/gazetteer.parquet")
    run("graph-stream", source="$topics/ner-finished")
    run("compact", table="graph/FOUND_IN")
    edges_sql = f"SELECT entity, category, doc_id FROM ({files_sql.UPLOADS_TO_GRAPH})"
    assert_matches_sql(GraphStore(warehouse).edges.read(), awkward_dir, edges_sql)
    run("show", table="graph/Entity")
    assert "category" in capsys.readouterr().out


def test_sentiment_is_written_back_to_scraped_articles(warehouse, run):
    run(
        "scrape",
        fetches="$data/page_fetches.parquet",
        selectors='{"title": {"tag": "p"}}',
    )
    run(
        "sentiment-stream",
        source="$topics/sentiment-ready",
        scorer="$data/lexicon.parquet",
    )
    run("writeback-stream", source="$topics/sentiment-finished")
    articles_df = (
        NewsIndex(warehouse)
        .read()
        .selectExpr("title", "processed", "round(polarity, 3)")
        .distinct()
    )
    assert rows(articles_df) == [
        (None, True, 0.0),
        ("not good", True, -0.35),
        ("very bad", True, -0.7),
    ]


def test_blocks_are_loaded_marked_processed_and_exported(
    spark, awkward_dir, run, tmp_path
):
    run("load", blocks="$data/text_blocks.parquet")
    run("mark-processed", updates="$data/text_blocks.parquet")
    for _ in range(2):
        run(
            "export",
            table="blocks",
            sink=json.dumps({"format": "orc", "path": f"{tmp_path}/orc"}),
        )
    exported_df = spark.read.orc(f"{tmp_path}/orc").select("block_id", "processed")
    assert_matches_sql(
        exported_df, awkward_dir, "SELECT block_id, true AS processed FROM text_blocks"
    )


def test_all_streamed_articles_are_scored(warehouse, run):
    run(
        "article-stream",
        pages="$data/page_fetches.parquet",
        every="1 second",
        **{"time-limit": "0"},
    )
    run(
        "sentiment-stream",
        source="$topics/sentiment-ready",
        scorer="$data/lexicon.parquet",
    )
    run("writeback-stream", source="$topics/sentiment-finished")
    scored_df = NewsIndex(warehouse).read().filter("processed AND polarity IS NOT NULL")
    assert (
        rows(scored_df.select("article_id"))
        == rows(warehouse.open("story_versions").read().select("article_id"))
        != []
    )
    assert warehouse.open("quarantine/sentiment_writeback").read().isEmpty()


def test_blocks_imported_after_reset_are_retagged(warehouse, run, tmp_path):
    run("load", blocks="$data/text_blocks.parquet")
    run("export-blocks", output=f"{tmp_path}/lines")
    run("entities", tagger="$data/gazetteer.parquet")
    n_mentions = warehouse.open("topics/ner-finished").read().count()
    run("reset-table", table="blocks")
    run("import-blocks", folder=f"{tmp_path}/lines")
    run("entities", tagger="$data/gazetteer.parquet")
    assert warehouse.open("topics/ner-finished").read().count() == 2 * n_mentions > 0


def test_read_scans_uses_configured_ocr_engine(warehouse, run, monkeypatch):
    monkeypatch.setattr(
        "paperloom.functions.adapters.load_tesseract", lambda: lambda crop: "words"
    )
    run("intake", uploads="$data/uploads.parquet")
    run("read-scans", ocr="paperloom.functions.adapters:load_tesseract")
    assert rows(warehouse.open("blocks").read().select("text").distinct()) == [
        ("words",)
    ]


def test_runs_query_by_name(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "--name=blocks.index_counts",
            f"--data={awkward_dir}",
            f"--output={tmp_path}/counts",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/counts"), awkward_dir, blocks_sql.INDEX_COUNTS
    )


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["entities", "--warehouse=somewhere"])
    assert "--tagger" in capsys.readouterr().err
