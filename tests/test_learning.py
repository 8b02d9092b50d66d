"""Test model accuracy on held-out data and check that it depends only on the training rows."""

import json
import math
import tracemalloc
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import avg

from paperloom.functions.loading import distribute_memmap_columns
from paperloom.learning import entity_tagger
from paperloom.learning.block_classifier import classify_blocks, train_classifier
from paperloom.learning.entity_tagger import LearnedTagger, train_tagger
from paperloom.learning.sentiment_model import held_out_errors
from paperloom.learning.topic_model import assign_topics, describe_topics, train_topics
from paperloom.plans import learning
from paperloom.plans.shared_sql import terms
from paperloom.sources.inputs import read_table
from tests.support import make_df, get_physical_plan, rows, run_sql, measure_action


def test_tagger_f1_on_held_out_spans(spark, large_dir):
    predicted = rows(learning.train_entity_tagger(spark, large_dir))
    test_fold_sql = "SELECT sample_id, text, spans FROM annotations WHERE fold = 'test' AND text IS NOT NULL"
    samples = {
        sample_id: (text, spans)
        for sample_id, text, spans in rows(run_sql(large_dir, test_fold_sql))
    }
    assert all(
        samples[sample_id][0][start:end] == entity != ""
        for sample_id, start, end, entity, _ in predicted
    )
    assert all(a[0] != b[0] or a[2] <= b[1] for a, b in pairwise(predicted))

    true_spans = {
        (sample_id, *span.values())
        for sample_id, (_, spans) in samples.items()
        for span in spans or []
    }
    predicted_spans = {
        (*row[:3], row[4]) for row in predicted if samples[row[0]][1] is not None
    }
    assert (
        2 * len(true_spans & predicted_spans) / (len(true_spans) + len(predicted_spans))
        > 0.9
    )


def test_tagger_ignores_invalid_spans_and_does_not_truncate_long_text(spark, tmp_path):
    spans = [
        (3, 15, "ORG"),
        None,
        (0, None, "X"),
        (0, 2, None),
        (-1, 2, "X"),
        (16, 99, "X"),
        (2, 2, "X"),
    ]
    schema = "sample_id int, text string, spans array<struct<start_pos: int, end_pos: int, category: string>>"
    samples = [(n, "at Bank of York Soon", spans) for n in range(5)] + [
        (8, None, []),
        (9, "Bank", None),
    ]
    train_tagger(make_df(schema, samples), f"{tmp_path}/model")
    texts = make_df(
        "id int, text string",
        [(1, "at " * 100_000 + "Bank of York"), (2, None), (3, "")],
    )
    predicted = LearnedTagger(spark, f"{tmp_path}/model").spans(texts, ["id"])
    assert rows(predicted) == [(1, 300_000, 300_012, "Bank of York", "ORG")]


def test_model_over_broadcast_limit_joins_once_with_same_output(
    spark, sample_dir, tmp_path, as_on_a_cluster
):
    samples = read_table(spark, sample_dir, "annotations")
    train_tagger(samples.filter("fold = 'train'"), f"{tmp_path}/model")
    broadcast_spans, joined_spans = (
        LearnedTagger(spark, f"{tmp_path}/model", limit).spans(
            samples.select("sample_id", "text"), ["sample_id"]
        )
        for limit in (10**6, 100)
    )
    assert get_physical_plan(joined_spans).count("SortMergeJoin [feature") == 1
    assert rows(broadcast_spans) == rows(joined_spans) != []


def test_large_model_shuffle_bytes_are_bounded_relative_to_text_size(spark, tmp_path):
    def make_text(seed: int, n_words: int) -> str:
        return "York " + " ".join(
            f"Word{n}" for n in np.random.default_rng(seed).integers(30, size=n_words)
        )

    schema = "sample_id int, text string, spans array<struct<start_pos: int, end_pos: int, category: string>>"
    train_tagger(
        make_df(schema, [(n, make_text(n, 20), [(0, 4, "GPE")]) for n in range(200)]),
        f"{tmp_path}/model",
    )
    texts = [(n, make_text(n, 500)) for n in range(200)]
    predicted = []
    tagger = LearnedTagger(spark, f"{tmp_path}/model", max_broadcast=100)
    texts_df = make_df("id int, text string", texts)
    metrics = measure_action(
        spark, lambda: predicted.extend(rows(tagger.spans(texts_df, ["id"])))
    )
    assert predicted == [(n, 0, 4, "York", "GPE") for n in range(200)]
    assert metrics.n_bytes_shuffled < 3 * sum(len(text) for _, text in texts)


def test_sql_tagger_does_not_load_model_into_worker_memory(
    spark, tmp_path, monkeypatch
):
    schema = "sample_id int, text string, spans array<struct<start_pos: int, end_pos: int, category: string>>"
    train_tagger(
        make_df(
            schema, [(n, "at Bank of York Soon", [(3, 15, "ORG")]) for n in range(5)]
        ),
        f"{tmp_path}/model",
    )
    # These synthetic features and words only serve to inflate the model size.
    padding = spark.range(500_000).selectExpr(
        "xxhash64(id) feature", "'O' label", "1L count", "'w' || id gate"
    )
    padding.drop("gate").write.parquet(f"{tmp_path}/model/counts", "append")
    padding.select("gate").write.parquet(f"{tmp_path}/model/gates", "append")
    finders = []
    monkeypatch.setattr(
        entity_tagger, "register_finder", lambda _, name, find: finders.append(find)
    )
    LearnedTagger(spark, f"{tmp_path}/model").register(spark)
    tracemalloc.start()
    try:
        predicted = [
            list(mentions)
            for mentions in finders[0](["at Bank of York Soon", "at", ""])
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert predicted == [[("Bank of York", "ORG")], [], []]
    assert peak_bytes < 2_000_000


@pytest.mark.parametrize("n_rows", [0, 1000])
def test_memmap_columns_are_sorted_across_files(spark, as_on_a_cluster, n_rows):
    numbers = spark.range(n_rows).selectExpr(
        "xxhash64(id) AS key", "float(id) AS value"
    )
    columns = distribute_memmap_columns(numbers, "key")()
    assert list(
        zip(columns["key"].tolist(), columns["value"].tolist(), strict=True)
    ) == sorted(rows(numbers))


def test_sql_predictions_match_dataframe_predictions(spark, sample_dir):
    sql_predictions = {
        row[0]: row[2:] for row in rows(learning.sql_caller_models(spark, sample_dir))
    }
    mentions = defaultdict(list)
    for sample_id, _, _, entity, category in rows(
        learning.train_entity_tagger(spark, sample_dir)
    ):
        mentions[sample_id].append(
            {"entity": entity.replace("\n", ","), "category": category}
        )
    for sample_id, *scores in rows(learning.train_sentiment_model(spark, sample_dir)):
        entities, *sql_scores = sql_predictions[sample_id]
        assert json.loads(entities) == mentions[
            sample_id
        ] and sql_scores == pytest.approx(scores, abs=1e-6)


def test_sentiment_model_outperforms_mean_baseline(spark, large_dir):
    predictions = learning.train_sentiment_model(spark, large_dir)
    samples = read_table(spark, large_dir, "annotations")
    test = samples.filter("fold = 'test'")
    train = samples.filter("fold = 'train'")
    predicted = {row[0]: row[1:] for row in rows(predictions)}
    for sample_id, text in rows(test.select("sample_id", "text")):
        polarity, subjectivity = predicted[sample_id]
        if text is None:
            assert polarity is None and subjectivity is None
        else:
            assert abs(polarity) <= 1 and 0 <= subjectivity <= 1

    report = rows(held_out_errors(predictions, test, train))
    assert [row[0] for row in report] == ["polarity", "subjectivity"]
    for i, (label_col, rmse, baseline_rmse) in enumerate(report):
        ids, labels = zip(
            *rows(
                test.dropna(subset=["text", label_col]).select("sample_id", label_col)
            )
        )
        mean = train.filter("text IS NOT NULL").agg(avg(label_col)).first()[0]
        assert rmse == pytest.approx(
            math.dist([predicted[n][i] for n in ids], labels) / len(ids) ** 0.5
        )
        assert baseline_rmse == pytest.approx(
            math.dist([mean] * len(ids), labels) / len(ids) ** 0.5
        )
        assert rmse < 0.9 * baseline_rmse


def test_block_classifier_accuracy_and_macro_recall(spark, large_dir):
    predicted = rows(learning.train_block_classifier(spark, large_dir))
    assert all(
        prediction is not None and 0 <= confidence <= 1
        for _, _, prediction, confidence in predicted
    )
    label_counts = Counter(label for _, label, _, _ in predicted if label)
    correct_counts = Counter(
        label for _, label, prediction, _ in predicted if label == prediction
    )
    assert correct_counts.total() / label_counts.total() > 0.88
    assert (
        np.mean(
            [
                correct_counts[block_type] / label_counts[block_type]
                for block_type in label_counts
            ]
        )
        > 0.8
    )


def test_topics_cluster_similar_articles(spark, large_dir):
    assignments = rows(learning.article_topics(spark, large_dir))
    words = dict(
        rows(run_sql(large_dir, f"SELECT article_id, {terms('text')} FROM articles"))
    )
    term_freqs = [Counter(words[article_id]) for _, article_id, _ in assignments]
    doc_freq = Counter(term for tf in term_freqs for term in tf)
    vocab = {term: i for i, term in enumerate(doc_freq)}
    tfidf = np.zeros((len(term_freqs), len(doc_freq)), np.float32)
    for row, tf in zip(tfidf, term_freqs):
        row[[vocab[term] for term in tf]] = [
            n * math.log(len(term_freqs) / doc_freq[term]) for term, n in tf.items()
        ]
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)

    topics = np.array([topic_no for _, _, topic_no in assignments])
    similarities = tfidf @ tfidf.T
    off_diagonal = ~np.eye(len(term_freqs), dtype=bool)
    assert topics.max() < 16 and np.bincount(topics).max() < len(term_freqs) / 3
    assert (
        similarities[off_diagonal & (topics[:, None] == topics)].mean()
        > 3 * similarities[off_diagonal].mean()
    )


def test_describe_topics_returns_distinctive_terms(spark):
    assignments = make_df(
        "topic_no int, text string",
        [(0, "the Cat"), (0, "the cat sat"), (1, "the dog"), (1, "The dog ran")],
    )
    assert rows(describe_topics(assignments, n_terms=1)) == [
        (0, 1, "cat"),
        (1, 1, "dog"),
    ]


@pytest.mark.parametrize(
    ("table", "train", "predict"),
    [
        ("text_blocks", train_classifier, classify_blocks),
        ("articles", train_topics, assign_topics),
    ],
)
def test_training_is_independent_of_partitioning(
    spark, awkward_dir, tmp_path, table, train, predict
):
    records = read_table(spark, awkward_dir, table)
    train(records, f"{tmp_path}/one")
    train(records.repartition(5), f"{tmp_path}/five")
    assert (
        rows(predict(records, f"{tmp_path}/one"))
        == rows(predict(records, f"{tmp_path}/five"))
        != []
    )
    with pytest.raises(ValueError, match="no rows"):
        train(records.limit(0), f"{tmp_path}/none")


def test_link_suggestions_outperform_popularity_baseline(spark, large_dir):
    nodes_by_doc, latest_node = defaultdict(set), {}
    for _, entity, category, doc_id, _ in rows(
        read_table(spark, large_dir, "graph_edges")
    ):
        nodes_by_doc[doc_id].add((entity, category))
        latest_node[doc_id] = entity, category
    held_out = {
        doc_id: node
        for doc_id, node in latest_node.items()
        if len(nodes_by_doc[doc_id]) >= 5
    }
    train_nodes = {
        doc_id: nodes - {held_out.get(doc_id)} for doc_id, nodes in nodes_by_doc.items()
    }
    doc_freq = Counter(node for nodes in train_nodes.values() for node in nodes)
    popular_nodes = sorted(doc_freq, key=lambda node: (-doc_freq[node], node))[:500]

    suggestions = defaultdict(dict)
    for doc_id, _, entity, category, score in rows(
        learning.suggest_entity_links(spark, large_dir)
    ):
        suggestions[doc_id][entity, category] = score
    assert suggestions.keys() == held_out.keys()
    for doc_id, scores in suggestions.items():
        assert (
            len(scores) == 10 and scores.keys() <= doc_freq.keys() - train_nodes[doc_id]
        )
        assert list(scores.values()) == sorted(scores.values(), reverse=True)
    hits = sum(node in suggestions[doc_id] for doc_id, node in held_out.items())
    baseline_hits = sum(
        node in [n for n in popular_nodes if n not in train_nodes[doc_id]][:10]
        for doc_id, node in held_out.items()
    )
    assert hits > 1.7 * baseline_hits


def test_learned_models_enrich_every_block_and_article(spark, awkward_dir):
    enriched = rows(
        learning.learned_model_enrichment(spark, awkward_dir).drop("index_name")
    )
    texts = rows(
        run_sql(
            awkward_dir,
            "SELECT block_id, text FROM text_blocks UNION ALL SELECT article_id, text FROM articles",
        )
    )
    for (record_id, n_entities, entities, polarity, _), (text_id, text) in zip(
        enriched, texts, strict=True
    ):
        assert (
            record_id == text_id
            and n_entities == len(json.loads(entities))
            and (polarity is None) == (text is None)
        )
        assert all(
            mention["entity"] in text.replace("\n", ",")
            for mention in json.loads(entities)
        )
    assert any(row[1] for row in enriched)
