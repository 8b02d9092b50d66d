"""News topic model using spherical k-means on TF-IDF vectors (Dhillon and Modha, Machine Learning, 2001)."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    inline,
    struct,
)

from paperloom.functions.ids import stable_id
from paperloom.functions.text import TOKEN_CHAR, terms
from paperloom.learning.training import training_set
from paperloom.operators.groups import top_per_group

_N_FEATURES = 2**16
# Keep every term weight positive, because cosine distance is undefined for a zero vector.
_MIN_WEIGHT = 1e-3


def filter_articles_with_terms(articles: DataFrame) -> DataFrame:
    """Return the articles whose text has at least one term. Only these can be assigned a topic."""
    return articles.filter(col("text").rlike(TOKEN_CHAR))


def train_topics(
    articles: DataFrame, path: str, n_topics: int = 16, seed: int = 7
) -> None:
    """Fit at most ``n_topics`` topics on the deduplicated texts, and save the model to a new directory."""
    texts = (
        filter_articles_with_terms(articles)
        .select(stable_id("text").alias("digest"), "text")
        .distinct()
    )
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="_counts", numFeatures=_N_FEATURES
    )
    term_counts = hashing_tf.transform(texts.withColumn("_terms", terms("text")))
    # The default initialization averages unrelated texts into one centroid, which then gets a third of the articles.
    kmeans = KMeans(
        featuresCol="_weights",
        predictionCol="topic_no",
        k=n_topics,
        distanceMeasure="cosine",
        initMode="random",
        maxIter=10,
        seed=seed,
    )
    with training_set(term_counts.select("digest", "_counts"), "digest") as train_df:
        idf = (
            IDF(inputCol="_counts", outputCol="_weights", minDocFreq=3)
            .fit(train_df)
            .idf.toArray()
        )
        weights = Vectors.dense(idf.round(3) + _MIN_WEIGHT)
        idf_scaler = ElementwiseProduct(
            inputCol="_counts", outputCol="_weights", scalingVec=weights
        )
        PipelineModel(
            [hashing_tf, idf_scaler, kmeans.fit(idf_scaler.transform(train_df))]
        ).save(path)


def assign_topics(articles: DataFrame, path: str) -> DataFrame:
    """Add the predicted ``topic_no`` to each article, dropping articles with no terms."""
    assigned = PipelineModel.load(path).transform(
        filter_articles_with_terms(articles).withColumn("_terms", terms("text"))
    )
    return assigned.select(*articles.columns, "topic_no")


def describe_topics(assigned: DataFrame, n_terms: int = 10) -> DataFrame:
    """Return the top ``n_terms`` terms per topic, favouring those frequent in its articles and rare elsewhere."""
    doc_frequencies = (
        assigned.select(
            "topic_no", explode(array_distinct(terms("text"))).alias("term")
        )
        .groupBy("term", "topic_no")
        .count()
        .groupBy("term")
        .agg(
            F.sum("count").alias("overall"),
            collect_list(struct("topic_no", "count")).alias("by_topic"),
        )
        .select("term", "overall", inline("by_topic"))
    )
    weight = col("count") ** 2 / col("overall")
    return top_per_group(
        doc_frequencies, ["topic_no"], [weight.desc(), "term"], n_terms
    ).select("topic_no", "rank_no", "term")
