"""Models over post titles: an adult-content classifier and title topics.

Both are fitted by distributed jobs (logistic regression by tree aggregation,
online LDA by summed term uses); only model parameters (weights of a fixed
number of features, topic term lists) ever reach the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.text import nfkc_lower, title_terms
from postflow.operators import topics
from postflow.session import written


def held_out(id_col: Column) -> Column:
    """Test posts: ids ending in one of the characters 0 to 5."""
    return id_col.rlike("[0-5]$")


def _with_terms(posts: DataFrame) -> DataFrame:
    return posts.withColumn("terms", title_terms(nfkc_lower(F.col("title"))))


COMMUNITY_TOKEN = "\u0001community="


def adult_classifier_pipeline(num_features: int = 1 << 14, reg: float = 0.01, max_iter: int = 20) -> Pipeline:
    """Title terms plus one token for the community, hashed into a fixed feature
    space and IDF-weighted, into a logistic regression. Hashing keeps the model
    size fixed however many communities and terms there are, and no vocabulary
    is collected to the driver."""
    return Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features, binary=True),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg),
        ]
    )


def _classifier_tokens(posts: DataFrame) -> DataFrame:
    community = F.array(F.concat(F.lit(COMMUNITY_TOKEN), F.coalesce(F.col("subreddit"), F.lit(""))))
    return _with_terms(posts).withColumn("tokens", F.concat(F.col("terms"), community))


def score_adult_posts(posts: DataFrame) -> DataFrame:
    """Fit on training posts' titles, communities and labels; score held-out posts.

    Returns (id, p_over_18) for every held-out post.
    """
    data = _classifier_tokens(posts.select("id", "title", "subreddit", "over_18")).withColumn(
        "label", F.col("over_18").cast("double")
    )
    train = data.where(~held_out(F.col("id")) & F.col("label").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = adult_classifier_pipeline().fit(train)
    finally:
        train.unpersist()
    test = data.where(held_out(F.col("id"))).drop("label", "over_18")
    scored = model.transform(test)
    return scored.select("id", vector_to_array("probability")[1].alias("p_over_18"))


def title_topics(posts: DataFrame, k: int = 8, max_iter: int = 20, num_features: int = 1 << 15, seed: int = 7) -> DataFrame:
    """Assign each post the dominant LDA topic of its title.

    Returns (id, subreddit, title, topic, topic_weight, topic_terms), where topic_terms are
    the five terms found most often in the topic's titles. Every term is hashed into a fixed
    feature space and every iteration reads all titles, so only a title without any term
    beside stop words gets null topic columns.
    """
    data = _with_terms(posts.select("id", "subreddit", "title"))
    tokens = StopWordsRemover(inputCol="terms", outputCol="tokens").transform(data).drop("terms")
    hashed = F.transform("tokens", lambda term: F.pmod(F.xxhash64(term), F.lit(num_features)))
    # Every iteration reads this table, so its files are many and even.
    even = tokens.withColumn("features", hashed).repartition(4 * posts.sparkSession.sparkContext.defaultParallelism)
    texts = written(even, "title-terms")
    assigned = written(topics.assign(texts, topics.fit(texts, k, max_iter, num_features, seed)).drop("features"), "title-topics")
    uses = assigned.select("topic", F.explode("tokens").alias("term")).groupBy("topic", "term").agg(F.count(F.lit(1)).alias("n"))
    ranked = uses.withColumn("rank", F.row_number().over(Window.partitionBy("topic").orderBy(F.col("n").desc(), "term")))
    top_terms = ranked.where("rank <= 5").groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("best"))
    # One row per topic, k at most.
    described = F.broadcast(top_terms.select("topic", F.col("best.term").alias("topic_terms")))
    return assigned.drop("tokens").join(described, "topic", "left").select(
        "id", "subreddit", "title", "topic", "topic_weight", "topic_terms"
    )
