"""Topics of titles that are made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from postflow.operators import learn, topics


def test_topics_do_not_depend_on_the_tasks_that_read_the_titles(spark):
    rng = random.Random(5)
    rows = [(f"p{i:03}", "town", " ".join(rng.choices([f"{'ab'[i % 2]}word{w}" for w in range(12)], k=8))) for i in range(300)]
    posts = spark.createDataFrame([*rows, ("none", "town", "!")], "id string, subreddit string, title string")
    place = lambda df: {r.id: (r.topic, r.topic_weight and round(r.topic_weight, 3)) for r in learn.title_topics(df, k=2, max_iter=5).collect()}
    found = place(posts.repartition(1))
    assert found == place(posts.repartition(7, F.col("id")))
    assert found.pop("none") == (None, None)
    main = [{found[r[0]][0] for r in rows[side::2]} for side in (0, 1)]
    assert sorted(map(sorted, main)) == [[0], [1]]


def test_texts_settle_where_another_step_changes_nothing():
    rng = np.random.default_rng(1)
    for places in (1, 9, 500):
        beta = rng.gamma(1, 1, (4, places, 20))
        weights = topics.infer(beta, 0.25)
        np.testing.assert_allclose(weights.sum(0), 1 + places)
        shares = beta * topics.exp_digamma(weights)[:, None]
        assert np.abs(0.25 + (shares / shares.sum(0)).sum(1) - weights).mean(0).max() < 2 * topics.SETTLED
