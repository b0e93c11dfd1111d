"""How reliably annotators recognise each vote code, and what that says about each post."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hatesift.functions.labels import NEGATIVE_CODE, VALID_CODES, has_three_valid_votes, majority_label

CODES = range(VALID_CODES[0], VALID_CODES[1] + 1)
ROUNDS = 100


def true_code_weights(votes: np.ndarray, posts: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """For each vote pattern, the probability of each code being the true one (expectation maximisation).

    ``votes`` counts the votes of each pattern (row) for each code (column), and
    ``posts`` the posts with that pattern. Each round learns from the present
    weights how common a code is and which votes its posts get, then weighs anew.
    """
    weights = votes / votes.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        size = posts @ weights
        given = np.divide((weights * posts[:, None]).T @ votes, 3 * size[:, None],
                          out=np.zeros((len(size), len(size))), where=size[:, None] > 0)
        weights = size * np.prod(given[None] ** votes[:, None, :], axis=2)
        weights /= weights.sum(axis=1, keepdims=True)
    return weights


def hate_probabilities(posts: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(id, majority_label, hate_probability) for each post with three valid votes, repeats kept.

    Posts with the same votes, in any order, are alike. There are 56 such
    patterns, so only their counts are learned from, however many posts there are.
    """
    pattern = F.array_join(F.array_sort("labels"), "")
    voted = posts.filter(has_three_valid_votes("labels")).select(
        "id", majority_label("labels").alias("majority_label"), pattern.alias("pattern"))
    counted = voted.groupBy("pattern").agg(F.count(F.lit(1)).alias("posts")).orderBy("pattern").collect()
    found = []
    if counted:
        votes = np.array([[r["pattern"].count(str(code)) for code in CODES] for r in counted], dtype=float)
        weights = true_code_weights(votes, np.array([r["posts"] for r in counted], dtype=float), rounds)
        found = [(r["pattern"], float(1 - w[NEGATIVE_CODE])) for r, w in zip(counted, weights)]
    table = posts.sparkSession.createDataFrame(found, "pattern string, hate_probability double")
    return voted.join(F.broadcast(table), "pattern").drop("pattern")
