"""Owners grouped around exemplars: owners found by affinity propagation to stand for others like them.

Unlike with k-medoids, the number of groups isn't given but follows from the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grocerlens.operators.affinity import ExemplarClusters, exemplar_clusters
from grocerlens.operators.neighbours import nearest_others
from grocerlens.plans.segments import PROFILE_FEATURES, SPEND_FEATURES

#: Owners who spent as much as this, such as the shared walk-in card, are left out of the spend groups.
SPEND_CAP = 100_000
#: Departments whose ranks are charted.
CHARTED = ("dept_1", "dept_2", "dept_4", "dept_8")


def spend_clusters(features: DataFrame) -> ExemplarClusters:
    """Groups of owners by total spend, visits and produce spend, below the spend cap."""
    return exemplar_clusters(features.where(F.col("total_spend") < SPEND_CAP), "card_no", SPEND_FEATURES)


def profile_clusters(profile: DataFrame) -> ExemplarClusters:
    """Groups of owners by their ranks in the main departments."""
    return exemplar_clusters(profile, "card_no", PROFILE_FEATURES)


def exemplars(clusters: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per exemplar: its features, how many owners it stands for, and the number of clusters."""
    sizes = clusters.groupBy("exemplar", "exemplar_features").agg(F.count("*").alias("size"))
    return sizes.crossJoin(F.broadcast(sizes.agg(F.count("*").alias("clusters")))).select(  # a single row
        F.col("exemplar").alias("card_no"),
        *(F.col("exemplar_features")[i].alias(name) for i, name in enumerate(names)),
        "size",
        "clusters",
    )


def members(clusters: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per owner: its exemplar, its similarity to it and its features."""
    return clusters.select("exemplar", "card_no", "similarity", *(F.col("features")[i].alias(name) for i, name in enumerate(names)))


def cluster_chart(clusters: DataFrame, names: Sequence[str], charted: Sequence[str]) -> DataFrame:
    """For each pair of charted features, every owner's position and that of its exemplar."""
    pairs = [
        F.struct(
            F.lit(x).alias("x_feature"),
            F.lit(y).alias("y_feature"),
            *(
                F.col(of)[names.index(name)].alias(column)
                for of, name, column in (
                    ("features", x, "x"),
                    ("features", y, "y"),
                    ("exemplar_features", x, "exemplar_x"),
                    ("exemplar_features", y, "exemplar_y"),
                )
            ),
        )
        for x, y in combinations(charted, 2)
    ]
    return clusters.select("card_no", "exemplar", F.explode(F.array(*pairs)).alias("pair")).select("card_no", "exemplar", "pair.*")


def similar_owners(profile: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` other owners whose ranks in the main departments are most like each owner's."""
    return nearest_others(profile, "card_no", PROFILE_FEATURES, k).select(
        "card_no", "position", F.col("other").alias("similar_card"), "similarity"
    )
