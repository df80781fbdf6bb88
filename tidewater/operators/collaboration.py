"""Who is central in the network of developers and the repositories they work in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import run_folder

DEVELOPER, REPOSITORY = "developer", "repository"
DAMPING = 0.85
#: Steps from developers to repositories and back between two looks at the error.
STEPS = 4


def collaboration_rank(events: DataFrame, error: float = 0.005) -> DataFrame:
    """``kind, name, links, score`` of every developer and repository that share an event.

    The score is the share of time that a random walker spends at a node who follows a link with a
    chance of 0.85, each as likely, and else jumps to any node; all scores add up to 1.

    With y(v) = score(v) / links(v), the score's equation says that y(v) is 0.15 / (N * links(v)) plus
    0.85 times the mean y of v's neighbours.  Such a step shrinks the greatest error of any y by 0.85,
    so what the last step changed bounds what is left to change: the steps end once that bound is below
    ``error`` times the least y.  Every score is thus within a relative ``error`` of the exact one.

    The means are partial aggregates, so a repository with a third of all links is no heavy task.  The
    scores are written to the checkpoint folder between looks, so a lost executor costs a few steps.
    """
    spark = events.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = run_folder(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    pairs = events.where("actor_login is not null and repo_name is not null")
    links = stored(pairs.select(F.col("actor_login").alias("d"), F.col("repo_name").alias("r")).distinct(), "rank-links")
    sides = {side: stored(links.groupBy(side).agg(F.count("*").alias("links")), "rank-nodes") for side in "dr"}
    nodes = sides["d"].count() + sides["r"].count()
    if not nodes:
        return spark.createDataFrame([], "kind string, name string, links long, score double")

    def step(y: DataFrame, here: str, there: str) -> DataFrame:
        """The y of all nodes on the side ``there`` from those on the side ``here``."""
        near = links.join(y, here).groupBy(there).agg(F.avg("y").alias("mean"))
        jump = (1 - DAMPING) / nodes / F.col("links")
        return sides[there].join(near, there).select(there, (jump + DAMPING * F.col("mean")).alias("y"))

    y = sides["d"].select("d", F.lit(1 / links.count() / 2).alias("y"))
    while True:
        for _ in range(STEPS):
            before, y = y, step(step(y, "d", "r"), "r", "d")
        both = stored(y.join(before.withColumnRenamed("y", "old"), "d"), "rank-scores")
        y = both.select("d", "y")
        change, least = both.agg(F.max(F.abs(F.col("y") - F.col("old"))), F.min("y")).first()
        # A double step shrinks errors by DAMPING**2; the repositories' follow from the developers'.
        left = change * DAMPING**2 / (1 - DAMPING**2)
        if left <= error * (least - left):
            break
    scored = [(DEVELOPER, "d", y), (REPOSITORY, "r", step(y, "d", "r"))]
    parts = [
        side_y.join(sides[side], side).select(
            F.lit(kind).alias("kind"), F.col(side).alias("name"), "links", (F.col("y") * F.col("links")).alias("score")
        )
        for kind, side, side_y in scored
    ]
    return parts[0].unionAll(parts[1])
