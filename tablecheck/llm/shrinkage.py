"""Empirical beta priors: how far rates of groups are pulled towards the overall rate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds of a prior's weight, in rows: groups that hardly differ, or differ as much as they can.
LEAST_ROWS, MOST_ROWS = 2.0, 1e6


@dataclass(frozen=True)
class BetaPrior:
    mean: float
    rows: float

    def shrink(self, hits: Column, total: Column, towards: Column | None = None) -> Column:
        """The posterior mean of a group's rate; ``towards`` replaces the overall mean."""
        mean = F.lit(self.mean) if towards is None else towards
        return (hits + self.rows * mean) / (total + self.rows)


def fit_prior(groups: DataFrame, hits: str, total: str) -> BetaPrior:
    """Fit a prior to (hits, total) per group by moments: the groups' rates vary by what
    differs between groups and by chance; the less is left without chance, the heavier the prior."""
    sums = groups.agg(F.sum(hits).alias("hits"), F.sum(total).alias("rows"), F.count(F.lit(1)).alias("groups"),
                      F.sum(F.pow(hits, F.lit(2)) / F.col(total)).alias("squares")).first()
    if not sums["rows"]:
        return BetaPrior(0.0, LEAST_ROWS)
    mean = sums["hits"] / sums["rows"]
    spread = mean * (1 - mean)
    between = sums["squares"] / sums["rows"] - mean**2 - spread * sums["groups"] / sums["rows"]
    return BetaPrior(float(mean), prior_rows(spread, between))


def prior_rows(spread: float, between: float) -> float:
    """The weight of a prior, given the variance of single rows and that of the groups' true rates."""
    weight = MOST_ROWS if between <= spread / MOST_ROWS else spread / between - 1
    return float(min(MOST_ROWS, max(LEAST_ROWS, weight)))


def fit_prior_within(groups: DataFrame, parent: str, hits: str, total: str) -> BetaPrior:
    """As ``fit_prior``, for groups that are shrunk towards their own parent: only what differs between the groups
    of one parent counts, not what differs between parents."""
    parents = groups.groupBy(parent).agg(F.sum(hits).alias("hits"), F.sum(total).alias("rows"), F.count(F.lit(1)).alias("groups"),
                                         F.sum(F.pow(hits, F.lit(2)) / F.col(total)).alias("squares"))
    rate = F.col("hits") / F.col("rows")
    single = rate * (1 - rate)
    sums = parents.agg(F.sum("hits").alias("hits"), F.sum("rows").alias("rows"), F.sum(single * F.col("rows")).alias("spread"),
                       F.sum(F.col("squares") - rate * F.col("hits") - single * (F.col("groups") - 1)).alias("between")).first()
    if not sums["rows"]:
        return BetaPrior(0.0, LEAST_ROWS)
    return BetaPrior(float(sums["hits"] / sums["rows"]), prior_rows(sums["spread"] / sums["rows"], sums["between"] / sums["rows"]))
