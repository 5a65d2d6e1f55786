"""Movies that share the most raters, without writing out every pair of movies that a user has rated.

Movies are dealt into blocks, and each two blocks meet once, in one task with all
of their ratings.  So a task knows the full number of raters that its movies share,
and only each movie's best partners leave it.  A very active user's movies are
spread over all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.recommend import usable_for_training
from tessera.session import saved

#: The least number of blocks, and about the most ratings in one.
BLOCKS, RATINGS = 6, 4_000_000
#: Ratings travel in packs of about this many.
PACK = 10_000
#: About so many pairs of movies are counted at a time.
AT_A_TIME = 4_000_000


def _ratings(packs: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The packed users and movies, by user."""
    both = np.sort(np.concatenate(packs.to_list()))
    movies = both.astype("int32")
    return ((both - movies) >> 32).astype("int32"), movies


def _shared(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different ``cells`` below ``size`` in order, and how often each occurs."""
    if size > 8 * len(cells):
        return np.unique(cells, return_counts=True)
    counts = np.bincount(cells, minlength=size)
    found = np.flatnonzero(counts)
    return found, counts[found]


def _best(movies: np.ndarray, others: np.ndarray, row: np.ndarray, column: np.ndarray, shared: np.ndarray, levels: int, k: int) -> pd.DataFrame:
    """For each of ``movies`` the ``k`` of ``others`` with the most ``shared`` raters, which are fewer than ``levels``."""
    width = len(others)
    # By movie, then from the most shared raters down, then by the partner's id.
    ranked = np.sort((row * levels + levels - 1 - shared) * width + column)
    row = ranked // (levels * width)
    best = np.arange(len(row)) - np.searchsorted(row, np.arange(len(movies)))[row] < k
    row, rank = row[best], ranked[best]
    return pd.DataFrame({"movieId": movies[row], "other_movieId": others[rank % width], "users": levels - 1 - rank // width % levels})


def _partners(mine: pd.DataFrame, theirs: pd.DataFrame, k: int, both: bool = False) -> Iterator[pd.DataFrame]:
    """For each movie of one block the ``k`` of the other that share the most raters with it.

    With ``both``, the movies of the other block get theirs too, from the same counts.
    """
    user, movie = _ratings(mine["ratings"])
    their_user, other = _ratings(theirs["ratings"])
    others, column = np.unique(other, return_inverse=True)
    users, start, length = np.unique(their_user, return_index=True, return_counts=True)
    at = np.minimum(np.searchsorted(users, user), len(users) - 1)
    rows = np.flatnonzero(users[at] == user)
    rows = rows[np.argsort(movie[rows], kind="stable")]
    movies, first, raters = np.unique(movie[rows], return_index=True, return_counts=True)
    start, length = start[at[rows]], length[at[rows]]
    # A movie meets each rating of the other block once at most, so one movie alone is never too much.
    pairs = np.concatenate([[0], np.cumsum(length)])
    ends = np.append(first, len(rows))
    width, levels = len(others), int(raters.max(initial=0)) + 1
    most = max(1, 2**62 // (width * levels))
    a, back = 0, pd.DataFrame({"movieId": others[:0], "other_movieId": movies[:0], "users": length[:0]})
    while a < len(movies):
        b = max(a + 1, min(a + most, int(np.searchsorted(pairs[ends], pairs[ends[a]] + AT_A_TIME, "right")) - 1))
        own, n = slice(ends[a], ends[b]), length[ends[a] : ends[b]]
        listed = column[np.repeat(start[own] - (pairs[own] - pairs[ends[a]]), n) + np.arange(n.sum())]
        cells, shared = _shared(np.repeat(np.repeat(np.arange(b - a) * width, raters[a:b]), n) + listed, (b - a) * width)
        row, partner = np.divmod(cells, width)
        different = movies[a + row] != others[partner]
        row, partner, shared = row[different], partner[different], shared[different]
        yield _best(movies[a:b], others, row, partner, shared, levels, k)
        if both:
            back = pd.concat([back, _best(others, movies[a:b], partner, row, shared, levels, k)])
            back = back.sort_values(["movieId", "users", "other_movieId"], ascending=[True, False, True]).groupby("movieId").head(k)
        a = b
    if both:
        yield back


def rated_together(ratings: DataFrame, k: int = 10) -> DataFrame:
    """For each movie the ``k`` others that share the most raters with it: ``movieId, position, other_movieId, users``.

    ``users`` counts the users who rated both, at least 1; ties go to the
    smaller id.  Repeated ratings count once, and rows without a user, movie or
    rating not at all.
    """
    pairs = saved(usable_for_training(ratings).select("userId", "movieId").distinct(), "rated-pairs")
    count = pairs.count()
    blocks = max(BLOCKS, math.ceil(count / RATINGS))
    block, pack = F.pmod(F.xxhash64("movieId"), F.lit(blocks)), F.pmod(F.xxhash64("userId", "movieId"), F.lit(count // blocks // PACK + 1))
    both = F.col("userId").cast("long") * 2**32 + F.col("movieId")
    packs = saved(pairs.groupBy(block.cast("int").alias("block"), pack.alias("pack")).agg(F.collect_list(both).alias("ratings")), "rating-packs")
    # The lower block of two comes from the first side and the higher one from the second; a block meets itself alone.
    later, earlier = F.sequence(F.col("block"), F.lit(blocks - 1)), F.sequence(F.lit(0), F.col("block") - 1)
    first = packs.select("block", F.explode(later).alias("other"), "ratings").groupBy("block", "other")
    second = packs.where("block > 0").select(F.explode(earlier).alias("block"), F.col("block").alias("other"), "ratings").groupBy("block", "other")

    def meet(pair: tuple, some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        alone = pair[0] == pair[1]
        others = some if alone else others
        found = list(_partners(some, others, k, both=not alone)) if len(some) and len(others) else []
        return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"movieId": [], "other_movieId": [], "users": []})

    found = first.cogroup(second).applyInPandas(meet, "movieId INT, other_movieId INT, users BIGINT")
    order = Window.partitionBy("movieId").orderBy(F.desc("users"), "other_movieId")
    listed = found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return listed.select("movieId", "position", "other_movieId", "users")
