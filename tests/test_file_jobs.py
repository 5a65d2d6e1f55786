"""Jobs run straight over folders of plain files, on small files each test writes."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F
from tessera.plans.recommend_jobs import recommend_from_csv


def write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def read_lines(folder: str) -> list[str]:
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                out += f.read().splitlines()
    return out


def test_recommend_from_csv(spark, scratch_dir):
    # Made-up ratings: 12 users, 10 movies; users prefer movies of their own parity.
    ratings = ["userId,movieId,rating,timestamp"]
    for u in range(1, 13):
        for m in range(1, 11):
            if (u + m) % 3:
                ratings.append(f"{u},{m},{5.0 if (u + m) % 2 == 0 else 1.5},{964982703 + u * 10 + m}")
    ratings.append("x,1,4.0,964982703")  # unreadable user: dropped by the lenient casts
    src = os.path.join(scratch_dir, "csv")
    write(src, "ratings.csv", "\n".join(ratings) + "\n")
    movies = ["movieId,title,genres"] + [f'{m},"Film {m}, The",Drama|Comedy' for m in range(1, 10)]
    write(os.path.join(scratch_dir, "movies"), "movies.csv", "\n".join(movies) + "\n")

    out = os.path.join(scratch_dir, "recs")
    table = recommend_from_csv(spark, src, os.path.join(scratch_dir, "movies"), out)
    rows = spark.read.parquet(out).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, table.collect()))
    per_user: dict[int, list] = {}
    for r in rows:
        per_user.setdefault(r["userId"], []).append(r)
        assert r["movieId"] != 10 and r["title"] == f"Film {r['movieId']}, The"
        assert math.isfinite(r["rating"]) and r["rating"] >= 0
    assert set(per_user) <= set(range(1, 13)) and len(per_user) >= 10
    assert all(len({r["movieId"] for r in rs}) == len(rs) <= 10 for rs in per_user.values())
    assert table.where(F.col("userId").isNull()).count() == 0
