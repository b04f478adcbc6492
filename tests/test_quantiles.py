import math
import random

from tidewater.operators.quantiles import nearest_rank_quantiles


def test_nearest_rank_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [("a" if rnd.random() < 0.7 else "b", rnd.randint(0, 50_000)) for _ in range(3000)]
    rows += [("c", 5)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r["g"]: (r["n"], r["p50"], r["p90"]) for r in
           nearest_rank_quantiles(df, "g", "v", [0.5, 0.9], ["p50", "p90"], bin_width=997).collect()}
    for g in ("a", "b", "c"):
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        pick = lambda p: vals[max(1, math.ceil(n * p)) - 1]
        assert got[g] == (n, pick(0.5), pick(0.9))
