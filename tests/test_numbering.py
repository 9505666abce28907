import random

from pyspark.sql import functions as F

from turnstile.functions.numbering import number_rows, prefix_sums


def _rows(n=3000, seed=7):
    rng = random.Random(seed)
    # One group holds most rows, as a hot tenant would; values include zeros.
    groups = ["hot"] * 14 + [f"g{i}" for i in range(5)] + [None]
    return [(rng.choice(groups), i, rng.randrange(0, 5)) for i in range(n)]


def _order(r):
    return (r[0] is not None, r[0] or "", r[1])


def test_prefix_sums_restart_per_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, k bigint, v bigint")
    got = {(r.g, r.k): r.before for r in prefix_sums(df, ["k"], F.col("v"), "before", ["g"], buckets=16).collect()}
    want, running = {}, {}
    for g, k, v in sorted(rows, key=_order):
        want[(g, k)] = running.get(g, 0)
        running[g] = running.get(g, 0) + v
    assert got == want


def test_number_rows_follows_order_exactly(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, k bigint, v bigint")
    got = {r.k: r.n for r in number_rows(df, ["g", "k"], "n", start=5, buckets=16).collect()}
    want = {k: 5 + i for i, (_, k, _) in enumerate(sorted(rows, key=_order))}
    assert got == want
    per_group = number_rows(df, [F.col("k").desc()], "n", start=1, partition_cols=["g"], buckets=16)
    got = {(r.g, r.k): r.n for r in per_group.collect()}
    want, seen = {}, {}
    for g, k, _ in sorted(rows, key=lambda r: (_order(r)[:2], -r[1])):
        seen[g] = seen.get(g, 0) + 1
        want[(g, k)] = seen[g]
    assert got == want


def test_number_rows_of_empty_input(spark):
    df = spark.createDataFrame([], "k bigint")
    assert number_rows(df, ["k"], "n").count() == 0


def test_unordered_numbers_are_contiguous_and_unique(spark):
    df = spark.createDataFrame([(k,) for k in range(500)], "k bigint")
    got = sorted(r.n for r in number_rows(df, ["k"], "n", start=10, ordered=False, buckets=7).collect())
    assert got == list(range(10, 510))
