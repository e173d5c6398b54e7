"""The blocked order operators equal plain windows, whatever the block size."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from textflow.operators.ordered import (
    deal_blocks,
    with_previous,
    with_running_count,
    with_running_max_before,
)


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    data = []
    for g in range(4):
        # Group 0 is hot: it holds most rows. Offsets have gaps.
        n = 400 if g == 0 else rng.randint(0, 30)
        offsets = sorted(rng.sample(range(0, 5000), n))
        for o in offsets:
            v = rng.choice([None, 1, 2, 3])
            data.append((g, o, v, rng.randint(0, 50)))
    return spark.createDataFrame(data, "g int, o long, v int, t int")


@pytest.mark.parametrize("block", [1, 7, 64, 1 << 18])
def test_previous_equals_lag(rows, block):
    w = Window.partitionBy("g").orderBy("o")
    expected = rows.select("g", "o", F.lag("o").over(w).alias("po"), F.lag("v").over(w).alias("pv"))
    got = with_previous(rows, ["g"], "o", ["v"], block=block).select(
        "g", "o", F.col("prev_o").alias("po"), F.col("prev_v").alias("pv")
    )
    assert sorted(got.collect()) == sorted(expected.collect())


@pytest.mark.parametrize("block", [1, 5, 100, 1 << 18])
def test_running_max_before_equals_window(rows, block):
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    expected = rows.select("g", "o", F.max("t").over(w).alias("m"))
    got = with_running_max_before(rows, ["g"], "o", "t", "m", block=block).select("g", "o", "m")
    assert sorted(got.collect()) == sorted(expected.collect())


@pytest.mark.parametrize("block", [1, 9, 1 << 18])
def test_running_count_equals_row_number(spark, block):
    rng = random.Random(5)
    data = [(rng.choice("aab"), rng.randint(0, 2), o, p) for o in range(300) for p in range(rng.randint(0, 3))]
    df = spark.createDataFrame(data, "w string, part int, o long, pos long")
    w = Window.partitionBy("w").orderBy("part", "o", "pos")
    expected = df.select("w", "part", "o", "pos", F.row_number().over(w).cast("long").alias("c"))
    got = with_running_count(df, ["w"], ["part"], "o", ["pos"], "c", block=block).select(
        "w", "part", "o", "pos", "c"
    )
    assert sorted(got.collect()) == sorted(expected.collect())


@pytest.mark.parametrize("block", [1, 9, 1 << 18])
def test_running_count_of_dealt_rows(spark, block):
    rng = random.Random(6)
    rows = [(rng.randint(0, 2), o, "".join(rng.choice("aab") for _ in range(rng.randint(0, 4)))) for o in range(300)]
    rows += rows[:9] + [(None, 5, "ab"), (1, None, "ab"), (1, 301, None), (2, 302, "")]
    df = spark.createDataFrame(rows, "part int, o long, text string")

    def letters(d):
        # A null stands for the end of each text: such rows are not counted.
        letter = F.posexplode(F.transform(F.split("text", ""), lambda c: F.when(c != "", c))).alias("pos", "w")
        return d.select("part", "o", *[c for c in d.columns if c.startswith("_")], letter)

    plain = letters(df).where("w IS NOT NULL AND part IS NOT NULL AND o IS NOT NULL")
    w = Window.partitionBy("w").orderBy("part", "o", "pos")
    expected = plain.select("w", "part", "o", "pos", F.row_number().over(w).cast("long").alias("c"))
    for given in (letters(df), letters(deal_blocks(df, ["part"], "o", block=block))):
        got = with_running_count(given, ["w"], ["part"], "o", ["pos"], "c", block=block)
        assert sorted(got.select("w", "part", "o", "pos", "c").collect()) == sorted(expected.collect())


@pytest.mark.parametrize("block", [1, 3, 1 << 16])
def test_pending_records_equals_replay_count(spark, block):
    from textflow.operators.offsets import pending_records, replay_records

    rng = random.Random(11)
    rows = []
    for p in range(3):
        for o in sorted(rng.sample(range(100, 400), 60)):
            rows.append((b"k", b"v", "t", p, o, None, 0))
            if rng.random() < 0.1:
                rows.append((b"k", b"v", "t", p, o, None, 0))  # a re-delivered copy
    records = spark.createDataFrame(
        rows,
        "key binary, value binary, topic string, partition int, offset long, "
        "timestamp timestamp, timestampType int",
    )
    positions = spark.createDataFrame(
        [(g, "t", p, rng.choice([None, 50, 100, 150, 250, 399, 400]))
         for g in ("a", "b", "c") for p in range(3)],
        "group_id string, topic string, partition int, start_offset long",
    )
    expected = replay_records(positions, records).groupBy("group_id", "topic", "partition").count()
    got = pending_records(positions, records, block=block)
    exp = {(r.group_id, r.partition): r["count"] for r in expected.collect()}
    for r in got.collect():
        assert r.pending_records == exp.get((r.group_id, r.partition), 0)


def test_middle_values_give_the_exact_median(spark):
    import random
    import statistics

    from textflow.operators.delays import middle_values

    rng = random.Random(7)
    rows = [("none", None), ("one", -5), ("two", 3), ("two", 1 << 40)]
    rows += [("same", 9)] * 50 + [("wide", rng.randrange(-(1 << 50), 1 << 50)) for _ in range(501)]
    rows += [("near", rng.randrange(-99, 99)) for _ in range(400)]
    found = middle_values(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", bits=5)
    want = {g: statistics.median(v for k, v in rows if k == g) for g in ("one", "two", "same", "wide", "near")}
    assert {r.g: (r.low + r.high) / 2 for r in found.collect()} == want
