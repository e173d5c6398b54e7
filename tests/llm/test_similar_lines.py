"""Links between lines equal those of comparing all pairs."""

import os
import random
import time

from textflow.llm.lines import similar_lines
from textflow.operators.joins import may_match
from textflow.session import SHUFFLE_CLEANUP


def runs(line: str) -> set[str]:
    return {line[i : i + 5] for i in range(max(1, len(line) - 4))}


def test_components_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    lines = ["a", "a b", "abcde", "aaaaaaaaaa", "aaaaaaaaaaaaaaaaaaaa", "é𝄞é𝄞é𝄞 é", "é𝄞é𝄞é𝄞é𝄞é𝄞"]
    for size in (60, 200, 900):
        for _ in range(3):
            base = [rng.choice("abcdefgh é") for _ in range(size)]
            lines.append("".join(base))
            for _ in range(3):  # each one letter away from the line before
                base[rng.randrange(size)] = "Z"
                lines.append("".join(base))
    sets = [runs(line) for line in lines]
    component = list(range(len(lines)))
    for a in range(len(lines)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    want = {k: c for k, c in enumerate(component) if component.count(c) > 1}
    rows = spark.createDataFrame([*enumerate(lines), (0, lines[0])], "key long, line string")
    assert {r.key: r.component for r in similar_lines(rows).collect()} == want


def test_short_pairs_near_the_threshold_are_found(spark):
    rng = random.Random(6)
    letters = [chr(c) for c in range(0x4E00, 0x5E00)]  # so many that only the pairs have runs in common
    for shared, more in ((4, 1), (8, 2), (9, 2), (16, 4), (33, 7), (80, 20)):  # runs: 80 to 83% of the union
        lines = []
        for _ in range(500):
            line = "".join(rng.choices(letters, k=shared + more + 4))
            lines += [line[:-more], line]
        found = {r.key: r.component for r in similar_lines(spark.createDataFrame(enumerate(lines), "key long, line string")).collect()}
        assert all(found[k] == k - k % 2 for k in found)
        assert len(found) >= 0.99 * len(lines), (shared, more)


def test_groups_larger_than_a_block_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr("textflow.llm.lines.GROUP_BLOCK", 3)
    rng = random.Random(8)
    base = [rng.choice("abcdefgh") for _ in range(300)]
    lines = []
    for _ in range(12):  # pairs, each a fifth away from the other pairs
        version = list(base)
        for place in rng.sample(range(300), 9):
            version[place] = "Z"
        lines.append("".join(version))
        version[rng.randrange(300)] = "Y"
        lines.append("".join(version))
    sets = [runs(line) for line in lines]
    component = list(range(len(lines)))
    for a in range(len(lines)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    assert len(set(component)) > 1
    found = {r.key: r.component for r in similar_lines(spark.createDataFrame([*enumerate(lines)], "key long, line string")).collect()}
    assert found == {k: c for k, c in enumerate(component) if component.count(c) > 1}


def test_rows_without_a_match_are_not_moved(spark):
    big = spark.range(5000).selectExpr("nullif(id, 7) AS key")
    listed = may_match(big, spark.range(0, 5000, 50).withColumnRenamed("id", "key"), "key").where("listed")
    keys = {r.key for r in listed.collect()}
    assert keys >= set(range(0, 5000, 50)) and None not in keys
    assert len(keys) < 1000


def shuffle_files(spark) -> set[str]:
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in disk.getAllFiles().mkString("\n").split("\n") if name.endswith(".data")}


def test_shuffles_of_finished_steps_are_deleted(spark):
    rng = random.Random(9)
    lines = ["".join(rng.choices("abcdefgh ", k=80)) for _ in range(5000)]
    rows = spark.createDataFrame(enumerate(lines + [f"{line}!" for line in lines]), "key long, line string")
    setting, before = spark.conf.get(SHUFFLE_CLEANUP), shuffle_files(spark)
    assert similar_lines(rows).count() == len(lines) * 2
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    for _ in range(50):  # files are deleted in the background
        left = sum(os.path.getsize(name) for name in shuffle_files(spark) - before if os.path.exists(name))
        if left < 300_000:
            break
        time.sleep(0.1)
    # Over 800,000 bytes stay if Spark keeps them until the next garbage collection.
    assert left < 300_000
