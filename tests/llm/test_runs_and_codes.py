"""Periodic runs, SimHash groups and vector codes against plain versions, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from millrace.llm import periodic, simhash, vector_codes


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    n, found = len(words), []
    repeats = lambda a, b, q: all(words[i] == words[i + q] for i in range(a, b - q))
    for q in range(1, n // 4 + 1):
        for a in range(n):
            if a + q < n and words[a] == words[a + q] and (a == 0 or words[a - 1] != words[a + q - 1]):
                b = next((i for i in range(a + q, n) if words[i] != words[i - q]), n)
                if b - a >= max(6, 4 * q) and not any(repeats(a, b, r) for r in range(1, q)):
                    found.append((a, b - a, q))
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_search_by_period():
    rng = random.Random(7)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randint(0, 60))]
        if words and rng.random() < 0.6:
            begin = rng.randrange(len(words))
            period = 1 + rng.randrange(1 + (len(words) - begin) // 4)
            words[begin:] = [words[begin + i % period] for i in range(len(words) - begin)]
            words += [rng.randrange(3) for _ in range(rng.randint(0, 5))]
        assert periodic.find_runs(words) == plain_runs(words)


def test_runs_of_texts(spark):
    long = " ".join(["one two three"] * 40_000)
    cases = [None, "", " \n", "a a a a a", "x a a a a a\ta\ny", "to be or to be or to be or to be or not", long, "no repeats in this line at all"]
    rows = spark.createDataFrame([(i, t, "r") for i, t in enumerate(cases)], "doc_id int, text string, runs string")
    found = [r.f for r in rows.select(periodic.periodic_runs(F.col("text")).alias("f"), "doc_id").orderBy("doc_id").collect()]
    assert [[tuple(run) for run in f.runs] for f in found] == [[], [], [], [], [(1, 6, 1)], [(0, 12, 3)], [(0, 120_000, 3)], []]
    assert [f.collapsed for f in found] == ["", "", "", "a a a a a", "x a y", "to be or not", "one two three", cases[-1]]
    assert found[3].strongest is None and tuple(found[5].strongest) == (0, 12, 3) and found[6].n_words == 120_000
    assert periodic.strongest([(0, 8, 2), (9, 6, 1), (20, 18, 3)]) == (9, 6, 1)
    assert rows.limit(0).select(periodic.periodic_runs(F.col("text"))).count() == 0


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints: dict) -> dict:
    group = {k: k for k in prints}
    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return group


@pytest.mark.parametrize("task_rows", [100_000, 40])
def test_simhash_groups_equal_all_pairs(spark, monkeypatch, task_rows):
    monkeypatch.setattr(simhash, "TASK_ROWS", task_rows)
    rng = random.Random(5)
    base = [f"w{rng.randrange(900)}" for _ in range(300)]
    texts = {0: None, 1: "", 2: " \t", 3: "One", 4: "one", 5: "Ünder ÉÀ a"}
    for i in range(6, 150):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(300)] = f"x{rng.randrange(900)}"
        texts[i] = " ".join(copy if i % 3 else [f"y{rng.randrange(900)}" for _ in range(40)])
    docs = spark.createDataFrame([(k, v, 3, "n") for k, v in texts.items()], "doc_id long, text string, fingerprint int, component string").repartition(3)
    prints = {k: plain_simhash(t) for k, t in texts.items()}
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_copies(docs).collect()}
    groups = smallest_reachable(prints)
    assert found == {k: (prints[k], groups[k]) for k in texts} and 10 < len(set(groups.values())) < 140
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_every_near_value_meets_an_own_anchor():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 2**64, 300, np.uint64)
    changed = prints.copy()
    for i in range(len(prints)):
        for bit in rng.choice(64, 4, replace=False):
            changed[i] ^= np.uint64(1) << np.uint64(bit)
    corrections = simhash._corrections()
    own = lambda values: {(p, a) for p, a, mine in zip(*simhash.anchors(values, corrections)) if mine}
    every = lambda values: set(zip(*simhash.anchors(values, corrections)[:2]))
    assert {p for p, _ in own(prints) & every(changed)} == set(range(300))
    assert max(np.bincount([p for p, _ in every(prints)])) <= 18


def test_repeated_ids_and_rows_keep_their_rows(spark):
    rows = [(None, "a b c d e"), (None, "a b c d e"), (4, "a b c d e"), (4, "one two three four five six"), (None, "seven")]
    found = simhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == [("4", "4"), ("4", "4"), ("None", "4"), ("None", "4"), ("None", "None")]


def plain_codes(kept: list[tuple]) -> dict:
    """Codes, errors and codebooks by comparing all points with all entries."""
    points = [[math.floor(256 * x) for x in vector] for _, vector in kept]
    size = len(points[0]) // 16
    cut = lambda v, p: v[p * size:(p + 1) * size]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut(v, p) for v in points[:64]] for p in range(16)]
    nearest = lambda v, p: min(range(len(books[p])), key=lambda e: (away(cut(v, p), books[p][e]), e))
    for _ in range(2):
        for p, book in enumerate(books):
            users = [[] for _ in book]
            for v in points:
                users[nearest(v, p)].append(cut(v, p))
            books[p] = [[sum(c) // len(c) for c in zip(*some)] if some else entry for some, entry in zip(users, book)]
    codes = {}
    for (key, _), v in zip(kept, points):
        code = [nearest(v, p) for p in range(16)]
        codes[key] = ("".join(f"{e:02x}" for e in code), sum(away(cut(v, p), books[p][e]) for p, e in enumerate(code)))
    return {"codes": codes, "books": books}


@pytest.mark.parametrize("vectors", [400, 20])
def test_vector_codes_equal_all_distances(spark, monkeypatch, vectors):
    monkeypatch.setattr(vector_codes, "CHUNK_ROWS", 150)
    rng = random.Random(vectors)
    good = [(i, [rng.choice([rng.gauss(0, 0.2), 0.25, -0.001]) for _ in range(32)]) for i in range(vectors)]
    broken = [None, [], [0.5] * 31, [0.5] * 16, [None] + [0.5] * 31, [math.nan] * 32, [math.inf] + [0.0] * 31, [1e30] * 32]
    rows = [(i, v, None if i % 5 == 0 else i % 3, "c") for i, v in good] + [(vectors + i, v, 1, "c") for i, v in enumerate(broken)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string").repartition(3)
    coded, books = vector_codes.compress(table)
    expected = plain_codes(good)
    found = coded.collect()
    assert books.tolist() == expected["books"]
    assert {r.vec_id: (r.code, r.error) for r in found} == expected["codes"]
    for r in found:
        assert r.label_error == sum(other.error for other in found if other.label == r.label)
    nothing, _ = vector_codes.compress(table.limit(0))
    assert nothing.count() == 0


def test_hilbert_curve_goes_to_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3).astype(np.int64)
    steps = np.abs(np.diff((cells * 37)[vector_codes.hilbert_order(cells * 37)], axis=0)).sum(axis=1)
    assert np.mean(steps) < 37 * 1.5
