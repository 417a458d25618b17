"""Runs against a search through all periods; all texts are made up for the tests."""

import hashlib
import random

from cadence.llm import periodic_runs


def plain_runs(s, shortest=6, times=4):
    found = []
    for period in range(1, len(s) // times + 1):
        start = 0
        while start + period < len(s):
            stop = start
            while stop + period < len(s) and s[stop] == s[stop + period]:
                stop += 1
            size = stop - start + period
            part = s[start:start + size]
            if size >= max(shortest, times * period) and not any(part[d:] == part[:-d] for d in range(1, period)):
                found.append((start, size, period))
            start = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def sequences(n, longest):
    rng = random.Random(6)
    for _ in range(n):
        part = [rng.randrange(3) for _ in range(rng.randrange(1, 7))]
        around = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randrange(longest))]
        cut = rng.randrange(len(around) + 1)
        yield around[:cut] + part * rng.randrange(8) + part[:rng.randrange(len(part) + 1)] + around[cut:]


def test_runs_equal_those_of_all_periods():
    for symbols in sequences(1500, 40):
        assert periodic_runs.runs_of(symbols) == plain_runs(symbols)
        assert periodic_runs.runs_of(symbols, 2, 2) == plain_runs(symbols, 2, 2)


def test_report_covers_whole_texts(spark):
    texts = [None, "", " \n ", "a", "a " * 6, "Ha ha ha ha ha ha ha", "x y\tx  y x y\nx y end", "la " * 5000]
    texts += [" ".join(f"é{w}" for w in s) for s in sequences(150, 30)]
    docs = spark.createDataFrame([(i, t, 5, "kept") for i, t in enumerate(texts)], "doc_id long, text string, start long, runs string")
    got = {r.doc_id: tuple(r)[1:] for r in periodic_runs.run_report(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        repeated = {w for start, size, period in runs for w in range(start + period, start + size)}
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        kept = " ".join(w for at, w in enumerate(words) if at not in repeated)
        most = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else (None,) * 3
        assert got[i] == (len(runs), *most, 1000 * most[1] // most[2] if runs else None,
                          hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())
