"""Set phrases against a plain count; all texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from cadence.llm import phrases

ODD = [None, "", " \t \n", "One", "a.b,c d", "New  York\tCity New York", "é É x"]


def plain_phrases(rows, longest=3, least=10, top=2000):
    """What ``set_phrases`` promises, counted phrase by phrase."""
    texts = defaultdict(list)
    for lang, text in rows:
        texts[lang or "und"].append(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    out = []
    for lang, found in texts.items():
        count, n = Counter(), 0
        for text in found:
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                count.update(tuple(words[i:i + m]) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
        frequent = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        around = Counter()
        for p, a in frequent.items():
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    around[p[i:i + m]] = max(around[p[i:i + m]], a)
        ranked = []
        for p, a in frequent.items():
            if 100 * around[p] < 50 * a:
                score, _, l, r = min((1000000 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                     for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def made_up_rows():
    rng = random.Random(3)
    common = [f"w{i}" for i in range(30)]
    fixed = [["new", "york"], ["New", "York", "City"], ["in", "spite", "of"], ["x", "x", "x", "x"]]
    rows = [(lang, text) for text in ODD for lang in ("en", None)]
    for i in range(400):
        parts = [w for _ in range(rng.randrange(12)) for w in (rng.choice(fixed) if rng.random() < .3 else [rng.choice(common)])]
        rows.append((rng.choice(["en", "en", "fr", None]), "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n"]) for w in parts)))
    return rows


def test_phrases_equal_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "kept") for r in rows], "lang string, text string, n long, phrase string")
    assert sorted(map(tuple, phrases.set_phrases(docs).collect())) == plain_phrases(rows)
    assert sorted(map(tuple, phrases.set_phrases(docs, longest=4, least=3, top=7).collect())) == plain_phrases(rows, 4, 3, 7)


def test_no_documents_have_no_phrases(spark):
    assert phrases.set_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_tiles_and_sorted_pairs_count_alike():
    rng = np.random.default_rng(1)
    left, right = rng.integers(-1, 300, 60_000), rng.integers(-1, 300, 60_000)
    left[:30_000] %= 40  # enough pairs for a tile to be counted by address
    right[:30_000] %= 40
    names = ((left + 1) * 1000 + right + 1).astype(np.uint64)
    names[(left < 0) | (right < 0)] += np.uint64(10**7)
    at, counts = phrases.tally(names, left, right)
    assert dict(zip(names[at].tolist(), counts.tolist())) == Counter(names.tolist())
    assert len(at) == len(set(names.tolist()))
