"""Near duplicates of the forest against a comparison of all pairs; all texts are made up for the tests."""

import random

from cadence.llm import lsh_forest


def plain_classes(texts, n=3, percent=85):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set()))
    root = list(range(len(texts)))
    for _ in texts:
        before = root.copy()
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    return {i: (len(s), r, i == r) for i, (s, r) in enumerate(zip(sets, root))}


def test_classes_equal_those_of_all_pairs(spark):
    rng = random.Random(4)

    def changed(text, n):
        words = text.split()
        for _ in range(n):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        return " ".join(words)

    base = [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.choice([1, 4, 9, 60, 200]))) for _ in range(40)]
    texts = [None, "", "  ", "A", "a", *base, *base[:5]]
    texts += [changed(t, rng.randrange(1, 8)) for t in base if len(t.split()) > 50 for _ in range(4)]
    texts += [changed(base[-1] + " " + " ".join(f"v{i}" for i in range(300)), rng.randrange(9)) for _ in range(150)]  # a crowded region
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, 0, "kept") for i, t in enumerate(texts)], "doc_id long, text string, node long, place string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in lsh_forest.near_duplicates(docs).collect()}
    assert got == plain_classes(texts)


def test_no_documents_have_no_classes(spark):
    assert lsh_forest.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
