"""Passages in which a text repeats itself over and over, such as a phrase said ten times in a row.

A run is a stretch of words that equal those ``period`` places before them. Most text has none, so
only stretches made of word sequences that occur again in the same text are looked at. For such a
stretch a suffix automaton is built. Its words are then taken one after the other, and each marks
all that ends at it, the path from its state to the root, as last seen here. The path is kept as a
link-cut tree: reaching its end costs as many steps as it has parts last seen at different places,
few on average. A part seen ``d`` words ago that is at least ``d`` words long means that the last
``d`` words stand there twice; its length tells where the repetition began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm import hashes
from cadence.llm.batches import bounded
from cadence.session import ship_package

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def suffix_automaton(symbols: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links and longest lengths of all states, and the state of each prefix.

    State 1 is the empty sequence; 0 stands for no state.
    """
    steps: list[dict[int, int]] = [{}, {}]
    link, length, prefixes = [0, 0], [0, 0], []
    last = 1
    for symbol in symbols:
        new = len(link)
        steps.append({})
        length.append(length[last] + 1)
        link.append(1)
        at = last
        while at and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at:
            found = steps[at][symbol]
            if length[found] == length[at] + 1:
                link[new] = found
            else:
                copy = len(link)
                steps.append(steps[found].copy())
                length.append(length[at] + 1)
                link.append(link[found])
                link[found] = link[new] = copy
                while at and steps[at].get(symbol) == found:
                    steps[at][symbol] = copy
                    at = link[at]
        last = new
        prefixes.append(new)
    return link, length, prefixes


class LastSeen:
    """For every state the place where it was last seen, set for whole paths to the root at once.

    A link-cut tree: parts of paths with one place are splay trees ordered by depth, and only the
    top of each holds the place.
    """

    def __init__(self, parents: list[int]):
        self.parent = parents.copy()
        self.left, self.right = [0] * len(parents), [0] * len(parents)
        self.place = [-1] * len(parents)

    def _raise(self, x: int) -> None:
        """Make ``x`` the top of its splay tree."""
        parent, left, right, place = self.parent, self.left, self.right, self.place

        def rotate(x: int, p: int) -> None:
            g = parent[p]
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x
            if left[p] == x:
                inner = left[p] = right[x]
                right[x] = p
            else:
                inner = right[p] = left[x]
                left[x] = p
            if inner:
                parent[inner] = p
            parent[p], parent[x] = x, g

        while True:
            p = parent[x]
            if not p or (left[p] != x and right[p] != x):
                return
            g = parent[p]
            if not g or (left[g] != p and right[g] != p):
                place[x] = place[p]
                rotate(x, p)
                return
            if (left[g] == p) == (left[p] == x):
                place[x] = place[g]
                rotate(p, g)
            else:
                place[x] = place[g]
                rotate(x, p)
            rotate(x, parent[x])

    def mark(self, x: int, here: int) -> list[tuple[int, int]]:
        """Set the place of ``x`` and all above it to ``here``.

        Returns what they had, from the bottom up: each earlier place with the lowest state that had it.
        """
        parent, right, place = self.parent, self.right, self.place
        found, below = [], 0
        while x:
            self._raise(x)
            if place[x] >= 0:
                found.append((place[x], x))
            cut = right[x]
            if cut:
                place[cut] = place[x]
            right[x] = below
            below, x = x, parent[x]
        place[below] = here
        return found


def runs_of(symbols: list[int], shortest: int = 6, times: int = 4) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run, in order of start and period.

    A run has at least ``shortest`` symbols and ``times`` periods, two or more, and cannot be
    extended to either side.
    """
    link, length, prefixes = suffix_automaton(symbols)
    seen = LastSeen(link)
    found = []
    for end, state in enumerate(prefixes):
        for earlier, common in seen.mark(state, end):
            period = end - earlier
            size = length[common] + period
            if (size >= times * period and size >= shortest
                    and (end + 1 == len(symbols) or symbols[end + 1] != symbols[earlier + 1])):
                found.append((end + 1 - size, size, period))
    found.sort(key=lambda r: (r[0], r[2]))
    return found


def repetitive_stretches(words: np.ndarray, firsts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretches that consist of ``k``-word sequences found again in the same text."""
    grams = hashes.runs(words, k)
    text = np.searchsorted(firsts, np.arange(len(grams)), side="right")
    inside = np.flatnonzero(np.arange(len(grams)) + k <= firsts[text])
    names = hashes.mix(grams[inside] + text[inside].astype(np.uint64) * np.uint64(hashes.BASE))
    order = np.argsort(names, kind="stable")
    same = names[order][1:] == names[order][:-1]
    places = inside[order[np.r_[False, same] | np.r_[same, False]]] if len(names) else inside
    size = len(words) + 1
    covered = np.cumsum(np.bincount(places, minlength=size) - np.bincount(places + k, minlength=size))[:-1] > 0
    before, after = np.r_[False, covered[:-1]], np.r_[covered[1:], False]
    edges = firsts[(firsts > 0) & (firsts < len(words))]
    before[edges] = False
    after[edges - 1] = False
    return np.flatnonzero(covered & ~before), np.flatnonzero(covered & ~after) + 1


def collapse_runs(documents: DataFrame, shortest: int = 6, times: int = 4) -> DataFrame:
    """Per document: doc_id, runs (start, length and period in words) and the collapsed text.

    Words are what stands between ASCII white space. The collapsed text has, joined by one space, all
    words but those that a run repeats, that is all of a run after its first period. Null and blank
    texts have no runs and an empty collapsed text; repeated rows give repeated results. Memory
    grows with the longest repetitive stretch, by some 500 bytes for each of its words.
    """
    ship_package(documents.sparkSession)
    k = min(max(shortest, times * period) - period for period in range(1, shortest + 1))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, limit=2 << 20):
            raw, offsets = hashes.text_bytes(batch.column("text"))
            _, _, words, firsts = hashes.words(raw, offsets)
            runs: list[list[tuple[int, int, int]]] = [[] for _ in range(batch.num_rows)]
            for start, stop in zip(*repetitive_stretches(words, firsts, k)):
                text = int(np.searchsorted(firsts, start, side="right")) - 1
                numbers = np.unique(words[start:stop], return_inverse=True)[1].tolist()
                shift = int(start - firsts[text])
                runs[text] += [(a + shift, size, period) for a, size, period in runs_of(numbers, shortest, times)]
            texts = []
            for text, found in zip(batch.column("text").to_pylist(), runs):
                kept = (text or b"").split()
                if found:
                    keep = np.ones(len(kept), bool)
                    for start, size, period in found:
                        keep[start + period:start + size] = False
                    kept = [kept[i] for i in np.flatnonzero(keep).tolist()]
                texts.append(b" ".join(kept))
            named = [[{"start": a, "length": n, "period": p} for a, n, p in found] for found in runs]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array(named, pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(collapse, f"doc_id long, runs {RUNS}, collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: number of runs, the one with most periods, and digests of runs and collapsed text.

    Of runs with equally many periods the one that starts first counts, then the one with the
    shortest period; its columns are null where there is none.
    """
    most = F.expr(f"""aggregate(runs, cast(null as {RUNS[6:-1]}), (most, r) ->
                      if(most is null or r.length * most.period > most.length * r.period, r, most))""")
    listed = F.expr("concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')))")
    return (collapse_runs(documents).withColumn("most", most)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
