"""Components of similar documents against brute force over made-up texts."""

import random
import re

import pytest

from tidewater.llm.jaccard_join import jaccard_components


def brute_force(texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    component = {i: i for i in texts}

    def top(i):
        while component[i] != i:
            i = component[i]
        return i

    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((top(a), top(b)))
                component[high] = low
    return {i: (len(sets[i]), top(i)) for i in texts}


@pytest.mark.parametrize("seed", range(3))
def test_components_match_brute_force(spark, seed):
    r = random.Random(seed)
    words = [f"{a}{b}" for a in "ABcdEé" for b in range(40)]
    texts = [[r.choice(words) for _ in range(r.choice([3, 9, 14, 40, 120]))] for _ in range(50)]
    for i in range(250):
        copy = list(r.choice(texts))
        for _ in range(r.choice([0, 0, 1, 1, 2, 4])):
            at = r.randrange(len(copy) or 1)
            copy[at:at + 1] = r.choice([[], ["changed"], ["new", "new"], copy[:1] * 2])
        texts.append(copy or ["one"])
    line = [r.choice(words) for _ in range(60)]  # a passage that many texts share
    texts += [line + [r.choice(words) for _ in range(r.randint(5, 40))] for _ in range(60)]
    texts = {i: r.choice([" ", "\n", "\t \r"]).join(t) for i, t in enumerate(texts)} | {900: None, 901: "", 902: " \x0b", 903: "É"}
    got = jaccard_components(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == brute_force(texts)


def test_odd_rows(odd, empty):
    got = jaccard_components(odd).collect()
    assert len(got) == odd.count() and {r.component_id for r in got if r.doc_id in (3, 4, 5)} == {3, 4, 5}
    assert jaccard_components(empty).count() == 0
