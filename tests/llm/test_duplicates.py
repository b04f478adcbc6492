"""Passages and near duplicates against brute force on small rows."""

import random

from tidewater.llm.decontamination import common_subsequence, find_leaks
from tidewater.llm.near_duplicates import near_duplicate_classes
from tidewater.llm.substring_dedup import drop_repeated_passages


def made_up_documents():
    """Random words, with copies, near copies and shared passages."""
    r = random.Random(5)
    words = [f"{a}{b}" for a in "abcdefghij" for b in range(90)]
    texts = [[r.choice(words) for _ in range(r.randint(30, 200))] for _ in range(60)]
    for i in range(40):
        copy = list(r.choice(texts))
        for _ in range(r.choice([0, 0, 1, 2, 6])):
            copy[r.randrange(len(copy))] = "changed"
        texts.append(copy)
    for i in range(20):
        texts.append(texts[i][:25] + ["own"] * 30 + texts[i + 1][-22:] + texts[i][:25])
    return {i: " ".join(t) for i, t in enumerate(texts)}


def test_passages_are_removed_like_by_brute_force(spark):
    texts, seen, want = made_up_documents(), set(), {}
    for i, text in texts.items():
        words = text.split()
        cut = [False] * len(words)
        for at in range(len(words) - 19):
            block = tuple(words[at:at + 20])
            if block in seen:
                cut[at:at + 20] = [True] * 20
            seen.add(block)
        want[i] = " ".join(w for w, c in zip(words, cut) if not c)
    got = drop_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)).collect()
    assert {r.doc_id: r.kept_text for r in got} == want
    for r in got:
        words = texts[r.doc_id].split()
        for f in r.factors:
            assert (f.source, f.source_start) < (r.doc_id, f.start)
            assert words[f.start:f.end] == texts[f.source].split()[f.source_start:f.source_start + f.end - f.start]
    assert max(f.end - f.start for r in got for f in r.factors) > 100


def test_odd_rows_pass_the_dedup_operators(odd, empty):
    passages = drop_repeated_passages(odd).collect()
    assert len(passages) == odd.count()
    assert all(r.n_removed == sum(f.end - f.start for f in r.factors) for r in passages)
    assert next(r for r in passages if r.doc_id is None and r.n_words == 75).n_removed == 75
    classes = near_duplicate_classes(odd).collect()
    assert len(classes) == odd.count() and {r.class_id for r in classes if r.doc_id in (3, 4, 5)} == {3, 4, 5}
    assert drop_repeated_passages(empty).count() == 0 and near_duplicate_classes(empty).count() == 0


def test_classes_are_connected_by_real_links(spark):
    texts = made_up_documents()
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in texts.items())}
    want = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if want[a] < want[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    want[b] = want[a]
        if all(want[want[i]] == want[i] for i in want):
            break
    got = near_duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert dict(got.collect()) == want


def test_close_texts_inside_a_large_bucket_are_linked(spark):
    r = random.Random(2)
    words = [f"{a}{b}" for a in "abcdefghij" for b in range(900)]
    shared, texts = r.sample(words, 174), {}
    for i in range(0, 2000, 2):
        texts[i] = shared + r.sample(words, 26)
        if i % 100 == 0:
            texts[i + 1] = texts[i][:-16] + r.sample(words, 16)
    want = {i: i - 1 if i % 2 else i for i in texts}
    rows = [(i, " ".join(t)) for i, t in texts.items()]
    assert dict(near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()) == want


def test_leaks_are_found_word_for_word_and_reworded(spark, odd, empty):
    texts = made_up_documents()
    items = [(i, " ".join(texts[i].split()[:30]).capitalize() + ".") for i in range(5)] + [(9, None), (10, "?!")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    reworded = texts[3].split()[:30]
    reworded[4:20:3] = ["instead"] * 6
    rows = [(100, "clean words " * 40), (101, "before it " * 20 + items[2][1].upper() + " after it" * 9),
            (102, " ".join(reworded)), (103, texts[50])]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} >= {(101, 2)} and not {100, 103} & {r.doc_id for r in found}
    assert find_leaks(odd, benchmark).count() == 0 == find_leaks(empty, benchmark).count()
    assert find_leaks(odd, benchmark.limit(0)).count() == 0


def test_a_leak_in_a_third_of_all_documents_is_found(spark):
    r = random.Random(3)
    words = [f"{a}{b}" for a in "abcdefghij" for b in range(300)]
    common = [f"of{i}" for i in range(12)]
    spread, plain = r.sample(words, 30), [r.choice(common) for _ in range(24)]
    reworded = [w if i % 5 < 3 or i > 23 else "other" for i, w in enumerate(spread)]
    rows, want = [], set()
    for i in range(600):
        text = [r.choice(common if r.random() < 0.3 else words) for _ in range(150)]
        at = r.randrange(150)
        if i % 3 == 0:
            text[at:at] = spread if i % 2 else reworded
            want.add((i, 1))
        if i % 50 == 1:
            text[at:at] = plain
            want.add((i, 2))
        rows.append((i, " ".join(text)))
    items = [(1, " ".join(spread[:24]) + "? " + " ".join(spread[24:])), (2, " ".join(plain))]
    items += [(i, " ".join(r.sample(words, 30))) for i in range(3, 40)]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string"))
    assert {(f.doc_id, f.item_id) for f in found.collect()} == want


def test_long_items_are_found_whole_and_half_reworded(spark):
    r = random.Random(4)
    words = [f"{a}{b}" for a in "abcdefghij" for b in range(900)]
    item = r.sample(words, 400)
    half = [w if i % 2 or i > 380 else "other" for i, w in enumerate(item)]
    rows = [(i, " ".join(r.choice(words) for _ in range(700))) for i in range(30)]
    rows += [(100, rows[0][1] + " " + " ".join(item)), (101, " ".join(half) + " " + rows[1][1])]
    benchmark = [(1, " ".join(item[:390]) + "? " + " ".join(item[390:]))]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                       spark.createDataFrame(benchmark, "item_id long, text string"))
    assert {f.doc_id for f in found.collect()} == {100, 101}


def test_common_subsequence_is_the_textbook_one():
    r = random.Random(1)
    for _ in range(200):
        a, b = ([r.randrange(5) for _ in range(r.randint(1, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert common_subsequence(a, b) == table[-1][-1]
