"""Languages, quality rules, addresses and personal data."""

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm.languages import LanguageModel, Scorer, held_out, identify_languages, learn_languages
from tidewater.llm.personal_data import find_personal_data, learn_secrets, redact
from tidewater.llm.quality_rules import chance_of_at_most, judge_quality
from tidewater.llm.url_filters import Rule, judge_addresses
from tidewater.tables import read_table


def test_languages_of_held_out_documents(spark, data_root, odd, empty, vocabulary):
    rows = read_table(spark, f"{data_root}/sf0.01", "documents").withColumn("test", held_out())
    model = learn_languages(rows.filter("not test"), vocabulary("piece_bpe_32k.model"), turns=1)
    found = identify_languages(rows.filter("test"), model)
    assert found.filter("lang = lang_pred").count() >= 0.98 * found.count()
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(odd, model).collect()}
    assert {got[i] for i in (3, 4, 5, 6)} == {("und", 0.0)} and 0 < got[7][1] <= 1
    assert identify_languages(empty, model).count() == 0
    nothing = learn_languages(odd, vocabulary("piece_bpe_32k.model"))
    assert {r.lang_pred for r in identify_languages(odd, nothing).collect()} == {"und"}


def test_every_segmentation_counts():
    """The probability of a run of letters is the sum over all ways to cut it into pieces."""
    pieces = {"a": (0.1, 0.3), "b": (0.2, 0.1), "ab": (0.3, 0.2), "aba": (0.05, 0.1), "abab": (0.0, 0.2), "ababababababab": (0.1, 0.01)}

    def total(run, language):
        return 1.0 if not run else sum(p[language] * total(run[len(piece):], language)
                                       for piece, p in pieces.items() if run.startswith(piece))

    runs = ["a", "ab", "abab", "bbaba", "ab" * 7, "ab" * 8 + "a"]
    found = np.exp(Scorer(LanguageModel(["x", "y"], pieces)).forward(runs))
    assert np.allclose(found, [[total(run, 0), total(run, 1)] for run in runs], rtol=1e-9)


def test_binomial_chance_is_exact(spark):
    from math import comb

    rows = spark.createDataFrame([(k, n) for n in (1, 40, 900) for k in (0, 1, 7) if k <= n], "k long, n long")
    for k, n, p in rows.select("k", "n", chance_of_at_most("k", "n", 0.01)).collect():
        assert abs(p - sum(comb(n, i) * 0.01**i * 0.99**(n - i) for i in range(k + 1))) < 1e-9


def test_certified_rules_reject_junk_and_keep_good(spark, odd, empty):
    # Made-up texts: every third one is full of symbols and labelled bad.
    base = spark.range(12000).select(
        F.col("id").alias("doc_id"), F.lit("en").alias("lang"),
        F.array_join(F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.concat(
            F.lit("w"), (F.col("id") * 61 + i).cast("string"), F.when(F.col("id") % 3 == 0, "***").otherwise(""))), " ").alias("text"))
    labels = base.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    kept = judge_quality(base, labels).groupBy((F.col("doc_id") % 3 == 0).alias("junk")).agg(F.avg(F.col("kept").cast("int")))
    assert dict(kept.collect()) == {True: 0.0, False: 1.0}
    assert judge_quality(odd, labels.limit(0)).count() == odd.count() and judge_quality(empty, labels).count() == 0


def test_addresses(spark):
    urls = ["HTTP://A.Example.NET/en/1?q", "http://x.org/fr", "http://x.org/fr/", "https://www.bad.com/p/#t", "http://bad.com/q",
            None, "", "no address", "http://net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("verdict", F.lit("old"))
    blocked = spark.createDataFrame([("http://bad.com/p",), (None,)], "url string")
    rules = [Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("org/fr/", "block")]
    got = {r.page_id: (r.rule, r.verdict) for r in judge_addresses(pages, rules, blocked).collect()}
    assert got == {0: ("example.net/en/", "allow"), 1: (None, "allow"), 2: ("org/fr/", "block"), 3: (None, "block"),
                   4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow")}
    assert judge_addresses(pages.limit(0), [], blocked.limit(0)).count() == 0


def test_personal_data(spark, odd, empty):
    # Made-up personal data and tokens.
    texts = ["write to a.b@mail.example.com, or +1 (555) 010-9999 now", "card 4111 1111 1111 1111 and 10.0.0.255 not 10.0.0.256",
             "é token = \"0a1b2c3d4e5f60718293a4b5c6d7e8f901234567\" end", "nothing here", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_personal_data(rows, learn_secrets(rows.union(rows).union(rows)))
    hidden = {r.doc_id: r.text for r in redact(found).collect()}
    assert hidden[0] == "write to [EMAIL], or [PHONE] now"
    assert hidden[1] == "card [CARD] and [IP] not 10.0.0.256"
    assert hidden[2] == 'é token = "[SECRET]" end' and hidden[3] == texts[3] and hidden[4] is None
    assert find_personal_data(odd, []).count() == odd.count() and find_personal_data(empty, learn_secrets(empty)).count() == 0
