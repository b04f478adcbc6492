"""The latent space of the benchmark search is fitted on the whole corpus."""

import numpy as np

from tidewater.llm import decontamination as D


def test_every_document_takes_part_in_the_fit(spark, monkeypatch):
    # Texts made up for the test; more of them than a bounded fit would take.
    documents = spark.range(9000).selectExpr("id doc_id", "concat('river stone ', id) text")
    benchmark = spark.createDataFrame([(1, "Which river has a stone bridge? The old one")], "item_id long, text string")
    fitted, fit = [], D.latent_terms
    monkeypatch.setattr(D, "latent_terms", lambda docs, *rest: (fitted.append(docs.count()), fit(docs, *rest)))
    D.find_leaks(documents, benchmark).count()
    assert fitted == [9000]


def test_word_pairs_of_a_step():
    number, step = np.array([2, 0, 2, 1]), np.array([0, 0, 0, 4])
    pairs, times = D.word_pairs(number, step, 3)
    want = np.zeros((3, 3), int)
    for s in (0, 4):
        for a in number[step == s]:
            for b in number[step == s]:
                want[a, b] += 1
    got = np.zeros(9, int)
    got[pairs] = times
    assert (got.reshape(3, 3) == want).all()
