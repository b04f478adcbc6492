"""Quality rules whose cutoffs are certified not to reject many good documents.

For every stratum and measure, each cutoff of a fixed grid is tested on labelled
documents: how many good ones would it reject? An exact binomial bound, corrected for
the number of tests, must show that the true share is below the allowed one. Of the
cutoffs that pass, the one that rejects the most bad documents for its good ones is used.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Measures in percent, and the cutoffs above which a document may be rejected.
MEASURES = {
    "symbol_share": "100D * n_symbols / word_chars",
    "repeat_share": "100D * n_repeat_words / n_words",
    "line_share": "100D * n_dup_lines / n_lines",
}
CUTOFFS = (2, 5, 10, 15, 20, 30, 40, 60, 80)
FALSE_REJECTION = 0.03
ERROR = 0.05


def with_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts the rules are made of; a null text counts as empty.

    Positions of equal three-word windows come from one sort of numbers that hold part of
    the window's hash and its position; neighbours are compared by their whole hash.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    blank = F.translate(body, SPACES, "")
    lines = F.filter(F.split(body, "\n"), lambda x: F.translate(x, SPACES, "") != "")
    return (
        documents
        .withColumns({"_words": F.filter(F.split(body, r"[\x20\x09-\x0D]+"), lambda w: w != ""), "_lines": lines,
                      "word_chars": F.length(blank).cast("long"),
                      "n_symbols": (F.length(blank) - F.length(F.translate(blank, SYMBOLS, ""))).cast("long")})
        .withColumns({"n_words": F.size("_words").cast("long"), "n_lines": F.size("_lines").cast("long"),
                      "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                      "_windows": F.expr("""if(size(_words) < 3, array(), transform(sequence(0, size(_words) - 3),
                          i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])))""")})
        .withColumn("_sorted", F.expr("sort_array(transform(_windows, (h, i) -> (h & -16777216L) | i))"))
        .withColumn("_twice", F.expr("""sort_array(array_distinct(flatten(filter(transform(_sorted, (x, k) ->
            if(k > 0 and (x & -16777216L) = (_sorted[k - 1] & -16777216L)
                 and _windows[int(x & 16777215L)] = _windows[int(_sorted[k - 1] & 16777215L)],
               array(x & 16777215L, _sorted[k - 1] & 16777215L), null)), x -> x is not null))))"""))
        .withColumn("n_repeat_words", F.expr("""aggregate(transform(_twice, (p, k) ->
            if(k + 1 < size(_twice), least(3L, _twice[k + 1] - p), 3L)), 0L, (a, b) -> a + b)"""))
        .drop("_words", "_lines", "_windows", "_sorted", "_twice"))


def chance_of_at_most(k: str, n: str, share: float) -> Column:
    """The exact binomial chance of ``k`` or fewer among ``n`` at a true ``share``, term by term."""
    odds, none = math.log(share / (1 - share)), math.log(1 - share)
    return F.expr(f"""aggregate(if({k} = 0, array(), sequence(1L, {k})),
        named_struct('term', {n} * {none}D, 'total', exp({n} * {none}D)),
        (s, i) -> named_struct('term', s.term + ln(double({n} - i + 1) / i) + {odds}D,
                               'total', s.total + exp(s.term + ln(double({n} - i + 1) / i) + {odds}D)),
        s -> s.total)""")


def certified_cutoffs(labelled: DataFrame) -> DataFrame:
    """For every ``stratum`` its certified cutoffs, by measure.

    ``labelled`` has the measures, ``stratum`` and the boolean ``good``; a null there is no
    label. The allowed share is divided among the measures, and the error among all tests.
    Measures that no cutoff passes, or that reject no more bad than good, have none.
    """
    tests = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(c).alias("cutoff"), F.coalesce(F.col(m) > c, F.lit(False)).alias("cut"))
        for m in MEASURES for c in CUTOFFS]))
    counted = materialize(
        labelled.filter("good is not null").select("stratum", "good", tests.alias("t"))
        .groupBy("stratum", "t.measure", "t.cutoff")
        .agg(F.count_if("good").alias("n"), F.count_if(F.expr("good and t.cut")).alias("k"),
             F.count_if(F.expr("not good and t.cut")).alias("bad")))
    share = FALSE_REJECTION / len(MEASURES)
    proved = counted.filter(F.col("k") <= F.col("n") * share).filter(
        chance_of_at_most("k", "n", share) <= ERROR / max(1, counted.count()))
    best = proved.filter("bad > k").groupBy("stratum", "measure").agg(
        F.max_by("cutoff", F.struct(F.col("bad") - F.col("k"), "cutoff")).alias("cutoff"))
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("cutoffs"))


def judge_quality(documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Per document its counts, ``base_failed`` and ``kept``.

    The base rules reject texts under 50 words or mostly made of repeated three-word
    windows. The certified cutoffs of the document's stratum may reject more. Documents
    without a label, and strata with too few labels, are judged by what is proved: often
    only the base rules. A null stratum is a stratum of its own. Of several labels of one
    document the worst counts; labels of no document are ignored.
    """
    measures = {name: F.expr(f"{top} / nullif({below}, 0)") for name, (top, below) in
                ((name, rule.split(" / ")) for name, rule in MEASURES.items())}
    counted = materialize(with_counts(documents.select("doc_id", "text", F.coalesce(stratum, F.lit("")).alias("stratum")))
                          .drop("text").withColumns(measures))
    good = labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    cutoffs = certified_cutoffs(counted.join(good, "doc_id"))
    base = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    cut = [F.coalesce(F.col(m) > F.col("cutoffs")[m], F.lit(False)) for m in MEASURES]
    return counted.join(cutoffs, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"),
        (~base & ~reduce(Column.__or__, cut)).alias("kept"))
