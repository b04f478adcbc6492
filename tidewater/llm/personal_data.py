"""Personal data in texts: fixed patterns, and secrets found by weak supervision.

Mail addresses, IP addresses, card and phone numbers follow fixed patterns and checks.
Keys, tokens and account numbers have no fixed form. For these, long strings with
digits are candidates, and several labelers vote on each: its shape, a gazetteer of
words that introduce secrets, and the marks around it. Expectation-maximisation
estimates from the votes of the whole corpus how reliable each labeler is. Its verdicts
then train the final classifier, which looks only at features of the string itself and
its surroundings. Votes and features have a few values each, so what is fitted is a
table of bounded size; texts are only touched by SQL functions.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
#: Strings of 12 characters or more, with what stands before them on the line.
CANDIDATE = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+"
BEFORE = 24
#: Words that introduce a secret.
GAZETTEER = ("token", "secret", "password", "passwd", "key", "credential", "account", "iban", "ssn", "passport")
LABELERS = ("shape", "gazetteer", "marks")
FEATURES = ("length", "letters", "quoted", "assigned")
TURNS = 30


def matches(text: str, pattern: str) -> Column:
    """All matches of a pattern in column ``text`` from left to right: ``start``, ``end``, ``found``.

    Spark gives the matches and the pieces between them; their lengths add up to places.
    """
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return F.expr(f"""aggregate(
        zip_with(regexp_extract_all({text}, '{quoted}', 0), split({text}, '{quoted}', -1), (m, gap) -> struct(m, gap)),
        named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,end:int,found:string>>)),
        (s, x) -> if(x.m is null, s, named_struct('at', s.at + length(x.gap) + length(x.m), 'spans',
            concat(s.spans, array(named_struct('start', s.at + length(x.gap), 'end', s.at + length(x.gap) + length(x.m),
                                               'found', x.m))))),
        s -> s.spans)""")


def digits(found: str) -> str:
    return f"regexp_replace({found}, '[^0-9]', '')"


LUHN = f"""aggregate(transform(split(reverse({digits('m.found')}), ''), (c, i) ->
    if(i % 2 = 1, int(c) * 2 - if(int(c) > 4, 9, 0), int(c))), 0, (a, b) -> a + b) % 10 = 0"""
#: Per kind: a cheap sign that a text may have one, the pattern, and what a match must pass.
FIXED = {
    "email": ("contains(_body, '@')", MAIL, "true"),
    "ip": (r"_body rlike '[0-9]\\.[0-9]'", ADDRESS,
           r"forall(split(m.found, '\\.'), p -> length(ltrim('0', p)) <= 3 and int(concat('0', right(p, 3))) <= 255)"),
    "card": (r"_body rlike '[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]'", CARD,
             f"length({digits('m.found')}) between 16 and 19 and {LUHN}"),
    "phone": (r"_body rlike '\\+[0-9]'", PHONE, f"length({digits('m.found')}) between 8 and 15"),
}


def fixed_spans() -> dict[str, Column]:
    """One array of spans for each kind with a fixed pattern, from column ``_body``."""
    none = F.expr("cast(array() as array<struct<start:int,end:int,found:string>>)")
    return {f"_{kind}": F.when(F.expr(sign), matches("_body", pattern)).otherwise(none)
            for kind, (sign, pattern, _) in FIXED.items()}


def candidates() -> Column:
    """Candidate secrets with the votes of the labelers (1 yes, 0 no, -1 abstains) and their features."""
    words = "|".join(GAZETTEER)
    spans = f"""transform(_strings, m -> named_struct('start', m.start, 'end', m.end, 'found', m.found,
        'before', lower(substring(_body, greatest(1, m.start + 1 - {BEFORE}), least(m.start, {BEFORE}))),
        'after', substring(_body, m.end + 1, 1)))"""
    return F.expr(f"""transform({spans}, c -> named_struct('start', c.start, 'end', c.end,
        'shape', case when length(c.found) >= 20 and c.found rlike '[0-9].*[A-Za-z].*[0-9]' then 1
                      when length(c.found) < 16 then 0 else -1 end,
        'gazetteer', if(c.before rlike '({words})[^a-z]*$', 1, -1),
        'marks', case when c.before rlike '[=:] ?[^a-z0-9 ]?$' then 1 when c.before rlike '[a-z.,] $' then 0 else -1 end,
        'length', least(int(length(c.found) / 8), 8), 'letters', int(c.found rlike '[A-Za-z]'),
        'quoted', int(c.after rlike '[^A-Za-z0-9 .,]' and c.before rlike '[^a-z0-9 .,]$'),
        'assigned', int(c.before rlike '[=:]')))""")


def with_spans(documents: DataFrame, text: str) -> DataFrame:
    """Add the checked spans of the fixed kinds and the candidate secrets outside them."""
    found = documents.withColumn("_body", F.coalesce(F.col(text), F.lit(""))).withColumns(fixed_spans())
    found = found.withColumns({f"_{kind}": F.expr(f"filter(_{kind}, m -> {check})") for kind, (_, _, check) in FIXED.items()})
    strings = F.when(F.col("_body").rlike("[0-9]"), matches("_body", CANDIDATE)).otherwise(
        F.expr("cast(array() as array<struct<start:int,end:int,found:string>>)"))
    found = found.withColumn("_fixed", F.concat(*[f"_{kind}" for kind in KINDS])).withColumn("_strings", strings)
    free = F.expr("filter(_strings, m -> not exists(_fixed, f -> f.start < m.end and m.start < f.end))")
    return found.withColumn("_strings", free).withColumn("_candidates", candidates())


def estimate_reliability(votes: Counter) -> dict[tuple, float]:
    """For every pattern of votes, the chance that it marks a secret, by expectation-maximisation.

    Labelers err independently, each at its own rates for secrets and for other strings.
    """
    given = [v for v in votes if any(x >= 0 for x in v)]
    chance = {v: (1 + sum(x == 1 for x in v)) / (2 + sum(x >= 0 for x in v)) for v in votes}
    for _ in range(TURNS):
        says: dict[tuple[int, bool], list[float]] = defaultdict(lambda: [0.0, 0.0])
        for v in given:
            for i, x in enumerate(v):
                if x >= 0:
                    says[i, True][x] += votes[v] * chance[v]
                    says[i, False][x] += votes[v] * (1 - chance[v])
        whole = sum(votes.values())
        prior = (1 + sum(votes[v] * chance[v] for v in votes)) / (2 + whole)
        for v in given:
            odds = math.log(prior / (1 - prior))
            for i, x in enumerate(v):
                if x >= 0:
                    # One vote of each kind for a start, and more right than wrong ones.
                    yes, no = says[i, True], says[i, False]
                    odds += math.log((yes[x] + 1 + x) / (sum(yes) + 3)) - math.log((no[x] + 2 - x) / (sum(no) + 3))
            chance[v] = 1 / (1 + math.exp(-max(-500, min(500, odds))))
    return chance


def train_classifier(seen: dict[tuple[tuple, tuple], int]) -> list[tuple]:
    """The feature values that mark a secret: naive Bayes taught by the estimated labels."""
    votes: Counter = Counter()
    for (vote, _), n in seen.items():
        votes[vote] += n
    chance = estimate_reliability(votes)
    total = [1.0, 1.0]
    held: dict[tuple, list[float]] = defaultdict(lambda: [0.5, 0.5])
    for (vote, features), n in seen.items():
        for label, part in ((1, chance[vote]), (0, 1 - chance[vote])):
            total[label] += n * part
            for item in enumerate(features):
                held[item][label] += n * part
    def odds(features: tuple) -> float:
        return math.log(total[1] / total[0]) + sum(
            math.log(held[i][1] / total[1]) - math.log(held[i][0] / total[0]) for i in enumerate(features))
    return sorted({features for _, features in seen if odds(features) > 0})


def learn_secrets(documents: DataFrame, text: str = "text") -> list[tuple]:
    """Fit the classifier on all candidates of a corpus; what is collected has at most 5,184 rows."""
    columns = [*LABELERS, *FEATURES]
    counted = (with_spans(documents.select(text), text).select(F.explode("_candidates").alias("c"))
               .groupBy(*[F.col(f"c.{c}").alias(c) for c in columns]).count())
    split = len(LABELERS)
    return train_classifier({(tuple(r[:split]), tuple(r[split:-1])): r[-1] for r in counted.collect()})


def find_personal_data(documents: DataFrame, secrets: list[tuple], text: str = "text") -> DataFrame:
    """Add ``spans``: ``kind``, ``start`` and ``end`` (code points, end exclusive), by kind and then start.

    ``secrets`` comes from :func:`learn_secrets`. Null and empty texts have no spans. A
    column already called ``spans`` is replaced; the others are kept.
    """
    accepted = ", ".join(f"'{' '.join(map(str, f))}'" for f in secrets) or "''"
    features = ", ".join(f"c.{f}" for f in FEATURES)
    found = with_spans(documents.drop("spans"), text).withColumn(
        f"_{SECRET}", F.expr(f"filter(_candidates, c -> concat_ws(' ', {features}) in ({accepted}))"))
    spans = F.concat(*[F.expr(f"transform(_{k}, m -> named_struct('kind', '{k}', 'start', m.start, 'end', m.end))")
                       for k in (*KINDS, SECRET)])
    return found.select(*[c for c in documents.columns if c != "spans"], spans.alias("spans"))


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span by its kind in brackets; overlapping spans are replaced as one by the first."""
    body = f"""aggregate(array_sort(transform(spans, s -> named_struct('start', s.start, 'end', s.end, 'kind', s.kind))),
        named_struct('at', 0, 'done', ''),
        (a, s) -> if(s.start >= a.at,
            named_struct('at', s.end, 'done', concat(a.done, substring({text}, a.at + 1, s.start - a.at), '[', upper(s.kind), ']')),
            named_struct('at', greatest(a.at, s.end), 'done', a.done)),
        a -> concat(a.done, substring({text}, a.at + 1)))"""
    return found.withColumn(text, F.when(F.size("spans") > 0, F.expr(body)).otherwise(F.col(text))).drop("spans")


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document the number of spans of each fixed kind, their checksum, and all spans as text."""
    found = find_personal_data(documents.select("doc_id", "text"), learn_secrets(documents))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS]
    base = F.expr(listed.format(f"filter(spans, s -> s.kind != '{SECRET}')"))
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"),
                        F.expr(listed.format("spans")).alias("spans"))
