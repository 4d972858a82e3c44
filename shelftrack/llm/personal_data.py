"""Personal data in texts: fixed formats, and a classifier for everything near them.

E-mail and IP addresses, card numbers and international phone numbers of a valid form
are always reported.  Looser candidates (disguised addresses, long groups of digits)
are judged by three labelers, each of which may say yes, no or nothing: one looks at
the format, one for telling words just before, one at what else stands close by.
Expectation-maximisation over all candidates estimates how reliable each labeler is,
and a logistic classifier trained on the resulting probabilities decides.

The texts are read with SQL functions only.  What reaches the driver are counts of
the labelers' votes, whose number of combinations is fixed.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelftrack.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Each pattern starts at the beginning of a run of characters or where the last match
# ended (\G), so a long run without a match is read once.  Possessive quantifiers (++)
# change no match: what follows them can't begin with what they take.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Texts that lack this can't hold a match.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){13}", "phone": r"\+[0-9]"}

CANDIDATE = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9-]++"
             r"(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++"
             r"|(?<![A-Za-z0-9])[+(]?+[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+(?![A-Za-z0-9])")
CANDIDATE_HINT = r"@|[(\[]at[)\]]|[0-9](?:[\x20().-]{0,2}[0-9]){6}"

#: Words before personal data, and words before other numbers, in four languages.
CONTACT_WORDS = ("call|cell|contact|email|fax|mail|mobile|phone|reach|tel|telephone|anruf|handy|kontakt|telefon"
                 "|appeler|courriel|joindre|portable|contacto|correo|llamar|telefono")
OTHER_WORDS = ("build|code|copyright|id|isbn|issn|item|model|number|order|page|part|price|release|section|serial"
               "|total|version|artikel|nummer|preis|seite|numero|prix|articulo|precio")

VOTES = ("format_vote", "word_vote", "context_vote")
FEATURES = [f"{v}_{s}" for v in VOTES for s in ("yes", "no")] + ["has_at", "long"]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """The checksum of card numbers: from the right, every second digit counts double."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, -at, F.lit(1)).cast("int")
        double = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(at % 2 == 0, double).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"),
    "card": lambda m: F.length(_digits(m)).between(14, 19) & _passes_luhn(_digits(m)),
    "phone": lambda m: F.length(_digits(m)).between(10, 15),
}


def match_spans(text: Column, pattern: str, hint: str) -> Column:
    """Matches of ``pattern`` as structs of ``start``, ``end`` (code points, end exclusive),
    ``match``, and the text ``before`` and ``after``, up to the neighbouring matches."""
    gaps = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.expr("named_struct('at', 0, 'before', '', 'match', '', 'spans', cast(array() as "
                   "array<struct<start:int,end:int,match:string,before:string,after:string>>))")

    def step(state: Column, pair: Column) -> Column:
        # Each gap closes the match before it.
        gap, match = pair["gap"], pair["match"]
        size = F.length(state["match"])
        closed = F.struct((state["at"] - size).alias("start"), state["at"].alias("end"),
                          state["match"].alias("match"), state["before"].alias("before"), gap.alias("after"))
        return F.struct((state["at"] + F.length(gap) + F.coalesce(F.length(match), F.lit(0))).alias("at"),
                        gap.alias("before"), F.coalesce(match, F.lit("")).alias("match"),
                        F.when(size > 0, F.array_append(state["spans"], closed))
                        .otherwise(state["spans"]).alias("spans"))

    pairs = F.zip_with(gaps, matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    return F.when(text.rlike(hint), F.aggregate(pairs, empty, step)["spans"]).otherwise(
        F.expr("cast(array() as array<struct<start:int,end:int,match:string,before:string,after:string>>)"))


def _spans_of_kind(kind: str) -> Column:
    found = F.filter(match_spans(F.col("text"), PATTERNS[kind], HINTS[kind]), lambda s: VALID[kind](s["match"]))
    return F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes & ~no, 1).when(no & ~yes, -1).otherwise(0)


def _judged_candidates(base: Column) -> Column:
    """Candidates with the three votes, the classifier's other features, and whether they are new."""
    def judge(s: Column) -> Column:
        match, before, after = s["match"], F.lower(F.right(s["before"], F.lit(40))), F.left(s["after"], F.lit(40))
        n = F.length(_digits(match))
        has_at = match.rlike(r"@|[(\[]at[)\]]")
        grouped = match.rlike(r"^\+|^\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}$")
        format_vote = _vote(has_at | (grouped & n.between(9, 15)) | (n.between(14, 19) & _passes_luhn(_digits(match))),
                            ~has_at & match.rlike(r"^(?:[0-9]+|[0-9]{4}[.-][0-9]{2}[.-][0-9]{2}.*)$")
                            & ~(n.between(14, 19) & _passes_luhn(_digits(match))))
        word_vote = _vote(before.rlike(rf"\b(?:{CONTACT_WORDS})\b\W*(?:\w+\W+)?$"),
                          before.rlike(rf"\b(?:{OTHER_WORDS})\b\W*(?:\w+\W+)?$"))
        context_vote = _vote(F.exists(base, lambda b: ((b["start"] < s["start"]) & (b["end"] > s["start"] - 60))
                                      | ((b["end"] > s["end"]) & (b["start"] < s["end"] + 60))),
                             before.rlike(r"[$€£#=/_-]\s?$") | after.rlike(r"^\s?(?:[%€$£/_=]|[a-z]{1,2}\b)"))
        known = F.exists(base, lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"]))
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), (~known).alias("new"),
                        format_vote.alias("format_vote"), word_vote.alias("word_vote"),
                        context_vote.alias("context_vote"), has_at.cast("int").alias("has_at"),
                        (n > 15).cast("int").alias("long"))
    return F.transform(match_spans(F.col("text"), CANDIDATE, CANDIDATE_HINT), judge)


def detect(documents: DataFrame) -> DataFrame:
    """``documents`` with ``base_spans``, an array of ``(start, kind, end)`` in order, and the
    judged ``candidates``.  A null text counts as empty."""
    spans = documents.withColumn("text", F.coalesce("text", F.lit("")))
    spans = spans.withColumn("base_spans", F.array_sort(F.concat(*map(_spans_of_kind, KINDS))))
    return spans.withColumn("candidates", _judged_candidates(F.col("base_spans")))


def estimate_reliability(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 60
                         ) -> Callable[[tuple[int, ...]], float]:
    """Expectation-maximisation over counted votes; returns the probability for given votes.

    Each labeler says yes, no or nothing with its own chances for personal and for
    other spans.  They start as somewhat reliable, and keep that as a few imagined votes.
    """
    start = {1: (0.5, 0.1, 0.4), 0: (0.1, 0.5, 0.4)}  # chances of yes, no, nothing
    slot = {1: 0, -1: 1, 0: 2}
    size = len(patterns[0][0]) if patterns else len(VOTES)
    chances = {c: [list(start[c]) for _ in range(size)] for c in (0, 1)}
    share = 0.5

    def posterior(votes: tuple[int, ...]) -> float:
        yes = share * math.prod(chances[1][k][slot[v]] for k, v in enumerate(votes))
        no = (1 - share) * math.prod(chances[0][k][slot[v]] for k, v in enumerate(votes))
        return yes / (yes + no)

    for _ in range(rounds):
        held = [(votes, n, posterior(votes)) for votes, n in patterns]
        total = sum(n for _, n, _ in held)
        share = (5 + sum(n * p for _, n, p in held)) / (10 + total)
        for c in (0, 1):
            for k in range(size):
                sums = [10 * x for x in start[c]]
                for votes, n, p in held:
                    sums[slot[votes[k]]] += n * (p if c else 1 - p)
                chances[c][k] = [x / sum(sums) for x in sums]
    return posterior


def _features(votes: tuple[int, ...], extra: tuple[int, ...]) -> list[float]:
    return [float(v == side) for v in votes for side in (1, -1)] + [float(x) for x in extra]


def fit_classifier(documents: DataFrame, steps: int = 400) -> list[float]:
    """Weights of :data:`FEATURES` and a constant, learned from all candidates' votes."""
    extra = ["has_at", "long"]
    rows = (documents.select(F.explode("candidates").alias("c")).select("c.*")
            .groupBy(*VOTES, *extra).count().collect())
    patterns = [(tuple(r[v] for v in VOTES), r["count"]) for r in rows]
    probability = estimate_reliability(patterns)
    examples = [(_features(votes, tuple(r[e] for e in extra)) + [1.0], probability(votes), n)
                for (votes, n), r in zip(patterns, rows)]
    weights, total = [0.0] * (len(FEATURES) + 1), sum(n for *_, n in examples) + 1
    for _ in range(steps):
        slope = [-0.01 * w for w in weights]
        for x, target, n in examples:
            guess = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x))))
            for k, v in enumerate(x):
                slope[k] += n / total * (target - guess) * v
        weights = [w + 2 * s for w, s in zip(weights, slope)]
    return weights


def find_personal_data(documents: DataFrame, least_probability: float = 0.7) -> DataFrame:
    """``documents`` with ``base_spans`` and all ``spans``, as arrays of ``(start, kind, end)`` in order.

    ``kind`` is a position in :data:`KINDS`.  Added spans never overlap a base span.
    """
    found = detect(documents)
    *weights, constant = fit_classifier(found)

    def accepted(c: Column) -> Column:
        x = [(c[v] == side).cast("int") for v in VOTES for side in (1, -1)] + [c["has_at"], c["long"]]
        score = sum((F.lit(w) * v for w, v in zip(weights, x)), F.lit(constant))
        return c["new"] & (score >= math.log(least_probability / (1 - least_probability)))

    added = F.transform(F.filter("candidates", accepted), lambda c: F.struct(
        c["start"].alias("start"),
        F.when(c["has_at"] == 1, KINDS.index("email")).when(c["long"] == 1, KINDS.index("card"))
        .otherwise(KINDS.index("phone")).alias("kind"), c["end"].alias("end")))
    return found.withColumn("spans", F.array_sort(F.concat("base_spans", added))).drop("candidates")


def mask_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; of overlapping spans,
    the later ones only remove what is left of them."""
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        name = F.when(s["start"] >= done["at"], F.get(names, s["kind"])).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.concat(done["text"], between, name).alias("text"))
    return F.aggregate(spans, start, step,
                       lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def describe_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of_kind(spans: Column, kind: str) -> Column:
    """How many of ``spans`` are of ``kind``, one of :data:`KINDS`."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the fixed formats, and all spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(documents).select("doc_id", "base_spans", "spans")
    counts = [count_of_kind(F.col("base_spans"), kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(describe_spans(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
                        describe_spans(F.col("spans")).alias("spans"))
