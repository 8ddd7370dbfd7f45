"""Personal data found by several weak rules whose reliability is estimated.

Patterns propose spans of four kinds (e-mail addresses, IP addresses, payment
cards, phone numbers). Three independent labelers then vote on every span: a
format rule, a gazetteer of known prefixes and endings, and the words just
before it. Nobody has labelled the spans, so expectation-maximisation
estimates from the votes alone how reliable each labeler is and how likely
each span is personal data. These likelihoods train the final classifier,
which sees only a span's kind and shape and therefore also judges spans on
which most labelers abstain.

Everything runs as built-in expressions inside each document's row: texts are
read once, nothing of them is shuffled, and only the counts of equal vote
patterns (a few hundred rows however large the corpus) are brought together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.session import stage

KINDS = ("email", "ip", "card", "phone")

# A possessive form of each pattern, so that a long run without a match costs linear time.
# "\G|(?<!..)" lets a match begin where a run begins or where the last match ended.
_STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Spellings that the strict patterns miss: masked addresses and national phone numbers.
_LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++"
             r"(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]++)++",
    "phone": r"(?<![\w+.()-])(?<![0-9)]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![\w-])",
}
# A quick test that a text can hold a match at all.
_HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
_GAZETTEER = {
    "email": r"(?i)(?:\.|dot[\])]\x20?)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|ch|at|it|nl)$",
    "ip": r"^(?!0|127\.|255\.)",
    "card": r"^[3-6]",
    "phone": r"^(?:\+(?:1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])|\(?[2-9])",
}
_CUES = {
    "email": r"(?i)(?:e-?mail|contact|write|courriel|correo|kontakt)\W*$",
    "ip": r"(?i)(?:\bip|address|host|server|adresse)\W*$",
    "card": r"(?i)(?:card|visa|credit|carte|karte|tarjeta)\W*$",
    "phone": r"(?i)(?:phone|tel|call|fax|mobile|handy|portable|teléfono)\W*$",
}
_COUNTER_CUES = r"(?i)(?:version|order|isbn|invoice|build|part|no|id)[.:#]?\x20*$"
_CONTEXT = 24
_GROUP = 256


def _spans(text: Column, pattern: str, loose: bool) -> Column:
    """Matches of ``pattern`` in order: start and end in characters, the match, and what stands before it.

    ``text`` must hold no \\u0001. It marks the matches; the pieces between
    the marks are then in turn outside and inside a match.
    """
    pieces = F.split(F.regexp_replace(text, pattern, "\u0001$0\u0001"), "\u0001")

    def matches(pieces: Column, ends: Column) -> Column:
        inside = F.filter(F.sequence(F.lit(0), F.size(pieces) - 1), lambda i: i % 2 == 1)
        return F.transform(inside, lambda i: F.struct(
            F.get(ends, i - 1).alias("start"), F.get(ends, i).alias("end"), F.get(pieces, i).alias("value"),
            F.right(F.get(pieces, i - 1), F.lit(_CONTEXT)).alias("before"), F.lit(loose).alias("loose")))

    return _once(pieces, lambda p: _once(_ends(p), lambda ends: matches(p, ends)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, even where ``use`` needs it for each element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _ends(pieces: Column) -> Column:
    """Where each of ``pieces`` ends in the text they make up.

    A running sum copies what it has so far at each step. It is therefore taken
    over a few hundred pieces at a time, and then over these groups.
    """
    def running(lengths: Column) -> Column:
        return F.aggregate(lengths, F.array().cast("array<int>"), lambda sums, n: F.concat(
            sums, F.array(n + F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)))))

    groups = F.transform(F.sequence(F.lit(0), F.size(pieces) - 1, F.lit(_GROUP)), lambda i: running(
        F.transform(F.slice(pieces, i + 1, F.lit(_GROUP)), F.length)))

    def joined(groups: Column) -> Column:
        totals = running(F.transform(groups, lambda g: F.element_at(g, -1)))
        return F.flatten(F.zip_with(groups, totals, lambda g, total: F.transform(
            g, lambda end: end + total - F.element_at(g, -1))))

    return _once(groups, joined)


def _well_formed(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _shape(value: Column) -> Column:
    """The form of a span: runs of digits as 9 and of letters as a, with few distinct results."""
    runs = F.regexp_replace(F.regexp_replace(value, r"[0-9]+", "9"), r"[A-Za-z]+", "a")
    return F.concat_ws(":", F.substring(F.regexp_replace(runs, r"(?:[^9]*9){5,}[^9]*", "9+"), 1, 6),
                       F.least(F.length(value), F.lit(24)).cast("string"))


def _voted(kind: str, number: int, span: Column) -> Column:
    """A candidate with its labelers' votes: 1 for, 0 against, -1 for none."""
    value, before = span["value"], span["before"]
    ok = _well_formed(kind, value)
    return F.struct(
        span["start"].alias("start"), F.lit(number).alias("kind"), span["end"].alias("end"),
        (~span["loose"] & ok).alias("base"),
        F.when(~ok, 0).when(span["loose"], -1).otherwise(1).alias("form"),
        value.rlike(_GAZETTEER[kind]).cast("int").alias("known"),
        F.when(before.rlike(_CUES[kind]), 1).when(before.rlike(_COUNTER_CUES), 0).otherwise(-1).alias("context"),
        _shape(value).alias("shape"))


def find_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``candidates``: every proposed span of the whole text with its votes."""
    # No pattern matches a control character, so swapping one for another moves no span.
    df = docs.select("doc_id", F.translate(F.coalesce("text", F.lit("")), "\u0001", "\u0002").alias("text"))
    text, found = F.col("text"), []
    for number, kind in enumerate(KINDS):
        hint = text.contains(_HINTS[kind]) & text.rlike("[0-9]") if kind != "email" else text.contains("@")
        found.append((kind, number, F.when(hint, _spans(text, _STRICT[kind], False))))
        if kind == "email":
            found.append((kind, number, F.when(text.rlike(r"[\[(]at[\])]"), _spans(text, _LOOSE[kind], True))))
        if kind == "phone":
            found.append((kind, number, F.when(text.rlike("[0-9]{3}[ .-][0-9]{4}"), _spans(text, _LOOSE[kind], True))))
    arrays = [
        F.coalesce(F.transform(spans, partial(_voted, kind, number)), F.array())
        for kind, number, spans in found
    ]
    return df.select("doc_id", F.array_sort(F.concat(*arrays)).alias("candidates"))


def reliable_shapes(patterns: list[tuple], rounds: int = 30) -> set[tuple[int, str]]:
    """The (kind, shape) pairs that the final classifier accepts.

    ``patterns`` holds (kind, shape, form, known, context, count), one row for
    each distinct combination. For each kind, expectation-maximisation treats
    whether a span is personal data as unknown and the labelers as independent
    given it. The classifier is the expected share of true spans per shape,
    smoothed by the share of the kind.
    """
    accepted = set()
    for kind in {p[0] for p in patterns}:
        rows = [(p[1], p[2:5], p[5]) for p in patterns if p[0] == kind]
        total = sum(n for _, _, n in rows)
        share, right = 0.5, [(0.8, 0.2)] * 3  # P(vote 1 | true), P(vote 1 | false) of each labeler
        truth: list[float] = []
        for _ in range(rounds):
            truth = []
            for _, votes, _ in rows:
                yes, no = share, 1 - share
                for vote, (if_true, if_false) in zip(votes, right):
                    if vote >= 0:
                        yes *= if_true if vote else 1 - if_true
                        no *= if_false if vote else 1 - if_false
                truth.append(yes / (yes + no))
            share = (sum(t * n for t, (_, _, n) in zip(truth, rows)) + 1) / (total + 2)
            for i in range(3):
                cast = [(t, v[i], n) for t, (_, v, n) in zip(truth, rows) if v[i] >= 0]
                right[i] = (
                    (sum(t * n for t, v, n in cast if v) + 4) / (sum(t * n for t, _, n in cast) + 5),
                    (sum((1 - t) * n for t, v, n in cast if v) + 1) / (sum((1 - t) * n for t, _, n in cast) + 5))
        true_by_shape, all_by_shape = defaultdict(float), defaultdict(float)
        for t, (shape, _, n) in zip(truth, rows):
            true_by_shape[shape] += t * n
            all_by_shape[shape] += n
        accepted |= {(kind, s) for s, n in all_by_shape.items() if (true_by_shape[s] + share) / (n + 1) >= 0.5}
    return accepted


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (start, kind, end, base) ordered by start and kind.

    ``kind`` counts in the order of ``KINDS``; positions are in characters,
    the end exclusive. Spans with ``base`` true match a strict pattern and its
    format rule and are always kept; the others passed the classifier and no
    labeler of their format spoke against them. Every row of ``docs`` gives a
    row, with no spans for null or empty text; other columns are not used.
    """
    found = stage(find_candidates(docs), "personal-data")
    one = F.explode("candidates").alias("c")
    patterns = (
        found.select(one).where("c.kind is not null")
        .groupBy("c.kind", "c.shape", "c.form", "c.known", "c.context").count().collect()
    )
    codes = [f"{kind}:{shape}" for kind, shape in sorted(reliable_shapes([tuple(r) for r in patterns]))]
    known = F.array(*[F.lit(c) for c in codes]) if codes else F.array().cast("array<string>")
    keep = lambda c: c["base"] | (
        (c["form"] != 0) & F.array_contains(known, F.concat_ws(":", c["kind"].cast("string"), c["shape"])))
    spans = F.transform(F.filter("candidates", keep), lambda c: F.struct(c["start"], c["kind"], c["end"], c["base"]))
    return found.select("doc_id", spans.alias("spans"))


def spans_text(spans: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """``spans`` as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, number: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == number))).cast("long")
