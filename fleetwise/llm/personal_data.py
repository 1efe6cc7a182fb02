"""Finding and masking personal data: e-mail and IP addresses, payment cards, phone numbers, bank accounts and access keys.

Strict patterns find spans that always count. Looser candidates -- addresses spelled out, numbers in
national notation, shorter card numbers, IPv6, bank accounts, long strings of letters and digits -- are decided by weak supervision: a pattern, a gazetteer and
a context labeler vote on every span, expectation-maximisation estimates from their agreement how far each can be
trusted, and the resulting probabilities train a classifier over span features. It decides on the candidates.

All work on texts is done by Spark column expressions; only counts of vote patterns reach the driver.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# Found by the learned part only.
LEARNED_KINDS = ("account", "secret")

# The plain patterns are: email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+, ip [0-9]+ and three times \.[0-9]+,
# card [0-9]([ -]?[0-9])+ and phone \+[0-9][ ().0-9-]+[0-9]. Written here so that a long run is never tried again from
# each of its characters: a match starts where the last one ended or where its run starts, and takes it at once.
_STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]{1,64}+"
             r"(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{1,64}+)++",
    "ip": r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}+:){7}+[0-9A-Fa-f]{1,4}+(?![0-9A-Za-z:])",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,14}+(?![ -]?[0-9])",
    "phone": r"(?<![0-9+(])(?<![0-9+][ .-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![ .-]?[0-9])",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    # Both letters and digits, and at least 20 characters.
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
}
# A character or short pattern without which a text has no match, tested first.
_NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
_LOOSE_NEEDS = {"email": r"[(\[]at[)\]]", "ip": ":[0-9A-Fa-f]{1,4}:", "card": _NEEDS["card"], "phone": "[0-9][ .-][0-9]{3,4}(?![0-9])",
                "account": "[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}", "secret": "(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20}"}

# Words that announce each kind, in English, German, French and Spanish.
_CONTEXT = {
    "email": "e-?mail|mail|contact|kontakt|correo|courriel",
    "ip": "ip|host|server|address|adresse|dirección",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta|credit|kredit",
    "phone": "phone|tel|call|mobile|fax|telefon|handy|téléphone|teléfono|móvil",
    "account": "iban|account|konto|kontonummer|compte|cuenta|bank",
    "secret": "token|key|secret|password|passwd|pwd|bearer|passwort|schlüssel|clé|clave|contraseña",
}
# Frequent top-level domains, the first digits of payment cards by issuer, countries with international account numbers, and
# how the access keys of well-known services begin.
_DOMAINS = "com|org|net|edu|gov|info|io|de|fr|es|uk|eu|us"
_ISSUERS = "3[47]|4|5[1-5]|2[2-7]|6"
_ACCOUNT_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|HU|IE|IT|LU|NL|NO|PL|PT|RO|SE|SK"
_KEY_STARTS = "AKIA|ASIA|AIza|eyJ|gh[opsu]_|github_pat_|glpat-|sk-|sk_live_|rk_live_|xox[abp]-"
_SPAN = "array<struct<kind:string,start:long,end:long,value:string,strict:boolean,before:string>>"
_ODDS_LIMIT = 0.0


def _valid(kind: str, value: Column) -> Column:
    """What a match must fulfil beyond its pattern."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "account":
        return _account_checks(F.replace(value, F.lit(" "), F.lit("")))
    return _luhn(digits) if kind == "card" else F.lit(True)


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: from the right every second digit counts double, less 9 if above 9."""
    def term(s: Column, d: Column) -> Column:
        twice = 2 * d["digit"]
        return s + F.when(d["odd"], twice - F.when(twice > 9, 9).otherwise(0)).otherwise(d["digit"])
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct(
        F.coalesce(d.try_cast("int"), F.lit(0)).alias("digit"), (i % 2 == 1).alias("odd")))
    return F.aggregate(each, F.lit(0), term) % 10 == 0


def _account_checks(account: Column) -> Column:
    """Whether an international account number leaves 1 when divided by 97: its first four characters go last, letters count from 10."""
    def term(rest: Column, c: Column) -> Column:
        digit = c.try_cast("int")
        return F.when(digit.isNotNull(), rest * 10 + digit).otherwise(rest * 100 + F.ascii(c) - 55) % 97
    moved = F.concat(account.substr(F.lit(5), F.length(account)), account.substr(1, 4))
    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), term) == 1


def _with_spans(df: DataFrame, patterns: dict[str, str], needs: dict[str, str], strict: bool, name: str) -> DataFrame:
    """Add an array of the valid spans of all kinds, by kind and start.

    A span's place follows from the lengths of the matches and of the text between them.
    """
    found = {}
    for kind, pattern in patterns.items():
        may = F.col("text").rlike(needs[kind])
        found[f"{kind}_found"] = F.when(may, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
        found[f"{kind}_gaps"] = F.when(may, F.split("text", pattern, -1))
    df = df.withColumns(found)

    def spans(kind: str) -> Column:
        def step(s: Column, m: Column) -> Column:
            start = s["at"] + F.length(m["gap"])
            end = start + F.length(m["value"])
            span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), m["value"].alias("value"),
                            F.lit(strict).alias("strict"), F.lower(F.right(m["gap"], F.lit(24))).alias("before"))
            return F.struct(end.alias("at"), F.concat(s["spans"], F.array(span)).cast(_SPAN).alias("spans"))
        each = F.transform(f"{kind}_found", lambda value, i: F.struct(value.alias("value"), F.get(f"{kind}_gaps", i).alias("gap")))
        start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPAN).alias("spans"))
        walked = F.aggregate(each, start, step, lambda s: s["spans"])
        return F.coalesce(F.filter(walked, lambda x: _valid(kind, x["value"])), F.array().cast(_SPAN))

    return df.withColumn(name, F.concat(*map(spans, patterns))).drop(*found)


def _votes(span: Column) -> list[Column]:
    """The labelers' votes on a span: 1 for, -1 against, 0 for no opinion."""
    value, kind = span["value"], span["kind"]

    def by_kind(patterns: dict[str, str], where: Column, otherwise: int) -> Column:
        chosen = F.lit(otherwise)
        for k, pattern in patterns.items():
            chosen = F.when(kind == k, F.when(where.rlike(pattern), 1).otherwise(otherwise)).otherwise(chosen)
        return chosen

    shape = by_kind({"email": r"^[^@ ]+@[^@ ]+$", "ip": r"^[0-9.]+$", "card": r"^(?:[0-9]{15,16}|(?:[0-9]{4}[ -]){3}[0-9]{4})$",
                     "phone": r"^\+|^\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}$", "account": "^[A-Z]{2}[0-9]{2}",
                     # Digits and letters in random order, not words with a number or a date.
                     "secret": "^(?:[0-9]*[A-Za-z]+[0-9]+){3}"}, value, -1)
    gazetteer = by_kind({"email": rf"(?:\.|dot[)\]]) ?(?:{_DOMAINS})$", "card": f"^(?:{_ISSUERS})", "phone": r"^\+|^\(?0?[1-9]",
                         "account": f"^(?:{_ACCOUNT_COUNTRIES})", "secret": f"^(?:{_KEY_STARTS})"}, value, 0)
    context = by_kind({k: rf"(?:^|[^\p{{L}}])(?:{w})[^\p{{L}}]*$" for k, w in _CONTEXT.items()}, span["before"], 0)
    return [shape, gazetteer, context]


def _features(span: Column) -> dict[str, Column]:
    """What the classifier sees of a span. Each feature has a few values only."""
    digits = F.length(F.regexp_replace(span["value"], "[^0-9]", ""))
    return {
        "kind": span["kind"],
        "digits": F.least(digits, F.lit(20)).cast("string"),
        "marks": F.concat(span["kind"], *(F.when(span["value"].contains(c), c).otherwise("") for c in "@+(- ")),
        "announced": F.when(span["before"].rlike(r"[:=#]\s*[\"']?$"), "yes").otherwise("no"),
        "turns": F.least(F.size(F.regexp_extract_all(span["value"], F.lit("[A-Za-z][0-9]"), F.lit(0))), F.lit(4)).cast("string"),
    }


def label_probabilities(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that a span is personal data, by vote pattern, estimated without any labels.

    ``patterns`` has each combination of votes with its count. Labelers are taken to err independently, each at its own rate and
    less often than a coin, which settles which side is the true one even if all spans are alike; no opinion says nothing.
    Expectation-maximisation alternates between these rates and the truth.
    """
    right, truth = defaultdict(lambda: 0.8), {}
    for _ in range(rounds):
        truth = {votes: 1 / (1 + math.exp(-sum(vote * math.log(right[x] / (1 - right[x])) for x, vote in enumerate(votes)))) for votes, _ in patterns}
        agreed, given = defaultdict(lambda: 8.0), defaultdict(lambda: 10.0)
        for votes, n in patterns:
            for x, vote in enumerate(votes):
                agreed[x] += n * abs(vote) * (truth[votes] if vote > 0 else 1 - truth[votes])
                given[x] += n * abs(vote)
        for x in given:
            right[x] = min(max(agreed[x] / given[x], 0.55), 0.95)
    return truth


def train_span_classifier(counts: list[Row], features: list[str]) -> tuple[float, dict[str, dict[str, float]]]:
    """Prior log-odds and a weight for each feature value, from counts by votes and feature values."""
    patterns: dict[tuple[int, ...], int] = defaultdict(int)
    for row in counts:
        patterns[tuple(row["votes"])] += row["n"]
    truth = label_probabilities(sorted(patterns.items()))
    total, by_value = [1.0, 1.0], {f: defaultdict(lambda: [0.5, 0.5]) for f in features}
    for row in counts:
        p = truth[tuple(row["votes"])]
        for side, share in enumerate((1 - p, p)):
            total[side] += share * row["n"]
            for f in features:
                by_value[f][row[f]][side] += share * row["n"]
    prior = math.log(total[1] / total[0])
    return prior, {f: {v: math.log(b / a) - prior for v, (a, b) in values.items()} for f, values in by_value.items()}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``strict_spans`` and ``spans`` to documents: personal data by kind and start, in code points, end exclusive.

    ``spans`` holds the strict ones and the candidates that the classifier accepts and that touch no strict one. A null
    text has none and comes back empty; an empty table gives no rows. All rows and columns are kept, but columns of the input
    that are named like the two new ones are replaced.
    """
    # Other columns travel in one, so that none of their names meets that of a step in between.
    others = [c for c in docs.columns if c not in ("text", "strict_spans", "spans")]
    texts = docs.select(F.struct(F.lit(None).alias("text"), *others).alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    both = _with_spans(_with_spans(texts, _STRICT, _NEEDS, True, "strict_spans"), _LOOSE, _LOOSE_NEEDS, False, "loose_spans")
    apart = F.filter("loose_spans", lambda x: ~F.exists("strict_spans", lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"])))
    both = both.withColumn("loose_spans", F.when(F.size("loose_spans") > 0, apart).otherwise(F.col("loose_spans")))
    # An inner explode would have Spark test for empty arrays first, and so search every text twice.
    span = both.select(F.explode_outer(F.concat("strict_spans", "loose_spans")).alias("span")).where("span IS NOT NULL")
    features = _features(F.col("span"))
    counts = (span.select(F.array(*_votes(F.col("span"))).alias("votes"), *(c.alias(f) for f, c in features.items()))
              .groupBy("votes", *features).agg(F.count("*").alias("n")).collect())
    prior, weights = train_span_classifier(counts, list(features))

    def accepted(x: Column) -> Column:
        odds = F.lit(prior)
        for f, value in _features(x).items():
            weight = F.lit(0.0)
            for v, w in weights[f].items():
                weight = F.when(value == v, w).otherwise(weight)
            odds = odds + weight
        return odds > _ODDS_LIMIT

    order = lambda x: F.struct(F.array_position(F.array(*map(F.lit, KINDS + LEARNED_KINDS)), x["kind"]).alias("order"), x["start"].alias("start"),
                               x["end"].alias("end"), x["kind"].alias("kind"))
    found = F.transform(F.array_sort(F.transform(F.concat("strict_spans", F.filter("loose_spans", accepted)), order)),
                        lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return both.withColumn("spans", found).select(
        *[F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns if c == "text" or c in others], "strict_spans", "spans")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Documents with each piece of personal data replaced by its kind in brackets, such as ``[email]``.

    Where spans overlap, the first one's mask stands for both. Null texts stay null; all rows and columns are kept.
    """
    found = find_personal_data(docs.select(F.struct(*docs.columns).alias("document"), "text", F.col("text").isNull().alias("null_text")))
    found = found.withColumn("by_start", F.array_sort(F.transform("spans", lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))))

    def step(s: Column, x: Column) -> Column:
        new = x["start"] >= s["at"]
        between = F.col("text").substr((s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int"))
        return F.struct(F.greatest(s["at"], x["end"]).alias("at"),
                        F.when(new, F.concat(s["out"], F.array(between, F.concat(F.lit("["), x["kind"], F.lit("]"))))).otherwise(s["out"]).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))
    masked = F.aggregate("by_start", start, step, lambda s: F.concat(
        F.array_join(s["out"], ""), F.col("text").substr((s["at"] + 1).cast("int"), F.length("text"))))
    text = F.when(F.col("null_text"), None).when(F.size("spans") == 0, F.col("text")).otherwise(masked)
    return found.withColumn("text", text).select(*[F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: strict spans counted by kind and hashed, and all spans listed."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "text")
    kinds = F.col("strict_spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return find_personal_data(docs).select("doc_id", *counts, F.sha2(_listed("strict_spans"), 256).alias("base_sha256"),
                                           _listed("spans").alias("spans"))
