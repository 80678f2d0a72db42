"""Find personal data in texts by weak supervision, with built-in functions only.

Fixed formats (mail and network addresses, card and phone numbers) are matched
and checked directly. Looser candidates, such as phone numbers in local form or
mail addresses spelled out, are judged without labelled data: labelers that look
at the form, at cue words, at the context and at gazetteers of names, places,
mail providers and area codes vote on each candidate, expectation-maximisation estimates how reliable each labeler is, and
the resulting labels train a classifier over the candidates' features. Votes and
features have few values, so counts of their combinations are all that training
needs, whatever the size of the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderflow.llm.spans import SPAN, count_of, listed, matches
from ladderflow.llm.words import stored

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "email_text", "phone_local", "id_number")

_LOCAL = "A-Za-z0-9._%+-"
# Matches start where a run starts or the last match ended, which keeps long runs cheap.
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Candidates that no fixed format covers.
EMAIL_TEXT = r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{2,}+\x20?[\[(]?\x20?at\x20?[\])]?\x20?[a-z0-9-]{2,}+\x20?[\[(]\x20?dot\x20?[\])]\x20?[a-z]{2,}+"
PHONE_LOCAL = r"(?<![0-9.(+-])(?:\([0-9]{3,4}\)\x20?|[0-9]{3,4}[.\x20-])[0-9]{3}[.\x20-][0-9]{4}(?![0-9-]|\.[0-9])"
ID_NUMBER = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

#: Words that announce personal data.
CUES = r"(?i)\b(tel|phone|mobile|cell|call|fax|contact|mail|e-mail|ssn|social security|id|passport|name|address|reach)\b"
#: Words and signs that announce other numbers.
OTHER_CUES = r"(?i)\b(isbn|issn|doi|version|serial|part|item|order|invoice|ticket|section|page|figure|table|code)\b|[$€£=#]\s*$"
CONTEXT = 40

#: Gazetteer of common given names.
GIVEN_NAMES = """
Adam Ahmed Alex Alice Amanda Amy Ana Andrea Andrew Angela Anna Anthony Barbara Ben Brian Carlos Carol Charles Chris
Christine Daniel David Deborah Diana Donald Donna Edward Elena Elizabeth Emily Emma Eric Fatima Frank George Grace
Hannah Helen Henry Ivan Jack Jacob James Jane Jason Jean Jennifer Jessica Joan John Jose Joseph Joshua Juan Julia
Karen Kate Katherine Kevin Kim Laura Linda Lisa Louis Lucy Luis Margaret Maria Mark Martin Mary Matthew Michael
Michelle Mohammed Nancy Nicholas Nicole Olivia Omar Pamela Patricia Patrick Paul Peter Rachel Rebecca Richard Robert
Ruth Samuel Sandra Sarah Sofia Sophia Stephen Steven Susan Thomas Timothy Victor Wei William
""".split()
#: Gazetteer of places that stand in postal addresses and signatures.
PLACES = """
Atlanta Austin Baltimore Berlin Boston Brooklyn Chicago Cleveland Dallas Denver Detroit Dublin Houston London Manhattan
Melbourne Miami Minneapolis Montreal Nashville Oakland Paris Philadelphia Phoenix Portland Sacramento Seattle Sydney
Toronto Vancouver Avenue Boulevard Street Suite
""".split()
#: Gazetteer of mail providers for private persons.
MAIL_PROVIDERS = "aol gmail gmx googlemail hotmail icloud live mail outlook proton protonmail yahoo yandex zoho".split()
#: Area codes of toll-free and service numbers, which belong to companies.
COMPANY_CODES = "800 833 844 855 866 877 888 900".split()


def _luhn(value: Column) -> Column:
    digits = F.reverse(F.split(F.regexp_replace(value, "[^0-9]", ""), ""))
    parts = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(parts, F.lit(0), lambda total, x: total + x) % 10 == 0


def _digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def base_spans(text: Column) -> Column:
    """Mail and network addresses, card numbers and international phone numbers."""
    octet = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return F.concat(
        F.when(F.contains(text, F.lit("@")), matches(text, EMAIL, "email")).otherwise(F.array().cast(f"array<{SPAN}>")),
        F.filter(matches(text, IP, "ip"), lambda s: s["value"].rlike(rf"^{octet}(?:\.{octet}){{3}}$")),
        F.filter(matches(text, CARD, "card"), lambda s: F.when(_digits(s["value"]).between(14, 19), _luhn(s["value"])).otherwise(False)),
        F.filter(matches(text, PHONE, "phone"), lambda s: _digits(s["value"]).between(10, 15)),
    )


def _candidates(text: Column, base: Column) -> Column:
    """Loose matches outside the base spans, with the words around them."""
    found = F.concat(matches(text, EMAIL_TEXT, "email_text"), matches(text, PHONE_LOCAL, "phone_local"), matches(text, ID_NUMBER, "id_number"))
    apart = F.filter(found, lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    around = lambda s: F.struct(
        s.alias("span"),
        F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT))).alias("before"),
        F.substring(text, s["end"] + 1, F.lit(CONTEXT)).alias("after"),
    )
    return F.transform(apart, around)


LABELERS = ("form", "names", "codes", "cue", "other_cue", "context")
FEATURES = ("kind", "cued", "other", "numbers", "named", "listed")


def _evidence() -> dict[str, Column]:
    """What the text says about a candidate: each is true or false."""
    before, after = F.col("before"), F.col("after")
    names = rf"\b(?:{'|'.join(GIVEN_NAMES + PLACES)})\b"
    return {
        "cued": before.rlike(CUES),
        "other": before.rlike(OTHER_CUES),
        "numbers": before.rlike(r"[0-9][\s,;]*$") | after.rlike(r"^[\s,;]*[0-9]"),
        "named": before.rlike(names) | after.rlike(names),
    }


def _listing() -> Column:
    """Whether the gazetteers know a candidate's provider or area code: 1 as private, -1 as a company's or as impossible."""
    kind, value = F.col("span.kind"), F.col("span.value")
    code = F.regexp_extract(value, "([0-9]{3,4})", 1)
    return (
        F.when(kind == "email_text", F.when(value.rlike(rf"(?i)[^a-z0-9-](?:{'|'.join(MAIL_PROVIDERS)})\x20?[\[(]"), 1).otherwise(0))
        .when(kind == "phone_local", F.when(code.isin(COMPANY_CODES) | code.rlike("^[01]..$|^.11$"), -1).otherwise(0))
        .otherwise(0)
    )


def _judged(candidates: DataFrame) -> DataFrame:
    """Candidates with the vote of each labeler (1 personal, -1 other, 0 no opinion) and with their features."""
    value = F.col("span.value")
    invented = value.rlike(r"^(000|666|9)|-00-|-0000$|^\(?0+\)?") & (F.col("span.kind") == "id_number") | value.rlike(r"^[^0-9]*([0-9])(?:[^0-9]*\1)+[^0-9]*$")
    seen = candidates.withColumns({**_evidence(), "codes": _listing()})
    votes = {
        "form": F.when(invented, -1).when(value.rlike(r"^\(|[\[(]\x20?dot"), 1).otherwise(0),
        "names": F.when(F.col("named"), 1).otherwise(0),
        "cue": F.when(F.col("cued"), 1).otherwise(0),
        "other_cue": F.when(F.col("other"), -1).otherwise(0),
        "context": F.when(F.col("numbers"), -1).otherwise(0),
    }
    features = {name: F.col(name).cast("string") for name in ("cued", "other", "numbers", "named")}
    return seen.withColumns(votes).withColumns({**features, "kind": F.col("span.kind"), "listed": F.col("codes").cast("string")})


def estimate_reliability(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict], list[float]]:
    """Expectation-maximisation over vote patterns and their counts.

    Returns the share of personal data, for each labeler the chance of each vote
    in either class, and the probability of each pattern to be personal data. It
    starts from the majority of votes, and counts start at one, so that a vote
    never seen stays possible.
    """
    chances = [1 / (1 + math.exp(-sum(votes))) for votes, _ in patterns]
    prior, tables = 0.5, []
    for _ in range(rounds):
        yes = sum(p * n for p, (_, n) in zip(chances, patterns))
        no = sum(n for _, n in patterns) - yes
        prior = (yes + 1) / (yes + no + 2)
        tables = []
        for labeler in range(len(patterns[0][0]) if patterns else 0):
            counts = {vote: [1.0, 1.0] for vote in (-1, 0, 1)}
            for p, (votes, n) in zip(chances, patterns):
                counts[votes[labeler]][0] += p * n
                counts[votes[labeler]][1] += (1 - p) * n
            tables.append({vote: (a / (yes + 3), b / (no + 3)) for vote, (a, b) in counts.items()})
        chances = []
        for votes, _ in patterns:
            odds = math.log(prior / (1 - prior)) + sum(math.log(t[v][0] / t[v][1]) for t, v in zip(tables, votes))
            chances.append(1 / (1 + math.exp(-max(-50.0, min(50.0, odds)))))
    return prior, tables, chances


def train_classifier(candidates: DataFrame) -> Column:
    """Log odds, as an expression over FEATURES, that a candidate is personal data.

    Votes have three values and features two or three, so at most some thousand
    rows of counts reach the driver.
    """
    counted = candidates.groupBy(*LABELERS, *FEATURES).count().collect()
    votes: dict[tuple[int, ...], int] = {}
    for row in counted:
        key = tuple(row[name] for name in LABELERS)
        votes[key] = votes.get(key, 0) + row["count"]
    prior, _, chances = estimate_reliability(sorted(votes.items()))
    chance = dict(zip(sorted(votes), chances))
    odds = F.lit(math.log(prior / (1 - prior)))
    total = [1e-9, 1e-9]
    weights: dict[tuple[str, str], list[float]] = {}
    for row in counted:
        p = chance[tuple(row[name] for name in LABELERS)]
        for side, share in enumerate((p, 1 - p)):
            total[side] += share * row["count"]
            for name in FEATURES:
                weights.setdefault((name, row[name]), [1.0, 1.0])[side] += share * row["count"]
    for (name, value), (yes, no) in sorted(weights.items()):
        weight = math.log(yes / (total[0] + 2)) - math.log(no / (total[1] + 2))
        odds = odds + F.when(F.col(name) == value, weight).otherwise(0.0)
    return odds


def find_personal_data(docs: DataFrame) -> DataFrame:
    """`doc_id`, `base` (fixed formats) and `spans` (these and accepted candidates) of every document.

    A null or empty text has no spans. Extra columns are ignored; repeated rows
    give repeated results.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = stored(
        docs.select("doc_id", "text")
        .withColumn("base", base_spans(text))
        .withColumn("candidates", _candidates(text, F.col("base")))
        .drop("text")
        .withColumn("row", F.monotonically_increasing_id()),
        "personal-data",
    )
    candidates = _judged(found.select("row", F.inline("candidates")))
    accepted = candidates.where(train_classifier(candidates) > 0).groupBy("row").agg(F.collect_list("span").alias("more"))
    return found.join(accepted, "row", "left").select(
        "doc_id", "base", F.concat("base", F.coalesce("more", F.array().cast(f"array<{SPAN}>"))).alias("spans")
    )


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """Per document: number of spans of each fixed format, their digest, and all spans as text."""
    return find_personal_data(docs).select(
        "doc_id",
        *(count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(F.col("base"), KINDS), 256).alias("base_sha256"),
        listed(F.col("spans"), KINDS).alias("spans"),
    )
