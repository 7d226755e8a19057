"""Personal data in documents: exact patterns, and names, postal addresses and further numbers judged by weak supervision.

E-mail addresses, IP addresses, payment cards and international phone numbers follow from patterns and checks alone.
Everything else is only a candidate. Labelers vote on it or abstain: its shape, a gazetteer, and the words before it.
Expectation-maximisation over the counts of all vote patterns of a kind estimates how reliable each labeler is; its verdicts
then train a logistic classifier of spans, which decides. There are at most 3**4 patterns a kind, so learning works on a
table of fixed size, and all texts are read once.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcatalog.llm.shared import saved, table, texts_of
from tagcatalog.llm.spans import all_of, digits, labelled, listed, matches, number_of

# Patterns begin with a look-ahead for what a match begins with: that rules out most places at little cost.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

#: Numbers of 7 digits or more that stand alone. One ends where the next begins: after three, three and four digits, after
#: groups joined by dots or hyphens, or after a long run of digits; otherwise groups with any gaps belong together.
NUMBER = (r"(?=[0-9(])(?<![0-9A-Za-z+.-])(?:\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}|(?:\(?[0-9]{1,5}\)?\x20)?[0-9]{1,9}(?:[.-][0-9]{1,9}){1,9}+"
          r"|(?:\(?[0-9]{1,5}\)?[\x20.-]{1,2})?[0-9]{7,30}+|\(?[0-9]{1,6}(?:[\x20().-]{1,2}[0-9]{1,6}){1,9}+)(?![0-9A-Za-z])")
#: Written like a phone or identity number: groups of two to five digits with the same kind of gaps.
SHAPED = r"^(\(?[0-9]{2,4}\)?[\x20.-]{1,2}){1,4}[0-9]{2,5}$"
#: Trunk, international and mobile prefixes of phone numbers, and issuer prefixes of payment cards.
PREFIXES = r"^(00|0[1-9]|1[2-9][0-9]{2}|4[0-9]{12}|5[1-5][0-9]{14}|3[47][0-9]{13}|6011)"
FOR_NUMBER = r"(?i)\b(phone|tel|telephone|mobile|cell|fax|call|contact|ssn|passport|account|iban|card|patient|telefon|konto|tarjeta|carte)\b"
AGAINST_NUMBER = r"(?i)\b(isbn|issn|doi|version|page|order|item|year|price|total|population|article|figure|seite|página)\b|[$€£%#]"

#: Frequent first names in English, German, French and Spanish.
FIRST_NAMES = ("Alexander|Alice|Amy|Ana|Andrea|Andrew|Anna|Anne|Antonio|Barbara|Benjamin|Camille|Carlos|Carmen|Catherine|Charles|Charlotte|"
               "Christian|Christopher|Claire|Claudia|Daniel|David|Diego|Elena|Elizabeth|Emily|Emma|Eva|Fernando|François|Frank|Friedrich|"
               "George|Hannah|Hans|Heinrich|Helen|Henry|Isabel|Jack|James|Javier|Jean|Jennifer|Jessica|Johann|John|Jorge|José|Joseph|Juan|"
               "Julia|Julien|Karen|Karl|Katharina|Klaus|Laura|Linda|Louis|Lucía|Luis|Lukas|Manuel|Marco|Margaret|María|Marie|Mark|Martin|Mary|"
               "Matthew|Maximilian|Michael|Miguel|Monika|Nicolas|Oliver|Pablo|Patricia|Paul|Pedro|Peter|Philippe|Pierre|Rachel|Richard|Robert|"
               "Sabine|Samuel|Sarah|Sofía|Sophie|Stefan|Susan|Thomas|Ursula|William|Wolfgang")
#: Words that make a pair of capitalised words a place, a body or a work.
OTHER_NAMES = ("Agreement|Airport|Association|Bay|Bridge|Church|City|College|Company|Council|County|Foundation|Hall|Hospital|Hotel|Inc|Institute|"
               "Island|Lake|License|Ltd|Museum|Park|Prize|Public|River|School|Society|Square|Station|Street|University")
TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Señor|Señora|Don|Doña|Monsieur|Madame|Mme"
#: Words followed by somebody's name.
FOR_NAME = r"(?i:name|named|dear|contact|patient|signed|sincerely|regards|born|employee|client|attn|nom|nombre|paciente|patientin|cher|chère|liebe|lieber)"
_NAME_CUE = rf"(?:\b(?:{TITLES})\.?|\b{FOR_NAME}(?:\x20(?i:is|was|ist|es|est))?[:,]?)\s{{1,2}}"
_NAME_WORD = r"\p{Lu}(?:'\p{Lu})?\p{Ll}++(?:\p{Lu}\p{Ll}++)?+"
#: Two to four capitalised words of which a title or such a word announces the first, or a gazetteer knows it.
NAME = (rf"(?=\p{{Lu}}[\p{{L}}']*+(?:\x20\p{{Lu}}\.)?+[\x20-]\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?!(?:{TITLES}|{FOR_NAME})(?!\p{{L}}))(?:(?:{FIRST_NAMES})(?!\p{{L}})|(?<={_NAME_CUE}){_NAME_WORD})"
        rf"(?:\x20\p{{Lu}}\.)?+(?:[\x20-]{_NAME_WORD}){{1,3}}+(?!\p{{L}})")

_STREET_WORD = r"\p{Lu}[\p{L}'-]{0,30}+"
_POSTCODE = rf"(?:,?\s(?:{_STREET_WORD},?\s){{0,2}}(?:[A-Z]{{2}}\s)?[0-9]{{5}}(?![0-9])(?:\x20{_STREET_WORD})?)?"
#: A house number beside the name of a street, as written in the four languages, with town and postcode if they follow.
ADDRESS = (rf"(?=[0-9\p{{Lu}}])(?<![\p{{L}}\p{{N}}.,-])(?:[0-9]{{1,5}}[A-Za-z]?,?\x20(?:(?:{_STREET_WORD}\x20){{1,3}}(?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Blvd|Way|Court)(?!\p{{L}})\.?"
           rf"|(?:rue|avenue|boulevard|place|chemin|impasse|quai)\x20(?:(?:de|du|des|la|le)\x20){{0,2}}(?:l'|d')?{_STREET_WORD}(?:\x20{_STREET_WORD}){{0,2}})"
           rf"|(?:\p{{Lu}}[\p{{L}}-]{{1,30}}(?:straße|strasse|str\.|weg|allee|platz|gasse)|(?:Calle|Avenida|Plaza|Paseo|Camino)\x20(?:(?:de|del|la|las|los|el)\x20){{0,2}}"
           rf"{_STREET_WORD}(?:\x20{_STREET_WORD}){{0,2}}),?\x20[0-9]{{1,4}}[a-z]?(?![\p{{L}}\p{{N}}])){_POSTCODE}")
FOR_ADDRESS = r"(?i)\b(address|lives?|living|resid\w+|home|ship|deliver\w*|send|mail|visit|adresse|wohn\w+|habite|domicil\w+|dirección|vive)\b"
AGAINST_ADDRESS = r"(?i)\b(page|chapter|section|figure|table|version|kapitel|seite|capítulo|chapitre)\b[\s,.:]*$"


class Labeler(NamedTuple):
    """Votes by two patterns on one part of a candidate: ``found``, its ``digits`` alone, or the text ``before`` it."""

    part: str
    for_it: str
    against: str


class Kind(NamedTuple):
    """How candidates are found, what share of them is assumed to be personal before anything is learned, who votes."""

    pattern: str
    share: float
    labelers: tuple[Labeler, ...]


JUDGED = {
    "address": Kind(ADDRESS, 0.6, (Labeler("found", "[0-9]{5}", r"^(19|20)[0-9]{2}\x20(?!.*[0-9])"), Labeler("before", FOR_ADDRESS, AGAINST_ADDRESS))),
    "name": Kind(NAME, 0.6, (Labeler("found", r"\x20\p{Lu}\.\x20", r"^(\p{L}+)\x20\1\b"), Labeler("found", rf"^({FIRST_NAMES})\b", rf"\b({OTHER_NAMES})$"),
                             Labeler("before", rf"{_NAME_CUE}$", r"\b(?i:the|of|in|at|der|die|das|la|le|el)\x20$"))),
    "number": Kind(NUMBER, 0.3, (Labeler("found", SHAPED, "^[0-9]+$"), Labeler("digits", PREFIXES, r"^(.)\1*$"),
                                 Labeler("before", FOR_NUMBER, AGAINST_NUMBER), Labeler("digits", "^.{9,16}$", "^(.{0,7}|.{20,})$"))),
}
ROUNDS = 50


class Verdict(NamedTuple):
    """The final classifier of a kind: a weight for each labeler's vote for and against, and one for every span."""

    bias: float
    votes: tuple[tuple[float, float], ...]


def base_spans(text: Column) -> list[Column]:
    """Spans of each exact kind."""
    ip_parts = lambda x: F.forall(F.split(x["found"], r"\."), lambda p: p.cast("double") <= 255)
    n_digits = lambda x: F.length(digits(x["found"]))
    found = [matches(text, EMAIL), F.filter(matches(text, IP), ip_parts),
             F.filter(matches(text, CARD), lambda x: n_digits(x).between(16, 19) & F.call_function("luhn_check", digits(x["found"]))),
             F.filter(matches(text, PHONE), lambda x: n_digits(x).between(8, 15))]
    return [labelled(rows, kind) for rows, kind in zip(found, KINDS)]


def candidates(text: Column, kind: str) -> Column:
    """Candidates of a kind, each with its labelers' votes: 1, 0, or -1 for none."""

    def judged(x: Column) -> Column:
        part = {"found": x["found"], "digits": digits(x["found"]), "before": x["before"]}
        votes = []
        for labeler in JUDGED[kind].labelers:
            for_it, against = part[labeler.part].rlike(labeler.for_it), part[labeler.part].rlike(labeler.against)
            votes.append(F.when(for_it & ~against, 1).when(against & ~for_it, 0).otherwise(-1))
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(kind).alias("kind"), F.array(*votes).alias("votes"))

    found = matches(text, JUDGED[kind].pattern)
    return F.transform(F.filter(found, lambda x: F.length(digits(x["found"])) >= 7) if kind == "number" else found, judged)


def learn(patterns: list[tuple[tuple[int, ...], int]], share: float = 0.3) -> Verdict:
    """Reliabilities by expectation-maximisation over (votes, how many spans), then a logistic classifier of the votes
    fitted to its verdicts. It starts from the assumption that labelers are right more often than not."""
    total = sum(n for _, n in patterns)
    if not total:
        return Verdict(-1.0, ())
    labelers = len(patterns[0][0])
    right = [[0.3, 0.7]] * labelers  # right[l][c]: probability that a vote of l is "for" if the truth is c
    for _ in range(ROUNDS):
        belief = []
        for votes, _ in patterns:
            odds = [math.log(1 - share), math.log(share)]
            for v, r in zip(votes, right):
                if v >= 0:
                    odds = [o + math.log(p if v else 1 - p) for o, p in zip(odds, r)]
            belief.append(1 / (1 + math.exp(max(-500, min(500, odds[0] - odds[1])))))
        weight = lambda c, keep: sum(n * (b if c else 1 - b) for (v, n), b in zip(patterns, belief) if keep(v))
        share = (weight(1, lambda v: True) + 1) / (total + 4)
        right = [[(weight(c, lambda v: v[i] == 1) + (2 if c else 1)) / (weight(c, lambda v: v[i] >= 0) + 3) for c in (0, 1)] for i in range(labelers)]
    rows = [([1.0, *(float(x == k) for x in v for k in (0, 1))], n / total, b) for (v, n), b in zip(patterns, belief)]
    w = [0.0] * (2 * labelers + 1)
    for _ in range(2000):
        errors = [(x, n * (b - 1 / (1 + math.exp(-sum(map(float.__mul__, w, x)))))) for x, n, b in rows]
        w = [a + 2 * (sum(x[i] * e for x, e in errors) - 1e-4 * a) for i, a in enumerate(w)]
    return Verdict(w[0], tuple(zip(w[1::2], w[2::2])))


def _overlaps(x: Column, spans: str, only: Column | None = None) -> Column:
    return F.exists(spans, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"]) & (y["kind"] < x["kind"] if only is None else only))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``found`` (exact spans by kind, then start) and ``judged`` (accepted
    addresses, names and numbers that touch none of them, by kind, then start), each with ``start``, ``end``, ``kind``.

    A name or number inside an accepted address is part of the address. Missing texts are empty. Rows that repeat or lack
    a ``doc_id`` are reported each by itself.
    """
    text = F.col("text")
    proposed = all_of([candidates(text, kind) for kind in JUDGED])
    spans = saved(texts_of(docs).select("doc_id", all_of(base_spans(text)).alias("found"), proposed.alias("proposed")), "personal")
    free = F.filter("proposed", lambda x: ~_overlaps(x, "found", F.lit(True)))
    patterns = spans.select(F.explode(free).alias("x")).groupBy("x.kind", "x.votes").count().collect()
    models = {kind: learn(sorted((tuple(r["votes"]), r["count"]) for r in patterns if r["kind"] == kind), JUDGED[kind].share) for kind in JUDGED}

    def personal(x: Column) -> Column:
        decided = F.lit(False)
        for kind, model in models.items():
            weights = (F.when(x["votes"][i] == 1, yes).when(x["votes"][i] == 0, no).otherwise(0.0) for i, (no, yes) in enumerate(model.votes))
            decided = F.when(x["kind"] == kind, sum(weights, F.lit(model.bias)) > 0).otherwise(decided)
        return decided

    accepted = F.transform(F.filter(free, personal), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))
    return spans.select("doc_id", "found", accepted.alias("judged")).withColumn("judged", F.filter("judged", lambda x: ~_overlaps(x, "judged")))


def documents_with_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return find_personal_data(table(spark, sf_dir, "documents")).select(
        "doc_id", *(number_of("found", kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(F.col("found")).cast("binary"), 256).alias("base_sha256"), listed(F.concat("found", "judged")).alias("spans"))
