"""Finding and masking personal data in documents.

Four kinds have a fixed form and count wherever it is met: e-mail and IP
addresses, payment card and telephone numbers.  Secrets, people's names, postal
addresses and dates of birth have no form of their own, so three weak labelers
(the form, a list of telling words, the words before) vote on each candidate.
Expectation-maximisation estimates from the votes alone how far each labeler can
be trusted for each kind, and the candidates labelled that way train the
classifier that decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold.llm.expressions import let
from carefold.llm.storage import written
from carefold.sources.tables import read_table

# A match starts where a run of its characters starts, or where the last match ended:
# from anywhere else in the run it would fail the same way.  With possessive repeats
# this keeps the search linear in very long texts.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

KINDS = ("email", "ip", "card", "phone", "secret", "name", "address", "birthdate")
FIXED = 4  # of these have a fixed form; the others are voted on

CONTEXT = 32  # characters before a candidate that the labelers see
ROUNDS = 25
TRUST = 20  # votes that the first guess at a labeler's reliability is worth
BLOCK = 200  # matches whose places are added up together

# Keys: an unbroken run of 16 or more characters with a digit in it. Passwords: whatever is given after such a word.
KEY = r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{16,}+"
PASSWORD = r"(?<=[=:\x20\"'])(?<=[=:][\x20\"']{0,2})(?<=(?i:password|passwd|passphrase|pwd)[\"']?\x20?[=:]\x20?[\"']?)[^\s\"',;]{6,}+"
SECRET_WORDS = r"(?i)(?:^|[^a-z])(?:token|key|secret|password|passwd|passphrase|pwd|bearer|credential|auth)s?[^a-z]{0,4}$"
HARMLESS_WORDS = r"(?i)(?:commit|revision|hash|sha-?[0-9]*|md5|checksum|digest|etag|uuid|version|file|path|https?|www)[^a-z]{0,4}$"
ASSIGNED = r"[=:]\s*[\"']?$"

# A name: capitalised words in a row, or one after a title. Words that often stand before a name don't belong to it.
CAPITALISED = r"\p{Lu}[\p{Ll}'’][\p{L}'’-]*+"
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Herrn|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra|Don|Doña"
LEADING_WORDS = f"{TITLES}|The|Dear|Contact|Call|Ask|Hello|Hi|From|To|By|And|Name|Patient|Liebe|Lieber|Bonjour|Cher|Chère|Hola|Querido|Querida"
FIRST_NAMES = (
    "James John Robert Michael William David Richard Joseph Thomas Charles Mary Patricia Jennifer Linda Elizabeth Barbara "
    "Susan Jessica Sarah Karen Emily Emma Daniel Matthew Andrew George Peter Paul Anna Laura Alice Henry Jack Kevin "
    "Hans Klaus Jürgen Wolfgang Stefan Andreas Markus Matthias Uwe Heike Sabine Petra Monika Ursula Claudia Katrin Birgit Greta "
    "José Juan Carlos Luis Miguel Javier Antonio Manuel Francisco Pedro María Carmen Ana Lucía Isabel Elena Pilar Rosa "
    "Jean Pierre Michel Jacques Philippe Nicolas Luc Marie Nathalie Isabelle Sophie Camille Chloé Claire Julie Céline Élodie "
    "Ahmed Mohammed Ali Omar Fatima Aisha Wei Li Priya Raj Ivan Olga"
).split()
KNOWN = rf"(?:{'|'.join(FIRST_NAMES)})(?!\p{{L}})"
NAME = (  # "Later Mary Jones" begins with Mary
    rf"(?=\p{{Lu}})(?<![\p{{L}}'’-])(?!(?:{LEADING_WORDS})(?!\p{{L}}))(?!(?!{KNOWN}){CAPITALISED}\x20{KNOWN})"
    rf"(?:{CAPITALISED}(?:\x20(?:\p{{Lu}}\.\x20)?{CAPITALISED}){{1,3}}|(?<=(?<!\p{{L}})(?:{TITLES})\.?\x20){CAPITALISED})"
)
NOT_NAMES = (
    r"License|Licence|Public|University|Street|Road|Avenue|Company|Inc|Ltd|Corporation|Foundation|Party|River|Lake|Mountain|"
    r"City|County|State|States|Kingdom|Republic|North|South|East|West|Version|Software|Project|System|Day|Bank|Church|School"
)
NAME_CONTEXT = (
    rf"(?:(?<!\p{{L}})(?:{TITLES})\.?|(?i:(?:name|signed|sincerely|regards|contact|dear|patient|client|customer|called|"
    r"heißt|nom|appelle|nombre|llamo|llama)(?:\x20is|\x20ist)?[:,]?))\s{1,2}$"
)

SMALL_WORDS = r"(?:(?:de|du|des|del|la|le|las|les|los)\x20|[ld]['’]){0,3}"
ADDRESS = r"(?=[0-9\p{Lu}])(?<![\p{L}0-9])(?:" + "|".join([
    rf"(?<![\p{{L}}0-9])[0-9]{{1,5}}[A-Za-z]?\x20(?:{CAPITALISED}\x20){{1,4}}?(?:Street|St|Road|Rd|Avenue|Ave|Boulevard|Blvd|Lane|Drive|Court|Way|Place|Square)(?!\p{{L}})",
    rf"(?<![\p{{L}}0-9])[0-9]{{1,5}}(?:\x20?(?:bis|ter))?,?\x20(?:rue|avenue|boulevard|place|chemin|impasse|quai)\x20{SMALL_WORDS}{CAPITALISED}(?:\x20{CAPITALISED}){{0,3}}",
    rf"(?<!\p{{L}})(?:Calle|Avenida|Plaza|Paseo)\x20{SMALL_WORDS}{CAPITALISED}(?:\x20{CAPITALISED}){{0,3}},?\x20[0-9]{{1,5}}",
    rf"(?<![\p{{L}}-])(?:\p{{Lu}}[\p{{L}}-]{{1,40}}?|(?:{CAPITALISED}\x20){{1,2}})(?i:straße|strasse|str\.|gasse|allee|platz|weg|ufer|damm)\x20[0-9]{{1,5}}[a-z]?(?![\p{{L}}0-9])",
]) + ")"
CLEAR_STREETS = r"(?i)street|road|avenue|boulevard|blvd|rue|chemin|impasse|calle|avenida|paseo|stra(?:ß|ss)e|str\.|gasse|allee"
ADDRESS_CONTEXT = (
    r"(?i)(?:(?:address|lives?|living|resides?|at|to|home|anschrift|adresse|wohnt|wohnhaft|habite|domicile|dirección|domicilio|vive)"
    r"(?:\x20(?:at|in|der|au|en|is|ist)){0,2}:?|[:,])\s{1,2}$"
)

MONTHS = (
    r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec|Mär|Mai|Okt|Dez|janv|févr|mars|avr|juin|juil|août|sept|oct|nov|déc|"
    r"ene|feb|abr|may|jun|jul|ago|sep|dic)\p{L}{0,7}\.?"
)
DATE = (
    rf"(?=[0-9\p{{L}}])(?<![0-9\p{{L}}./-])(?:(?:[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}|[0-9]{{1,2}}([./-])[0-9]{{1,2}}\1[0-9]{{2,4}}|"
    rf"[0-9]{{1,2}}(?:st|nd|rd|th|er|\.)?\x20(?:de\x20)?{MONTHS}\x20(?:de\x20)?[0-9]{{4}})(?![0-9-])|"
    rf"(?<!\p{{L}}){MONTHS}\x20[0-9]{{1,2}}(?:st|nd|rd|th)?,?\x20[0-9]{{4}}(?![0-9]))"
)
BIRTH_WORDS = (
    r"(?i)(?<!\p{L})(?:born|birth|birthday|birthdate|d\.?o\.?b\.?|geboren|geb\.?|geburtsdatum|née?|naissance|"
    r"nacid[oa]|nacimiento)(?!\p{L})[^.!?\n]*+$"
)

# For each kind: whether a text may hold any, and the candidates.
CANDIDATES = {
    "secret": (r"(?=[0-9Pp])(?:[0-9]|[Pp](?:ass(?:w|phrase)|wd|ASS|WD))", f"{PASSWORD}|{KEY}"),
    "name": (r"\p{Lu}[\p{L}.'’-]*+\x20\p{Lu}", NAME),
    "address": (r"[0-9],?\x20\p{L}|\x20[0-9]", ADDRESS),
    "birthdate": (r"[0-9]{4}|[0-9][./-][0-9]", DATE),
}

# First guess for each kind: the share of candidates that are one; then, labeler by labeler (form, words, context),
# how often it votes for a true candidate and for a false one.
FIRST_GUESS = {
    "secret": (0.5, (0.8, 0.3), (0.95, 0.05), (0.8, 0.2)),
    "name": (0.4, (0.9, 0.5), (0.7, 0.05), (0.5, 0.05)),
    "address": (0.5, (0.9, 0.4), (0.8, 0.3), (0.7, 0.2)),
    "birthdate": (0.3, (0.9, 0.7), (0.95, 0.02), (0.6, 0.3)),
}


def matches(text: Column, pattern: str) -> Column:
    """Every match from left to right: array of struct<start, end, value, before>, in code points."""
    pieces = F.zip_with(
        F.split(text, pattern),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")),
    )
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def add(seen: Column, piece: Column) -> Column:
        begin = seen["at"] + F.char_length(piece["gap"])
        end = begin + F.char_length(piece["value"])
        match = F.struct(
            begin.alias("start"), end.alias("end"), piece["value"].alias("value"), F.right(piece["gap"], F.lit(CONTEXT)).alias("before")
        )
        return F.when(piece["value"].isNull(), seen).otherwise(
            F.struct(end.alias("at"), F.concat(seen["found"], F.array(match)).alias("found"))
        )

    def by_block(every: Column) -> Column:
        """Adds up a block of matches at a time, so that the growing list is copied once for each block."""

        def add_block(seen: Column, block: Column) -> Column:
            start = F.struct(seen["at"].alias("at"), none.alias("found"))
            return let(
                F.aggregate(F.slice(every, block * BLOCK + 1, F.lit(BLOCK)), start, add),
                lambda b: F.struct(b["at"].alias("at"), F.concat(seen["blocks"], F.array(b["found"])).alias("blocks")),
            )

        blocks = F.sequence(F.lit(0), F.floor((F.size(every) - 1) / BLOCK).cast("int"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int,value:string,before:string>>>").alias("blocks"))
        return F.flatten(F.aggregate(blocks, start, add_block)["blocks"])

    return let(pieces, by_block)


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.char_length(digits) - i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.char_length(digits) - 1), F.lit(0), add) % 10 == 0


def as_spans(found: Column, kind: int) -> Column:
    """Matches as array of struct<start, kind, end>."""
    return F.transform(
        found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"))
    )


def fixed_form_spans(text: Column) -> Column:
    """Spans of the four kinds with a fixed form: array of struct<start, kind, end>, kinds by number."""

    def digits(m: Column) -> Column:
        return F.regexp_replace(m["value"], "[^0-9]", "")

    def card(m: Column) -> Column:
        return F.when(F.char_length(digits(m)).between(12, 19), passes_luhn(digits(m))).otherwise(F.lit(False))

    found = [
        (F.contains(text, F.lit("@")), EMAIL, lambda m: F.lit(True)),
        (F.rlike(text, F.lit(r"[0-9]\.[0-9]")), IP, lambda m: F.rlike(m["value"], F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))),
        (F.rlike(text, F.lit("[0-9][\x20-]?[0-9]")), CARD, card),
        (F.contains(text, F.lit("+")), PHONE, lambda m: F.char_length(digits(m)).between(9, 15)),
    ]
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    kinds = [
        F.when(possible, as_spans(F.filter(matches(text, pattern), valid), kind)).otherwise(none)
        for kind, (possible, pattern, valid) in enumerate(found)
    ]
    return F.sort_array(F.concat(*kinds))


def yes(text: Column, pattern: str) -> Column:
    """1 where the pattern is found, else 0."""
    return F.rlike(text, F.lit(pattern)).cast("int")


def secret_signs(value: Column, before: Column) -> tuple[list[Column], Column]:
    """The labelers' votes on a possible key or password, and its form."""
    hexadecimal = F.rlike(value, F.lit("^(?:[0-9a-f]+|[0-9A-F]+)$"))
    number = F.rlike(value, F.lit("^[0-9_/+-]+$"))
    votes = [
        F.when(number, 0).when(hexadecimal, 1).otherwise(yes(value, "[0-9][A-Za-z]+[0-9]|[a-z][A-Z]+[a-z].*[0-9]")),
        F.when(F.rlike(before, F.lit(SECRET_WORDS)), 1).when(F.rlike(before, F.lit(HARMLESS_WORDS)), 0).otherwise(-1),
        yes(before, ASSIGNED),
    ]
    length = F.least(F.lit(8), F.floor(F.char_length(value) / 8)).cast("string")
    return votes, F.concat(F.when(number, F.lit("number")).when(hexadecimal, F.lit("hexadecimal")).otherwise(F.lit("mixed")), length)


def name_signs(value: Column, before: Column) -> tuple[list[Column], Column]:
    """The labelers' votes on capitalised words that may be a person's name, and how many words they are."""
    thing = rf"(?<!\p{{L}})(?:{NOT_NAMES})(?!\p{{L}})|\p{{Lu}}{{3}}"
    words = F.split(value, "[ -]")
    return [1 - yes(value, thing), F.get(words, F.lit(0)).isin(FIRST_NAMES).cast("int"), yes(before, NAME_CONTEXT)], F.size(words).cast("string")


def address_signs(value: Column, before: Column) -> tuple[list[Column], Column]:
    """The labelers' votes on a street with a number, and whether the number comes first."""
    votes = [1 - yes(value, r"(?<![0-9])(?:0|[0-9]{5})"), yes(value, CLEAR_STREETS), yes(before, ADDRESS_CONTEXT)]
    return votes, yes(value, "^[0-9]").cast("string")


def birthdate_signs(value: Column, before: Column) -> tuple[list[Column], Column]:
    """The labelers' votes on a date that may be someone's date of birth, and whether it names the month."""
    votes = [yes(value, r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])"), yes(before, BIRTH_WORDS), yes(before, r"(?i)(?:[:(*]|\b(?:on|am|le|el))\s*$")]
    return votes, yes(value, r"\p{L}").cast("string")


SIGNS = {"secret": secret_signs, "name": name_signs, "address": address_signs, "birthdate": birthdate_signs}


def candidates(text: Column) -> Column:
    """What may be personal data without a fixed form: array of struct<start, end, kind, votes, features>.

    A vote is 1 for personal data, 0 against, -1 for no opinion.  The features are the
    votes and the candidate's form.
    """
    none = F.array().cast("array<struct<start:int,end:int,kind:int,votes:array<int>,features:array<string>>>")

    def found(kind: str) -> Column:
        possible, pattern = CANDIDATES[kind]

        def judged(m: Column) -> Column:
            votes, form = SIGNS[kind](m["value"], m["before"])

            def candidate(v: Column) -> Column:
                signs = [F.concat(F.lit(f"{kind} {i} "), F.get(v, F.lit(i)).cast("string")) for i in range(len(votes))]
                return F.struct(
                    m["start"].alias("start"),
                    m["end"].alias("end"),
                    F.lit(KINDS.index(kind)).alias("kind"),
                    v.alias("votes"),
                    F.array(*signs, F.concat(F.lit(f"{kind} form "), form)).alias("features"),
                )

            return let(F.array(*votes), candidate)

        return F.when(F.rlike(text, F.lit(possible)), F.transform(matches(text, pattern), judged)).otherwise(none)

    return F.concat(*map(found, CANDIDATES))


def log_odds(model: Column, votes: Column) -> Column:
    """How likely a candidate with these votes is personal data, given each labeler's reliability."""

    def weight(labeler: Column, vote: Column) -> Column:
        agreed = F.when(vote == 1, labeler["right"] / labeler["wrong"]).otherwise((1 - labeler["right"]) / (1 - labeler["wrong"]))
        return F.when(vote < 0, F.lit(0.0)).otherwise(F.ln(agreed))

    prior = F.ln(model["prior"] / (1 - model["prior"]))
    return F.aggregate(F.zip_with(model["labelers"], votes, weight), prior, lambda a, x: a + x)


def first_guess(kind: Column) -> Column:
    """What is assumed of a kind's labelers before any vote is seen: struct<prior, labelers>."""

    def guess(prior: float, *labelers: tuple[float, float]) -> Column:
        rates = [F.struct(F.lit(right).alias("right"), F.lit(wrong).alias("wrong")) for right, wrong in labelers]
        return F.struct(F.lit(prior).alias("prior"), F.array(*rates).alias("labelers"))

    return F.get(F.array(*[guess(*FIRST_GUESS[k]) for k in KINDS[FIXED:]]), kind - FIXED)


def labeler_reliability(patterns: Column, guess: Column, labelers: int = 3) -> Column:
    """Expectation-maximisation over the vote patterns (array of struct<votes, n>) of one kind.

    Gives struct<prior, labelers: array<struct<right, wrong>>>: how often a labeler
    votes for a candidate that is personal data, and for one that is none.  The first
    ``guess`` counts as much as ``TRUST`` votes, so few candidates can't overturn it.
    """

    def total(of: Column, value) -> Column:
        return F.aggregate(of, F.lit(0.0), lambda a, p: a + value(p))

    def step(model: Column, _: Column) -> Column:
        def split_by_odds(p: Column) -> Column:
            share = 1 / (1 + F.exp(-log_odds(model, p["votes"])))
            return F.struct(p["votes"].alias("votes"), (p["n"] * share).alias("personal"), (p["n"] * (1 - share)).alias("other"))

        def rate(weighed: Column, j: int, side: str) -> Column:
            vote = lambda p: p["votes"][j]
            yes = total(weighed, lambda p: F.when(vote(p) == 1, p[side]).otherwise(F.lit(0.0)))
            cast = total(weighed, lambda p: F.when(vote(p) >= 0, p[side]).otherwise(F.lit(0.0)))
            assumed = guess["labelers"][j]["right" if side == "personal" else "wrong"]
            return (yes + TRUST * assumed) / (cast + TRUST)

        return let(
            F.transform(patterns, split_by_odds),
            lambda weighed: F.struct(
                (
                    (total(weighed, lambda p: p["personal"]) + TRUST * guess["prior"]) / (total(patterns, lambda p: p["n"]) + TRUST)
                ).alias("prior"),
                F.array(
                    *[F.struct(rate(weighed, j, "personal").alias("right"), rate(weighed, j, "other").alias("wrong")) for j in range(labelers)]
                ).alias("labelers"),
            ),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), guess, step)


def span_classifier(found: DataFrame) -> dict[str, float]:
    """Weights of a naive Bayes classifier by feature, each kind's "prior" among them, from all ``candidates``.

    The features have a few dozen values in all, so the model is that small for any input.
    """
    each = found.select(F.explode("candidates").alias("c")).select("c.kind", "c.votes", "c.features")
    patterns = each.groupBy("kind", "votes").agg(F.count(F.lit(1)).cast("double").alias("n"))
    labelled = (
        patterns.groupBy("kind").agg(F.collect_list(F.struct("votes", "n")).alias("patterns"))
        .select("kind", "patterns", labeler_reliability(F.col("patterns"), first_guess(F.col("kind"))).alias("model"))
        .select("kind", "model", F.explode("patterns.votes").alias("votes"))
        .select("kind", "votes", (1 / (1 + F.exp(-log_odds(F.col("model"), F.col("votes"))))).alias("share"))
    )
    prior = F.concat(F.get(F.array(*map(F.lit, KINDS)), F.col("kind")), F.lit(" prior"))
    counts = (
        each.groupBy("kind", "votes", "features").agg(F.count(F.lit(1)).alias("n"))
        .join(F.broadcast(labelled), ["kind", "votes"])
        .select("n", "share", F.explode(F.concat("features", F.array(prior))).alias("feature"))
        .groupBy("feature")
        .agg(F.sum(F.col("n") * F.col("share")).alias("personal"), F.sum(F.col("n") * (1 - F.col("share"))).alias("other"))
    )
    rows = {r["feature"]: (r["personal"] + 0.5, r["other"] + 0.5) for r in counts.collect()}
    weights = {}
    for feature, (personal, other) in rows.items():
        of_kind = rows[feature.split(" ")[0] + " prior"]
        weights[feature] = personal / other if feature.endswith(" prior") else (personal / of_kind[0]) / (other / of_kind[1])
    return weights


def voted_spans(found: Column, classifier: dict[str, float]) -> Column:
    """Those of the ``candidates`` that the classifier takes for personal data: array of struct<start, kind, end>."""
    weights = F.create_map(*[F.lit(x) for pair in (classifier or {"": 1.0}).items() for x in pair])
    kinds = F.array(*map(F.lit, KINDS))

    def weight(feature: Column) -> Column:
        return F.ln(F.coalesce(F.try_element_at(weights, feature), F.lit(1.0)))

    def personal(c: Column) -> Column:
        prior = weight(F.concat(F.get(kinds, c["kind"]), F.lit(" prior")))
        return F.aggregate(c["features"], prior, lambda a, f: a + weight(f)) > 0

    return F.transform(
        F.filter(found, personal), lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end"))
    )


def searched(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``fixed`` spans and ``candidates`` of every document, from one pass over the texts."""
    text = F.coalesce("text", F.lit(""))
    return written(
        documents.select("doc_id", fixed_form_spans(text).alias("fixed"), candidates(text).alias("candidates")), "personal-data"
    )


def personal_data(documents: DataFrame) -> DataFrame:
    """Where each document holds personal data, one row per document.

    ``spans`` lists all as kind:start:end by start, in code points with the end
    exclusive; ``base_sha256`` is the digest of that list for the kinds with a fixed
    form only.  A NULL or empty text has no spans.
    """
    found = searched(documents)
    kinds = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        each = lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
        return F.array_join(F.transform(F.sort_array(spans), each), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("fixed", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    every = F.concat("fixed", voted_spans(F.col("candidates"), span_classifier(found)))
    return found.select(
        "doc_id",
        *map(count, KINDS[:FIXED]),
        F.sha2(listed(F.col("fixed")), 256).alias("base_sha256"),
        listed(every).alias("spans"),
    )


def masked(documents: DataFrame) -> DataFrame:
    """The documents with every span of personal data replaced by its kind, such as ``[email]``.

    Overlapping spans become one mask, named for the first.  Other columns, and a
    NULL text, stay as they are.
    """
    classifier = span_classifier(searched(documents))
    text = F.col("text")
    kinds = F.array(*map(F.lit, KINDS))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))

    def cut(seen: Column, span: Column) -> Column:
        gap = F.substring(text, seen["at"] + 1, span["start"] - seen["at"])
        mask = F.concat(F.lit("["), F.get(kinds, span["kind"]), F.lit("]"))
        return F.when(span["start"] < seen["at"], F.struct(F.greatest(seen["at"], span["end"]).alias("at"), seen["pieces"])).otherwise(
            F.struct(span["end"].alias("at"), F.concat(seen["pieces"], F.array(gap, mask)).alias("pieces"))
        )

    spans = F.sort_array(F.concat(fixed_form_spans(text), voted_spans(candidates(text), classifier)))

    def rebuilt(found: Column) -> Column:
        return let(
            F.aggregate(found, start, cut),
            lambda r: F.concat(F.array_join(r["pieces"], ""), F.substring(text, r["at"] + 1, F.char_length(text))),
        )

    new_text = let(spans, lambda found: F.when(F.size(found) > 0, rebuilt(found)).otherwise(text)).alias("text")
    return documents.select(*[new_text if c == "text" else documents[c] for c in documents.columns])


def documents_with_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """The personal data of every document of ``tables``."""
    return personal_data(read_table(spark, tables, "documents"))
