"""Personal data without a fixed form, on sentences made up for these tests: no person, key or address is real."""

from __future__ import annotations

import re

from carefold.llm import personal_data

# Personal data stands between braces, its kind before it.
LABELLED = """
The report was signed by {name:Mary Jones} on Monday.
Dear {name:Peter Okafor}, thank you for your letter.
Please contact Dr. {name:Tremblay} about the results.
Patient: {name:Xiu Wang}, seen in the morning.
Later {name:Thomas A. Miller} and {name:Laura Stein} left the room.
Frau {name:Sabine Vogel} wohnt in der {address:Lindenstraße 12} in Bonn.
Mein Anwalt ist {name:Klaus-Peter Brandt} aus Kiel.
El paciente vive en {address:Calle Mayor 15}, cerca de la plaza.
La señora {name:Carmen Ortega} llegó tarde.
Elle habite au {address:12 rue de la Paix} depuis mai.
{name:Jean Moreau} est venu hier.
She lives at {address:221 Baker Street} with a dog.
Send it to {address:48 North Hill Road}, second floor.
Our address: {address:7 Orchard Lane}, by the mill.
He was born on {birthdate:12 May 1980} in a small town.
Date of birth: {birthdate:1975-03-09}
geb. {birthdate:24.12.1961} in Ulm
née le {birthdate:3 mars 1990} à Lyon
Nacido el {birthdate:5 de abril de 1988} en Sevilla.
password: {secret:hunter2secret}
aws_secret_access_key = {secret:wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY}
token = "{secret:2abc3ff2ca8fb1e4c565a0eb63815530a948bdde}"
api_key: {secret:Zk39dLq02MxPa71TtRw8}
See commit 3f786850e387550fdab836ed7e6dc881de23001b for the change.
sha256: 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b2b0b822cd15d6c15b0f00a08
Published under the General Public License in 1991.
The Apache Software Foundation met in New York City on 12 May 2021.
Order 1234-5678-9012-3456-7 was sent on 2020-01-02.
Version 12 of the program has 15 ways to sort a list.
The River Thames and Green Park are open on 03.04.2022.
La reunión fue el 5 de abril de 2019 en la Universidad.
Am 24.12.2020 war die Kirche in Bad Homburg geschlossen.
""".strip().splitlines()


def unmarked(line: str) -> tuple[str, set[str]]:
    """A line without its braces, and what they held as kind:start:end."""
    text, spans = "", set()
    for part in re.split(r"(\{\w+:[^}]+\})", line):
        marked = re.fullmatch(r"\{(\w+):(.+)\}", part)
        value = marked[2] if marked else part
        if marked:
            spans.add(f"{marked[1]}:{len(text)}:{len(text) + len(value)}")
        text += value
    return text, spans


def test_precision_and_recall_on_labelled_sentences(spark):
    texts = [unmarked(line) for line in LABELLED]
    rows = [(i, text, "more") for i, (text, _) in enumerate(texts)]
    found = {
        (r.doc_id, span)
        for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
        for span in r.spans.split(",")
        if span.split(":")[0] in personal_data.KINDS[personal_data.FIXED :]
    }
    true = {(i, span) for i, (_, spans) in enumerate(texts) for span in spans}
    show = lambda spans: [(span, texts[i][0]) for i, span in sorted(spans)]
    assert len(found & true) >= 0.9 * len(true), show(true - found)
    assert len(found & true) >= 0.9 * len(found), show(found - true)
    assert not {i for i, _ in found} & {i for i, (text, _) in enumerate(texts) if "commit" in text or "sha256" in text}


def test_a_text_alone_an_empty_table_and_many_matches(spark):
    schema = "doc_id long, text string"
    assert personal_data.masked(spark.createDataFrame([], schema)).count() == 0
    one = spark.createDataFrame([(1, "password: hunter2secret of Mary Jones")], schema)
    assert personal_data.masked(one).first().text == "password: [secret] of [name]"
    many = " ".join(f"😀 u{i}@example.org" for i in range(5000))
    row = personal_data.personal_data(spark.createDataFrame([(1, many), (None, None)], schema)).where("doc_id = 1").first()
    spans = [tuple(map(int, s.split(":")[1:])) for s in row.spans.split(",")]
    assert spans == [m.span() for m in re.finditer(r"u\d+@example.org", many)] and row.n_email == 5000
