"""Personal data: all names, numbers and addresses here are made up for the tests."""

import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetcount.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def by_plain_expressions(text):
    """The certain kinds by one expression each, without shortcuts."""
    out = []
    for kind in personal_data.CERTAIN_KINDS:
        out += [(kind.name, *m.span()) for m in re.finditer(PLAIN[kind.name], text) if kind.confirm(m[0])]
    return out


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="ab1255 .@+-()é\n_%", max_size=60))
def test_certain_kinds_equal_plain_expressions(text):
    assert [s[:3] for s in personal_data.personal_spans(text, personal_data.CERTAIN_KINDS)] == by_plain_expressions(text)


def kinds(text):
    return {(kind, text[start:end]) for kind, start, end, _ in personal_data.personal_spans(text)}


def test_checks_and_context():
    assert kinds("4111 1111 1111 1111 4111 1111 1111 1111") == set()  # one long number
    assert kinds("4111 1111 1111 1111, 4111 1111 1111 1112") == {("card", "4111 1111 1111 1111")}
    assert kinds("pay to DE89 3704 0044 0532 0130 00 NOW") == {("iban", "DE89 3704 0044 0532 0130 00")}
    assert ("iban", "DE89 3704 0044 0532 0130 01") not in kinds("pay to DE89 3704 0044 0532 0130 01")
    assert kinds("call 030 1234 5678") == {("local_phone", "030 1234 5678")}
    assert kinds("sum 030 1234 5678") == set()
    assert kinds("amex 378282246310005") == {("short_card", "378282246310005")}
    assert kinds("id 378282246310005") == set()
    assert kinds("ssn 123-45-6789") == {("us_ssn", "123-45-6789")}
    assert kinds("order 123-45-6789") == set()
    assert kinds("1.2.3.256 001.2.3.4 9999999999.1.1.1") == {("ip", "001.2.3.4")}
    near, far = "card 4111111111111111", "4111111111111111"
    assert personal_data.personal_spans(near)[0][3] > personal_data.personal_spans(far)[0][3]


def test_long_texts_take_time_in_proportion():
    started = time.time()
    for sign in ("a", "1", "1 ", "+1", "@", "a.", "1.", "(", "A1"):
        personal_data.personal_spans(sign * 300_000)
    assert time.time() - started < 60


def test_table(spark):
    text = "é write to ann@mail.example.org or +1 (555) 010-9999"
    rows = [(1, None, "x"), (2, "", "x"), (3, text, "x"), (3, text, "x"), (None, text, None), (4, "no data " * 50_000 + text, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r.doc_id: r.found for r in docs.select("doc_id", personal_data.find_personal_data(F.col("text")).alias("found")).collect()}
    assert found[1] == found[2] == [] and found[3] == found[None]
    assert [(s.kind, text[s.start : s.end]) for s in found[3]] == [("email", "ann@mail.example.org"), ("phone", "+1 (555) 010-9999")]
    assert [s.start for s in found[4]] == [s.start + 400_000 for s in found[3]]
    clean = personal_data.redact(docs).where("doc_id < 4").orderBy("doc_id").collect()
    assert [r.text for r in clean] == [None, "", *["é write to <email> or <phone>"] * 2] and clean[0].spans == "x"
    assert docs.where("false").select(personal_data.find_personal_data(F.col("text"))).count() == 0
