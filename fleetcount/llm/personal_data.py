"""Personal data in texts: expressions propose spans, checksums and ranges confirm them, and
words nearby adjust their scores."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL_SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
WORD = re.compile(r"[^\W\d_]+")
NOT_DIGIT = re.compile("[^0-9]+")
#: Characters before and after a span in which context words count.
REACH = 40


def digits(span: str) -> str:
    return NOT_DIGIT.sub("", span)


def luhn(number: str) -> bool:
    """Whether the last digit is the check digit of a payment card."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international account number has the right check digits."""
    signs = account.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in signs[4:] + signs[:4])) % 97 == 1


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@`` outwards: time stays in proportion to the text even where
    it is one long row of letters."""
    free = 0
    for hit in DOMAIN.finditer(text):
        at = hit.start()
        low = max(free, text.rfind("@", free, at) + 1)
        start = low + len(text[low:at].rstrip(LOCAL_SIGNS))
        if start < at:
            free = hit.end()
            yield start, free


def matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text))


def account_spans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, with or without spaces. Capitals that follow may look like a part of the
    number, so the longest start that passes the check is taken."""
    for hit in re.finditer(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])", text):
        ends = [hit.start() + m.start() for m in re.finditer(r"(?= |$)", hit[0])]
        yield next(((hit.start(), end) for end in reversed(ends) if end - hit.start() >= 15 and mod97(text[hit.start() : end])), hit.span())


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``score`` is what a confirmed span has by itself; a word of
    ``hints`` nearby adds 0.3, one of ``doubts`` takes 0.3 away. A span below ``least`` is
    dropped; ``least`` of 0 keeps every confirmed one."""

    name: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    hints: frozenset[str]
    doubts: frozenset[str] = frozenset()
    least: float = 0.0


def words(text: str) -> frozenset[str]:
    return frozenset(text.split())


PHONE_HINTS = words("phone telephone tel mobile cell fax call telefon handy móvil teléfono llame téléphone appelez portable")
CARD_HINTS = words("card visa mastercard amex credit debit cvv karte kreditkarte tarjeta carte")
NUMBER_DOUBTS = words("order invoice isbn serial version ticket article item bestellnummer pedido commande")

#: Kinds found wherever their check holds.
CERTAIN_KINDS = [
    Kind("email", email_spans, lambda s: True, 0.9, words("email mail contact write kontakt correo courriel")),
    Kind(
        "ip",
        # a row of digits is tried once, from its first digit
        matches(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
        lambda s: all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in s.split("."))),
        0.6,
        words("ip address host server client adresse dirección"),
        words("version release section chapter kapitel"),
    ),
    Kind("card", matches(r"[0-9](?:[ -]?[0-9])+"), lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s)), 0.7, CARD_HINTS, NUMBER_DOUBTS),
    Kind("phone", matches(r"\+[0-9][ ().0-9-]+[0-9]"), lambda s: 8 <= len(digits(s)) <= 15, 0.7, PHONE_HINTS, NUMBER_DOUBTS),
]

#: Kinds that other numbers often look like: they need a strong check or a word that names them.
LIKELY_KINDS = [
    Kind("iban", account_spans, mod97, 0.8, words("iban account bank konto cuenta compte bic swift"), least=0.5),
    Kind(
        "short_card",
        matches(r"(?<![0-9+])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,14}(?![ -]?[0-9])"),
        lambda s: luhn(digits(s)),
        0.3,
        CARD_HINTS,
        NUMBER_DOUBTS,
        least=0.5,
    ),
    Kind(
        "us_ssn",
        matches(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"),
        lambda s: True,
        0.5,
        words("ssn social security taxpayer"),
        NUMBER_DOUBTS,
        least=0.5,
    ),
    Kind(
        "local_phone",
        matches(r"(?<![0-9+.(-])(?<![0-9)] )\(?[0-9]{2,5}\)?[ /.-][0-9]{3,4}(?:[ .-]?[0-9]{2,4}){1,2}(?![ .-]?[0-9])"),
        lambda s: 8 <= len(digits(s)) <= 12,
        0.3,
        PHONE_HINTS,
        NUMBER_DOUBTS,
        least=0.5,
    ),
]
KINDS = CERTAIN_KINDS + LIKELY_KINDS


def personal_spans(text: str | None, kinds: list[Kind] = KINDS) -> list[tuple[str, int, int, float]]:
    """``kind, start, end, score`` by kind as listed, then start; the end is exclusive. Matches of
    a kind don't overlap, those of different kinds may."""
    found = []
    for kind in kinds if text else []:
        for start, end in kind.propose(text):
            if kind.confirm(text[start:end]):
                near = {w.lower() for w in WORD.findall(text[max(0, start - REACH) : start] + " " + text[end : end + REACH])}
                score = kind.score + 0.3 * bool(near & kind.hints) - 0.3 * bool(near & kind.doubts)
                if score >= kind.least:
                    found.append((kind.name, start, end, round(min(1.0, score), 2)))
    return found


def find_personal_data(text: Column) -> Column:
    """The spans of personal data in ``text``: an array of ``kind, start, end, score``, by kind as
    in ``KINDS``, then start. Places count characters from 0, the end is exclusive. Whole texts
    are searched; null and empty texts have no spans, and every row is judged by itself, so
    repeated rows get equal results."""

    @F.pandas_udf("array<struct<kind: string, start: long, end: long, score: double>>")
    def spans(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "score")
        return pd.Series([[dict(zip(names, s)) for s in personal_spans(t)] for t in texts], dtype=object)

    return spans(text)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as in
    ``<email>``. Overlapping spans become one, named after the first. Null texts stay null."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            parts, at = [], 0
            for kind, start, end, _ in sorted(personal_spans(text), key=lambda s: (s[1], -s[2])):
                if start >= at:
                    parts += [text[at:start], f"<{kind}>"]
                at = max(at, end)
            out.append("".join(parts) + text[at:] if parts else text)
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", redacted("text"))
