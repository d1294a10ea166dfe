"""Personal data in texts, found from anchors that such data cannot do without.

One pass of an Aho-Corasick automaton over a text finds at-signs, plus signs,
digits, address schemes and words that announce an account.  A parser for each
kind of anchor then expands to both sides, settles the boundaries and checks the
content.  Text without anchors is never looked at again.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache

import ahocorasick
from pyspark.sql import DataFrame

from tremora.llm.spans import Span, digest, joined, ordered
from tremora.llm.texts import map_texts

KINDS = ("email", "ip", "card", "phone", "login", "account")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9][0-9 .-]*")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/@:]*:[^\s/@]+(?=@)")
_ACCOUNT = re.compile(r"[ :#.]{0,3}(?=([A-Z]{2})[0-9]{2})")
# signs in an account number by country; other countries may use any length
ACCOUNT_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
_OF_LENGTH = {n: re.compile(rf"[A-Z0-9](?: ?[A-Z0-9]){{{n - 1}}}(?![A-Za-z0-9])") for n in range(15, 35)}

_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
ACCOUNT_CUES = ("IBAN", "iban", "Iban")


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, cues in (("email", "@"), ("phone", "+"), ("number", "0123456789"), ("login", ["://"]),
                       ("account", ACCOUNT_CUES)):
        for cue in cues:
            automaton.add_word(cue, kind)
    automaton.make_automaton()
    return automaton


def _digits(value: str) -> list[int]:
    return [int(c) for c in value if "0" <= c <= "9"]


def luhn(digits: list[int]) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def account_number(value: str) -> bool:
    """Whether the check digits of an international account number are right."""
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _account(text: str, start: int) -> re.Match | None:
    """The account number at ``start``, whatever words or numbers follow it."""
    if head := _ACCOUNT.match(text, start):
        length = ACCOUNT_LENGTHS.get(head[1])
        for n in [length] if length else range(34, 14, -1):
            if (account := _OF_LENGTH[n].match(text, head.end())) and account_number(account[0]):
                return account
    return None


def find_spans(text: str) -> list[Span]:
    """All spans of personal data in ``text``.

    Emails, addresses, cards and phone numbers are what their patterns match
    leftmost and without overlap within the kind; matches that fail their check
    are dropped and not tried again from a later start.
    """
    found, done = [], dict.fromkeys(("email", "number", "phone"), 0)
    for last, anchor in _anchors().iter(text):
        if anchor == "email":
            start = last
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (domain := _DOMAIN.match(text, last + 1)):
                done["email"] = domain.end()
                found.append(("email", start, domain.end()))
        elif anchor == "number":
            if last >= done["number"]:
                end = done["number"] = _NUMBERS.match(text, last).end()
                found += [("ip", *m.span()) for m in _IP.finditer(text, last, end)
                          if all(len(part) < 4 and int(part or 0) <= 255 for part in (part.lstrip("0") for part in m[0].split(".")))]
                found += [("card", *m.span()) for m in _CARD.finditer(text, last, end)
                          if 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits)]
        elif anchor == "phone":
            if last >= done["phone"] and (phone := _PHONE.match(text, last)):
                done["phone"] = phone.end()
                if 9 <= len(_digits(phone[0])) <= 15:
                    found.append(("phone", *phone.span()))
        elif anchor == "login":
            start = last - 2
            while start > 0 and text[start - 1] in _SCHEME:
                start -= 1
            if any(map(str.isalpha, text[start:last - 2])) and (login := _LOGIN.match(text, last + 1)):
                found.append(("login", *login.span()))
        elif account := _account(text, last + 1):
            found.append(("account", *account.span()))
    return found


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, counts of the base kinds, their digest, and all ``spans`` of every whole text.

    The base kinds are email, ip, card and phone.  ``login`` (user and password
    in an address) and ``account`` (international account numbers after their
    cue) come on top.  Spans count code points, the end exclusive.  A null or
    empty text has none.  Repeated rows each keep their row.  Other columns are
    not carried over.
    """
    def scan(text: str) -> tuple:
        spans = ordered(find_spans(text), KINDS)
        base = [span for span in spans if span[0] in KINDS[:4]]
        counts = Counter(kind for kind, _, _ in base)
        return (*(counts[kind] for kind in KINDS[:4]), digest(base), joined(spans))

    return map_texts(documents, lambda: scan,
                     "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
