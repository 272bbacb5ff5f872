"""Spans of personal data against regular expressions and planted values. All personal data here is made up."""

import random
import re

from shopflow.llm import private_data

KINDS = [*private_data.PATTERNS, *private_data.CANDIDATES]
# The fixed patterns as plain regular expressions.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = [int(d) for d in re.sub("[^0-9]", "", value)]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text):
    found = [(m.start(), number, m.end()) for number, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if passes(kind, m.group())]
    return sorted(found)


def test_base_spans_equal_plain_regular_expressions(make_docs):
    pick = random.Random(11)
    parts = ["a@b.c", "x.y@", "é", "+49 (30) 1234567", "+1", "10.0.0.", "255", "4111 1111 1111 1111", "4111-1111", "-", " ", ".", "\n", "7", "@", "999.1.2.3 "]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(1500)]
    texts += [" ".join(pick.choices(parts, k=4000)), "1.2.3.4 é +12 345 678 901 " * 700]
    rows = list(enumerate(texts)) + [(-1, None), (-1, None)]
    found = private_data.find_private_data(make_docs(rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        assert [(s.start, s.kind, s.end) for s in row.base] == expected(row.text or "")


def test_planted_names_addresses_and_keys_are_added(make_docs):
    pick, given = random.Random(4), ["Maria", "Thomas", "Olga", "Peter"]
    word = lambda: "".join(pick.choices("abdeilmnorst", k=6))
    planted, rows = {}, []
    for i in range(400):
        clean = " ".join(word() for _ in range(20)) + f". {word().title()} {word().title()} {word()} "
        value = {0: f"{given[i % 4]} {word().title()}", 1: f"{pick.randint(1, 99)} {word().title()} {word().title()} Street", 2: "".join(pick.choices("0123456789abcdef", k=32))}.get(i % 8)
        lead = {0: "contact ", 1: "lives at ", 2: 'token = "'}.get(i % 8, "")
        rows.append((i, clean + lead + (value or "") + ", " + word()))
        planted[i] = {(("name", "address", "other")[i % 8], value)} if value else set()
    for row in private_data.find_private_data(make_docs(rows)).collect():
        assert {(KINDS[s.kind], row.text[s.start : s.end]) for s in row.added} == planted[row.doc_id]


def test_without_rows(make_docs):
    assert private_data.find_private_data(make_docs([])).isEmpty()
