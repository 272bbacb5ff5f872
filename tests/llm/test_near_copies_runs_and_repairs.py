"""Fingerprint groups, periodic runs and repaired conversations against brute force, on texts made up for the tests."""

import random
import re

import pytest
import xxhash

from shopflow.llm import conversation_repair, jobs, periodic_runs, simhash

pick = random.Random(11)
WORDS = ["".join(pick.choices("abcdeghinorst", k=pick.randint(2, 8))) for _ in range(400)]


def plain_fingerprint(text):
    words = [w.lower() if w.isascii() else w for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    """Least id of each row's group, comparing all pairs."""
    prints = [plain_fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return [(rows[i][0], prints[i], least[group[i]]) for i in range(len(rows))]


def edited(words, n):
    words = list(words)
    for _ in range(n):
        words[pick.randrange(len(words))] = pick.choice(WORDS)
    return " ".join(words)


NEAR = [(100 * g + i, edited(base, i % 5)) for g in range(1, 5) for base in [pick.choices(WORDS, k=400)] for i in range(30)]
ODD = [(7, None), (3, ""), (9, " \n\t"), (None, ""), (12, "One"), (12, "One"), (13, "one"), (14, "Ünï çode\x85x y z"), (15, "a b"), (None, "only here"), (16, "w " * 5000)]


@pytest.mark.parametrize("block", [2048, 4])
@pytest.mark.parametrize("rows", [NEAR + ODD, []])
def test_groups_of_near_fingerprints(make_docs, monkeypatch, rows, block):
    monkeypatch.setattr(simhash, "BLOCK", block)  # small blocks, so that crowded places are split
    found = simhash.near_copies(make_docs(rows)).collect()
    key = lambda row: tuple((v is not None, v) for v in row)
    assert sorted([(r["doc_id"], r["print"] % 2**64, r["component_id"]) for r in found], key=key) == sorted(plain_groups(rows), key=key)
    if rows:
        assert len({r["component_id"] for r in found}) < len({r["print"] for r in found})


def plain_runs(words):
    """Every period tried at every place."""
    runs = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - q:
            stop = start
            while stop < len(words) - q and words[stop] == words[stop + q]:
                stop += 1
            run = words[start : stop + q]
            if len(run) >= max(6, 4 * q) and all(run[p:] != run[:-p] for p in range(1, q)):
                runs.append((start, len(run), q))
            start = stop + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    for _ in range(3000):
        words = pick.choices([b"a", b"b", b"c"][: pick.randint(1, 3)], k=pick.randint(0, 50))
        if words and pick.random() < 0.5:
            start, period = pick.randrange(len(words)), pick.randint(1, 10)
            words = words[:start] + (words[start : start + period] * len(words))[: len(words) - start]
        assert periodic_runs.find_runs(words) == plain_runs(words), words


def test_long_texts_of_few_words():
    assert periodic_runs.find_runs([b"x"] * 50_000) == [(0, 50_000, 1)]
    line = "the same line again".split()  # repeated, but never four times in a row
    assert periodic_runs.find_runs([w.encode() for i in range(5000) for w in [*line, str(i)]]) == []


@pytest.mark.parametrize("rows", [[(1, "x a b a b a b a b y"), (1, "x a b a b a b a b y"), (2, None), (None, "z " * 9), (3, ""), (4, "p q  r")], []])
def test_run_report(make_docs, rows):
    import hashlib

    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = sorted((tuple(r) for r in jobs.run_report(make_docs(rows)).collect()), key=str)
    nothing = (0, None, None, None, None, sha(""))
    twice = (1, 1, 1, 8, 2, 4000, sha("1,8,2\n"), sha("x a b y"))
    expected = [twice, twice, (2, *nothing, sha("")), (3, *nothing, sha("")), (4, *nothing, sha("p q r")), (None, 1, 0, 9, 1, 9000, sha("0,9,1\n"), sha("z"))]
    assert got == (sorted(expected, key=str) if rows else [])


def plain_repair(roles, faults):
    """Cost and edits of the best of all repairs, tried from the front."""
    best = [(3 * len(roles), "D" * len(roles))]

    def go(at, cost, edits, initials, inserted):
        if cost > best[0][0] or not re.fullmatch("s?(ua)*u?", initials):
            return
        if at == len(roles) and re.fullmatch("(s?(ua)+)?", initials):
            best[0] = min(best[0], (cost, edits))
        if inserted < len(roles) + 2:
            for initial in "ua":
                go(at, cost + 2, edits + "I", initials + initial, inserted + 1)
        if at < len(roles):
            go(at + 1, cost + 3, edits + "D", initials, inserted)
            if faults[at] in ("", "truncated"):
                cut = faults[at] == "truncated"
                if roles[at]:
                    go(at + 1, cost + cut, edits + "K", initials + roles[at][0], inserted)
                for initial in "ua":
                    go(at + 1, cost + cut + 2, edits + "R", initials + initial, inserted)

    go(0, 0, "", "", 0)
    return best[0]


def test_repairs_are_the_cheapest():
    for _ in range(800):
        n = pick.randint(0, 6)
        roles = pick.choices(["system", "user", "assistant", "user", "assistant", "tool", ""], k=n)
        faults = pick.choices(["", "", "", "blank", "duplicate", "truncated"], k=n)
        cost, edits = conversation_repair.lightest_repair(roles, faults)
        assert (cost, "".join(edit for edit, _ in edits)) == plain_repair(roles, faults), (roles, faults)


def test_repaired_conversations(spark):
    rows = [  # made-up chat turns
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),
        (2, 5, "assistant", "Yes."), (2, None, "user", "Is it"), (2, 5, "assistant", "Yes."), (2, 8, "user", None),
        (None, 0, None, "Who?"),
    ]
    schema = "conv_id bigint, turn bigint, role string, text string, found string, cost string"
    messages = spark.createDataFrame([(*row, "x", "y") for row in rows], schema)
    found = {r["conv_id"]: r.asDict(True) for r in conversation_repair.repaired_conversations(messages).collect()}
    text = lambda conv: [(m["role"], m["text"]) for m in found[conv]["messages"]]
    assert found[1]["audit"] == "KK" and found[1]["cost"] == 0
    assert text(2) == [("user", "Is it"), ("assistant", "Yes.")]
    assert [found[2][name] for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [2, 1, 1, 1, 1, 7, "KKDD"]
    assert found[None]["audit"] == "D"
    assert conversation_repair.repaired_conversations(messages.limit(0)).count() == 0
    report = {r["conv_id"]: r for r in jobs.repair_report(messages.where("conv_id = 1"), messages.where("conv_id is not null")).collect()}
    assert report[2]["audit"] == "" and report[2]["cost"] == 0 and report[1]["audit"] == "KK"
