"""Corpus operators against brute force, exact round trips and held-out rows, on small made-up texts."""

import os
import random
import re

import numpy as np
import pytest

from shopflow.llm import decontamination, fingerprints, line_dedup, packing, private_data, quotations, similarity_join, token_archive, token_counts, toxicity
from shopflow.llm.segments import WordEncoder, encoder, tokenizer_path
from shopflow.session import fresh_dir

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
pick = random.Random(5)
VOCABULARY = ["".join(pick.choices("abcdeghinorst", k=pick.randint(2, 9))) for _ in range(3000)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


LONG = prose(9000, 1)
ODD = [(1, "A line of text.\nSecond line here"), (2, None), (3, ""), (None, "no id, a line of text."), (4, "a LINE of text.\n\n x"),
       (4, "a LINE of text.\n\n x"), (5, LONG), (6, LONG + " end"), (7, "  \n\t it's <|endoftext|> ok  "), (8, "日本語 é́ 😀" * 40), (9, "x" * 3000)]


def library_ids(name, texts):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [e.ids for e in found]


@pytest.mark.parametrize("rows", [ODD, []])
def test_archive_round_trip(spark, make_docs, rows):
    path = fresh_dir(spark, "archive-test")
    token_archive.write_archive(make_docs(rows), path, tokenizer_path(BYTES))
    got = sorted(token_archive.read_documents(spark, path).collect(), key=lambda r: r["start"])
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    expected = [ids + [0] for ids in library_ids(BYTES, [t for _, t in ordered])]
    assert [r["doc_id"] for r in got] == [i for i, _ in ordered]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in got] == expected
    assert [r["start"] for r in got] == [sum(map(len, expected[:i])) for i in range(len(expected))]


def test_any_token_is_addressable():
    ids = np.array([pick.choice([0, 5, 255, 256, 65535, 65536, 2**32 - 1]) for _ in range(5000)], np.uint32)
    levels = token_archive.build_levels(ids)
    assert all(token_archive.read_range(levels, i, i + 1)[0] == ids[i] for i in range(0, 5000, 7))
    assert (token_archive.read_range(levels, 511, 1537) == ids[511:1537]).all()


def test_token_counts_equal_the_library(make_docs):
    counted = token_counts.with_token_counts(make_docs(ODD), tokenizer_path(BYTES)).collect()
    assert [r["n_tokens"] for r in counted] == [len(ids) for ids in library_ids(BYTES, [t for _, t in ODD])]


def test_packing_places_every_piece_once(make_docs):
    rows = ODD + [(100 + i, prose(pick.randint(1, 700), i)) for i in range(150)]
    got = packing.pack_documents(make_docs(rows), tokenizer_path(WORDS), capacity=512).collect()
    sequences = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = [0] + [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 512
    total = sum(len(ids) + 1 for ids in library_ids(WORDS, [t for _, t in rows]))
    assert sum(r["length"] for r in got) == total
    assert len(sequences) <= -(-total // 512) + 2
    assert packing.pack_documents(make_docs([]), tokenizer_path(WORDS)).count() == 0


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_encoders_equal_the_library_on_odd_text(name):
    # Made up for the test: marks, other alphabets, control characters and special strings in any order.
    parts = [*"aAbÉŸİıſΣσÅ\u212bй\u0958\u0301'.,!<|>\n\t\x1c\x1f\x85\xa0 19½", "<|endoftext|>", "<|ENDOFTEXT|>", "'s", "'LL", "y" * 300, " "]
    texts = ["".join(random.Random(i).choices(parts, k=i % 40)) for i in range(2000)]
    got = [ids for at in range(0, 2000, 500) for ids in encoder(tokenizer_path(name)).encode(texts[at : at + 500])]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == library_ids(name, texts)


def test_words_are_encoded_once_in_any_case_and_with_any_signs(monkeypatch):
    ids_of, encoded = WordEncoder(tokenizer_path(WORDS)), []
    encode_letters = ids_of.encode_letters
    monkeypatch.setattr(ids_of, "encode_letters", lambda words: encoded.extend(words) or encode_letters(words))
    texts = ["Wordly wordly, WORDLY!\n\nwordly", "  other (wordly...", "Other? wordly,"]
    got = [np.frombuffer(ids, "<u4").tolist() for text in texts for ids in ids_of.encode([text])]
    assert got == library_ids(WORDS, texts)
    assert sorted(w for w in encoded if w) == ["other", "wordly"]


def test_repeated_words_are_looked_up_once():
    ids_of, looked_up = WordEncoder(tokenizer_path(WORDS)), []

    class Known(dict):
        def get(self, word):
            looked_up.append(word)
            return super().get(word)

        def __getitem__(self, word):
            looked_up.append(word)
            return super().__getitem__(word)

    texts = ["wordly Other, other", "OTHER wordly! wordly"] * 50
    ids_of.encode(texts)
    ids_of.known = Known(ids_of.known)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in ids_of.encode(texts)] == library_ids(WORDS, texts)
    assert sorted(looked_up) == ["", "!", ",", "other", "wordly"]


@pytest.mark.parametrize("codes", [[*range(0x1c), *range(0x20, 0x3100)], range(0x1c, 0x20)])
def test_words_with_any_character_equal_the_library(codes):
    texts = [f"Ab{chr(c)}' x{chr(c)} {chr(c)}Y, 's{chr(c)}'S" for c in codes]
    got = WordEncoder(tokenizer_path(WORDS)).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == library_ids(WORDS, texts)


def test_bin_completion_is_never_worse_than_best_fit():
    for seed in range(20):
        r = random.Random(seed)
        lengths = {r.randint(20, 100): r.randint(1, 9) for _ in range(12)}
        counts = np.zeros(101, np.int64)
        for length, n in lengths.items():
            counts[length] = n
        plan = packing.plan_sequences(lengths, 100, nodes=500)
        used = {}
        for pattern in plan:
            assert sum(pattern.lengths) <= 100
            for length in pattern.lengths:
                used[length] = used.get(length, 0) + pattern.times
        assert used == lengths
        assert packing.lower_bound(counts, 100) <= sum(p.times for p in plan) <= sum(p.times for p in packing.best_fit(counts, 100))


def test_repeated_lines_stay_in_the_first_document(make_docs):
    got = sorted(line_dedup.drop_repeated_lines(make_docs(ODD)).where("doc_id in (1, 2, 4)").collect(), key=lambda r: r["doc_id"])
    assert [(r["doc_id"], r["text"], r["n_lines"], r["n_dropped"], r["keep"]) for r in got] == [
        (1, "A line of text.\nSecond line here", 2, 0, "y"), (2, None, 1, 0, "y"), (4, "\n x", 3, 1, "y"), (4, "\n x", 3, 1, "y")]
    assert line_dedup.drop_repeated_lines(make_docs([])).count() == 0


def test_similar_documents_equal_brute_force(make_docs):
    rows = list(ODD)
    for i in range(60):  # near copies of four texts, some further apart
        words = prose(120, i % 4).split()
        for _ in range(pick.randint(0, 6)):
            words[pick.randrange(120)] = "changed"
        rows.append((200 + i, " ".join(words)))
    sets = {}
    for i, text in rows:
        if i is not None:
            words = (text or "").encode().lower().split()
            sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = similarity_join.similar_groups(make_docs(rows)).collect()
    assert sorted((r[0], r[1], r[2]) for r in got if r[0] is not None) == sorted((i, len(sets[i]), group[i]) for i, _ in rows if i is not None)
    assert similarity_join.similar_groups(make_docs([])).count() == 0


def test_benchmark_leaks_with_changed_words(spark, make_docs):
    items = [(i, prose(40, 1000 + i)) for i in range(5)] + [(9, None)]
    changed = items[1][1].split()
    changed[5] = changed[20] = changed[33] = "other"
    rows = ODD + [(50, prose(300, 7) + " " + items[0][1] + " " + prose(50, 8)), (51, " ".join(changed)), (52, prose(400, 9))]
    got = decontamination.benchmark_leaks(make_docs(rows), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == {(50, 0), (51, 1)}


def test_every_copy_from_a_large_benchmark_is_found(spark, make_docs):
    # Many distinct words, as in real text: each item needs directions of its own.
    many = [a + b for a in VOCABULARY[:200] for b in VOCABULARY[200:400]]
    texts = [random.Random(i).choices(many, k=40) for i in range(2100)]
    items = [(i, " ".join(words[10:26])) for i, words in enumerate(texts)]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    got = decontamination.benchmark_leaks(make_docs(rows), spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in got.collect()) == [(i, i) for i, _ in items]


def test_widely_copied_item_is_found_beside_rarer_words(spark, make_docs):
    # The first item stands in a third of all documents, each time amid words of other items.
    items = [(i, prose(16, 40_000 + i)) for i in range(60)]
    beside = [random.Random(i).sample([w for _, text in items[1:] for w in text.split()], 32) for i in range(300)]
    rows = [(i, " ".join(words[:16] + (items[0][1].split() if i % 3 == 0 else []) + words[16:])) for i, words in enumerate(beside)]
    got = decontamination.benchmark_leaks(make_docs(rows), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {r["doc_id"] for r in got.where("item_id = 0").collect()} == set(range(0, 300, 3))


def test_quotes_from_any_part_of_a_long_item_are_found(spark, make_docs):
    words = prose(164, 50_000).split()
    quotes = [words[at : at + 44] for at in range(0, 121, 8)]
    rows = [(i, prose(60, 51_000 + i) + " " + " ".join(quote) + " " + prose(60, 52_000 + i)) for i, quote in enumerate(quotes)]
    rows += [(100 + i, prose(150, 53_000 + i)) for i in range(400)]
    got = decontamination.benchmark_leaks(make_docs(rows), spark.createDataFrame([(1, " ".join(words))], "item_id bigint, text string"))
    assert sorted(r["doc_id"] for r in got.collect()) == list(range(len(quotes)))


def test_toxicity_on_held_out_rows(spark, make_docs):
    # Made-up insults mark the toxic half; the held-out rows write one in look-alike letters and digits.
    insult = ["grumbolt", "snarkwit"]
    rows = [(i, prose(80, i) + (f" {insult[i % 4 // 2]} {insult[0]} " if i % 2 else " ") + prose(20, -i)) for i in range(300)]
    model = toxicity.fit(make_docs(rows), spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id bigint, toxic int"))
    tests = [(1, "you Grumb0lt " + prose(60, 5)), (2, "а sn4rkwit " + prose(60, 6)), (3, prose(60, 7)), (4, None), (5, "")]
    assert [r["toxicity"] >= 0.5 for r in toxicity.with_toxicity(make_docs(tests), model).collect()] == [True, True, False, False, False]


def test_fingerprints_follow_edits(make_docs):
    base = prose(200, 3)
    rows = [(1, base), (2, base), (3, base[: len(base) // 2] + prose(100, 4)), (4, prose(200, 5)), (5, None), (6, "x x x x x x")]
    docs = fingerprints.with_fingerprint(make_docs(rows), "text", "marks")
    docs = fingerprints.with_next(docs, ["text", "marks"]).withColumn("near", fingerprints.likeness("marks", "next_marks"))
    got = {r["doc_id"]: r for r in docs.collect()}
    assert [got[i]["next_text"] for i in (1, 4, 6)] == [None if i is None else dict(rows)[i] for i in (6, 3, 5)]
    assert got[2]["near"] == 1.0 and 0.3 < got[3]["near"] < 0.7 and got[4]["near"] < 0.1


def test_personal_data_spans_equal_regular_expressions(make_docs):
    # Made-up contact data and card numbers.
    texts = ["mail a.b@c-d.example.org. or x@y.zz_q@r.st", "é 10.0.0.1 and 999.1.1.1.2.3", "4111 1111 1111 1111, 4111-1111-1111-1112", "+1 (212) 555-0100 call", None]
    found = private_data.find_private_data(make_docs(list(enumerate(texts)))).orderBy("doc_id").collect()
    spans = [[(s["kind"], s["start"], s["end"]) for s in r["base"]] for r in found]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert spans[0] == [(0, m.start(), m.end()) for m in email.finditer(texts[0])]
    assert spans[1:] == [[(1, 2, 10)], [(2, 0, 19)], [(3, 0, 17)], []]


def test_replies_are_linked_through_quotes(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "First question?\nMore"), (1, 1, "assistant", "> First question?\nAn answer"), (1, 2, "user", "New topic"),
            (1, 3, "user", ">> First question?\n> An answer\nThanks"), (1, 4, "user", None), (2, 0, "user", "> nobody wrote this\nHello")]
    got = quotations.link_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).orderBy("conv_id", "turn").collect()
    assert [(r["parent_turn"], r["thread_turn"], r["depth"], r["text"]) for r in got] == [
        (None, 0, 0, "First question?\nMore"), (0, 0, 1, "An answer"), (None, 2, 0, "New topic"), (1, 0, 2, "Thanks"), (None, 4, 0, None), (None, 0, 0, "Hello")]
