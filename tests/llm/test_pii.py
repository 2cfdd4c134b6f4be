import itertools
import re

import numpy as np

from hitlog.llm.pii import KINDS, LABELS, ChainField, find_patterns, find_personal_data

# All addresses and numbers are made up.
TEXTS = [
    "mail a.b+c@x-y.example.com, x@y, @z.de a@b.c_d@e.fg ..@a.b. é🙂 q@r.st",
    "1.2.3.4 1.2.3.4.5.6.7.8 256.1.1.1 01.002.0003.4 1.2.3 99999999999.1.1.1 1..2.3.4",
    "4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111 0 00000000000000 12345678901234567890",
    "+1 (361) 555-8283 +12345 +49.30.1234567- +1234567890123456 ++1 2345 67890",
    "",
]


def plain(text):
    """The patterns as defined, tried at every place."""
    def luhn(d):
        total = 0
        for i, c in enumerate(reversed(d)):
            v = int(c) * (2 if i % 2 else 1)
            total += v - 9 if v > 9 else v
        return total % 10 == 0

    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0]))


def test_patterns_match_their_definitions():
    random = np.random.default_rng(1)
    noise = ["".join(random.choice(list("01 .+-@a_("), 60)) for _ in range(3000)]
    for text in TEXTS + noise:
        assert sorted(find_patterns(text)) == plain(text), text
    assert find_patterns("a" * 300_000 + "@" + "1" * 300_000) == []


def test_viterbi_finds_the_best_of_all_paths():
    field = ChainField(rounds=60)
    words = b"My name is Ada Moor. Passport no. X12345 lost".split()
    for sentence in (words[:5], words[5:]):
        n = len(sentence)
        scores = field.emissions(field.neighbours(field.features(sentence), [0], [n - 1], (0, 9)))
        value = lambda path: sum(scores[i, k] for i, k in enumerate(path)) + sum(field.moves[a, b] for a, b in itertools.pairwise(path))
        assert value(field.decode(sentence)) == max(map(value, itertools.product(range(len(LABELS)), repeat=n)))


def test_long_sentences_are_decoded_as_a_whole():
    field, random = ChainField(rounds=60), np.random.default_rng(2)
    vocabulary = b"My name is Ada Moor Dr. Mr. Passport no. X12345 lost SSN 078-05-1120 and the a of , Old".split()
    for size in (1, 2, 70, 500):
        sentence = [vocabulary[i] for i in random.integers(0, len(vocabulary), size)]
        scores = field.emissions(field.neighbours(field.features(sentence), [0], [size - 1], (0, 9)))
        whole = field.viterbi(scores[None], np.ones((1, size), bool))[0]
        assert (field.decode(sentence) == whole).all() and (size < 70 or whole.any())


def test_names_are_found_anywhere_in_a_long_sentence(documents):
    # Made-up person.
    texts = {n: " ".join(["word"] * n + ["and Mr. Karl Weber came home"] + ["word"] * (200 - n)) for n in range(0, 201, 3)}
    for row in find_personal_data(documents(list(texts.items()))).collect():
        assert [texts[row.doc_id][p.start : p.end] for p in row.parts] == ["Karl Weber"], row.doc_id


def test_names_and_numbers_in_sentences_not_learned_from(spark, documents, odd_rows):
    texts = {
        100: "é Please call Mr. Karl Weber, and say hello.",
        101: "My name is Ada Moor.",
        102: "Passport number Z9918273 is lost.",
        103: "The Big House on The Hill is number 12.",
        104: "Licensed under the Old Licence. Winter came early that year.",
    }
    docs = documents([*texts.items(), *odd_rows])
    rows = find_personal_data(docs).collect()
    got = {r.doc_id: [(KINDS[p.kind], texts[r.doc_id][p.start : p.end]) for p in r.parts] for r in rows if r.doc_id in texts}
    assert got == {100: [("name", "Karl Weber")], 101: [("name", "Ada Moor")], 102: [("idnumber", "Z9918273")], 103: [], 104: []}
    assert len(rows) == len(texts) + len(odd_rows) and find_personal_data(docs.limit(0)).collect() == []
