import random
import re
from collections import Counter

from hitlog.llm.spelling import SuffixRanks, group_variants, one_error, spelling_variants


def edits(word, letters):
    """All that one edit makes of a word."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[k:] for a, b in cuts for c in letters for k in (0, 1) if len(b) >= k} - {word}


def by_hand(counts):
    letters = {c for w in counts for c in w}
    rows = {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in edits(word, letters) - {word} if w in counts)
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        rows[word] = [form, word, n, len(near), form and counts[form]]
    for row in rows.values():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return rows


def some_words(rng, size, letters="abé"):
    return {"".join(rng.choice(letters) for _ in range(rng.randrange(5, 10))): rng.choice([3, 4, 7, 20, 90, 500]) for _ in range(size)}


def test_search_finds_all_words_one_edit_away():
    rng = random.Random(8)
    words = [w.encode("latin-1") for w in some_words(rng, 400)]
    words.sort(key=lambda w: w[::-1])
    for exact in (2, 3):
        got = {(words[q], words[e]) for q, e in zip(*one_error(SuffixRanks(words), words, [exact] * len(words)))}
        near = {w: edits(w.decode("latin-1"), "abé") for w in words}
        assert got == {(a, b) for a in words for b in words if b.decode("latin-1") in near[a] and a != b and b.startswith(a[:exact])}


def test_groups_match_brute_force_in_blocks_of_any_size(spark):
    counts = some_words(random.Random(9), 700)
    counts |= {"x" * n: n for n in (300, 301, 302, 700)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    want = by_hand(counts)
    assert max(len(r[1]) for r in want.values()) and sum(r[0] is not None for r in want.values()) > 100
    for block_words in (60, 100_000):
        assert {r.word: list(r)[1:] for r in group_variants(words, block_words).collect()} == want


def test_documents_are_counted_whole(documents, odd_rows):
    texts = ["Spelling speling SPELLING spelling× spelling", "spelling speling,speling Éclair éclair Éclair Éclair", None, "éclair éclair"]
    rows = odd_rows + [(100 + i, t) for i, t in enumerate(texts)]
    runs = Counter(w for _, t in rows for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    want = by_hand({w: n for w, n in runs.items() if n >= 3 and len(w) >= 5})
    assert {r.word: list(r)[1:] for r in spelling_variants(documents(rows)).collect()} == want and len(want) == 4
    assert spelling_variants(documents([])).collect() == []
