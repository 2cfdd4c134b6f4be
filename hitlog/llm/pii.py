"""Personal data: patterns for what has a fixed form, and a conditional random
field for what only its surroundings give away.

The field is a linear chain over word shapes, known words and their neighbours.
It is trained on a small labelled table when a job starts and decoded by Viterbi
for all sentences of a batch at once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.llm.tables import in_small_batches, read_documents, utf8

LABELS = ("other", "name", "idnumber")

# Labelled sentences; all persons and numbers are invented.
LABELLED = (
    "Please contact Dr. [name Anna Berg] before noon.",
    "Yours sincerely, Mr. [name Paul Okafor]",
    "The patient, Mrs. [name Lena Maria Ruiz], was seen today.",
    "My name is [name Tom Hale] and I live here.",
    "His name is [name Omar Said].",
    "Her name was [name Julia Stone] then.",
    "Ms. [name Ivy Chen] signed the letter.",
    "We met Mr. [name Jonas Falk] and Mrs. [name Edith Falk] at the station.",
    "Ask for Prof. [name Miriam Adler] in room 12.",
    "Signed by Dr. [name Hugo Lind] on Monday.",
    "Dear Mr. [name Brandt], thank you for the order.",
    "Dear Ms. [name Silva], the parcel is on its way.",
    "Passport number [idnumber X4820193] expires soon.",
    "His passport no. [idnumber C01X7755] was found.",
    "Passport [idnumber K7719402] belongs to Mr. [name Adam Novak].",
    "Her social security number is [idnumber 078-05-1120].",
    "Social security number [idnumber 219-09-9999] on file.",
    "SSN: [idnumber 457-55-5462] confirmed.",
    "SSN [idnumber 123-45-6789] and name [name Rita Moss].",
    "The IBAN [idnumber DE89370400440532013000] is valid.",
    "Pay to IBAN: [idnumber GB29NWBK60161331926819] today.",
    "The Old Bridge Hotel opened in May 1987.",
    "In March the Council of Europe met in Paris.",
    "Number 12345 was drawn first, then 678-90.",
    "The passport office is closed on Sunday.",
    "A number of people came to the Winter Fair.",
    "THE DOCTOR IS IN. CALL BACK LATER.",
    "Version 2.0 of the Apache License applies to A1B2C3.",
    "Your name is required here.",
    "New York and San Francisco are far apart.",
    "Total: 4,500 units in 2021 and 078-05 left.",
    "Order AB12345678 shipped from Old Town.",
    "Social media and security were discussed in Room 101.",
    "Dear customer, Thank You for your visit.",
    "Chapter One. Green Hills and Blue Rivers.",
    "token = \"04dbebab91\" was set by The Admin.",
    "It is what it is, and The Rest is history.",
    "Prof. [name Nils Ekman] teaches on Friday.",
    "Green fields lay ahead. Stones fell, Rivers rose.",
    "Nothing else matters to the Guild of Weavers, Bakers and Smiths.",
    "Licensed under the Apache License, Version 2.0.",
    "See the GNU General Public License, version 3.",
    "This file is part of the Royal Navy Archive.",
    "Ha Ha Ha Ha Ha Ha.",
    "Row. Row Row Row Row Your Boat Boat Boat.",
    "Lorem ipsum dolor sit amet.",
    "Dolor Amet. Consectetur adipiscing elit.",
    "WINTER SALE!! EVERYTHING MUST GO!!",
    "Apples | Pears | Plums | Cherries",
    "Harbour.",
    "Market. Prices rose again, Traders said.",
    "Call 555-1234 or write to the Main Office.",
)

EDGE_MARKS = b".,;:!?()[]\"'"
SHAPES = ("edge", "none", "x", "X", "Xx", "0", "0-0", "X0", "other")
#: Shape and form beyond the edge of a sentence.
EDGE = (SHAPES.index("edge"), len(SHAPES))
ABBREVIATIONS = {b"dr.", b"mr.", b"mrs.", b"ms.", b"prof.", b"no.", b"st."}
#: Different words whose kind a worker remembers.
REMEMBERED_WORDS = 1 << 19


def shape_of(word: bytes) -> int:
    """Index of a word's shape, marks at its ends left aside."""
    letters = word.translate(None, b"0123456789")
    if not word:
        shape = "none"
    elif not letters:
        shape = "0"
    elif letters.strip(b"-") == b"":
        shape = "0-0"
    elif len(letters) < len(word):
        shape = "X0" if letters.isupper() and word.isalnum() else "other"
    elif word[:1].isupper():
        shape = "X" if word.isupper() else "Xx"
    else:
        shape = "x" if word.replace(b"-", b"a").isalpha() or max(word) > 127 else "other"
    return SHAPES.index(shape)


def ends_sentence(word: bytes) -> bool:
    """A stop, but not the one of an abbreviation that goes before a name or
    number."""
    return word.endswith((b"!", b"?", b".")) and word.lower() not in ABBREVIATIONS


class WordKinds(dict):
    """Numbers the shape and form of a word, doubled, plus 1 if it ends a
    sentence.  Each different word is looked at once, until it is forgotten."""

    def __init__(self, forms: dict[bytes, int]):
        super().__init__()
        self.forms = forms

    def __reduce__(self):
        return WordKinds, (self.forms,)

    def __missing__(self, word: bytes) -> int:
        form = self.forms.get(ChainField.form(word), len(SHAPES)) - len(SHAPES)
        kind = shape_of(word.strip(EDGE_MARKS)) * (len(self.forms) + 1) + form
        self[word] = found = 2 * kind + ends_sentence(word)
        return found


class ChainField:
    """A linear-chain conditional random field.

    A word's features are its known form and its shape, those of the word before
    and those of the word after; unknown words share one form.
    """

    def __init__(self, labelled: tuple[str, ...] = LABELLED, rounds: int = 300, ridge: float = 0.02):
        sentences = []
        for text in labelled:
            words, labels = [], []
            for label, inside, outside in re.findall(r"\[(\w+) ([^\]]+)\]|([^\[]+)", text):
                # A mark right after a labelled part belongs to its last word.
                part = (inside or outside).encode()
                if words and not inside and not part[:1].isspace():
                    mark, _, part = part.partition(b" ")
                    words[-1] += mark
                words += part.split()
                labels += [LABELS.index(label) if label else 0] * (len(words) - len(labels))
            sentences.append((words, labels))
        # Only repeated words outside the labelled parts are known by form: names
        # are not learned, and the others teach how unknown words behave.
        seen = Counter(self.form(w) for words, labels in sentences for w, label in zip(words, labels) if not label)
        self.forms = {form: i for i, form in enumerate(sorted(f for f in seen if seen[f] > 1), start=len(SHAPES) + 1)}
        self.kinds = WordKinds(self.forms)
        size, k = len(SHAPES) + 1 + len(self.forms), len(LABELS)
        self.weights, self.moves = np.zeros((3, size, k)), np.zeros((k, k))
        self.fit(sentences, rounds, ridge)

    @staticmethod
    def form(word: bytes) -> bytes:
        return word.strip(EDGE_MARKS).lower()

    def features(self, words: list[bytes]) -> np.ndarray:
        """Shape and form of each word as rows of ``weights``."""
        pairs = [(shape_of(w.strip(EDGE_MARKS)), self.forms.get(self.form(w), len(SHAPES))) for w in words]
        return np.array(pairs, np.int64).reshape(-1, 2)

    @staticmethod
    def neighbours(features: np.ndarray, first: np.ndarray, last: np.ndarray, edge) -> np.ndarray:
        """Features of each word, the one before and the one after, with
        ``edge`` beyond a sentence."""
        before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
        before[first], after[last] = edge, edge
        return np.stack([features, before, after])

    def emissions(self, around: np.ndarray) -> np.ndarray:
        return sum(self.weights[i][around[i][:, j]] for i in range(3) for j in range(2))

    def fit(self, sentences: list[tuple[list[bytes], list[int]]], rounds: int, ridge: float) -> None:
        """Maximise the penalised likelihood by gradient ascent with momentum.
        All sentences run forward and backward together, padded to one length."""
        sizes = np.array([len(words) for words, _ in sentences])
        ends = np.cumsum(sizes)
        around = self.neighbours(self.features([w for words, _ in sentences for w in words]), ends - sizes, ends - 1, EDGE)
        labels = np.concatenate([labels for _, labels in sentences])
        k, length = len(LABELS), int(sizes.max())
        inside = np.arange(length) < sizes[:, None]
        true = np.eye(k)[labels]
        padded = np.zeros((len(sizes), length, k))
        padded[inside] = true
        true_moves = np.einsum("sta,stb->ab", padded[:, :-1], padded[:, 1:])
        steps = [np.zeros_like(self.weights), np.zeros_like(self.moves)]
        for _ in range(rounds):
            scores = np.zeros((len(sizes), length, k))
            scores[inside] = self.emissions(around)
            forward, backward = scores.copy(), np.zeros_like(scores)
            for t in range(1, length):
                step = np.logaddexp.reduce(forward[:, t - 1, :, None] + self.moves, axis=1) + scores[:, t]
                forward[:, t] = np.where(inside[:, t, None], step, forward[:, t - 1])
            for t in range(length - 2, -1, -1):
                step = np.logaddexp.reduce(self.moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
                backward[:, t] = np.where(inside[:, t + 1, None], step, 0)
            total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
            expected = np.exp(forward + backward - total)[inside]
            pairs = forward[:, :-1, :, None] + self.moves + (scores + backward)[:, 1:, None, :] - total[..., None]
            gradients = [np.zeros_like(self.weights), true_moves - np.exp(pairs)[inside[:, 1:]].sum(axis=0)]
            for i in range(3):
                for j in range(2):
                    np.add.at(gradients[0][i], around[i][:, j], true - expected)
            for step, gradient, weights in zip(steps, gradients, (self.weights, self.moves)):
                step *= 0.9
                step += 0.02 * (gradient - ridge * weights)
                weights += step
        # Sums of a shape's and a form's weights, by the number that ``WordKinds`` gives.
        n = len(SHAPES) * (len(self.forms) + 1)
        shape, form = np.divmod(np.arange(n), len(self.forms) + 1)
        self.by_kind = self.weights[:, shape] + self.weights[:, form + len(SHAPES)]

    def decode(self, words: list[bytes]) -> np.ndarray:
        """The likeliest labels; sentences of any length end at stops.

        A word where no label can gain on "other", whatever its neighbours'
        labels, is "other" on the likeliest path.  So only the runs between such words
        are searched; runs of similar length go together.
        """
        if not words:
            return np.empty(0, np.int64)
        if len(self.kinds) > REMEMBERED_WORDS:
            self.kinds.clear()
        kinds = np.fromiter(map(self.kinds.__getitem__, words), np.int64, len(words))
        stops, kinds = kinds & 1, kinds >> 1
        last = np.append(stops[:-1] > 0, True)
        first = np.append(True, last[:-1])
        own, before, after = self.neighbours(kinds, first, last, SHAPES.index("edge") * (len(self.forms) + 1))
        scores = self.by_kind[0][own] + self.by_kind[1][before] + self.by_kind[2][after]
        pull = (self.moves - self.moves[:, :1]).max(axis=0) + (self.moves - self.moves[:1]).max(axis=1)
        open_ = (scores - scores[:, :1] + pull)[:, 1:].max(axis=1) > 0
        labels = np.zeros(len(words), np.int64)
        starts = np.flatnonzero(open_ & (first | ~np.append(False, open_[:-1])))
        ends = np.flatnonzero(open_ & (last | ~np.append(open_[1:], False)))
        scores[starts] += np.where(first[starts, None], 0, self.moves[0])
        scores[ends] += np.where(last[ends, None], 0, self.moves[:, 0])
        sizes, high = ends - starts + 1, 1
        while len(starts):
            now = sizes <= high
            at = starts[now][:, None] + np.arange(high)
            inside = np.arange(high) < sizes[now][:, None]
            if len(at):
                labels[at[inside]] = self.viterbi(scores[np.minimum(at, len(words) - 1)], inside)[inside]
            starts, sizes, high = starts[~now], sizes[~now], 2 * high
        return labels

    def viterbi(self, scores: np.ndarray, inside: np.ndarray) -> np.ndarray:
        best, came = scores[:, 0], np.zeros(scores.shape, np.int8)
        for t in range(1, scores.shape[1]):
            paths = best[:, :, None] + self.moves
            came[:, t] = np.where(inside[:, t, None], paths.argmax(axis=1), np.arange(len(LABELS)))
            best = np.where(inside[:, t, None], paths.max(axis=1) + scores[:, t], best)
        labels = np.zeros(inside.shape, np.int64)
        labels[:, -1] = best.argmax(axis=1)
        for t in range(scores.shape[1] - 1, 0, -1):
            labels[:, t - 1] = np.take_along_axis(came[:, t], labels[:, t, None], axis=1)[:, 0]
        return labels


KINDS = ("email", "ip", "card", "phone", *LABELS[1:])
BASE_KINDS = KINDS[:4]
# A run of address characters, with what makes it an address if it follows.  Taking
# whole runs keeps the search linear where a run is very long.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
NOT_DIGITS = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def find_patterns(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything of a fixed form, in code points."""
    found = []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in EMAIL.finditer(text) if m[1]]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := NOT_DIGITS.sub("", m[0])) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return found


def label_spans(text: str, labels: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each run of equally labelled words."""
    found, previous = [], 0
    for label, word in zip(labels.tolist(), WORD.finditer(text)):
        if label:
            core = word[0].strip(EDGE_MARKS.decode()) or word[0]
            start = word.start() + word[0].index(core)
            if label == previous:
                start = found.pop()[0]
            found.append((start, len(BASE_KINDS) + label - 1, word.start() + word[0].rindex(core) + len(core)))
        previous = label
    return found


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``parts`` of every document: ``start``, ``kind`` (place in
    ``KINDS``) and ``end``, in that order, end exclusive.  Null and empty texts
    have none."""
    field = ChainField()
    part = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            words = [t.split() for t in texts]
            ends = np.cumsum([len(w) for w in words])
            labels = np.split(field.decode([w for ws in words for w in ws]), ends[:-1])
            rows = []
            for text, own in zip(texts, labels):
                text = text.decode("utf-8", "replace")
                found = find_patterns(text) + (label_spans(text, own) if own.any() else [])
                rows.append([{"start": s, "kind": k, "end": e} for s, k, e in sorted(found)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, part)], ["doc_id", "parts"])

    rows = in_small_batches(documents).select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    return rows.mapInArrow(find, "doc_id long, parts array<struct<start: long, kind: int, end: long>>")


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.  Places read
    ``kind:start:end``; ``base_sha256`` digests those of the fixed forms."""
    names = ", ".join(f"'{k}'" for k in KINDS)
    listed = "array_join(transform({}, p -> concat(element_at(array(" + names + "), p.kind + 1), ':', p.start, ':', p.end)), ',')"
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(F.expr(f"CAST(size(filter(parts, p -> p.kind = {i})) AS BIGINT)").alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)),
        F.sha2(F.expr(listed.format(f"filter(parts, p -> p.kind < {len(BASE_KINDS)})")).cast("binary"), 256).alias("base_sha256"),
        F.expr(listed.format("parts")).alias("spans"),
    )
