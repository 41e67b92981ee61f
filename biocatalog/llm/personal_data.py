"""Personal data in texts: fixed patterns and a linear-chain conditional random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers that
stand alone. They miss those that run into other figures, such as a phone number
followed by a card number, phone numbers in national forms, and secrets such as
access tokens. The random field labels words by their shape and that of their
neighbours, so it tells all these apart. It learns from passages that the patterns
label and from a small table of further forms.

Only words with a digit or an @ can be labelled. The chain is therefore cut at
all other words without any loss, and what is left is decoded by Viterbi's
algorithm for thousands of short runs of words at once.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
import zlib
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biocatalog.llm.batches import by_slices

# The last kind has no pattern.
KINDS = ["email", "ip", "card", "phone", "secret"]
PATTERN_KINDS = KINDS[:4]
SECRET = 4
Span = tuple[int, int, int]  # number of the kind, start, end

# Documents from which labelled passages are taken, about.
SAMPLE_DOCUMENTS = 20_000
# Labelled passages that a model is fitted to, at most.
PASSAGES = 3_000
# Words of a labelled passage have so many characters at most.
TAUGHT_CHARACTERS = 200

# Forms to learn from besides, # being any digit: phone numbers as written within a
# country, and other figures that look like them.
PHONE_FORMS = [
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "(0##) #### ####",
    "0## #### ####",
    "0#### ######",
    "0###/#######",
    "0# ## ## ## ##",
    "00## ## ########",
    "00## ### ### ####",
]
OTHER_FORMS = [
    "#",
    "###",
    "####",
    "##%",
    "#.#.#",
    "#.#####",
    "##:##:##",
    "####-####",
    "####-##-##",
    "####-##-## ##:##:##",
    "##.##.####",
    "###,###.##",
    "#,###,###",
    "# ### ###",
    "### ### ###",
    "#########",
    "############",
    "978-#-##-######-#",
    "www.example.org/####/##/##/some-page-with-a-long-name",
]
# Secrets are random words of these characters and lengths, bare or in quotes.
SECRET_FORMS = [("0123456789abcdef", (32, 40, 64)), (string.ascii_letters + string.digits, (24, 32, 40))]

_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A word with a digit or an @. It starts after a blank, so each is tried once.
_WORD = re.compile(r"(?<![^ \t-\r])[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*+")
# Where a secret can stand.
_TOKEN = re.compile(r"[A-Za-z0-9_]{20,}+")
_DIGITS, _LETTERS, _NO_DIGIT = re.compile("[0-9]+"), re.compile(r"[^\W\d_]+"), re.compile("[^0-9]+")


def _small_parts(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _luhn(text: str) -> bool:
    """13 to 19 digits whose check digit is right."""
    digits = _NO_DIGIT.sub("", text)
    if not 13 <= len(digits) <= 19:
        return False
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _phone_digits(text: str) -> bool:
    return 9 <= len(_NO_DIGIT.sub("", text)) <= 15


def pattern_spans(text: str) -> list[Span]:
    """All matches of the fixed patterns, by kind and start. A match that fails
    its kind's check is dropped, and the search goes on behind it."""
    found, free = [], 0
    for host in _HOST.finditer(text):
        # The name stands right before the @, behind the last match.
        start = free + len(text[free : host.start()].rstrip(_LOCAL))
        free = host.start() + 1
        if start < host.start():
            found.append((0, start, host.end()))
            free = host.end()
    for kind, pattern, valid in ((1, _IP, _small_parts), (2, _CARD, _luhn), (3, _PHONE, _phone_digits)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(m[0])]
    return found


def runs(text: str) -> list[list[tuple[int, int]]]:
    """Starts and ends of words with a digit or an @, those next to each other in one list."""
    found: list[list[tuple[int, int]]] = []
    end = -1
    for word in _WORD.finditer(text):
        if end >= 0 and text[end : word.start()].isspace():
            found[-1].append(word.span())
        else:
            found.append([word.span()])
        end = word.end()
    return found


FEATURE_BITS = 14
# Nothing, then the first and the further words of each kind.
LABELS = 1 + 2 * len(KINDS)


def shapes(word: str) -> tuple[str, str, str]:
    """A word with its letters as ``a`` and its digits as their number (and whether
    they start with 0); the same without the numbers; and how long its longest part
    without signs is and how often digits and letters take turns there."""
    return _short_shapes(word) if len(word) <= 100 else _shapes(word)


def _shapes(word: str) -> tuple[str, str, str]:
    plain = _LETTERS.sub("a", word.strip(".,;:!?"))
    digits = _DIGITS.search(plain)
    zero = "0" if digits and len(digits[0]) > 1 and digits[0][0] == "0" else ""
    token = longest_token(word)
    turns = len(_DIGITS.findall(word, *token)) if token else 0
    length = token[1] - token[0] if token else 0
    return zero + _DIGITS.sub(lambda m: f"<{len(m[0])}>", plain), _DIGITS.sub("9", plain), f"{min(length // 10, 7)} {min(turns // 3, 3)}"


# Short words recur; long ones would fill the memory.
_short_shapes = lru_cache(100_000)(_shapes)


def longest_token(text: str) -> tuple[int, int] | None:
    """Start and end of the longest part in which a secret can stand."""
    return max((m.span() for m in _TOKEN.finditer(text)), key=lambda part: part[1] - part[0], default=None)


def features(words: list[str]) -> list[list[int]]:
    """Numbers of the features of each word of a run: its own shapes, and with
    them those of the words beside it."""
    own = [shapes(w) for w in words]
    exact = ["", *(o for o, _, _ in own), ""]
    rough = ["", *(r for _, r, _ in own), ""]
    names = [
        (f"0{o}", f"1{r}", f"2{rough[i]}", f"3{rough[i + 2]}", f"4{rough[i]} {r}", f"5{t}", f"6{exact[i]} {o}", f"7{o} {exact[i + 2]}")
        for i, (o, r, t) in enumerate(own)
    ]
    return [[zlib.crc32(n.encode()) & ((1 << FEATURE_BITS) - 1) for n in name] for name in names]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def _inside(found: list[list[list[int]]]) -> np.ndarray:
    """Which places hold a word of each run, with one more place than the longest has."""
    lengths = np.array([len(f) for f in found])
    return np.arange(lengths.max() + 1) < lengths[:, None]


@dataclass
class RandomField:
    """Weights of features by label, and of a label after another."""

    own: np.ndarray
    step: np.ndarray

    @staticmethod
    def scores(inside: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Scores by run, word and label, from those of all words that are ``inside``
        a run. Behind a run stand words without a label."""
        out = np.full((*inside.shape, LABELS), -1e9)
        out[:, :, 0] = 0
        out[inside] = own
        return out

    def decode(self, found: list[list[list[int]]]) -> list[list[int]]:
        """Best labels of each run's words, by Viterbi's algorithm."""
        words = np.array([word for f in found for word in f])
        scores = self.scores(_inside(found), self.own[words].sum(axis=1))
        best, back = self.step[0] + scores[:, 0], []
        for at in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.step
            back.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + scores[:, at]
        labels = [np.zeros(len(found), np.int64)]
        for before in reversed(back):
            labels.append(before[np.arange(len(found)), labels[-1]])
        table = np.stack(labels[::-1], axis=1).tolist()
        return [row[: len(f)] for row, f in zip(table, found)]

    def fit(self, found: list[list[list[int]]], labels: list[list[int]], passes: int = 120, rate: float = 0.15, decay: float = 1e-4) -> None:
        """Raise the labels' likelihood by gradient steps over all runs. Runs with
        the same features and labels are worked out once."""
        same = Counter((tuple(map(tuple, f)), tuple(own)) for f, own in zip(found, labels))
        share = np.array(list(same.values())) / len(found)
        found, labels = [f for f, _ in same], [list(own) for _, own in same]
        longest = max(map(len, found)) + 1
        gold = np.array([own + [0] * (longest - len(own)) for own in labels])
        inside, one = _inside(found), np.eye(LABELS)
        # Only features that occur have weights to learn.
        words = np.array([word for f in found for word in f])
        used, at_used = np.unique(words, return_inverse=True)
        own, at_used = self.own[used], at_used.reshape(words.shape)
        order = np.argsort(at_used, axis=None, kind="stable")
        firsts = np.searchsorted(at_used.ravel()[order], np.arange(len(used)))
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (own, self.step)]
        for count in range(1, passes + 1):
            scores = self.scores(inside, own[at_used].sum(axis=1))
            ahead = [self.step[0] + scores[:, 0]]
            for at in range(1, longest):
                ahead.append(_log_sum(ahead[-1][:, :, None] + self.step, 1) + scores[:, at])
            behind = [np.zeros((len(found), LABELS))]
            for at in range(longest - 1, 0, -1):
                behind.append(_log_sum(self.step + (scores[:, at] + behind[-1])[:, None], 2))
            behind.reverse()
            total = _log_sum(ahead[-1], 1)
            each = np.exp(np.stack(ahead, 1) + np.stack(behind, 1) - total[:, None, None])
            slope = np.add.reduceat(((one[gold] - each) * share[:, None, None])[inside][order // words.shape[1]], firsts, axis=0)
            steps = np.zeros_like(self.step)
            steps[0] = share @ (one[gold[:, 0]] - each[:, 0])
            for at in range(1, longest):
                both = ahead[at - 1][:, :, None] + self.step + (scores[:, at] + behind[at])[:, None] - total[:, None, None]
                np.add.at(steps, (gold[:, at - 1], gold[:, at]), share)
                steps -= np.tensordot(share, np.exp(both), 1)
            for weights, gradient, (mean, square) in zip((own, self.step), (slope, steps), moments):
                gradient = gradient - decay * weights
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient**2 - square)
                weights += rate * (mean / (1 - 0.9**count)) / (np.sqrt(square / (1 - 0.99**count)) + 1e-8)
        self.own[used] = own


class Covered:
    """The parts of a text that spans cover, for quick search."""

    def __init__(self, spans: list[Span]):
        self.kinds, self.starts, self.ends = [], [], []
        for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.kinds.append(kind), self.starts.append(start), self.ends.append(end)

    def at(self, start: int, end: int) -> Span | None:
        """The first part that shares a character with ``start`` to ``end``."""
        i = bisect_right(self.ends, start)
        return (self.kinds[i], self.starts[i], self.ends[i]) if i < len(self.ends) and self.starts[i] < end else None


def labels_of(words: list[tuple[int, int]], covered: Covered) -> list[int]:
    """Label of each word of a run: 0 outside all spans."""
    inside = [covered.at(*word) for word in words]
    return [0 if part is None else 1 + 2 * part[0] + (part[1] < word[0]) for part, word in zip(inside, words)]


def labelled_passages(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, passages: int = PASSAGES, seed: int = 42) -> DataFrame:
    """A small table ``text, labels`` to learn from: runs of words with a digit
    or an @ from about ``documents`` documents, labelled by the fixed patterns.

    Runs in which patterns see nothing count as clean if they are no longer than
    two words and have fewer than nine digits; others may hold what the patterns
    miss and teach nothing. Nor do runs with a word of over ``TAUGHT_CHARACTERS``."""
    share = min(1.0, documents / max(1, docs.count()))
    picked = docs.filter(F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1_000_000)) < int(1_000_000 * share))

    def work(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        found: dict[str, list[int]] = {}
        for text in rows.column("text").to_pylist():
            covered = Covered(pattern_spans(text or ""))
            for run in runs(text or ""):
                if len(run) > 20 or max(b - a for a, b in run) > TAUGHT_CHARACTERS:
                    continue
                labels, words = labels_of(run, covered), " ".join(text[a:b] for a, b in run)
                if all(labels) or len(run) <= 2 and (any(labels) or len(_NO_DIGIT.sub("", words)) < 9):
                    found[words] = labels
        return pa.record_batch([pa.array(found, pa.string()), pa.array(found.values(), pa.list_(pa.int32()))], ["text", "labels"])

    table = picked.select("text").mapInArrow(by_slices("text", work), "text string, labels array<int>")
    # Half for runs with personal data, as far as there are as many.
    marked = F.array_max("labels") > 0
    order = [F.xxhash64(F.lit(seed), "text"), "text"]
    return table.filter(marked).orderBy(*order).limit(passages // 2).union(table.filter(~marked).orderBy(*order).limit(passages // 2))


def further_forms(copies: int = 12, seed: int = 42) -> list[tuple[list[str], list[int]]]:
    """Passages and their words' labels for the forms that the patterns miss or that
    resemble those. All figures and secrets are random, none are real."""
    rng = random.Random(seed)
    rows = []
    for forms, first in ((PHONE_FORMS, 1 + 2 * KINDS.index("phone")), (OTHER_FORMS, 0)):
        for form in forms * copies:
            words = "".join(rng.choice(string.digits) if c == "#" else c for c in form).split(" ")
            rows.append((words, [first and first + (i > 0) for i in range(len(words))]))
    for characters, lengths in SECRET_FORMS:
        for length in lengths * (4 * copies):
            secret = "".join(rng.choices(characters, k=length))
            rows.append(([rng.choice(["{}", '"{}"', "'{}'", "key={}", 'key="{}",']).format(secret)], [1 + 2 * SECRET]))
    return rows


def unlearnt() -> RandomField:
    """A random field that labels no word."""
    steps = np.zeros((LABELS, LABELS))
    steps[:, 1:] = -1.0
    return RandomField(np.zeros((1 << FEATURE_BITS, LABELS)), steps)


def fit(labelled: DataFrame, seed: int = 42) -> RandomField:
    """A random field from a small table of passages and their words' labels, and
    from :func:`further_forms`.

    Passages are also learnt in pairs, one right behind the other, as the
    patterns that label them cannot tell such neighbours apart."""
    field = unlearnt()
    rows = sorted((r.text.split(" "), list(r.labels)) for r in labelled.collect())
    rows = [(words, labels) for words, labels in rows if len(words) == len(labels) > 0] + further_forms(seed=seed)
    marked = [r for r in rows if all(r[1])]
    mates = np.random.default_rng(seed).integers(0, len(marked), (len(marked), 2))
    rows += [(marked[a][0] + marked[b][0], marked[a][1] + marked[b][1]) for a, b in mates.tolist()]
    field.fit([features(words) for words, _ in rows], [labels for _, labels in rows])
    return field


_VALID = [lambda t: pattern_spans(t)[:1] == [(0, 0, len(t))], lambda t: bool(_IP.fullmatch(t)) and _small_parts(t), _luhn, _phone_digits, lambda t: bool(_TOKEN.fullmatch(t))]


def added_spans(texts: list[str], base: list[list[Span]], field: RandomField, words_at_once: int = 50_000) -> list[list[Span]]:
    """What the random field finds besides the patterns' spans: spans that touch
    none of those and pass the check of their kind."""
    found: list[list[Span]] = [[] for _ in texts]
    covered = [Covered(spans) for spans in base]
    # A run that patterns cover from its first to its last word has nothing to add.
    jobs = [(row, run) for row, text in enumerate(texts) for run in runs(text) if not all(covered[row].at(*word) for word in run)]
    jobs.sort(key=lambda job: len(job[1]))
    first = 0
    while first < len(jobs):
        last = first + 1
        while last < len(jobs) and (last - first) * len(jobs[last][1]) < words_at_once:
            last += 1
        part = jobs[first:last]
        labels = field.decode([features([texts[row][a:b] for a, b in run]) for row, run in part])
        for (row, run), own in zip(part, labels):
            at = 0
            while at < len(run):
                if not own[at]:
                    at += 1
                    continue
                kind, to = (own[at] - 1) // 2, at + 1
                while to < len(run) and own[to] == 2 + 2 * kind:
                    to += 1
                start, end = run[at][0], run[to - 1][1]
                text = texts[row][start:end]
                start += len(text) - len(text.lstrip(".,;:!?'\"<>[]{}="))
                end -= len(text) - len(text.rstrip(".,;:!?'\"<>[]{}=)"))
                if kind == SECRET and (token := longest_token(text)):
                    start, end = run[at][0] + token[0], run[at][0] + token[1]
                if start < end and _VALID[kind](texts[row][start:end]) and not covered[row].at(start, end):
                    found[row].append((kind, start, end))
                at = to
        first = last
    return found


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, by kind and start, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def find_personal_data(docs: DataFrame, field: RandomField) -> DataFrame:
    """Per document: ``doc_id``, the number of pattern matches of each kind
    (``n_email, n_ip, n_card, n_phone``), ``base_sha256`` (SHA-256 of their list)
    and ``spans`` (the list with what the random field adds).

    Positions count code points from 0; ends are exclusive. A null text is
    empty. Repeated rows give repeated results; other columns are ignored."""

    def work(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        texts = [text or "" for text in rows.column("text").to_pylist()]
        base = [pattern_spans(text) for text in texts]
        more = added_spans(texts, base, field)
        counts = [pa.array([sum(s[0] == kind for s in spans) for spans in base], pa.int64()) for kind in range(len(PATTERN_KINDS))]
        digests = pa.array([hashlib.sha256(listed(spans).encode()).hexdigest() for spans in base], pa.string())
        every = pa.array([listed(own + extra) for own, extra in zip(base, more)], pa.string())
        return pa.record_batch([rows.column("doc_id"), *counts, digests, every], ["doc_id", *(f"n_{k}" for k in PATTERN_KINDS), "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = ", ".join(f"n_{k} bigint" for k in PATTERN_KINDS)
    return docs.select("doc_id", "text").mapInArrow(by_slices("text", work), f"doc_id {kind}, {fields}, base_sha256 string, spans string")
