"""Personal data in texts: fixed forms by pattern, further spans by a tagger.

Mail addresses, IP addresses, card and phone numbers in regular form are
found by pattern and checked.  A linear-chain conditional random field over
the shapes of words and their neighbours adds what has no fixed form: keys,
tokens and passwords, names of people and street addresses.  It is trained
from a small table of marked examples and decoded with Viterbi's algorithm
over every word, for many texts at once.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections import defaultdict
from functools import lru_cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import Words, map_slices

KINDS = ["email", "ip", "card", "phone", "secret", "name", "address"]
# Addresses are matched from their first digit only, so long rows of digits are read once.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
TAGS = ["O"] + [f"{place}-{kind}" for kind in KINDS for place in ("B", "I")]
_MAIL_NAME = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
# Long texts are decoded in pieces of this many words, with so many words more on both sides.
_PIECE, _CONTEXT = 256, 32
# Stand-ins keep a word's shape and forget its letters, so that most words look like many others.
_STAND_IN = bytes.maketrans(bytes([*range(97, 123), *range(65, 91), *range(48, 58), *range(128, 256)]), b"x" * 26 + b"X" * 26 + b"0" * 10 + b"x" * 128)
_STREETS = ("strasse", "straße", "street", "road", "avenue", "lane", "weg", "platz")
_MARKS = "#$%&*|"
_EDGES = "\"'()[]{}<>,;:!?."


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in value.split("."))
    digits = "".join(_DIGIT.findall(value))
    return (kind == "card" and 16 <= len(digits) <= 19 and passes_luhn(digits)) or (kind == "phone" and 8 <= len(digits) <= 15)


def mail_addresses(text: str) -> list[tuple[int, int]]:
    """Names, ``@`` and domains of at least two parts; each name is looked for backwards from its ``@``."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        domain, name = _MAIL_DOMAIN.match(text, at), text[free:at]
        length = len(name) - len(name.rstrip(_MAIL_NAME))
        free = at + 1
        if domain and length:
            found.append((at - length, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    return found


def regular_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the fixed forms, by kind and then by start."""
    mails = [("email", start, end) for start, end in mail_addresses(text)]
    if not _DIGIT.search(text):
        return mails
    return mails + [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items() for m in pattern.finditer(text) if _valid(kind, m[0])]


def _look(word: str) -> tuple[str, ...]:
    """What a word looks like: its compressed shape, its length, and what it is made of."""
    shape = re.sub(r"[A-Z]", "X", re.sub(r"[^\W\dA-Z_]", "x", re.sub(r"[0-9]", "d", word)))
    digits = len(_DIGIT.findall(word))
    core = word.strip(_EDGES + _MARKS)
    mixed = digits > 1 and len(core) >= 12 and re.fullmatch(r"[\w=+/-]*", core) is not None and bool(re.search("[A-Za-z]", core))
    kind = "mixed" if mixed else "digits" if digits and core.isdigit() else "some" if digits else "none"
    # Words of a language have vowels every few letters, random capitals don't.
    random = len(core) >= 16 and core.isalnum() and core.upper() == core and re.search("[B-DF-HJ-NP-TV-Z0-9]{7}", core) is not None
    return (re.sub(r"(.)\1+", r"\1", shape)[:12], f"n{min(len(core.encode()), 40).bit_length()}", kind, f"random{random}", f"at{'@' in core[1:-1]}", f"dots{min(core.count('.'), 4)}",
            f"is{re.fullmatch('(?i).*(pass|secret|token|key)[a-z]*=.+', word) is not None}", f"plus{word.startswith('+')}", f"street{core.lower().endswith(_STREETS)}")


def clues(word: str) -> tuple[list[str], list[str], list[str], list[str]]:
    """What a word tells about itself, the next word, the one after that, and the word before; an empty word stands for a text's edge."""
    own = _look(word)
    plain = "d" if _DIGIT.search(word) else word.lower().strip(_EDGES)
    return [*own, own[0] + own[1]], [f"before {own[0]}", f"word {plain}", f"sign {word == '='}", f"stop {word[-1:] in '.!?'}"], [f"earlier {plain}"], [f"after {own[0]}", f"then {own[-1]}"]


def features(words: list[str], i: int) -> list[str]:
    """The features of one word, from itself and its neighbours."""
    near = [words[j] if 0 <= j < len(words) else "" for j in (i, i - 1, i - 2, i + 1)]
    return [feature for place, word in enumerate(near) for feature in clues(word)[place]]


class Tagger:
    """Weights of a linear-chain conditional random field."""

    def __init__(self, names: dict[str, int], emit: np.ndarray, move: np.ndarray):
        self.names, self.emit, self.move = names, emit, move
        self.cues = {f.split(" ", 1)[1].encode() for f in names if f.startswith(("word ", "earlier "))}

    def tables(self, words: list[bytes], shapes: list[bytes]) -> np.ndarray:
        """(place, word, tag) scores that each word gives itself and its neighbours, in the order of ``clues``.

        Words that are neither cues nor long, mixed or part of an address count by their shapes alone.
        """
        edges, streets = _EDGES.encode(), tuple(x.encode() for x in _STREETS)
        numbers: dict[bytes, int] = {}
        which = np.empty(len(words), np.int64)
        for i, (word, shape) in enumerate(zip(words, shapes)):
            core = word.strip(edges).lower()
            tells = core in self.cues or b"=" in word or core.endswith(streets) or (len(core) >= 16 and not word[1:].islower())
            which[i] = numbers.setdefault(word if tells else shape, len(numbers))
        found = np.zeros((4, len(numbers), len(TAGS)), np.float32)
        for i, word in enumerate(numbers):
            for place, told in enumerate(clues(word.decode("utf-8", "replace"))):
                found[place, i] = self.emit[[self.names[f] for f in told if f in self.names]].sum(0)
        return found[:, which]

    def decode(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The best tags of all words from their (word, tag) scores; text ``t`` has the words ``first[t]`` to ``first[t + 1] - 1``.

        What lies more than ``_CONTEXT`` words away has no say in a tag, so
        the pieces of a long text are decoded side by side.
        """
        pieces = -(-np.diff(first) // _PIECE)
        text = np.repeat(np.arange(len(pieces)), pieces)
        begin = first[text] + _PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        end = np.minimum(begin + _PIECE, first[text + 1])
        low, high = np.maximum(begin - _CONTEXT, first[text]), np.minimum(end + _CONTEXT, first[text + 1])
        order = np.argsort(low - high, kind="stable")
        begin, end, low, size = begin[order], end[order], low[order], (high - low)[order]
        move = self.move.astype(np.float32)
        best, came = scores[low].T + move[0][:, None], [None]
        for t in range(1, int(size[0])):
            open_ = int(np.searchsorted(-size, -t, "left"))
            top, back = best[0, :open_] + move[0][:, None], np.zeros((len(TAGS), open_), np.uint8)
            for tag in range(1, len(TAGS)):
                way = best[tag, :open_] + move[tag][:, None]
                np.copyto(back, tag, where=way > top)
                np.maximum(top, way, out=top)
            best[:, :open_] = top + scores[low[:open_] + t].T
            came.append(back)
        tags, found = (best + move[:, :1]).argmax(0), np.zeros(len(scores), np.int64)
        for t in range(int(size[0]) - 1, -1, -1):
            open_ = int(np.searchsorted(-size, -t, "left"))
            at = low[:open_] + t
            kept = (at >= begin[:open_]) & (at < end[:open_])
            found[at[kept]] = tags[:open_][kept]
            if t:
                tags[:open_] = came[t][tags[:open_], np.arange(open_)]
        return found


def _allowed() -> np.ndarray:
    """Inside tags only follow tags of their kind."""
    move = np.zeros((len(TAGS), len(TAGS)))
    for j, tag in enumerate(TAGS):
        if tag.startswith("I-"):
            move[[i for i, x in enumerate(TAGS) if x[2:] != tag[2:]], j] = -30.0
    return move


def marked_examples() -> list[tuple[list[str], list[int]]]:
    """The training table: words and tags of each example line."""
    found = []
    for line in (resources.files(__package__) / "pii_examples.txt").read_text("utf-8").splitlines():
        if line.startswith("#"):
            continue
        words, tags, joined = [], [], False
        for part in re.split(r"(\[\w+ [^\]]+\])", line):
            kind, _, value = part[1:-1].partition(" ") if part.startswith("[") else ("", "", part)
            for i, word in enumerate(value.split()):
                if i == 0 and kind and words and joined:
                    words[-1] += word
                    tags[-1] = TAGS.index(f"B-{kind}")
                else:
                    words.append(word)
                    tags.append(TAGS.index(f"{'I' if i else 'B'}-{kind}") if kind else 0)
            joined = not part.endswith(" ")
        found.append((words, tags))
    return found


@lru_cache(1)
def trained_tagger(epochs: int = 40, rate: float = 0.3, penalty: float = 1e-3) -> Tagger:
    """Maximise the examples' conditional likelihood with adaptive gradient steps."""
    examples = marked_examples()
    names: dict[str, int] = {}
    rows = [[[names.setdefault(f, len(names)) for f in features(words, i)] for i in range(len(words))] for words, _ in examples]
    emit, move, fixed = np.zeros((len(names), len(TAGS))), np.zeros((len(TAGS), len(TAGS))), _allowed()
    squares, move_squares = np.full_like(emit, 1e-2), np.full_like(move, 1e-2)
    for _ in range(epochs):
        for used, (_, tags) in zip(rows, examples):
            scores = np.stack([emit[f].sum(0) for f in used])
            ways, n = move + fixed, len(tags)
            ahead, behind = np.zeros((n, len(TAGS))), np.zeros((n, len(TAGS)))
            ahead[0] = scores[0] + ways[0]
            for t in range(1, n):
                ahead[t] = np.logaddexp.reduce(ahead[t - 1][:, None] + ways, 0) + scores[t]
            behind[-1] = ways[:, 0]
            for t in range(n - 2, -1, -1):
                behind[t] = np.logaddexp.reduce(ways + scores[t + 1] + behind[t + 1], 1)
            total = np.logaddexp.reduce(ahead[-1] + behind[-1])
            slope_move = -penalty * move
            for t in range(n):
                slope = -np.exp(ahead[t] + behind[t] - total)
                slope[tags[t]] += 1
                squares[used[t]] += slope**2
                emit[used[t]] += rate * (slope - penalty * emit[used[t]]) / np.sqrt(squares[used[t]])
                if t:
                    slope_move -= np.exp(ahead[t - 1][:, None] + ways + scores[t] + behind[t] - total)
                    slope_move[tags[t - 1], tags[t]] += 1
            move_squares += slope_move**2
            move += rate * slope_move / np.sqrt(move_squares)
    return Tagger(names, emit, move + fixed)


def _plausible(kind: str, value: str) -> bool:
    """Whether a tagged span passes the checks of its kind, where there are any."""
    if kind == "email":
        return bool(mail_addresses(value))
    if kind == "ip":
        return PATTERNS["ip"].fullmatch(value) is not None and _valid(kind, value)
    return kind not in PATTERNS or _valid(kind, value)


def word_scores(words: Words, tagger: Tagger) -> np.ndarray:
    """(word, tag) scores of all words; each distinct word is looked at once."""
    _, sample, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    plain, places = words.data.tobytes(), list(zip(words.start[sample].tolist(), words.end[sample].tolist()))
    edge, filled = len(sample), words.counts > 0
    begins, ends = words.first[:-1][filled], words.first[1:][filled] - 1
    own, following, second, preceding = tagger.tables(*[[text[a:b] for a, b in places] + [b""] for text in (plain, plain.translate(_STAND_IN))])
    scores = own[which]
    before, after = np.concatenate(([edge], which[:-1])), np.concatenate((which[1:], [edge]))
    before[begins] = after[ends] = edge
    scores += following[before]
    earlier = np.concatenate(([edge], before[:-1]))
    earlier[begins] = edge
    scores += second[earlier]
    scores += preceding[after]
    return scores


def tagged_spans(texts: pa.Array, tagger: Tagger) -> dict[int, list[tuple[str, int, int]]]:
    """Spans the tagger finds in any word, by text number, in code points."""
    words = Words(texts, lower=False)
    if not len(words.start):
        return {}
    tags = tagger.decode(word_scores(words, tagger), words.first)
    text = np.repeat(np.arange(len(texts)), words.counts)
    # Tags are numbered plain, then begin and inside of each kind.
    kinds = (tags + 1) // 2
    joins = np.concatenate(([False], (kinds[1:] == kinds[:-1]) & (tags[1:] % 2 == 0) & (text[1:] == text[:-1])))
    starts = np.flatnonzero((kinds > 0) & ~joins)
    ends = np.flatnonzero((kinds > 0) & ~np.append(joins[1:], False)) + 1
    if not len(starts):
        return {}
    data, found = words.data, defaultdict(list)
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    for i, j in zip(starts, ends):
        kind, owner = KINDS[kinds[i] - 1], int(text[i])
        start, end = int(words.start[i]), int(words.end[j - 1])
        value = data[start:end].tobytes()
        if kind == "secret" and b"=" in value[:-1]:
            start += value.index(b"=") + 1
            value = data[start:end].tobytes()
        if value[:1] in (b'"', b"'") and value[:1] in value[1:]:
            # A quoted value ends with its quote, whatever sticks to it.
            value = value[: value.index(value[:1], 1)]
        kept = value.strip(_EDGES.encode())
        start += len(value) - len(value.lstrip(_EDGES.encode()))
        if kept and _plausible(kind, kept.decode("utf-8", "replace")):
            base = points[words.offsets[owner]]
            found[owner].append((kind, int(points[start] - base), int(points[start + len(kept)] - base)))
    return found


def _written_out(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in sorted(spans, key=lambda x: (KINDS.index(x[0]), *x[1:])))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_spans) for every row.

    The counts by kind and the digest cover the fixed forms; ``spans`` lists
    these and the tagger's further spans that touch none of them, as
    ``kind:start:end`` in code points, and ``n_spans`` counts them all.  Null and empty texts have none; repeated rows each count.
    """
    tagger = trained_tagger()

    def run(batch):
        texts = batch.column("text")
        added = tagged_spans(texts, tagger)
        rows = []
        for i, text in enumerate(texts.to_pylist()):
            base = regular_spans(text or "")
            more = [x for x in added.get(i, []) if all(x[2] <= a or x[1] >= b for _, a, b in base)]
            counts = [sum(kind == k for k, _, _ in base) for kind in KINDS[:4]]
            rows.append([*counts, hashlib.sha256(_written_out(base).encode()).hexdigest(), _written_out(base + more), len(base) + len(more)])
        columns = list(zip(*rows)) or [[]] * 7
        return pa.record_batch([batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns[:4]], *[pa.array(c, pa.string()) for c in columns[4:6]], pa.array(columns[6], pa.int64())],
                               names=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_spans"])

    return map_slices(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_spans long")
