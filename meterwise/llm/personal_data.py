"""Personal data in texts: fixed patterns, and a character model for what they miss."""

from __future__ import annotations

import pickle
import random
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.sequence_model import SequenceTagger, character_classes

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A phone number with a country code, or in groups that do not start like a date.
_GROUPED_PHONE = re.compile(
    r"\+[0-9][ ()./0-9-]*[0-9]{2}|(?<![0-9])(?!(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9])"
    r"(?:\([0-9]{2,5}\)[ ./-]*|[0-9]{2,}[ ./-]+)(?:[0-9]+[ ./-]+)*[0-9]{2,}"
)
#: The usual three, three and four digits, which show where a phone ends among other numbers.
_TEN_DIGIT_PHONE = re.compile(r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")


class Span(NamedTuple):
    """A stretch of text, in characters, with its end excluded; ``fixed`` if it is the whole match of a pattern."""

    kind: str
    start: int
    end: int
    fixed: bool


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterable[tuple[int, int]]:
    # Looking for the at sign first keeps the search linear on long runs of letters.
    end = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            end = match.end()
            yield start, end


def _is_ip(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def _matches(pattern: re.Pattern, accept: Callable[[str], bool]) -> Callable[[str], Iterable[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text) if accept(m[0]))


_RULES: dict[str, Callable[[str], Iterable[tuple[int, int]]]] = {
    "email": _emails,
    "ip": _matches(_IP, _is_ip),
    "card": _matches(_CARD, lambda t: 16 <= len(d := _digits(t)) <= 19 and passes_luhn(d)),
    "phone": _matches(_PHONE, lambda t: 8 <= len(_digits(t)) <= 15),
}

#: What a stretch that the model marks must look like to count as its kind; phones are looked for inside it.
_CREDIBLE: dict[str, Callable[[str], bool]] = {
    "email": lambda t: re.fullmatch(r"[\w.%+-]+ ?(?:@|[\[(]at[\])]) ?[\w-]+(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]+)+", t) is not None,
    "ip": lambda t: re.fullmatch(r"[0-9]+(?:\[?\.\]?[0-9]+){3}", t) is not None and _is_ip(re.sub(r"[\[\]]", "", t)),
    "card": lambda t: re.fullmatch(r"[0-9]{4}(?:[ ./-]+[0-9]{3,6}){2,4}", t) is not None and 15 <= len(d := _digits(t)) <= 19 and passes_luhn(d),
}

#: Every credible stretch has a digit or an at sign, which may be spelled out. One set of first characters makes the search fast.
_TELLTALE = re.compile(r"[0-9@\[(](?:(?<=[0-9@])|at[\])])")


def _phones(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """The parts of a stretch that look like one phone number each."""
    while match := _GROUPED_PHONE.search(text, start, end):
        found = match[0]
        least, most = (8, 15) if found[0] == "+" else (9, 12)
        if len(_digits(found)) > most:
            usual = _TEN_DIGIT_PHONE.match(found)
            found = usual[0] if usual else _first_groups(found, most)
        if len(_digits(found)) >= least:
            yield match.start(), match.start() + len(found)
        start = match.start() + len(found) if found else match.end()


def _first_groups(text: str, most: int) -> str:
    """The whole groups of digits at the start of a text that have at most so many digits together."""
    end = count = 0
    for group in re.finditer("[0-9]+", text):
        count += len(group[0])
        if count > most:
            break
        end = group.end()
    return text[:end]


def _free_parts(start: int, end: int, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What is left of a stretch without the taken ones."""
    for low, high in sorted(t for t in taken if t[0] < end and t[1] > start):
        if low > start:
            yield start, low
        start = max(start, high)
    if start < end:
        yield start, end


def _phones_in_long_runs(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Phones that other numbers follow so closely that the pattern's match has too many digits."""
    for match in _PHONE.finditer(text):
        if len(_digits(match[0])) > 15:
            start, end = next(_free_parts(*match.span(), taken), (0, 0))
            phone = next(_phones(text, start, end), None)
            if phone and phone[0] == match.start():
                yield phone


def fixed_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and place."""
    return [Span(kind, start, end, True) for kind in KINDS for start, end in _RULES[kind](text)]


def labelled_examples(contexts: list[str], count: int, seed: int = 0) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Texts with made-up personal data written into them, and ``(tag, start, end)`` for each piece, which comes last.

    The forms include those that the patterns know and others: addresses that
    spell out their signs, local phone numbers, cards in other groupings. Numbers
    that are nobody's data, such as dates, amounts and versions, go in unlabelled.
    """
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghijklmnoprstuvz", k=rng.randint(2, 9)))
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    at, dot = (lambda: rng.choice(["@", "@", "@", " [at] ", "(at)"])), (lambda: rng.choice([".", ".", ".", " [dot] ", "(dot)"]))
    gap = lambda: rng.choice([" ", "-", "/", "."])

    def card() -> str:
        digits = number(15)
        digits += next(d for d in "0123456789" if passes_luhn(digits + d))
        return rng.choice(["", " ", "-", ".", "/"]).join(digits[i : i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        local = [f"0{number(3)}{gap()}{number(7)}", f"(0{number(2)}) {number(4)} {number(4)}", f"({number(3)}) {number(3)}-{number(4)}"]
        return rng.choice([f"+{number(2)} {number(3)} {number(7)}", f"+{number(1)} ({number(3)}) {number(3)}-{number(4)}", *local])

    makers = [
        lambda: rng.choice(["", word() + ".", number(2) + "."]) + word() + at() + word() + dot() + rng.choice(["com", "org", "net", "de"]),
        lambda: rng.choice([".", ".", "[.]"]).join(str(rng.randint(0, 255)) for _ in range(4)),
        card,
        phone,
    ]
    other = [
        lambda: f"20{number(2)}-{number(2)}-{number(2)}",
        lambda: f"{number(rng.randint(1, 5))}.{number(2)}",
        lambda: f"{number(1)}.{number(1)}.{number(2)}",
        lambda: number(rng.randint(1, 14)),
        lambda: f"{number(3)},{number(3)}",
    ]
    examples = []
    for _ in range(count):
        context = rng.choice(contexts) if contexts else " ".join(word() for _ in range(12))
        cut = rng.randrange(len(context) + 1)
        kind = rng.randint(0, len(KINDS))
        piece = rng.choice(other)() if kind == 0 else makers[kind - 1]()
        before = context[max(0, cut - 30) : cut].rsplit(" ", 1)[0] + rng.choice([" ", " ", "\n", ": ", "("])
        text = before + piece + rng.choice([" ", ". ", ", ", "\n", ")"]) + context[cut : cut + 40]
        stop = len(before) + len(piece)
        # The surroundings may hold personal data of their own.
        own = [(1 + KINDS.index(s.kind), s.start, s.end) for s in fixed_spans(text) if s.end <= len(before) or s.start >= stop]
        examples.append((text, own + ([(kind, len(before), stop)] if kind else [])))
    return examples


def train_tagger(examples: list[tuple[str, list[tuple[int, int, int]]]], steps: int = 80, rounds: int = 8) -> SequenceTagger:
    """Fit the character model to labelled texts, each cut or filled to ``steps`` characters."""
    classes, tags = np.zeros((len(examples), steps), np.uint8), np.zeros((len(examples), steps), np.uint8)
    for row, (text, spans) in enumerate(examples):
        own = character_classes(text)[:steps]
        classes[row, : len(own)] = own
        for tag, start, end in spans:
            tags[row, start:end] = tag
    tagger = SequenceTagger(len(KINDS) + 1)
    tagger.fit(classes, tags, rounds)
    return tagger


def learn_finder(docs: DataFrame, sample_docs: int = 400, examples: int = 4000) -> PersonalDataFinder:
    """A finder trained on made-up personal data in the surroundings that the documents' own texts give.

    The fit sees about ``sample_docs`` documents, chosen by a hash of id and text,
    and writes ``examples`` labelled pieces into the beginnings of them. It runs in
    one task, where numpy keeps to one thread, and returns the weights.
    """
    texts = docs.where("length(text) > 0").select(F.substring("text", 1, 2000).alias("text"), F.xxhash64("doc_id", "text").alias("draw"))
    chance = sample_docs / max(1, texts.count())
    drawn = texts.where(F.shiftrightunsigned("draw", 11) * F.lit(2.0**-53) < chance)
    contexts = sorted(r.text for r in drawn.select("text").limit(4 * sample_docs).collect())

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            weights = pickle.dumps(train_tagger(labelled_examples(contexts, examples)).weights)
            yield pa.RecordBatch.from_arrays([pa.array([weights], pa.binary())], ["weights"])

    tagger = SequenceTagger(len(KINDS) + 1)
    tagger.weights = pickle.loads(docs.sparkSession.range(0, 1, 1, 1).mapInArrow(train, "weights binary").first()[0])
    return PersonalDataFinder(tagger)


class PersonalDataFinder:
    """Finds spans of personal data in whole texts."""

    def __init__(self, tagger: SequenceTagger, window: int = 512, margin: int = 32, together: int = 2048):
        self.tagger, self.window, self.margin, self.together = tagger, window, margin, together

    def tags(self, texts: list[str], telltale: re.Pattern | None = None) -> list[np.ndarray]:
        """A tag for every character.

        Windows overlap by twice the margin. Where two do, each character takes its
        tag from the window in which it is further from the edge.

        With ``telltale``, only stretches with a match of it need their tags; others may
        have none. A window without a match is decoded only if a stretch reaches into it.
        """
        step = self.window - 2 * self.margin
        windows, owners = [], []
        result = []
        for text in texts:
            classes = character_classes(text)
            result.append(np.zeros(len(classes), np.uint8))
            for start in range(0, max(1, len(classes) - 2 * self.margin), step):
                windows.append(classes[start : start + self.window])
                owners.append((len(result) - 1, start))
        chosen = {i for i, (row, start) in enumerate(owners) if not telltale or telltale.search(texts[row], start, start + self.window)}
        decoded = set()
        while chosen:
            reached = set()
            # Windows of like length are decoded together, so that little padding is needed.
            order = sorted(chosen, key=lambda i: len(windows[i]))
            for at in range(0, len(order), self.together):
                part = order[at : at + self.together]
                for i, tags in zip(part, self.tagger.decode([windows[i] for i in part]), strict=True):
                    row, start = owners[i]
                    skipped = self.margin if start else 0
                    last = start + self.window >= len(result[row])
                    own = tags[skipped : len(tags) if last else self.window - self.margin]
                    result[row][start + skipped : start + skipped + len(own)] = own
                    if start and own[0]:
                        reached.add(i - 1)
                    if not last and own[-1]:
                        reached.add(i + 1)
            decoded |= chosen
            chosen = reached - decoded
        return result

    def find(self, texts: list[str | None]) -> list[list[Span]]:
        """All spans of each text: those of the patterns, and what the model adds elsewhere."""
        texts = [t or "" for t in texts]
        return [self._together(text, tags) for text, tags in zip(texts, self.tags(texts, _TELLTALE), strict=True)]

    def _together(self, text: str, tags: np.ndarray) -> list[Span]:
        spans = fixed_spans(text)
        taken = [(s.start, s.end) for s in spans]
        for phone in _phones_in_long_runs(text, taken):
            spans.append(Span("phone", *phone, False))
            taken.append(phone)
        edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if tags[start]:
                kind = KINDS[tags[start] - 1]
                if kind == "phone":
                    free = list(_free_parts(start, end, taken))
                    spans += [Span(kind, *phone, False) for part in free for phone in _phones(text, *part)]
                    continue
                found = text[start:end].strip(" \n\t,;:")
                start = text.index(found, start) if found else start
                end = start + len(found)
                if _CREDIBLE[kind](found) and all(end <= s or start >= e for s, e in taken):
                    spans.append(Span(kind, start, end, False))
        return sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start))


def personal_spans(text: Column, finder: PersonalDataFinder) -> Column:
    """``array<struct<kind, start, end, fixed>>`` for whole texts, by kind and place.

    Positions count characters from 0, ends excluded. A null or empty text has
    none. Texts are taken in groups of bounded size; a single long text is
    decoded window by window.
    """
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("fixed", pa.bool_())]))

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,fixed:boolean>>")
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for at in range(0, len(texts), 256):
            rows += [[s._asdict() for s in spans] for spans in finder.find(texts.slice(at, 256).to_pylist())]
        return pa.array(rows, arrow)

    return found(text)


def without_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans, the first in place wins."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def replace(state: Column, span: Column) -> Column:
        kept = F.substring(text, state.at + 1, span.start - state.at)
        more = F.concat(state.done, kept, F.lit("<"), span.kind, F.lit(">"))
        return F.when(span.start >= state.at, F.struct(more.alias("done"), span.end.alias("at"))).otherwise(state)

    rest = lambda state: F.concat(state.done, F.substring(text, state.at + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, replace, rest)).otherwise(text)
