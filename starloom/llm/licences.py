"""Licence notices in documents, found by matching statistics.

All licence templates go into one generalised suffix automaton over words.  A
document's words are streamed through it once; at each word it knows the
longest run of words, ending there, that occurs in any template.  Runs that
cannot grow are matches, and matches of one template that follow each other in
both texts are chained into a covered span, at a cost for the words between
them.  The part of the template that its best chain covers is the score.  Where
notices of several licences share most of their words, the one that covers more
of the text stands.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.native import read_table
from starloom.llm.workers import send_package

#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Whole notices and usual short wordings, as pairs of licence and text.
NOTICE_FILE = Path(__file__).with_name("licence_notices.json")

#: Lower-cases A-Z and blanks every other ASCII character that is no digit or lower-case letter.
_KEPT = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def read_notices(path: str | Path = NOTICE_FILE) -> list[tuple[str, str]]:
    """Licence and text of every notice in a JSON file of such pairs."""
    return [(label, text) for label, text in json.loads(Path(path).read_text(encoding="utf-8"))]


def licence_words(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters, with A-Z in lower case."""
    return text.encode().translate(_KEPT).split()


@dataclass
class State:
    """Word runs that end at the same places of the templates."""

    length: int
    link: int = -1
    next: dict[bytes, int] = field(default_factory=dict)
    ends: dict[int, set[int]] = field(default_factory=dict)  # template: its places where the runs end
    phrases: tuple[tuple[int, str], ...] = ()  # (words, label) of phrases that end the runs


class Automaton:
    """A generalised suffix automaton of templates and phrases."""

    def __init__(self, templates: list[tuple[str, str]], phrases: dict[str, str]):
        self.states = [State(0)]
        self.templates = [(label, licence_words(text)) for label, text in templates]
        for number, (_, words) in enumerate(self.templates):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, word)
                self.states[last].ends.setdefault(number, set()).add(at)
        full: dict[int, tuple[int, str]] = {}
        for phrase, label in phrases.items():
            last = 0
            for word in (words := phrase.encode().split()):
                last = self._extend(last, word)
            full[last] = len(words), label
        # Longer runs hand on to their suffixes where they end, and get the phrases that are their suffixes.
        order = sorted(range(1, len(self.states)), key=lambda s: self.states[s].length)
        for s in reversed(order):
            if self.states[s].link:
                for number, places in self.states[s].ends.items():
                    self.states[self.states[s].link].ends.setdefault(number, set()).update(places)
        for s in order:
            own = (full[s],) if s in full else ()
            self.states[s].phrases = own + self.states[self.states[s].link].phrases

    def _extend(self, last: int, word: bytes) -> int:
        states = self.states
        if word in states[last].next:
            known = states[last].next[word]
            return known if states[known].length == states[last].length + 1 else self._split(last, word, known)
        new = len(states)
        states.append(State(states[last].length + 1, 0))
        at = last
        while at >= 0 and word not in states[at].next:
            states[at].next[word] = new
            at = states[at].link
        if at >= 0:
            known = states[at].next[word]
            fits = states[known].length == states[at].length + 1
            states[new].link = known if fits else self._split(at, word, known)
        return new

    def _split(self, at: int, word: bytes, known: int) -> int:
        """Gives the runs of `known` that are no longer than those by way of `at` a state of their own."""
        states, copy = self.states, len(self.states)
        states.append(State(states[at].length + 1, states[known].link, dict(states[known].next)))
        states[known].link = copy
        while at >= 0 and states[at].next.get(word) == known:
            states[at].next[word] = copy
            at = states[at].link
        return copy

    def statistics(self, words: list[bytes]) -> Iterator[tuple[int, int, State]]:
        """Place, length of the longest known run that ends there, and its state; only where one does."""
        states, root = self.states, self.states[0]
        state, length, expected = root, 0, 0
        for at in [i for i, w in enumerate(words) if w in root.next]:
            if at != expected:
                state, length = root, 0
            word, expected = words[at], at + 1
            while word not in state.next:
                state = states[state.link]
                length = state.length
            state, length = states[state.next[word]], length + 1
            yield at, length, state


@dataclass
class Span:
    """Words of a text that quote one template."""

    template: int
    start: int
    end: int
    covered: set[int]


def chained(template: int, runs: list[tuple[int, int, int]], gap_cost: float) -> list[Span]:
    """The best chains of runs, each run (last place in the text, last place in the template, length).

    A chain is worth its covered words, less gap_cost for each word between its
    runs, in the text or the template, whichever are more.  Runs that would
    lower a chain's worth are passed over.  No run counts for two chains.
    """
    worth, covers, before, top = [], [], [], []
    for i, (end, into, length) in enumerate(runs):
        best, words, link = float(length), length, -1
        for j in range(i - 1, -1, -1):
            last, place, _ = runs[j]
            gap = end - length - last
            if gap * gap_cost >= top[j]:  # no earlier run can make up for the words between
                break
            if last < end and place < into:
                ahead = into - length - place
                new = length + min(0, gap, ahead)
                if new > 0 and (value := worth[j] + new - gap_cost * max(0, gap, ahead)) > best:
                    best, words, link = value, new, j
        worth.append(best)
        covers.append(words)
        before.append(link)
        top.append(max(best, top[-1]) if top else best)
    spans, taken = [], set()
    for i in sorted(range(len(runs)), key=lambda i: -worth[i]):
        covered, start = set(), 0
        while i >= 0 and runs[i][0] not in taken:
            end, _, length = runs[i]
            size = covers[i] if before[i] >= 0 else length
            covered.update(range(end - size + 1, end + 1))
            start, i = end - size + 1, before[i]
        if covered := covered - taken:
            taken |= covered
            spans.append(Span(template, start, max(covered) + 1, covered))
    return spans


def scan(words: list[bytes], automaton: Automaton, least_words: int, gap_cost: float) -> tuple[list, list[Span]]:
    """Phrase places (start, label), and covered spans in text order."""
    phrases, matches, previous = [], [], (-2, 0, None)
    for at, length, state in [*automaton.statistics(words), (len(words) + 1, 0, None)]:
        before, long, ended = previous
        if long >= least_words and (at != before + 1 or length <= long):
            matches.append((before, long, ended))
        if state is not None:
            phrases += [(at - size + 1, label) for size, label in state.phrases if size <= length]
        previous = at, length, state
    runs: dict[int, list[tuple[int, int, int]]] = {}
    for at, length, state in matches:
        for template, places in state.ends.items():
            runs.setdefault(template, []).extend((at, into, length) for into in sorted(places))
    spans = [span for template, found in runs.items() for span in chained(template, found, gap_cost)]
    return phrases, sorted(spans, key=lambda s: (s.start, s.template))


def standing(spans: list[Span], labels: list[str]) -> list[Span]:
    """Spans without those that share most of their words with a longer quote of another licence."""
    by_word: dict[int, list[int]] = {}
    for i, span in enumerate(spans):
        for at in span.covered:
            by_word.setdefault(at, []).append(i)
    kept = []
    for span in spans:
        shared = Counter(i for at in span.covered for i in by_word[at] if labels[spans[i].template] != labels[span.template])
        if not any(2 * n > len(span.covered) and len(spans[i].covered) > len(span.covered) for i, n in shared.items()):
            kept.append(span)
    return kept


RESULT = ("n_words long, phrases array<struct<start: long, label: string>>, "
          "spans array<struct<label: string, start: long, end: long, share: double>>")


def scanned(docs: DataFrame, templates: list[tuple[str, str]] | None = None, phrases: dict[str, str] = PHRASES,
            least_words: int = 3, gap_cost: float = 0.2) -> DataFrame:
    """doc_id, word count, phrase places and covered template spans of every document.

    Matches shorter than least_words are ignored, and a word between two matches
    takes gap_cost of a covered word from their chain.  Places count words from
    0; a null text has none.  Templates are those of read_notices() if not given.
    """
    templates = read_notices() if templates is None else templates
    send_package(docs.sparkSession)
    types = docs.select("doc_id").schema.simpleString()[7:-1].replace(":", " ", 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(templates, phrases)
        labels = [label for label, _ in automaton.templates]
        for batch in batches:
            n_words, found, covered = [], [], []
            for text in batch.column("text").to_pylist():
                words = licence_words(text or "")
                places, spans = scan(words, automaton, least_words, gap_cost)
                n_words.append(len(words))
                found.append([{"start": at, "label": label} for at, label in places])
                covered.append([{"label": labels[s.template], "start": s.start, "end": s.end,
                                 "share": len(s.covered) / len(automaton.templates[s.template][1])}
                                for s in standing(spans, labels)])
            place = pa.struct([("start", pa.int64()), ("label", pa.string())])
            span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(found, pa.list_(place)),
                 pa.array(covered, pa.list_(span))], ["doc_id", "n_words", "phrases", "spans"])

    return docs.select("doc_id", "text").mapInArrow(search, f"{types}, {RESULT}")


def document_licences(spark: SparkSession, folder: str, least_share: float = 0.8) -> DataFrame:
    """Licences named or quoted by each document; quoted ones need least_share of a template."""
    found = scanned(read_table(spark, folder, "documents"))
    starts, named = F.col("phrases.start"), F.col("phrases.label")
    quoted = F.transform(F.filter("spans", lambda s: s["share"] >= least_share), lambda s: s["label"])
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), listed(named).alias("base_labels"),
        listed(F.concat(named, quoted)).alias("labels"),
        F.coalesce(F.array_max(F.col("spans.share")), F.lit(0.0)).alias("score"), "spans")
