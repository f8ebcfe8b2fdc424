"""Finding credentials in texts: fixed patterns, and formats learned from what they find.

Three patterns find assignments (``password=...``), access key ids and long hex
strings.  The values that they find are labelled credentials.  For each kind a
probabilistic automaton is inferred from them: the values form a prefix tree,
and states whose continuations are statistically alike are merged (the ALERGIA
method).  Every other token of a text that is as long as the shortest of them is
then scored by each automaton.  One that is at least about as likely as the
known credentials of a kind has their format, and is reported too, even where
no keyword stands beside it.  Plain words aren't scored: to an automaton, a
password of letters looks like any word.

Defined results: a null text has no secrets.  Repeated rows each get their own
result.  Where the corpus has too few credentials of a kind, that kind adds
nothing to what the patterns find.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcast.llm.storage import job_dir

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Shortest value of an assignment that counts.
ASSIGNED_LENGTH = 6
KINDS = ("assign", "access", "hex", "format")

#: Tokens of so many characters, and those that are words in usual spelling, alone or joined by signs.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}"
PLAIN_WORDS = re.compile(r"(?:(?:[A-Z]?[a-z]+|[A-Z]+)(?:[+/_=-]+|$)|[+/_=-]+)+")

#: Credentials of a kind that its automaton is learned from at most, and at least.
SAMPLE_VALUES = 500
LEAST_VALUES = 30
#: Chance of keeping two states apart that are alike.
MERGE_ERROR = 0.05
#: How far below the least likely known credential (bits a character) a token may lie.
SLACK = 0.02

#: Alphabets that credentials mix freely, the narrowest first; all their characters count as one symbol.
ALPHABETS = [("9", re.compile("[0-9]+")), ("f", re.compile("[0-9a-f]+")), ("z", re.compile("[0-9a-z]+")),
             ("Z", re.compile("[0-9A-Z]+")), ("b", re.compile("[0-9A-Za-z]+"))]
ALPHANUMERIC = re.compile("[0-9A-Za-z]")


def symbols(value: str) -> str:
    """The value with its letters and digits replaced by the sign of their alphabet."""
    letters = "".join(ALPHANUMERIC.findall(value))
    return ALPHANUMERIC.sub(next((s for s, pattern in ALPHABETS if pattern.fullmatch(letters)), ""), value)


@dataclass
class State:
    """A state of the automaton, with how often values passed it, ended in it and went on."""

    visits: int = 0
    ends: int = 0
    visits_by: dict[str, int] = field(default_factory=dict)
    next: dict[str, State] = field(default_factory=dict)


def _alike(count_a: int, a: int, count_b: int, b: int) -> bool:
    """Hoeffding test: may both shares come from the same chance?"""
    bound = math.sqrt(0.5 * math.log(2 / MERGE_ERROR)) * (1 / math.sqrt(a) + 1 / math.sqrt(b))
    return abs(count_a / a - count_b / b) < bound


def _compatible(a: State, b: State) -> bool:
    waiting = [(a, b)]
    while waiting:
        a, b = waiting.pop()
        if not _alike(a.ends, a.visits, b.ends, b.visits):
            return False
        for symbol in a.next.keys() | b.next.keys():
            if not _alike(a.visits_by.get(symbol, 0), a.visits, b.visits_by.get(symbol, 0), b.visits):
                return False
            if symbol in a.next and symbol in b.next:
                waiting.append((a.next[symbol], b.next[symbol]))
    return True


def _fold(target: State, tree: State) -> None:
    """Add the counts of a subtree to the automaton from ``target`` on."""
    waiting = [(target, tree)]
    while waiting:
        a, b = waiting.pop()
        a.visits += b.visits
        a.ends += b.ends
        for symbol, child in b.next.items():
            a.visits_by[symbol] = a.visits_by.get(symbol, 0) + b.visits_by[symbol]
            if symbol in a.next:
                waiting.append((a.next[symbol], child))
            else:
                a.next[symbol] = child


def infer_automaton(values: list[str]) -> State:
    """Merge the compatible states of the values' prefix tree, from its root outwards."""
    root = State()
    for value in values:
        state = root
        state.visits += 1
        for symbol in symbols(value):
            state.visits_by[symbol] = state.visits_by.get(symbol, 0) + 1
            state = state.next.setdefault(symbol, State())
            state.visits += 1
        state.ends += 1
    settled, open_ends = [root], [(root, symbol) for symbol in sorted(root.next)]
    while open_ends:
        parent, symbol = open_ends.pop(0)
        state = parent.next[symbol]
        if any(state is other for other in settled):
            continue
        twin = next((other for other in settled if _compatible(other, state)), None)
        if twin is None:
            settled.append(state)
            open_ends += [(state, s) for s in sorted(state.next)]
        else:
            parent.next[symbol] = twin
            _fold(twin, state)
            open_ends += [(twin, s) for s in sorted(twin.next)
                          if not any(twin.next[s] is other for other in settled)]
    return root


@dataclass
class Format:
    """An automaton as plain tables; the least likelihood and length of the credentials that it was learned from."""

    steps: list[dict[str, tuple[int, float]]]
    ends: list[float]
    least: float = 0.0
    shortest: int = ASSIGNED_LENGTH

    def bits(self, value: str) -> float:
        """log2 probability a character; minus infinity if the automaton can't make the value."""
        state, total = 0, 0.0
        for symbol in symbols(value):
            step = self.steps[state].get(symbol)
            if step is None:
                return -math.inf
            state, total = step[0], total + step[1]
        return (total + self.ends[state]) / max(1, len(value))

    def fits(self, value: str) -> bool:
        return len(value) >= self.shortest and self.bits(value) >= self.least


def learn_format(values: list[str]) -> Format:
    root = infer_automaton(values)
    states, numbers = [root], {id(root): 0}
    for state in states:
        for child in state.next.values():
            if id(child) not in numbers:
                numbers[id(child)] = len(states)
                states.append(child)
    found = Format(
        [{s: (numbers[id(child)], math.log2(x.visits_by[s] / x.visits)) for s, child in x.next.items()}
         for x in states],
        [math.log2(x.ends / x.visits) if x.ends else -math.inf for x in states])
    found.least, found.shortest = min(map(found.bits, values)) - SLACK, min(map(len, values))
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of what the three patterns find; kind is a place in KINDS."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def secret_spans(text: str, formats: list[Format]) -> list[tuple[int, int, int, str]]:
    """What the patterns find, and the other tokens with the format of a credential."""
    found = pattern_spans(text)
    if formats:
        taken, at, reach = found[:], 0, 0  # reach: the furthest end of the spans that begin before a token's end
        for m in re.finditer(TOKEN % min(f.shortest for f in formats), text):
            while at < len(taken) and taken[at][0] < m.end():
                reach, at = max(reach, taken[at][2]), at + 1
            if reach <= m.start() and not PLAIN_WORDS.fullmatch(m[0]) and any(f.fits(m[0]) for f in formats):
                found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = {(kind, value) for text in batch["text"] for _, kind, _, value in pattern_spans(text.as_py())}
        yield pa.record_batch([pa.array([k for k, _ in found], pa.int64()),
                               pa.array([v for _, v in found], pa.string())], names=["kind", "value"])


def learn_formats(docs: DataFrame, sample_values: int = SAMPLE_VALUES) -> list[Format]:
    """The formats of the credentials that the patterns find in ``docs`` (text)."""
    job_dir(docs.sparkSession, "credentials")
    first = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    known = (docs.select("text").filter("text is not null").mapInArrow(_values, "kind bigint, value string")
             .distinct().withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= sample_values)
             .orderBy("kind", "rank").collect())
    values = [[row["value"] for row in known if row["kind"] == kind] for kind in range(3)]
    return [learn_format(v) for v in values if len(v) >= LEAST_VALUES]


def find_secrets(docs: DataFrame, formats: list[Format]) -> DataFrame:
    """``doc_id`` and ``secrets`` of every document: kind, start and end (code points) of each, in order."""
    job_dir(docs.sparkSession, "credentials")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": start, "end": end}
                      for start, k, end, _ in secret_spans(text.as_py(), formats)] for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(found, kind)], names=["doc_id", "secrets"])

    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(
        "secrets array<struct<kind:string,start:bigint,end:bigint>>").fields])
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(scan, schema)


def mask_secrets(docs: DataFrame, formats: list[Format], mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mask``; all other text and columns stay."""
    job_dir(docs.sparkSession, "credentials")

    def clean(text: str | None) -> str | None:
        parts, at = [], 0
        for start, _, end, _ in secret_spans(text or "", formats):
            if end > at:
                parts += [text[at:start], mask] if start >= at else []
                at = end
        return text if not at else "".join(parts) + text[at:]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([clean(text.as_py()) for text in batch["text"]], batch["text"].type)
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    return docs.mapInArrow(replace, docs.schema)
