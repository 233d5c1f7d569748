"""Secret scanning with fixed patterns and credential formats learned as probabilistic automata.

Fixed patterns find assignments to secret-sounding names, access key ids and
long hexadecimal strings.  The values they find are the labelled credentials
from which one automaton per kind is inferred: a prefix tree of the values in
which states are merged while their outgoing probabilities are statistically
compatible.  The tree branches by class of character, letters and digits being one
class and every other character its own, and each state keeps the probabilities of
the characters themselves.  Random keys of one format so stay together in the tree,
and the automaton learns their length and layout.  Every other token of eight characters or more is then scored, whole and
without a name before ``=`` or punctuation at its edges: what is far likelier under a
credential automaton than under the automaton of ordinary tokens is reported as
``learned``.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from operator import or_

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from erfwise.llm.documents import read_documents

#: Kinds found by fixed patterns, in the order that breaks ties between equal starts.
KINDS = ("assign", "access", "hex")
LEARNED = "learned"
SPANS = "array<struct<kind: string, start: int, end: int>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{8,}+")
_BETWEEN_EQUALS = re.compile(r"[^=]+(?:=+\Z)?")
#: Characters of the shortest secret outside fixed formats, and of tokens that count as long.
SHORTEST, LONG = 8, 16

#: Distinct values of each kind, and ordinary tokens, that the automata are inferred from at most.
SAMPLE = 500
#: Characters of the longest values that the automata are inferred from.
LONGEST = 256
#: Confidence parameter of the state compatibility test.
ALPHA = 0.05
#: How much likelier (natural log, for each character) a token must be as a credential than as
#: an ordinary token.
LEAST_LOG_RATIO = 1.0


def pattern_spans(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, value)`` of the fixed patterns, by start, then kind."""
    found = [("assign", m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= SHORTEST]
    found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def other_tokens(text: str, spans: list[tuple[str, int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """Tokens of eight characters or more that no span touches."""
    covered: list[list[int]] = []
    for _, start, end, _ in spans:
        if covered and start < covered[-1][1]:
            covered[-1][1] = max(covered[-1][1], end)
        else:
            covered.append([start, end])
    at = 0
    for m in _TOKEN.finditer(text):
        while at < len(covered) and covered[at][1] <= m.start():
            at += 1
        if at == len(covered) or covered[at][0] >= m.end():
            yield m.start(), m.end(), m[0]


def candidates(token: str) -> Iterator[tuple[int, int]]:
    """Where a secret can stand in a token: all of it, what follows the first ``=``, and
    what stands between ``=``; each also without punctuation at its edges."""
    parts = [(0, len(token))]
    if "=" in token:
        parts.append((token.index("=") + 1, len(token)))
        parts += [m.span() for m in _BETWEEN_EQUALS.finditer(token)]
    for start, end in parts:
        part = token[start:end]
        first = start + len(part) - len(part.lstrip("+/_.=-"))
        for last in (end, start + len(part.rstrip(".")), start + len(part.rstrip("+/_.=-"))):
            for begin in (start, first):
                if last - begin >= SHORTEST:
                    yield begin, last


def _kind_of(character: str) -> str:
    return "a" if character.isalnum() else character


@dataclass(eq=False)
class _State:
    """Strings that reach a state and end in it, their next characters, and the state that
    each class of characters leads to."""

    seen: int = 0
    ended: int = 0
    passed: Counter[str] = field(default_factory=Counter)
    next: dict[str, "_State"] = field(default_factory=dict)


def _differ(a: int, n: int, b: int, m: int) -> bool:
    bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
    return abs(a / n - b / m) > bound


def _compatible(a: _State, b: _State) -> bool:
    """Whether ends and characters are as frequent after ``a`` as after ``b``, all the way on."""
    pairs = [(a, b)]
    for a, b in pairs:  # grows while it is read
        if _differ(a.ended, a.seen, b.ended, b.seen):
            return False
        pairs += [(a.next[kind], b.next[kind]) for kind in a.next.keys() & b.next.keys()]
    return not any(_differ(a.passed[c], a.seen, b.passed[c], b.seen)
                   for a, b in pairs for c in a.passed.keys() | b.passed.keys())


def _fold(into: _State, tree: _State) -> None:
    """Add the counts of a prefix tree to the automaton from state ``into`` on."""
    pairs = [(into, tree)]
    while pairs:
        into, tree = pairs.pop()
        into.seen += tree.seen
        into.ended += tree.ended
        into.passed.update(tree.passed)
        for kind, child in tree.next.items():
            if kind in into.next:
                pairs.append((into.next[kind], child))
            else:
                into.next[kind] = child


@dataclass
class FormatAutomaton:
    """Transitions ``{symbol: (state, log probability)}`` and log ending probability by state."""

    moves: list[dict[str, tuple[int, float]]]
    ends: list[float]

    @classmethod
    def infer(cls, values: Iterable[str]) -> FormatAutomaton:
        """Merge compatible states of the values' prefix tree, nearest the root first.

        A character that a state has not passed, but others of the automaton have, is
        taken for one more string's share over all characters.
        """
        root = _State()
        for value in values:
            state = root
            state.seen += 1
            for character in value:
                state.passed[character] += 1
                state = state.next.setdefault(_kind_of(character), _State())
                state.seen += 1
            state.ended += 1
        kept = {root: 0}
        while True:
            parent, kind = next(((k, c) for k in kept for c in sorted(k.next) if k.next[c] not in kept),
                                (None, ""))
            if parent is None:
                break
            state = parent.next[kind]
            same = next((k for k in kept if _compatible(k, state)), None)
            if same is None:
                kept[state] = len(kept)
            else:
                parent.next[kind] = same
                _fold(same, state)
        characters = sorted({c for k in kept for c in k.passed})
        moves = [{c: (kept[k.next[_kind_of(c)]],
                      math.log((k.passed[c] + 1 / len(characters)) / (k.seen + 1)))
                  for c in characters if _kind_of(c) in k.next} for k in kept]
        return cls(moves, [math.log(k.ended / k.seen) if k.ended else -math.inf for k in kept])

    def log_likelihood(self, token: str, unseen: float = -math.inf) -> float:
        """Log probability of the token; steps and ends never seen count as ``unseen``."""
        state, total = 0, 0.0
        for symbol in token:
            state, p = self.moves[state].get(symbol, (state, unseen))
            total += p
            if total == -math.inf:
                return total
        return total + max(self.ends[state], unseen)


#: Log probability of a step that no sampled ordinary token took.
RARE = math.log(1e-3)


@dataclass
class SecretFormats:
    """Automata of credentials by kind, of long ordinary tokens, and of shorter ones."""

    secret: dict[str, FormatAutomaton]
    ordinary: FormatAutomaton | None
    short: FormatAutomaton | None = None

    def log_ratio(self, token: str) -> float:
        """How much likelier the token is as its likeliest kind of credential than as ordinary."""
        ordinary = (self.short or self.ordinary) if len(token) < LONG else (self.ordinary or self.short)
        if not self.secret or not ordinary:
            return -math.inf
        likeliest = max(a.log_likelihood(token) for a in self.secret.values())
        return likeliest - ordinary.log_likelihood(token, RARE) if likeliest > -math.inf else likeliest

    def secrets_in(self, token: str) -> list[tuple[int, int]]:
        """Start and end of the secrets in a token, the widest where they overlap."""
        found: list[tuple[int, int]] = []
        for start, end in candidates(token):
            if all(end <= a or b <= start for a, b in found) \
                    and self.log_ratio(token[start:end]) >= LEAST_LOG_RATIO * (end - start):
                found.append((start, end))
        return sorted(found)


def _place(value: str) -> tuple[int, str]:
    """Where a value stands in the order from which samples are taken."""
    return xxh64_intdigest(value) >> 1, value


def learn_formats(docs: DataFrame, sample: int = SAMPLE) -> SecretFormats:
    """Infer automata from the credentials and ordinary tokens in ``docs.text``.

    At most ``sample`` distinct values of each kind are used, chosen by hash; values of
    more than ``LONGEST`` characters teach nothing.
    """
    def lowest(values: set[str]) -> set[str]:
        return set(heapq.nsmallest(sample, values, key=_place))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the lowest hashes of each task hold the lowest of all, so only they are sent on
        found: dict[str, set[str]] = {kind: set() for kind in (*KINDS, "long", "short")}
        for batch in batches:
            for text in batch["text"].to_pylist():
                spans = pattern_spans(text)
                for kind, _, _, value in spans:
                    found[kind].add(value)
                for _, _, value in other_tokens(text, spans):
                    found["long" if len(value) >= LONG else "short"].add(value)
            found = {kind: lowest({v for v in values if len(v) <= LONGEST}) for kind, values in found.items()}
        rows = [(kind, *_place(value)) for kind, values in found.items() for value in values]
        kinds, places, values = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_pydict({"kind": pa.array(kinds, pa.string()),
                                          "place": pa.array(places, pa.int64()),
                                          "value": pa.array(values, pa.string())})

    values = (docs.where("text is not null").select("text")
              .mapInArrow(tokens, "kind string, place long, value string").distinct()
              .withColumn("bits", F.length(F.bin("place"))).persist())
    try:
        # places are spread evenly, so the fewest bits that hold a sample hold about two at most
        size, enough = Counter(), {}
        for kind, bits, n in sorted(values.groupBy("kind", "bits").count().collect()):
            if size[kind] < sample:
                size[kind] += n
                enough[kind] = bits
        found: dict[str, set[str]] = {kind: set() for kind in enough}
        within = reduce(or_, ((F.col("kind") == kind) & (F.col("bits") <= bits)
                              for kind, bits in enough.items()), F.lit(False))
        for kind, value in values.where(within).select("kind", "value").collect():
            found[kind].add(value)
    finally:
        values.unpersist()
    found = {kind: lowest(of_kind) for kind, of_kind in found.items()}
    automata = {kind: FormatAutomaton.infer(sorted(values)) for kind, values in found.items()}
    ordinary, short = automata.pop("long", None), automata.pop("short", None)
    return SecretFormats(automata, ordinary, short)


class _Scanner:
    """Finds all spans of a text; remembers the secrets in recent tokens."""

    def __init__(self, formats: SecretFormats):
        self.secrets_in = lru_cache(1 << 16)(formats.secrets_in)

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        if not text:
            return []
        fixed = pattern_spans(text)
        learned = [(LEARNED, at + start, at + end) for at, _, token in other_tokens(text, fixed)
                   for start, end in self.secrets_in(token)]
        found = [(kind, start, end) for kind, start, end, _ in fixed]
        return sorted(found + learned, key=lambda x: x[1]) if learned else found

    def redacted(self, text: str | None, mark: str) -> str | None:
        parts, at = [], 0
        for _, start, end in self.spans(text):
            if end > at:
                parts += [text[at:start], mark] if start >= at else []
                at = end
        return "".join(parts) + text[at:] if parts else text


def secret_spans(spark: SparkSession, formats: SecretFormats, text: str | Column) -> Column:
    """Column of spans ``kind, start, end`` (code points, end exclusive) in whole texts.

    Null and empty texts have none.  Spans of different kinds may overlap.
    """
    shared = spark.sparkContext.broadcast(formats)

    @F.pandas_udf(SPANS)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = _Scanner(shared.value)
        for batch in texts:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in scanner.spans(t)]
                             for t in batch], dtype=object)

    return scan(text)


def without_secrets(spark: SparkSession, formats: SecretFormats, text: str | Column,
                    mark: str = "[secret]") -> Column:
    """Column of texts in which every found secret is replaced by ``mark``."""
    shared = spark.sparkContext.broadcast(formats)

    @F.pandas_udf("string")
    def redact(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = _Scanner(shared.value)
        for batch in texts:
            yield pd.Series([scanner.redacted(t, mark) for t in batch], dtype=object)

    return redact(text)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_learned``,
    one row per input row: counts of the fixed patterns, a digest of their spans,
    and all spans including those of learned formats.
    """
    docs = read_documents(spark, folder)
    found = docs.select("doc_id", secret_spans(spark, learn_formats(docs), "text").alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")

    fixed = F.filter("found", lambda s: s.kind != LEARNED)
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(_listed(fixed), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"), count(LEARNED).alias("n_learned"))
