"""Finding credentials in texts with one combined automaton.

All rules are compiled together: their regular expressions become one
nondeterministic automaton over bytes, subset construction makes it
deterministic and minimisation shrinks it to a small transition array. A text
is read once, byte by byte, however many rules there are. Only for the few
texts in which a rule ends somewhere, that rule's own expression then measures
the exact spans.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALL_BYTES = range(256)


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``min_length`` characters or more.

    Matches are leftmost and do not overlap within a kind; the length is
    checked afterwards. Patterns use ASCII letters, sets, groups and greedy
    repetition, so that they mean the same on bytes as on characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [m.span() for m in re.finditer(self.pattern, text, re.ASCII)
                if len(m[self.group]) >= self.min_length]


ASSIGNED_NAMES = "((?i:password|passwd|secret|token|api_?key))"
RULES = (
    Rule("assign", ASSIGNED_NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", "AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", "[0-9a-f]{32,}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("service_token", "(?:gh[pousr]_|glpat-|xox[abprs]-|AIza)[A-Za-z0-9_-]+", 0, 24),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("url_login", "://[A-Za-z0-9._%+-]+:[A-Za-z0-9._%+-]+@"),
)


@dataclass
class _Nfa:
    """Steps on byte sets and free steps between numbered states."""

    on_bytes: list[list[tuple[frozenset[int], int]]] = field(default_factory=list)
    free: list[list[int]] = field(default_factory=list)

    def state(self) -> int:
        self.on_bytes.append([])
        self.free.append([])
        return len(self.free) - 1

    def add(self, tree, start: int, fold: bool = False) -> int:
        """Add a parsed expression behind ``start``; returns its end state."""
        at = start
        for kind, value in tree:
            if kind is op.SUBPATTERN:
                at = self.add(value[3], at, fold or bool(value[1] & re.IGNORECASE))
            elif kind is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.free[self.add(branch, at, fold)].append(end)
                at = end
            elif kind is op.MAX_REPEAT:
                at = self._repeat(*value, at, fold)
            else:
                end = self.state()
                self.on_bytes[at].append((_byte_set(kind, value, fold), end))
                at = end
        return at

    def _repeat(self, least: int, most: int, tree, at: int, fold: bool) -> int:
        for _ in range(least):
            at = self.add(tree, at, fold)
        if most == op.MAXREPEAT:
            loop = self.state()
            self.free[at].append(loop)
            self.free[self.add(tree, loop, fold)].append(loop)
            return loop
        end = self.state()
        self.free[at].append(end)
        for _ in range(most - least):
            at = self.add(tree, at, fold)
            self.free[at].append(end)
        return end

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


def _byte_set(kind, value, fold: bool) -> frozenset[int]:
    if kind is op.LITERAL:
        found = {value}
    elif kind is op.IN:
        found = set()
        for k, v in value:
            if k is op.LITERAL:
                found.add(v)
            elif k is op.RANGE:
                found.update(range(v[0], v[1] + 1))
            else:
                raise ValueError(f"unsupported in a set: {k}")
    else:
        raise ValueError(f"unsupported in a rule: {kind}")
    if max(found) > 127:
        raise ValueError("rules are limited to ASCII characters")
    if fold:
        found |= {ord(f(chr(b))) for b in found for f in (str.lower, str.upper)}
    return frozenset(found)


class RuleAutomaton:
    """Transition array of all rules together.

    ``moves[state, byte]`` is the next state, starting from 0; ``fired[state]``
    has bit i set where rule i has just ended.
    """

    def __init__(self, patterns: list[str]):
        nfa = _Nfa()
        start = nfa.state()
        ends = {nfa.add(parser.parse(p, re.ASCII), start): 1 << i for i, p in enumerate(patterns)}
        self.moves, self.fired = _minimised(*_subsets(nfa, start, ends))
        self._rows = None

    def __getstate__(self):
        return {"moves": self.moves, "fired": self.fired, "_rows": None}

    def _tables(self):
        """Lists are the fastest tables to walk: each row holds the next rows themselves.

        States in which a rule ended lead back to themselves, so that a walk
        through a whole text shows by its last row whether any rule ended.
        """
        if self._rows is None:
            rows = [[] for _ in self.moves]
            for row, moves, fired in zip(rows, self.moves.tolist(), self.fired.tolist()):
                row.extend([row] * 256 if fired else [rows[s] for s in moves])
            self._rows = rows[0], {id(row) for row, fired in zip(rows, self.fired) if fired}, self.moves.tolist()
        return self._rows

    def rules_in(self, data: bytes) -> int:
        """Bits of the rules that end somewhere in ``data``."""
        row, final, moves = self._tables()
        for byte in data:
            row = row[byte]
        if id(row) not in final:
            return 0
        found = state = 0
        fired = self.fired.tolist()
        for byte in data:
            state = moves[state][byte]
            found |= fired[state]
        return found


def _subsets(nfa: _Nfa, start: int, ends: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Subset construction; the start state stays in every subset, as a match may begin anywhere."""
    first = nfa.closure([start])
    number, todo, moves = {first: 0}, [first], []
    steps = {s: nfa.on_bytes[s] for s in range(len(nfa.free)) if nfa.on_bytes[s]}
    for subset in todo:
        targets: list[set[int]] = [{start} for _ in ALL_BYTES]
        for s in subset:
            for accepted, target in steps.get(s, ()):
                for byte in accepted:
                    targets[byte].add(target)
        closed: dict[frozenset[int], int] = {}
        row = []
        for t in map(frozenset, targets):
            if t not in closed:
                full = nfa.closure(t)
                if full not in number:
                    number[full] = len(number)
                    todo.append(full)
                closed[t] = number[full]
            row.append(closed[t])
        moves.append(row)
    fired = np.array([sum(bit for s, bit in ends.items() if s in subset) for subset in todo])
    return np.array(moves), fired


def _minimised(moves: np.ndarray, fired: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no input can tell apart, refining the split by output until it is stable."""
    _, block = np.unique(fired, return_inverse=True)
    while True:
        _, first, finer = np.unique(np.column_stack([block, block[moves]]), axis=0, return_index=True,
                                    return_inverse=True)
        finer = finer.ravel()
        if len(first) == block.max() + 1:
            break
        block = finer
    order = np.concatenate([[finer[0]], np.delete(np.arange(len(first)), finer[0])])  # the start becomes state 0
    place = np.argsort(order)
    return place[finer[moves[first[order]]]], fired[first[order]]


FINDINGS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
FINDINGS_TYPE = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                          T.StructField("end", T.LongType())]))


def find_in_text(text: str | None, automaton: RuleAutomaton, rules: tuple[Rule, ...]) -> list[dict]:
    found = automaton.rules_in(text.encode("utf-8", "surrogatepass")) if text else 0
    spans = [(start, i, end) for i, rule in enumerate(rules) if found >> i & 1 for start, end in rule.spans(text)]
    return [{"kind": rules[i].kind, "start": start, "end": end} for start, i, end in sorted(spans)]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: doc_id and findings, an array of (kind, start, end).

    Positions count code points, the end is exclusive; findings are ordered by
    start, then by the order of the rules. Null and empty texts have none,
    repeated rows are scanned alike, other columns are ignored and an empty
    table gives an empty result.
    """
    automaton = RuleAutomaton([r.pattern for r in rules])

    @F.arrow_udf(FINDINGS_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array((find_in_text(t.as_py(), automaton, rules) for t in texts), FINDINGS)

    return docs.select("doc_id", scan("text").alias("findings"))
