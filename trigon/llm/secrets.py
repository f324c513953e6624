"""Secret scanning with one automaton for all rules.

Every rule is a regular expression. All of them are compiled together: to one
non-deterministic automaton, by subset construction to a deterministic one,
then minimised and stored as an array of transitions. A single pass over the
bytes tells on which lines which rules match. The spans are then read off with
the rule's own expression on those lines only.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.llm.frames import documents, extended, packed


class Rule(NamedTuple):
    """``cores`` are what the automaton looks for; ``pattern`` gives the span, whose ``group`` has ``least`` characters or more.

    A core is a short part that a match begins with, without groups or branches.
    Long counted repeats of several rules would multiply the states.
    """

    kind: str
    cores: tuple[str, ...]
    pattern: str
    group: int
    least: int
    flags: int = re.ASCII


_NAMES = ("password", "passwd", "secret", "token", "api_?key")
_GIVEN = r"""["']?\x20*[:=]\x20*["']?"""
_KEY_HEADER = "-----BEGIN [A-Z ]*PRIVATE KEY-----"
# The first three kinds are always reported in this order; the others add well-known token formats.
RULES = (
    Rule(
        "assign",
        tuple(name + _GIVEN + "[A-Za-z0-9+/_.=-]" for name in _NAMES),
        f"({'|'.join(_NAMES)}){_GIVEN}([A-Za-z0-9+/_.=-]+)",
        2,
        12,
        re.ASCII | re.IGNORECASE,
    ),
    Rule("access", ("AKIA[A-Z0-9]",), "AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", ("[0-9a-f]{16}",), "[0-9a-f]+", 0, 16),
    Rule("private_key", (_KEY_HEADER,), _KEY_HEADER, 0, 1),
    Rule("web_token", ("eyJ[A-Za-z0-9_-]",), r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 24),
    Rule("host_token", ("gh[opsur]_[A-Za-z0-9]",), "gh[opsur]_[A-Za-z0-9]+", 0, 40),
)

LANE_BYTES = 1024

_STEP = re.compile(r"(\[[^\]]+\]|\\x[0-9A-Fa-f]{2}|[^\\*?+{}()|.])([*?+]|\{\d+\})?")
"""One step of a core: the characters that it takes, and how often."""


class _Nfa:
    """Thompson's construction: a chain of states for every core."""

    def __init__(self) -> None:
        self.empty: list[list[int]] = []
        self.moves: list[tuple[np.ndarray, int] | None] = []

    def state(self) -> int:
        self.empty.append([])
        self.moves.append(None)
        return len(self.empty) - 1

    def add(self, core: str, start: int, flags: int) -> int:
        """Appends a core after ``start`` and returns its last state."""
        steps = list(_STEP.finditer(core))
        if "".join(step[0] for step in steps) != core:
            raise ValueError(f"not supported in a core: {core}")
        for characters, repeat in (step.groups("") for step in steps):
            members = np.array([byte < 128 and re.fullmatch(characters, chr(byte), flags) is not None for byte in range(256)])
            for _ in range(int(repeat[1:-1]) if repeat[:1] == "{" else 1):
                here, end = self.state(), self.state()
                self.empty[start].append(here)
                self.moves[here] = (members, end)
                if repeat in ("*", "?"):
                    self.empty[start].append(end)
                if repeat in ("*", "+"):
                    self.empty[end].append(here)
                start = end
        return start

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            new = [s for s in self.empty[todo.pop()] if s not in found]
            found.update(new)
            todo += new
        return frozenset(found)


class Automaton(NamedTuple):
    """``table[state, byte class]`` is the next state, 0 the start; ``hits[state]`` has one bit per rule that ends there."""

    byte_class: np.ndarray
    table: np.ndarray
    hits: np.ndarray
    restarts: np.ndarray
    """``restarts[a, b]``: after bytes of classes a and b every state is the start."""


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Automaton:
    """Subset construction and minimisation for all rules at once."""
    nfa = _Nfa()
    start = nfa.state()
    ends = {}
    for number, rule in enumerate(rules):
        for core in rule.cores:
            ends[nfa.add(core, start, rule.flags)] = 1 << number
    sets = np.array([m[0] for m in nfa.moves if m] + [np.arange(256) == 10])
    _, examples, byte_class = np.unique(sets, axis=1, return_index=True, return_inverse=True)
    byte_class = byte_class.reshape(-1)
    begin = nfa.closure([start])
    numbers, todo, table = {begin: 0}, [begin], []
    for current in todo:  # grows while new subsets turn up
        row = []
        moves = [nfa.moves[s] for s in current if nfa.moves[s]]
        for byte in examples:
            target = nfa.closure([start, *(end for members, end in moves if members[byte])])
            if target not in numbers:
                numbers[target] = len(todo)
                todo.append(target)
            row.append(numbers[target])
        table.append(row)
    table = np.array(table)
    hits = np.array([sum({ends[s] for s in subset if s in ends}) for subset in todo])
    # States stay together as long as they report the same rules and lead to the same groups.
    _, group = np.unique(hits, return_inverse=True)
    while True:
        _, finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)
        finer = finer.reshape(-1)
        if finer.max() == group.max():
            break
        group = finer
    order = np.full(group.max() + 1, -1)
    _, firsts = np.unique(group, return_index=True)
    order[group[np.sort(firsts)]] = np.arange(len(firsts))
    group, firsts = order[group], np.sort(firsts)
    table, hits = group[table[firsts]].astype(np.int32), hits[firsts]
    restarts = (table[table] == 0).all(axis=0)
    if table[:, byte_class[10]].any():
        raise ValueError("a rule must not match across lines")
    return Automaton(byte_class.astype(np.uint8), table, hits, restarts)


def scan(data: np.ndarray, automaton: Automaton) -> tuple[np.ndarray, np.ndarray]:
    """Runs the automaton over all bytes; positions where rules end, and the rules as bits.

    The bytes are cut into lanes that run side by side. A lane begins only where
    every state has just returned to the start, so no match is cut.
    """
    classes = automaton.byte_class[data]
    safe = np.flatnonzero(automaton.restarts[classes[:-1], classes[1:]]) + 2
    wanted = np.arange(LANE_BYTES, len(data), LANE_BYTES)
    at = np.searchsorted(safe, wanted)
    starts = np.unique(np.concatenate(([0], safe[at[at < len(safe)]])))
    lengths = np.diff(np.append(starts, len(data)))
    longest = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[longest], lengths[longest]
    width, table = automaton.table.shape[1], automaton.table.reshape(-1)
    reports = automaton.hits > 0
    running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    state = np.zeros(len(starts), np.int32)
    places, rules = [], []
    for step, lanes in enumerate(running.tolist()):
        state = table[state[:lanes] * width + classes[starts[:lanes] + step]]
        found = reports[state]
        if found.any():
            places.append(starts[:lanes][found] + step)
            rules.append(automaton.hits[state[found]])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(places), np.concatenate(rules)


def _spans(lines: dict[tuple[int, int], int], data: bytes, rules: tuple[Rule, ...]) -> list[tuple[int, int, int]]:
    """Spans (start, rule, end) in characters on the reported lines of one text."""
    found, before, last = [], 0, 0
    for (begin, end), bits in sorted(lines.items()):
        before, last = before + len(data[last:begin].decode()), begin
        line = data[begin:end].decode()
        for number, rule in enumerate(rules):
            if bits >> number & 1:
                for match in re.finditer(rule.pattern, line, rule.flags):
                    if len(match[rule.group]) >= rule.least:
                        found.append((before + match.start(), number, before + match.end()))
    return sorted(found)


def _secret_rows(automaton: Automaton, rules: tuple[Rule, ...]):
    block_bytes = 1 << 20
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(texts: list[bytes]) -> list[list[dict]]:
        joined = b"\n".join(texts) + b"\n"
        data = np.frombuffer(joined, np.uint8)
        places, bits = scan(data, automaton)
        out: list[list[dict]] = [[] for _ in texts]
        if not len(places):
            return out
        offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
        breaks = np.flatnonzero(data == 10)
        line, which = np.searchsorted(breaks, places), np.searchsorted(offsets, places, "right") - 1
        lines: dict[int, dict[tuple[int, int], int]] = {}
        for i, row, found in zip(line.tolist(), which.tolist(), bits.tolist(), strict=True):
            begin = int(breaks[i - 1]) + 1 if i else 0
            key = (begin - int(offsets[row]), int(breaks[i]) - int(offsets[row]))
            own = lines.setdefault(row, {})
            own[key] = own.get(key, 0) | found
        for row, own in lines.items():
            out[row] = [{"kind": rules[n].kind, "start": s, "end": e} for s, n, e in _spans(own, texts[row], rules)]
        return out

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, block, size = [], [], 0
            for text in batch["doc"].field("text").to_pylist():
                block.append((text or "").encode())
                size += len(block[-1])
                if size >= block_bytes:
                    found += search(block)
                    block, size = [], 0
            found += search(block) if block else []
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(found, span_type)], ["doc", "secrets"])

    return rows


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc`` (the input row) and ``secrets``: kind, start and end of each, in characters, by start and rule order.

    Matches of a rule are leftmost and do not overlap; those shorter than the
    rule asks are left out. A null text has none.
    """
    rows = packed(docs)
    schema = extended(rows, "secrets array<struct<kind: string, start: long, end: long>>")
    return rows.mapInArrow(_secret_rows(compile_rules(rules), rules), schema)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the basic kinds, a digest of their spans, and all spans."""
    found = find_secrets(documents(spark, folder).select("doc_id", "text"))
    joined = "array_join(transform({0}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    basic = "filter(secrets, s -> s.kind IN ('assign', 'access', 'hex'))"
    counts = [f"CAST(size(filter(secrets, s -> s.kind = '{k}')) AS LONG) AS n_{k}" for k in ("assign", "access", "hex")]
    digest = f"sha2({joined.format(basic)}, 256) AS base_sha256"
    return found.select("doc.doc_id", *map(F.expr, [*counts, digest, joined.format("secrets") + " AS spans"]))
