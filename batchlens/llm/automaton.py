"""Compile secret rules into automata over bytes.

Rules use a small part of regular expressions: literals, ``\\xHH``, classes
``[...]``, groups, ``|`` and the repeats ``?``, ``*``, ``+`` and ``{n}``.
Sets of positions in the rules become the states of one automaton (subset
construction), states that nothing can tell apart are merged, and what is left
is one array of next states for each state.
"""

from __future__ import annotations

from collections.abc import Sequence

Node = tuple


def parse(pattern: str, any_case: bool = False) -> Node:
    """Syntax tree of ``pattern``: ("set", bytes), ("seq"|"any", nodes) or ("many", node)."""
    at = 0

    def literal() -> int:
        nonlocal at
        char, at = pattern[at], at + 1
        if char == "\\":
            char, at = pattern[at], at + 1
            if char == "x":
                at += 2
                return int(pattern[at - 2 : at], 16)
        return ord(char)

    def cased(members: set[int]) -> Node:
        if any_case:
            members = members | {ord(chr(b).swapcase()) for b in members if b < 128}
        return ("set", frozenset(members))

    def atom() -> Node:
        nonlocal at
        if pattern[at] == "(":
            at += 1
            node = choice()
            at += 1
            return node
        if pattern[at] != "[":
            return cased({literal()})
        at += 1
        members: set[int] = set()
        while pattern[at] != "]":
            first = last = literal()
            if pattern[at] == "-" and pattern[at + 1] != "]":
                at += 1
                last = literal()
            members |= set(range(first, last + 1))
        at += 1
        return cased(members)

    def sequence() -> Node:
        nonlocal at
        nodes = []
        while at < len(pattern) and pattern[at] not in "|)":
            node = atom()
            repeat = pattern[at : at + 1]
            if repeat and repeat in "?*+{":
                at += 1
                if repeat == "{":
                    end = pattern.index("}", at)
                    node, at = ("seq", [node] * int(pattern[at:end])), end + 1
                else:
                    many = ("any", [("seq", []), node]) if repeat == "?" else ("many", node)
                    node = ("seq", [node, many]) if repeat == "+" else many
            nodes.append(node)
        return ("seq", nodes)

    def choice() -> Node:
        nonlocal at
        nodes = [sequence()]
        while pattern[at : at + 1] == "|":
            at += 1
            nodes.append(sequence())
        return ("any", nodes)

    return choice()


def backwards(node: Node) -> Node:
    """The rule that matches the same texts read from their ends."""
    kind, inner = node
    if kind == "set":
        return node
    if kind == "many":
        return (kind, backwards(inner))
    nodes = [backwards(n) for n in inner]
    return (kind, nodes[::-1] if kind == "seq" else nodes)


class _Positions:
    """Positions between the symbols of all rules, and the steps that join them."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.steps: list[list[tuple[frozenset[int], int]]] = []

    def new(self) -> int:
        self.free.append([])
        self.steps.append([])
        return len(self.free) - 1

    def add(self, node: Node, start: int) -> int:
        """Lay ``node`` out from ``start``; returns the position after it."""
        kind, inner = node
        end = self.new()
        if kind == "set":
            self.steps[start].append((inner, end))
        elif kind == "seq":
            at = start
            for part in inner:
                at = self.add(part, at)
            self.free[at].append(end)
        elif kind == "any":
            for part in inner:
                self.free[self.add(part, start)].append(end)
        else:
            loop = self.new()
            self.free[start].append(loop)
            self.free[self.add(inner, loop)].append(loop)
            self.free[loop].append(end)
        return end

    def reach(self, positions) -> frozenset[int]:
        seen, todo = set(positions), list(positions)
        while todo:
            for p in self.free[todo.pop()]:
                if p not in seen:
                    seen.add(p)
                    todo.append(p)
        return frozenset(seen)


def compile_rules(rules: Sequence[Node], *, anywhere: bool) -> tuple[list[list[int]], list[int]]:
    """Next state by state and byte, and by state a bit for each rule that matched.

    State 0 is the start. With ``anywhere`` a match may begin at any byte;
    without it only at the first, and state -1 says that none can follow.
    """
    nfa = _Positions()
    starts = [nfa.new() for _ in rules]
    ends = [nfa.add(rule, start) for rule, start in zip(rules, starts)]
    first = nfa.reach(starts)
    states, table, accepts = {first: 0}, [], []
    for positions in (order := [first]):
        accepts.append(sum(1 << i for i, end in enumerate(ends) if end in positions))
        to: list[set[int]] = [set() for _ in range(256)]
        for position in positions:
            for symbols, target in nfa.steps[position]:
                for symbol in symbols:
                    to[symbol].add(target)
        row = []
        reached: dict[frozenset[int], int] = {}
        for targets in map(frozenset, to):
            if targets not in reached:
                after = nfa.reach(targets | first if anywhere else targets)
                if after and after not in states:
                    states[after] = len(states)
                    order.append(after)
                reached[targets] = states.get(after, -1)
            row.append(reached[targets])
        table.append(row)
    return _merge_equal_states(table, accepts)


def _merge_equal_states(table: list[list[int]], accepts: list[int]) -> tuple[list[list[int]], list[int]]:
    """Split states by what they accept and where they lead until nothing changes."""
    block, count = list(accepts), 0
    while True:
        names: dict[tuple, int] = {}
        block = [
            names.setdefault((block[s], *(block[t] if t >= 0 else -1 for t in row)), len(names))
            for s, row in enumerate(table)
        ]
        if len(names) == count:
            break
        count = len(names)
    members = {b: s for s, b in reversed(list(enumerate(block)))}
    return (
        [[block[t] if t >= 0 else -1 for t in table[members[b]]] for b in range(count)],
        [accepts[members[b]] for b in range(count)],
    )
