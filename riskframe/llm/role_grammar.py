"""Minimum-cost repair of speaker role sequences using generalised LR (GLR) parsing.

The parser explores all interpretations of the turns at once. The stack forks on each edit (keep, delete, relabel
or insert a turn) and on each LR(0) table conflict, and forks share their common prefix. Stacks that reach the
same top state are merged, keeping the smallest ``(cost, audit)``, so the work per turn is independent of the
conversation length. ``audit`` is the edit script, with one letter per edit.

Merging preserves the optimal repair. Rules only use left recursion, so the top state determines the whole stack.
Of two equal-cost edit scripts for the same turns, neither is a prefix of the other, so later edits cannot
change their order.

Long conversations are parsed in chunks, from every possible entry state. The resulting ``RepairPath`` objects can
be composed. They store a rank instead of the edit script, so their size does not grow with the number of turns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"
# Parser states before the first turn and after the last turn of a conversation.
START, END = 0, -1


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free; ``truncated`` is a penalty for retaining a truncated turn."""

    delete: int = 3
    rerole: int = 2
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.delete, self.rerole, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "edits must cost at least 1, and a truncated turn at least 0"
            )


@dataclass(frozen=True)
class RoleGrammar:
    """Grammar of valid role sequences. An empty conversation is always valid.

    ``rules`` maps each nonterminal to its alternatives, and the first key is the start symbol. Each alternative is
    a string of space-separated role initials, optionally preceded by a nonterminal. ``assignable`` lists the roles
    that an edit may assign.
    """

    rules: Mapping[str, Sequence[str]]
    assignable: Sequence[str] = ("user", "assistant")

    def __post_init__(self) -> None:
        for _, body in self.productions:
            initials = body[1:] if body and body[0] in self.rules else body
            if not initials or any(
                len(symbol) != 1 or symbol in self.rules for symbol in initials
            ):
                raise ValueError(
                    f"{' '.join(body)!r} is not role initials after at most one rule name"
                )

    @property
    def productions(self) -> list[tuple[str, tuple[str, ...]]]:
        """All productions as ``(nonterminal, symbols)`` pairs."""
        return [
            (name, tuple(body.split()))
            for name, bodies in self.rules.items()
            for body in bodies
        ]


# An optional system turn followed by one or more user/assistant exchanges.
CHAT = RoleGrammar({"chat": ("question a",), "question": ("u", "s u", "chat u")})


class StackNode(NamedTuple):
    """A node in the graph-structured stack."""

    top: int
    below: StackNode | None = None


class Repair(NamedTuple):
    """An edit sequence; better repairs sort first. ``roles`` holds each edit's assigned role, or an empty string."""

    cost: int = 0
    audit: str = ""
    roles: tuple[str, ...] = ()

    def then(self, edit: str, cost: int, role: str = "") -> Repair:
        """Return a new repair with the given edit appended."""
        return Repair(self.cost + cost, self.audit + edit, (*self.roles, role))


class RepairPath(NamedTuple):
    """The minimum-cost path between two parser states over a range of turns.

    ``rank`` orders the edit scripts of paths over the same turns. For a composed path, ``via`` lists the state at
    each chunk boundary, including the entry and exit states.
    """

    entry: int
    exit: int
    cost: int
    rank: int
    via: Sequence[int] = ()


Heads = dict[int, tuple[Repair, StackNode]]


class RepairParser:
    """Parser that repairs a conversation encoded as one role initial and one fault code per turn."""

    def __init__(
        self, grammar: RoleGrammar = CHAT, costs: EditCosts = EditCosts()
    ) -> None:
        self.grammar, self.costs = grammar, costs
        self._moves: dict[tuple[int, str], int] = {}
        self._reductions: dict[int, list[tuple[str, int]]] = {}
        self._stacks = [StackNode(START)]
        # With only left recursion, the LR(0) states are the distinct prefixes of the productions.
        self._accepting = self._state_after([next(iter(grammar.rules))])
        for name, body in grammar.productions:
            self._reductions.setdefault(self._state_after(body), []).append(
                (name, len(body))
            )
        # All other states are reduce-only, so they never remain on top of a stack.
        self._resting = sorted({self._accepting, *(state for state, _ in self._moves)})
        self._forks = {
            (state, symbol): list(self._shift(self._stacks[state], symbol))
            for state, symbol in self._moves
        }

    def _state_after(self, symbols: Iterable[str]) -> int:
        state = START
        for symbol in symbols:
            if (state, symbol) not in self._moves:
                self._moves[state, symbol] = len(self._stacks)
                self._stacks.append(StackNode(len(self._stacks), self._stacks[state]))
            state = self._moves[state, symbol]
        return state

    def legal_pairs(self) -> list[str]:
        """Return the pairs of role initials allowed in consecutive turns."""
        initials = {symbol for _, symbol in self._moves} - set(self.grammar.rules)
        shifts = {
            (first, top)
            for (_, first), forks in self._forks.items()
            if first in initials
            for top, _ in forks
        }
        return sorted(
            {
                first + second
                for first, top in shifts
                for second in initials
                if (top, second) in self._moves
            }
        )

    def repair(
        self,
        initials: str,
        faults: str,
        entry_state: int = START,
        exit_state: int = END,
    ) -> Repair:
        """Return the minimum-cost repair of the turns from ``entry_state`` to ``exit_state``."""
        return self._parse(initials, faults, entry_state)[exit_state]

    def passages(self, initials: str, faults: str) -> list[RepairPath]:
        """Return the best path through a conversation chunk for each reachable pair of entry and exit states."""
        repairs = [
            (entry, *item)
            for entry in self._resting
            for item in self._parse(initials, faults, entry).items()
        ]
        ranks = _dense_ranks(repair.audit for *_, repair in repairs)
        return [
            RepairPath(entry, exit, repair.cost, ranks[repair.audit])
            for entry, exit, repair in repairs
        ]

    def _parse(self, initials: str, faults: str, entry_state: int) -> dict[int, Repair]:
        heads: Heads = {entry_state: (Repair(), self._stacks[entry_state])}
        for initial, fault in zip(initials, faults, strict=True):
            heads = self._read_turn(self._with_insertions(heads), initial, fault)
        repairs = {top: repair for top, (repair, _) in heads.items()}
        final_heads = self._with_insertions(heads)
        if accepted := [
            final_heads[top][0]
            for top in (START, self._accepting)
            if top in final_heads
        ]:
            repairs[END] = min(accepted)
        return repairs

    def _read_turn(self, heads: Heads, initial: str, fault: str) -> Heads:
        penalty = self.costs.truncated if fault == TRUNCATED else 0
        candidates = [
            (role[0], REROLE, self.costs.rerole + penalty, role)
            for role in self.grammar.assignable
        ]
        if initial not in self.grammar.rules:
            candidates.append((initial, KEEP, penalty, ""))
        merged: Heads = {}
        for repair, stack in heads.values():
            _update_best_head(merged, repair.then(DELETE, self.costs.delete), stack)
            for symbol, *edit in () if fault in (BLANK, DUPLICATE) else candidates:
                for fork in self._forks.get((stack.top, symbol), ()):
                    _update_best_head(merged, repair.then(*edit), fork)
        return merged

    def _with_insertions(self, heads: Heads) -> Heads:
        merged, worklist = dict(heads), list(heads)
        while worklist:
            repair, stack = merged[worklist.pop()]
            for role in self.grammar.assignable:
                for fork in self._forks.get((stack.top, role[0]), ()):
                    if _update_best_head(
                        merged, repair.then(INSERT, self.costs.insert, role), fork
                    ):
                        worklist.append(fork.top)
        return merged

    def _shift(self, stack: StackNode, symbol: str) -> Iterator[StackNode]:
        """Shift a symbol, apply reductions and yield the resulting stacks. Yield nothing if the shift is invalid."""
        state = self._moves.get((stack.top, symbol))
        if state is None:
            return
        shifted = StackNode(state, stack)
        if state in self._resting:
            yield shifted
        for name, length in self._reductions.get(state, ()):
            base = shifted
            for _ in range(length):
                base = base.below
            yield from self._shift(base, name)


def _update_best_head(heads: Heads, repair: Repair, stack: StackNode) -> bool:
    """Store the repair if it is the best so far for the stack's top state, and return whether it was stored."""
    is_better = stack.top not in heads or repair < heads[stack.top][0]
    if is_better:
        heads[stack.top] = repair, stack
    return is_better


def compose_paths(paths_by_chunk: Sequence[Sequence[RepairPath]]) -> list[RepairPath]:
    """Compose the paths of consecutive chunks, keeping the best for each pair of entry and exit states."""
    composed = [
        path._replace(via=(path.entry, path.exit)) for path in paths_by_chunk[0]
    ]
    for chunk_paths in paths_by_chunk[1:]:
        candidates = sorted(
            (
                prefix.cost + suffix.cost,
                (prefix.rank, suffix.rank),
                (*prefix.via, suffix.exit),
            )
            for prefix in composed
            for suffix in chunk_paths
            if prefix.exit == suffix.entry
        )
        best = {
            (via[0], via[-1]): (cost, order, via)
            for cost, order, via in reversed(candidates)
        }
        ranks = _dense_ranks(order for _, order, _ in best.values())
        composed = [
            RepairPath(*endpoints, cost, ranks[order], via)
            for endpoints, (cost, order, via) in best.items()
        ]
    return composed


def _dense_ranks(values: Iterable) -> dict:
    return {value: rank for rank, value in enumerate(sorted(set(values)))}
