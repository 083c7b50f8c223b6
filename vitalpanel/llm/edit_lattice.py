"""The cheapest way to edit a sequence of turns into a well-formed conversation.

A well-formed conversation is empty, or holds an optional system turn and then pairs of a user's and an assistant's turn.
Positions in the sequence and states of that pattern form a lattice; keeping (K), changing the role of (R), deleting (D)
and inserting (I) a turn are its edges. Dijkstra's search runs from both ends of it and ends where the two meet.

Turns are given as one letter each: ``s``, ``u`` and ``a`` for system, user and assistant, ``x`` for any other role,
in upper case for a truncated turn, and ``-`` for a turn that must go.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache
from heapq import heappop, heappush
from math import inf

START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
KEEP, REROLE, TRUNCATED, DELETE, INSERT = 0, 2, 1, 3, 2
Node = tuple[int, int]
Edge = tuple[Node, str, int]


def next_speaker(state: int) -> int:
    """The state that follows when the next turn isn't the system's."""
    return ASSISTANT if state == USER else USER


def _edges(turns: str) -> tuple[dict[Node, list[Edge]], dict[Node, list[Edge]]]:
    """Every node's edges forward and backward: the node at the other end, the edit's letter and its cost."""
    forward, backward = defaultdict(list), defaultdict(list)

    def connect(start: Node, end: Node, edit: str, cost: int) -> None:
        forward[start].append((end, edit, cost))
        backward[end].append((start, edit, cost))

    for place in range(len(turns) + 1):
        for state in range(4):
            speaker = next_speaker(state)
            connect((place, state), (place, speaker), "I", INSERT)
            if place == len(turns):
                continue
            turn = turns[place]
            connect((place, state), (place + 1, state), "D", DELETE)
            if turn == "-":
                continue
            extra = TRUNCATED if turn.isupper() else 0
            fits = turn.lower() == ("a" if speaker == ASSISTANT else "u")
            connect((place, state), (place + 1, speaker), *(("K", KEEP + extra) if fits else ("R", REROLE + extra)))
            if turn.lower() == "s" and state == START:
                connect((place, state), (place + 1, SYSTEM), "K", KEEP + extra)
    return forward, backward


@lru_cache(1 << 16)
def cheapest_edits(turns: str, start: int = START, ends: tuple[int, ...] = COMPLETE) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from one state to one of others; of equally cheap ones, the least in ASCII.

    None if there is no way. Free edges consume a turn, so with equal costs the search takes nodes in the order of turns
    consumed, and a node's letters are final when it is taken.
    """
    size = len(turns)
    edges = _edges(turns)
    waiting = [[(0, 0, "", start)], sorted((0, 0, "", end) for end in ends)]
    settled: list[dict[Node, tuple[int, str]]] = [{}, {}]
    best = inf
    while any(waiting):
        tops = [heap[0][0] if heap else inf for heap in waiting]
        if sum(tops) > best:
            break
        side = int(tops[1] < tops[0])
        cost, steps, letters, state = heappop(waiting[side])
        node = (size - steps if side else steps, state)
        if node in settled[side]:
            continue
        settled[side][node] = cost, letters
        best = min(best, cost + settled[1 - side].get(node, (inf,))[0])
        for other, edit, price in edges[side][node]:
            best = min(best, cost + price + settled[1 - side].get(other, (inf,))[0])
            if other not in settled[side]:
                heappush(waiting[side], (cost + price, size - other[0] if side else other[0],
                                         edit + letters if side else letters + edit, other[1]))
    if best == inf:
        return None
    found, rest = settled
    whole = [found[node][1] + rest[node][1] for node in found.keys() & rest.keys() if found[node][0] + rest[node][0] == best]
    crossing = [letters + edit + rest[other][1] for node, (cost, letters) in found.items() for other, edit, price in edges[0][node]
                if other in rest and cost + price + rest[other][0] == best]
    return best, min(whole + crossing)
