"""Chinese-restaurant seating of words in a tree of contexts: a hierarchical Pitman-Yor model.

Every context is a restaurant. A word that occurs in it is a customer, and customers at
one table share a word. A new table is a customer of the parent context, so rare
contexts learn from those above them. Only the number of a word's tables matters for
probabilities. It is drawn from its exact distribution given all other words' tables.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np

DISCOUNT, STRENGTH = 0.8, 50.0
# Contexts are numbers; dropping so many low bits gives the context itself, its parent, ..., and the root.
SHIFTS = (0, 5, 10, 18)
LEVELS = len(SHIFTS)
# So many customers of a word are seated at once; more join in groups.
CROWD = 64

Totals = list[np.ndarray]  # for each level: customers and tables of all restaurants


@functools.cache
def _arrangements() -> np.ndarray:
    """Logarithms of the weight of all ways to seat n customers at t tables, as [n, t]."""
    table = np.full((CROWD + 1, CROWD + 2), -np.inf)
    table[1, 1] = 0
    tables = np.arange(1, CROWD + 1)
    with np.errstate(divide="ignore"):
        for n in range(1, CROWD):
            joins = np.log(np.maximum(n - DISCOUNT * tables, 0))
            table[n + 1, 1:-1] = np.logaddexp(table[n, :-2], table[n, 1:-1] + joins)
    return table


@dataclass
class Tree:
    """The contexts in which some words occur, level by level."""

    restaurants: list[np.ndarray]
    parents: list[np.ndarray]

    @classmethod
    def of(cls, words: np.ndarray, contexts: np.ndarray) -> Tree:
        """``words`` are numbers; pairs of word and context are sorted and differ."""
        key = (words.astype(np.int64) << SHIFTS[-1]) | contexts
        restaurants, parents = [contexts.astype(np.int64)], []
        for below, shift in zip(SHIFTS, SHIFTS[1:]):
            key = key >> (shift - below)
            first = np.diff(key, prepend=-1) != 0
            parents.append(np.cumsum(first) - 1)
            key = key[first]
            restaurants.append(key & ((1 << (SHIFTS[-1] - shift)) - 1))
        return cls(restaurants, parents)


def draw_tables(customers: np.ndarray, others: np.ndarray, chance: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Tables of words with so many ``customers`` each.

    ``others`` is the number of the restaurant's tables with other words, and ``chance``
    the word's probability in the parent context. Customers beyond a crowd take seats
    in groups of a sixteenth of those already there.
    """
    tables = np.minimum(customers, 1)
    many = np.flatnonzero(customers > 1)
    if not len(many):
        return tables
    crowd = np.minimum(customers[many], CROWD)
    ends = np.cumsum(crowd)
    starts = ends - crowd
    of = np.repeat(np.arange(len(many)), crowd)
    table = np.arange(ends[-1]) - starts[of]
    opened = np.cumsum(np.log((STRENGTH + DISCOUNT * (others[many][of] + table)) * chance[many][of]))
    opened -= np.concatenate([[0], opened])[starts][of]
    weight = _arrangements()[crowd[of], table + 1] + opened
    weight = np.exp(weight - np.maximum.reduceat(weight, starts)[of])
    up_to = np.cumsum(weight)
    before = np.concatenate([[0], up_to])[starts]
    drawn = before + random.random(len(many)) * (up_to[ends - 1] - before)
    tables[many] = np.minimum(1 + np.add.reduceat(up_to < drawn[of], starts, dtype=np.int64), crowd)

    late, seated = np.flatnonzero(customers > CROWD), CROWD
    while len(late):
        group = np.minimum(customers[late] - seated, seated // 16)
        new = (STRENGTH + DISCOUNT * (others[late] + tables[late])) * chance[late]
        tables[late] += random.binomial(group, new / (new + seated - DISCOUNT * tables[late]))
        seated += seated // 16
        late = late[customers[late] > seated]
    return tables


class Seating:
    """Customers and tables of some words in all their contexts."""

    def __init__(self, tree: Tree, counts: np.ndarray, kinds: int):
        """``counts`` are the words' occurrences by context; ``kinds`` is the number of possible words."""
        self.tree, self.kinds = tree, kinds
        self.customers, self.tables = [counts.astype(np.int64)], []
        for level in range(LEVELS):
            self.tables.append(np.minimum(self.customers[level], 1))
            self._send_up(level)

    def _send_up(self, level: int) -> None:
        if level + 1 < LEVELS:
            parents = self.tree.parents[level]
            sent = np.bincount(parents, self.tables[level], len(self.tree.restaurants[level + 1])).astype(np.int64)
            self.customers[level + 1 :] = [sent]

    def totals(self) -> Totals:
        """Customers and tables that these words have in each restaurant."""
        return [
            np.stack([np.bincount(r, x, 1 << (SHIFTS[-1] - shift)) for x in (self.customers[i], self.tables[i])])
            for i, (r, shift) in enumerate(zip(self.tree.restaurants, SHIFTS))
        ]

    def probabilities(self, totals: Totals) -> list[np.ndarray]:
        """Each word's probability in its contexts, by level, given all words' ``totals``."""
        above, found = 1 / self.kinds, []
        for level in reversed(range(LEVELS)):
            customers, tables = totals[level][:, self.tree.restaurants[level]]
            own = self.customers[level] - DISCOUNT * self.tables[level]
            here = (own + (STRENGTH + DISCOUNT * tables) * above) / (STRENGTH + customers)
            found.insert(0, here)
            above = here[self.tree.parents[level - 1]] if level else None
        return found

    def reseat(self, totals: Totals, random: np.random.Generator) -> None:
        """One sweep: every word takes new tables in every context, from the leaves to the root."""
        chances = self.probabilities(totals)
        old = self.tables
        self.tables = []
        for level in range(LEVELS):
            top = level + 1 == LEVELS
            size = len(self.customers[level])
            chance = np.full(size, 1 / self.kinds) if top else chances[level + 1][self.tree.parents[level]]
            others = totals[level][1][self.tree.restaurants[level]] - old[level]
            self.tables.append(draw_tables(self.customers[level], others, chance, random))
            self._send_up(level)
