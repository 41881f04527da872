"""A hierarchical navigable small-world graph over the unit vectors of one shard.

Many points are inserted, and many queries searched, at the same time: every
step of a search is one matrix operation over all queries that still run.
"""

from __future__ import annotations

import numpy as np

LINKS = 16  # a point keeps twice as many on the lowest layer
SHRINK = 16  # each layer holds about one in so many points of the one below
WIDEST = 96  # a wider beam costs more than comparing with the whole shard


def _diverse(sims: np.ndarray, found: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Of each row's candidates (sorted, nearest first; -1: none), up to ``most``
    that are nearer to the row's point than to one already chosen, then the
    nearest others. This keeps links between dense groups."""
    near = vectors[found]
    between = np.einsum("qid,qjd->qij", near, near)
    kept = np.zeros(found.shape, bool)
    for i in range(found.shape[1]):
        closest = np.where(kept, between[:, i], -2).max(axis=1)
        kept[:, i] = (found[:, i] >= 0) & (sims[:, i] > closest) & (kept.sum(axis=1) < most)
    order = np.argsort(np.where(found < 0, 2, ~kept), axis=1, kind="stable")[:, :most]
    return np.take_along_axis(found, order, axis=1)


class Layer:
    """Points of one layer (places in ``vectors``) and their links."""

    def __init__(self, vectors: np.ndarray, links: np.ndarray, entries: np.ndarray):
        self.vectors, self.links, self.entries = vectors, links, entries

    @classmethod
    def build(cls, vectors: np.ndarray, members: np.ndarray, beam: int = 48) -> Layer:
        """Inserts the members in batches, each no larger than what is there."""
        most = 2 * LINKS
        layer = cls(vectors, np.full((len(vectors), most), -1, np.int32), members[:1])
        done = 0
        while done < len(members):
            batch = members[done : done + min(max(done, 64), 1024)]
            own = vectors[batch] @ vectors[batch].T
            np.fill_diagonal(own, -2)
            width = min(beam, len(batch))
            peers = np.argpartition(-own, width - 1, axis=1)[:, :width]
            sims, found = np.take_along_axis(own, peers, axis=1), np.where(np.take_along_axis(own, peers, axis=1) > -2, batch[peers], -1)
            if done:
                old_sims, old = layer.search(vectors[batch], beam, np.repeat(layer.entries[None, :1], len(batch), 0))
                sims, found = np.concatenate([sims, old_sims], 1), np.concatenate([found, old], 1)
            layer._link(batch, sims, found)
            done += len(batch)
        return layer

    def _link(self, points: np.ndarray, sims: np.ndarray, found: np.ndarray) -> None:
        most = self.links.shape[1]
        order = np.argsort(np.where(found < 0, 2, -sims), axis=1, kind="stable")[:, : 2 * most]
        chosen = _diverse(np.take_along_axis(sims, order, 1), np.take_along_axis(found, order, 1), self.vectors, LINKS)
        self.links[points, : chosen.shape[1]] = chosen
        back, to = np.repeat(points, LINKS), self.links[points, :LINKS].ravel()
        back, to = back[to >= 0], to[to >= 0]
        targets = np.unique(to)
        # Each target's present links and the new ones, side by side.
        order = np.argsort(to, kind="stable")
        begin = np.searchsorted(to[order], targets)
        place = np.arange(len(to)) - np.repeat(begin, np.diff(np.append(begin, len(to))))
        width = min(int(place.max(initial=0)) + 1, 4 * most)
        fresh = np.full((len(targets), width), -1, np.int32)
        fits = place < width
        fresh[np.searchsorted(targets, to[order][fits]), place[fits]] = back[order][fits]
        both = np.sort(np.concatenate([self.links[targets], fresh], axis=1), axis=1)
        both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
        for start in range(0, len(targets), 512):
            some, own = both[start : start + 512], targets[start : start + 512]
            near = np.where(some < 0, -2, np.einsum("qid,qd->qi", self.vectors[some], self.vectors[own]))
            order = np.argsort(-near, axis=1, kind="stable")[:, : 2 * most]
            self.links[own] = _diverse(np.take_along_axis(near, order, 1), np.take_along_axis(some, order, 1), self.vectors, most)

    def search(self, queries: np.ndarray, beam: int, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest points that a best-first walk from each query's
        entries finds: similarities and points (-1: none), nearest first."""
        n = len(queries)
        seen = np.zeros((n, len(self.vectors) + 1), bool)
        seen[:, -1] = True
        seen[np.arange(n)[:, None], entries] = True
        found = np.full((n, beam), -1, np.int32)
        sims = np.full((n, beam), -3.0)
        opened = np.zeros((n, beam), bool)
        width = min(beam, entries.shape[1])
        found[:, :width] = entries[:, :width]
        sims[:, :width] = np.where(entries[:, :width] >= 0, np.einsum("qid,qd->qi", self.vectors[entries[:, :width]], queries), -3)
        running = np.arange(n)
        while len(running):
            best = np.where(opened[running] | (found[running] < 0), -3, sims[running])
            at = best.argmax(axis=1)
            going = best[np.arange(len(running)), at] > -3
            running, at = running[going], at[going]
            if not len(running):
                break
            opened[running, at] = True
            near = self.links[found[running, at]]
            fresh = ~seen[running[:, None], near]
            seen[running[:, None], near] = True
            close = np.where(fresh, np.einsum("qid,qd->qi", self.vectors[near], queries[running]), -3)
            all_sims = np.concatenate([sims[running], close], axis=1)
            order = np.argsort(-all_sims, axis=1, kind="stable")[:, :beam]
            sims[running] = np.take_along_axis(all_sims, order, 1)
            found[running] = np.take_along_axis(np.concatenate([found[running], np.where(fresh, near, -1)], axis=1), order, 1)
            opened[running] = np.take_along_axis(np.concatenate([opened[running], np.zeros(near.shape, bool)], axis=1), order, 1)
        return sims, found


class Graph:
    """The layers of a shard, the highest first."""

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray], entries: list[np.ndarray]):
        self.vectors = vectors
        self.layers = [Layer(vectors, li, e) for li, e in zip(links, entries)]

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 3) -> Graph:
        order = np.random.default_rng(seed).permutation(len(vectors))
        sizes = [len(order)]
        while sizes[-1] > 2 * SHRINK:
            sizes.append(sizes[-1] // SHRINK)
        layers = [Layer.build(vectors, order[:size]) for size in reversed(sizes)]
        return cls(vectors, [x.links for x in layers], [x.entries for x in layers])

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        at = np.repeat(self.layers[0].entries[None, :1], len(queries), 0)
        for layer in self.layers[:-1]:
            at = layer.search(queries, 4, at)[1]
        return self.layers[-1].search(queries, beam, at)

    def within(self, queries: np.ndarray, least: float, recall: float = 0.995, audited: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """(query, point) pairs with a similarity of at least ``least``.

        A query whose whole beam is that near is searched again with a wider one.
        Then some queries are compared with all points; while they lack more than
        ``recall`` allows, all beams are widened. Beyond ``WIDEST``, a query is
        compared with every point, so this ends and dense groups come out whole.
        """
        sample = np.unique(np.linspace(0, len(queries) - 1, min(audited, len(queries))).astype(int))
        truth = (queries[sample] @ self.vectors.T >= least).sum()
        beam = 24
        while True:
            pairs, todo, width = [], np.arange(len(queries)), beam
            while len(todo):
                if width > min(WIDEST, len(self.vectors)):
                    q, p = np.nonzero(queries[todo] @ self.vectors.T >= least)
                    pairs.append((todo[q], p))
                    break
                sims, found = self.search(queries[todo], width)
                full = sims[:, -1] >= least
                q, i = np.nonzero((sims >= least) & (found >= 0) & ~full[:, None])
                pairs.append((todo[q], found[q, i]))
                todo, width = todo[full], 4 * width
            query, point = (np.concatenate(x) for x in zip(*pairs))
            if np.isin(query, sample).sum() >= recall * truth or beam > WIDEST:
                return query, point
            beam *= 4
