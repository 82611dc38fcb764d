"""Hierarchical navigable small-world graph over unit vectors, searched for many queries at once with numpy."""

from __future__ import annotations

import numpy as np

LINKS = 16
TOP = 64
BUILD_BEAM = 48
WIDTH = 4


class SmallWorld:
    """Points in random order, each layer holding the first sixteenth of the one below it.

    ``layers``: for each layer, from the top, the neighbours of its points (-1: none).
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors = vectors.astype(np.float32)
        self.layers: list[np.ndarray] = layers or []
        if layers is None:
            sizes = [len(vectors)]
            while sizes[-1] > TOP:
                sizes.append(-(-sizes[-1] // LINKS))
            for size in reversed(sizes[:-1]):
                self._build(size, min(size, TOP) if not self.layers else len(self.layers[-1]))

    def _build(self, size: int, known: int) -> None:
        """Adds a layer of the first ``size`` points, of which the layer above has ``known``."""
        entries = self._descend(self.vectors[:size])
        links = np.full((size, 2 * LINKS), -1, np.int32)
        done = 0
        while done < size:
            new = np.arange(done, min(size, max(2 * done, TOP), done + 1024))
            near, _ = self._beam(self.vectors[new], links, np.where(entries[new] < done, entries[new], 0), BUILD_BEAM) \
                if done else (np.full((len(new), 0), -1, np.int32), None)
            mates = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(mates, -2)
            count = min(LINKS, len(new) - 1)
            close = new[np.argpartition(-mates, count - 1, axis=1)[:, :count]] if count else np.full((len(new), 0), -1)
            links[new, :LINKS] = self._chosen(new, np.concatenate([near, close], axis=1), LINKS)
            self._link_back(new, links)
            done = new[-1] + 1
        self.layers.append(links)

    def _chosen(self, points: np.ndarray, options: np.ndarray, most: int) -> np.ndarray:
        """For each point the options that are nearer to it than to any option chosen before, then the nearest others."""
        options = np.sort(options, axis=1)
        options[:, 1:][options[:, 1:] == options[:, :-1]] = -1
        own = np.einsum("pd,pod->po", self.vectors[points], self.vectors[options])
        own[(options < 0) | (options == points[:, None])] = -3
        order = np.argsort(-own, axis=1, kind="stable")
        options, own = np.take_along_axis(options, order, 1), np.take_along_axis(own, order, 1)
        found = self.vectors[options]
        between = found @ found.transpose(0, 2, 1)
        chosen = np.zeros(options.shape, bool)
        for i in range(options.shape[1]):
            hidden = ((between[:, i] > own[:, i, None]) & chosen).any(axis=1)
            chosen[:, i] = (own[:, i] > -3) & ~hidden & (chosen.sum(axis=1) < most)
        order = np.argsort(np.where(chosen, 0, np.where(own > -3, 1, 2)), axis=1, kind="stable")[:, :most]
        out = np.full((len(points), most), -1, np.int32)
        out[:, : order.shape[1]] = np.where(np.take_along_axis(own, order, 1) > -3, np.take_along_axis(options, order, 1), -1)
        return out

    def _link_back(self, new: np.ndarray, links: np.ndarray) -> None:
        source, target = np.repeat(new, LINKS), links[new, :LINKS].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        points, first, count = np.unique(target, return_index=True, return_counts=True)
        for start in range(0, int(count.max(initial=0)), 2 * LINKS):  # a point that many new ones chose takes them in turns
            some = count > start
            at = first[some, None] + start + np.arange(2 * LINKS)
            inside = np.arange(start, start + 2 * LINKS) < count[some, None]
            more = np.where(inside, source[np.minimum(at, len(source) - 1)], -1)
            links[points[some]] = self._chosen(points[some], np.concatenate([links[points[some]], more], axis=1), 2 * LINKS)

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        """A near point of the lowest layer so far for each query."""
        entries = np.zeros(len(queries), np.int64)
        for a in range(0, len(queries), 4096):
            own = queries[a: a + 4096]
            at = (own @ self.vectors[:TOP].T).argmax(axis=1)
            for links in self.layers:
                at = self._beam(own, links, np.minimum(at, len(links) - 1), 4)[0][:, 0]
            entries[a: a + 4096] = at
        return entries

    def _beam(self, queries: np.ndarray, links: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest points found for each query, the nearest first, and their cosines."""
        n = len(queries)
        ids = np.full((n, beam), -1, np.int32)
        near = np.full((n, beam), -2, np.float32)
        open_ = np.zeros((n, beam), bool)
        seen = np.zeros((n, len(links) + 1), bool)
        seen[:, -1] = True  # what -1 stands for
        ids[:, 0], near[:, 0], open_[:, 0] = entries, np.einsum("qd,qd->q", queries, self.vectors[entries]), True
        seen[np.arange(n), entries] = True
        on = np.arange(n)
        width = min(WIDTH, beam)
        while len(on):
            pick = np.argsort(~open_[on], axis=1, kind="stable")[:, :width]
            picked = np.take_along_axis(open_[on], pick, 1)
            around = links[np.where(picked, np.take_along_axis(ids[on], pick, 1), 0)]
            around = np.where(picked[:, :, None], around, -1).reshape(len(on), -1)
            around = np.sort(around, axis=1)
            around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
            fresh = ~seen[on[:, None], around]
            seen[on[:, None], around] = True
            row, column = np.nonzero(fresh)
            cosine = np.full(around.shape, -2, np.float32)
            cosine[row, column] = np.einsum("xd,xd->x", queries[on[row]], self.vectors[around[row, column]])
            left = open_[on]
            np.put_along_axis(left, pick, False, 1)
            all_near = np.concatenate([near[on], cosine], axis=1)
            order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
            near[on] = np.take_along_axis(all_near, order, 1)
            ids[on] = np.take_along_axis(np.concatenate([ids[on], np.where(fresh, around, -1)], axis=1), order, 1)
            open_[on] = np.take_along_axis(np.concatenate([left, fresh], axis=1), order, 1)
            on = on[open_[on].any(axis=1)]
        return ids, near

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query and point of the pairs found with a cosine of ``least`` or more, and the queries left open.

        Open are queries whose beam holds nothing but such pairs, so that there may be many more; all are in a
        graph no larger than the beam. They are best compared with all points.
        """
        if not self.layers or beam >= len(self.vectors):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.arange(len(queries))
        queries = queries.astype(np.float32)
        step = max(1, (1 << 25) // len(self.vectors))
        found = []
        for a in range(0, len(queries), step):
            own = queries[a: a + step]
            ids, near = self._beam(own, self.layers[-1], self._enter(own), beam)
            full = near[:, -1] >= least
            row, column = np.nonzero((near >= least) & ~full[:, None])
            found.append((a + row, ids[row, column], a + np.flatnonzero(full)))
        query, point, left = (np.concatenate(x) for x in zip(*found, strict=True))
        return query, point, left

    def _enter(self, queries: np.ndarray) -> np.ndarray:
        at = (queries @ self.vectors[:TOP].T).argmax(axis=1)
        for links in self.layers[:-1]:
            at = self._beam(queries, links, np.minimum(at, len(links) - 1), 4)[0][:, 0]
        return at
