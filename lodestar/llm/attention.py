"""A small causal self-attention model of subword ids, in numpy.

The last ids of a window look back at those before them. The model gives the class of the next
id, first its group and then the class in the group; how likely an id is inside its class comes
from counts over the whole corpus. Frequent ids are classes of their own.
"""

from __future__ import annotations

from copy import deepcopy
from dataclasses import dataclass

import numpy as np

WIDTH = 32              # components of a vector
CONTEXT = 16            # ids before a scored stretch that it can look back at
STRETCH = 32            # ids that a window scores
GROUPS = 32             # groups of classes, and classes in each
VECTORS = 4096          # the most frequent ids have a vector of their own, the others share one
BATCH = 64              # windows that look back at a time
SCORED = 1024           # windows whose classes are scored at a time
LIMIT = np.float32(60)  # scores above it count as it, which keeps exponentials finite
_OFFSETS = CONTEXT + np.arange(STRETCH)[:, None] - np.arange(CONTEXT + STRETCH)


def classes_of(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of every id, and the log-probability of the id inside it.

    Three quarters of the classes hold one of the most frequent ids each. The others share the
    rest by frequency, about equally likely. Ids that were never counted get half a count.
    """
    number = GROUPS * GROUPS
    alone = min(number * 3 // 4, len(counts))
    weight = np.maximum(counts, 0.5)
    order = np.argsort(-weight, kind="stable")
    classes = np.empty(len(counts), np.int64)
    classes[order[:alone]] = np.arange(alone)
    rest = order[alone:]
    before = np.cumsum(weight[rest]) - weight[rest]
    classes[rest] = alone + before / weight[rest].sum() * (number - alone)
    return classes, np.log(weight / np.bincount(classes, weight, number)[classes])


def windows(ids: np.ndarray, start: int, nothing: int) -> np.ndarray:
    """Rows of CONTEXT + STRETCH + 1 ids. Each id of a text is among the last STRETCH of one row.

    A text begins behind ``start``; places outside of it hold ``nothing``.
    """
    rows = -(-len(ids) // STRETCH)
    line = np.full(CONTEXT + rows * STRETCH + 1, nothing, np.int32)
    line[CONTEXT] = start
    line[CONTEXT + 1:CONTEXT + 1 + len(ids)] = ids
    return np.lib.stride_tricks.sliding_window_view(line, CONTEXT + STRETCH + 1)[::STRETCH]


def _exponentials(scores: np.ndarray) -> np.ndarray:
    """Exponentials over their sum in each last axis, in place."""
    np.exp(np.minimum(scores, LIMIT, out=scores), out=scores)
    scores /= np.maximum(scores @ np.ones((scores.shape[-1], 1), np.float32), np.float32(1e-30))
    return scores


@dataclass
class AttentionModel:
    """Weights, and what is known of each id and, last, of the place of nothing.

    ``places`` are rows of ``vectors``, the last of which is that of nothing.
    """

    places: np.ndarray
    classes: np.ndarray
    inside: np.ndarray
    vectors: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    distance: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray

    @classmethod
    def fresh(cls, counts: np.ndarray, seed: int) -> AttentionModel:
        """A model that knows only how often each id occurs."""
        random = np.random.default_rng(seed)
        normal = lambda *shape: random.normal(0, 0.3 / np.sqrt(WIDTH), shape).astype(np.float32)
        classes, inside = classes_of(counts)
        own = np.argsort(-counts, kind="stable")[:VECTORS]
        places = np.full(len(counts) + 1, len(own), np.int32)
        places[own], places[-1] = np.arange(len(own)), len(own) + 1
        vectors = random.normal(0, 0.3, (len(own) + 2, WIDTH)).astype(np.float32)
        vectors[-1] = 0
        share = np.bincount(classes, np.maximum(counts, 0.5), GROUPS * GROUPS).reshape(GROUPS, GROUPS) + 1e-9
        logs = [np.log(part / part.sum(axis=-1, keepdims=True)).astype(np.float32) for part in (share.sum(axis=1), share)]
        return cls(places, np.append(classes, 0), np.append(inside, 0), vectors, normal(WIDTH, WIDTH), normal(WIDTH, WIDTH),
                   normal(WIDTH, WIDTH), np.zeros(CONTEXT + STRETCH, np.float32), normal(WIDTH, GROUPS), logs[0],
                   normal(GROUPS, WIDTH, GROUPS), logs[1])

    def weights(self) -> list[np.ndarray]:
        """What is learned, in the order of ``_slopes``."""
        return [self.vectors, self.query, self.key, self.value, self.distance, self.outer, self.outer_bias, self.inner, self.inner_bias]

    def with_weights(self, flat: np.ndarray) -> AttentionModel:
        """A model with these weights, which are in one row."""
        model = deepcopy(self)
        ends = np.cumsum([value.size for value in model.weights()])
        for value, part in zip(model.weights(), np.split(flat, ends)):
            value[...] = part.reshape(value.shape)
        return model

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What each vector asks for, is found by, and passes on. A place takes them by its id alone."""
        return self.vectors @ (self.query / np.float32(np.sqrt(WIDTH))), self.vectors @ self.key, self.vectors @ self.value

    def hidden(self, rows: np.ndarray, parts: tuple[np.ndarray, np.ndarray, np.ndarray]):
        """What the last STRETCH places of each row know, and what led to it."""
        late = rows[:, CONTEXT:]
        q, k, v = parts[0].take(late, axis=0), parts[1].take(rows, axis=0), parts[2].take(rows, axis=0)
        looks = q @ k.transpose(0, 2, 1)
        looks += np.where(_OFFSETS >= 0, self.distance[np.maximum(_OFFSETS, 0)], np.float32(-1e9))
        nothing = len(self.vectors) - 1
        if (rows[:, :CONTEXT + 1] == nothing).any():  # elsewhere only places behind the end are absent, which none looks at
            looks += np.where(rows == nothing, np.float32(-1e9), np.float32(0))[:, None]
        _exponentials(looks)
        return (self.vectors.take(late, axis=0) + looks @ v).reshape(-1, WIDTH), (q, k, v, looks)

    def by_group(self, known: np.ndarray, classes: np.ndarray):
        """For each group that classes are in: the group, their rows, and the shares of its classes."""
        groups = (classes // GROUPS).astype(np.int16)  # short numbers are sorted by digits
        order = np.argsort(groups, kind="stable")
        ends = np.cumsum(np.bincount(groups, minlength=GROUPS))
        for group, (start, end) in enumerate(zip(np.append(0, ends), ends)):
            if end > start:
                rows = order[start:end]
                yield group, rows, _exponentials(known.take(rows, axis=0) @ self.inner[group] + self.inner_bias[group])

    def log_probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Natural logarithms of the probability of the ids that ``windows`` scores, 0 where there is none."""
        out, parts = np.zeros((len(rows), STRETCH)), self.parts()
        for at in range(0, len(rows), SCORED):
            scored = rows[at:at + SCORED]
            places = self.places.take(scored[:, :-1])
            known = np.concatenate([self.hidden(places[i:i + BATCH], parts)[0] for i in range(0, len(places), BATCH)])
            target = scored[:, CONTEXT + 1:].ravel()
            classes = self.classes.take(target)
            share = _exponentials(known @ self.outer + self.outer_bias)[np.arange(len(target)), classes // GROUPS]
            for _, own, shares in self.by_group(known, classes):
                share[own] *= shares[np.arange(len(own)), classes[own] % GROUPS]
            found = np.log(np.maximum(share, np.float32(1e-30))) + self.inside.take(target)
            out[at:at + SCORED] = np.where(target == len(self.places) - 1, 0, found).reshape(-1, STRETCH)
        return out


def _slopes(model: AttentionModel, ids: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    """How the mean loss over real targets changes with each weight, in the order of ``weights``."""
    x = model.vectors.take(ids, axis=0)
    known, (q, k, v, looks) = model.hidden(ids, model.parts())
    classes = model.classes[target]
    real = target != len(model.places) - 1
    weight = (real / max(real.sum(), 1)).astype(np.float32)[:, None]
    outer = _exponentials(known @ model.outer + model.outer_bias)
    outer[np.arange(len(outer)), classes // GROUPS] -= 1
    outer *= weight
    g_known = outer @ model.outer.T
    g_inner, g_inner_bias = np.zeros_like(model.inner), np.zeros_like(model.inner_bias)
    for group, own, shares in model.by_group(known, classes):
        shares[np.arange(len(own)), classes[own] % GROUPS] -= 1
        shares *= weight[own]
        g_known[own] += shares @ model.inner[group].T
        g_inner[group], g_inner_bias[group] = known[own].T @ shares, shares.sum(axis=0)
    g_known = g_known.reshape(len(ids), STRETCH, WIDTH)
    g_looks = g_known @ v.transpose(0, 2, 1)
    g_looks = looks * (g_looks - (g_looks * looks).sum(axis=2, keepdims=True))
    g_v, g_q, g_k = looks.transpose(0, 2, 1) @ g_known, g_looks @ k, g_looks.transpose(0, 2, 1) @ q
    scale = np.float32(1 / np.sqrt(WIDTH))
    g_x = g_k @ model.key.T + g_v @ model.value.T
    g_x[:, CONTEXT:] += g_known + g_q @ model.query.T * scale
    flat = lambda a: a.reshape(-1, WIDTH)
    g_vectors = np.zeros_like(model.vectors)
    np.add.at(g_vectors.ravel(), (ids.reshape(-1, 1) * WIDTH + np.arange(WIDTH)).ravel(), g_x.ravel())  # fast in one dimension only
    g_vectors[-1] = 0
    seen = _OFFSETS >= 0
    g_distance = np.bincount(_OFFSETS[seen], g_looks.sum(axis=0)[seen], CONTEXT + STRETCH).astype(np.float32)
    return [g_vectors, flat(x[:, CONTEXT:]).T @ flat(g_q) * scale, flat(x).T @ flat(g_k), flat(x).T @ flat(g_v), g_distance,
            known.T @ outer, outer.sum(axis=0), g_inner, g_inner_bias]


class Learner:
    """Moves the weights of a model by Adam, a batch of windows at a time."""

    def __init__(self, model: AttentionModel):
        self.model, self.values, self.steps = model, model.weights(), 0
        self.first, self.second = ([np.zeros_like(v) for v in self.values] for _ in range(2))

    def step(self, rows: np.ndarray, rate: float) -> None:
        self.steps += 1
        slopes, pace = _slopes(self.model, self.model.places[rows[:, :-1]], rows[:, CONTEXT + 1:].ravel()), np.float32(rate)
        for value, slope, m, s in zip(self.values, slopes, self.first, self.second):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope * slope - s)
            value -= pace * (m / np.float32(1 - 0.9 ** self.steps)) / (np.sqrt(s / np.float32(1 - 0.99 ** self.steps)) + np.float32(1e-8))


def fit(texts: list[np.ndarray], counts: np.ndarray, start: int, steps: int = 1500, size: int = 64,
        rate: float = 0.02, seed: int = 5) -> AttentionModel:
    """Fit on texts of ids by Adam. ``counts`` has the occurrences of each id in the whole corpus."""
    model = AttentionModel.fresh(counts, seed)
    if not texts:
        return model
    random = np.random.default_rng(seed)
    rows = np.concatenate([windows(ids, start, len(counts)) for ids in texts])
    order = np.concatenate([random.permutation(len(rows)) for _ in range(-(-steps * size // len(rows)))])
    learner = Learner(model)
    for step in range(steps):
        learner.step(rows[order[step * size:(step + 1) * size]], rate * (1 - (step + 1) / (steps + 1)))
    return model
