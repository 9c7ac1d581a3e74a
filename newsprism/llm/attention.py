"""A small causal self-attention model over subword ids, trained and applied with NumPy.

A text is cut into windows of WINDOW ids. Each window starts with CONTEXT ids that the
window before it has scored already, so every id is scored once and sees at least that
many ids before it. Before a text's first id stand copies of the end id.

One layer: attention in HEADS heads, whose weights also depend on the distance between
two ids, then a hidden layer. The probability of the next id is that of its block of
BLOCK ids times that of the id within the block, which sums to 1 over the vocabulary
and costs two short softmaxes instead of a long one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 40
CONTEXT = 8
HEADS = 2
WIDTH = 32
BLOCK = 64
_STRIDE = WINDOW - CONTEXT
_FEW, _MANY = 16, 4096
"""Windows whose attention, and whose results, are held at once."""

Weights = dict[str, np.ndarray]


def windows(ids: list[np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids with room between the texts, where each window's scored ids begin, and how many it has.

    `ids` holds each text's ids in turn; texts without ids have no window.
    """
    lengths = np.array([len(x) for x in ids], np.int64)
    per_text = -(-lengths // _STRIDE)
    starts = np.cumsum(lengths + CONTEXT + 1) - lengths
    padded = np.full(int((lengths + CONTEXT + 1).sum()) + _STRIDE, end, np.int32)
    for x, at in zip(ids, starts):
        padded[at : at + len(x)] = x
    offset = (np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * _STRIDE
    return padded, np.repeat(starts, per_text) + offset, np.minimum(np.repeat(lengths, per_text) - offset, _STRIDE)


def inputs_and_targets(padded: np.ndarray, at: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What windows show the model, (len(at), WINDOW), and the ids to score, (len(at), _STRIDE), -1 where there is none."""
    places = np.arange(_STRIDE)
    return padded[at[:, None] + np.arange(-CONTEXT - 1, _STRIDE - 1)], np.where(places < n[:, None], padded[at[:, None] + places], -1)


def new_weights(n_ids: int, seed: int = 0) -> Weights:
    random = np.random.default_rng(seed)
    n_blocks = -(-n_ids // BLOCK)

    def normal(*shape: int, by: int = WIDTH) -> np.ndarray:
        return (random.standard_normal(shape) / np.sqrt(by)).astype(np.float32)

    return {
        "embedding": normal(n_blocks * BLOCK, WIDTH),
        "query_key_value": normal(WIDTH, 3 * WIDTH),
        "distance": np.zeros((HEADS, WINDOW), np.float32),
        "out": normal(WIDTH, WIDTH),
        "up": normal(WIDTH, 2 * WIDTH),
        "down": normal(2 * WIDTH, WIDTH, by=2 * WIDTH) * np.float32(0.5),
        "block": normal(WIDTH + 1, n_blocks) * np.float32(0.3),
        "within": normal(n_blocks, WIDTH + 1, BLOCK) * np.float32(0.3),
    }


_DISTANCE = np.arange(CONTEXT, WINDOW)[:, None] - np.arange(WINDOW)[None, :]
_FUTURE = np.where(_DISTANCE < 0, np.float32(-1e9), np.float32(0))
_ONES = np.ones((max(WINDOW, BLOCK), 1), np.float32)
_SCALE = np.float32((WIDTH // HEADS) ** -0.5)


def _heads(x: np.ndarray) -> np.ndarray:
    """(n, places, WIDTH) as (n, HEADS, places, WIDTH / HEADS)."""
    return x.reshape(*x.shape[:2], HEADS, -1).transpose(0, 2, 1, 3)


def _exp(z: np.ndarray) -> np.ndarray:
    """e^z in place. Capped scores can neither overflow nor all vanish, so no maximum need be taken off first."""
    np.minimum(z, 50, out=z)
    return np.exp(z, out=z)


def _hidden(w: Weights, inputs: np.ndarray) -> tuple[np.ndarray, tuple]:
    """What the model knows before each scored id: (n * _STRIDE, WIDTH + 1), the last column 1."""
    x = w["embedding"][inputs]
    q, k, v = (_heads(part) for part in np.split(x @ w["query_key_value"], 3, axis=2))
    q = q[:, :, CONTEXT:] * _SCALE
    scores = q @ np.ascontiguousarray(k.transpose(0, 1, 3, 2))
    scores += w["distance"][:, np.maximum(_DISTANCE, 0)] + _FUTURE
    shares = _exp(scores)
    total = shares @ _ONES[:WINDOW]
    seen = (shares @ np.ascontiguousarray(v) / total).transpose(0, 2, 1, 3).reshape(-1, WIDTH)
    mixed = x[:, CONTEXT:].reshape(-1, WIDTH) + seen @ w["out"]
    up = mixed @ w["up"]
    np.maximum(up, 0, out=up)
    hidden = np.ones((len(mixed), WIDTH + 1), np.float32)
    np.add(mixed, up @ w["down"], out=hidden[:, :WIDTH])
    return hidden, (x, q, k, v, shares, total, seen, mixed, up)


@dataclass(frozen=True)
class Scorer:
    """The same model with all that depends on a single id worked out for each id.

    `own` holds an id's query, then its embedding, 1, and what the embedding adds to the
    upper layer; `after` does to what was seen what this does to the embedding.
    """

    keys: np.ndarray
    values: np.ndarray
    own: np.ndarray
    after: np.ndarray
    down: np.ndarray
    places: np.ndarray
    """What the distance of two places in a window adds to their score."""
    capped: bool
    """Whether a score could reach the cap at all."""
    weights: Weights

    @classmethod
    def of(cls, w: Weights) -> "Scorer":
        x, none = w["embedding"], np.zeros((2 * WIDTH, 1), np.float32)
        q, k, v = np.split(x @ w["query_key_value"], 3, axis=1)
        q = q * _SCALE
        places = w["distance"][:, np.maximum(_DISTANCE, 0)] + _FUTURE
        largest = [np.linalg.norm(y.reshape(len(y), HEADS, -1), axis=2).max(axis=0) for y in (q, k)]
        return cls(
            k, v, np.hstack([q, x, none[:1] + np.ones((len(x), 1), np.float32), x @ w["up"]]),
            np.hstack([w["out"], none[:WIDTH], w["out"] @ w["up"]]), np.hstack([w["down"], none]),
            places, bool((largest[0] * largest[1] + w["distance"].max(axis=1)).max() > 50), w,
        )

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        """As `_hidden`."""
        own = self.own[inputs[:, CONTEXT:]]
        scores = _heads(own[:, :, :WIDTH]) @ np.ascontiguousarray(_heads(self.keys[inputs]).transpose(0, 1, 3, 2))
        scores += self.places
        shares = _exp(scores) if self.capped else np.exp(scores, out=scores)
        seen = shares @ _heads(self.values[inputs])
        seen /= shares @ _ONES[:WINDOW]
        layers = seen.transpose(0, 2, 1, 3).reshape(-1, WIDTH) @ self.after
        layers += own.reshape(len(layers), -1)[:, WIDTH:]
        up = np.maximum(layers[:, WIDTH + 1 :], 0)
        return np.add(layers[:, : WIDTH + 1], up @ self.down)


def log_probabilities(scorer: Scorer, ids: list[np.ndarray], end: int, n_first: int) -> tuple[np.ndarray, np.ndarray]:
    """For every id of every text, in turn: the natural logarithm of its probability, and
    that of the probability that any id of the first `n_first` blocks stood there."""
    padded, at, n = windows(ids, end)
    found = [np.zeros((2, 0), np.float32)]
    for i in range(0, len(at), _MANY):
        part = slice(i, i + _MANY)
        inputs, targets = inputs_and_targets(padded, at[part], n[part])
        hidden = np.concatenate([scorer.hidden(inputs[j : j + _FEW]) for j in range(0, len(inputs), _FEW)])
        rows = np.flatnonzero(targets.ravel() >= 0)
        found.append(_of_targets(scorer.weights, hidden if len(rows) == targets.size else hidden[rows], targets.ravel()[rows], n_first))
    own, first = np.concatenate(found, axis=1)
    return own, first


def _of_targets(w: Weights, hidden: np.ndarray, ids: np.ndarray, n_first: int) -> np.ndarray:
    block, place = ids // BLOCK, ids % BLOCK
    out = np.empty((2, len(ids)), np.float32)
    sums = np.ones((w["block"].shape[1], 2), np.float32)
    sums[n_first:, 1] = 0
    for at in range(0, len(ids), 4096):
        part = slice(at, at + 4096)
        z = _exp(hidden[part] @ w["block"])
        total, first = (z @ sums).T
        out[0, part], out[1, part] = z[np.arange(len(z)), block[part]] / total, first / total
    for b, rows in _by_block(block):
        z = _exp(hidden[rows] @ w["within"][b])
        out[0, rows] *= z[np.arange(len(z)), place[rows]] / (z @ _ONES[:BLOCK])[:, 0]
    return np.log(np.maximum(out, np.float32(1e-37)))


def _softmax(z: np.ndarray) -> np.ndarray:
    z = _exp(z)
    return z / z.sum(axis=-1, keepdims=True)


def _by_block(block: np.ndarray):
    order = np.argsort(block.astype(np.uint16), kind="stable")
    present, first = np.unique(block[order], return_index=True)
    return zip(present, np.split(order, first[1:]))


def _gradients(w: Weights, inputs: np.ndarray, targets: np.ndarray) -> tuple[float, Weights]:
    """Mean loss (natural logarithm) of the targets and its slope in every weight."""
    hidden, (x, q, k, v, shares, total, seen, mixed, up) = _hidden(w, inputs)
    attention = shares / total
    ids = targets.ravel()
    valid = np.flatnonzero(ids >= 0)
    h, block, place = hidden[valid], ids[valid] // BLOCK, ids[valid] % BLOCK
    n, g = max(len(valid), 1), {}
    p = _softmax(h @ w["block"])
    loss = -np.log(p[np.arange(len(p)), block] + 1e-30).sum()
    p[np.arange(len(p)), block] -= 1
    g["block"], d_h, g["within"] = h.T @ p, p @ w["block"].T, np.zeros_like(w["within"])
    for b, rows in _by_block(block):
        p = _softmax(h[rows] @ w["within"][b])
        loss -= np.log(p[np.arange(len(p)), place[rows]] + 1e-30).sum()
        p[np.arange(len(p)), place[rows]] -= 1
        g["within"][b] = h[rows].T @ p
        d_h[rows] += p @ w["within"][b].T
    d_mixed = np.zeros((len(ids), WIDTH), np.float32)
    d_mixed[valid] = d_h[:, :WIDTH]
    g["down"] = up.T @ d_mixed
    d_up = (d_mixed @ w["down"].T) * (up > 0)
    g["up"] = mixed.T @ d_up
    d_mixed += d_up @ w["up"].T
    g["out"] = seen.T @ d_mixed
    d_seen = _heads((d_mixed @ w["out"].T).reshape(len(inputs), _STRIDE, WIDTH))
    d_v = attention.transpose(0, 1, 3, 2) @ d_seen
    d_a = d_seen @ v.transpose(0, 1, 3, 2)
    d_a = attention * (d_a - (d_a * attention).sum(axis=-1, keepdims=True))
    g["distance"] = np.stack([
        np.bincount(np.maximum(_DISTANCE, 0).ravel(), head.ravel(), WINDOW) for head in np.where(_DISTANCE >= 0, d_a.sum(axis=0), 0)
    ]).astype(np.float32)
    d_q = np.zeros_like(k)
    d_q[:, :, CONTEXT:] = (d_a @ k) * _SCALE
    d_k = d_a.transpose(0, 1, 3, 2) @ q
    d_qkv = np.concatenate([t.transpose(0, 2, 1, 3).reshape(-1, WIDTH) for t in (d_q, d_k, d_v)], axis=1)
    g["query_key_value"] = x.reshape(-1, WIDTH).T @ d_qkv
    d_x = (d_qkv @ w["query_key_value"].T).reshape(x.shape)
    d_x[:, CONTEXT:] += d_mixed.reshape(len(inputs), _STRIDE, WIDTH)
    g["embedding"] = _sum_rows(inputs.ravel(), d_x.reshape(-1, WIDTH), len(w["embedding"]))
    return float(loss / n), {name: slope / np.float32(n) for name, slope in g.items()}


def _sum_rows(ids: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The sum of the rows of each id."""
    order = np.argsort(ids, kind="stable")
    present, first = np.unique(ids[order], return_index=True)
    out = np.zeros((n, rows.shape[1]), np.float32)
    out[present] = np.add.reduceat(rows[order], first, axis=0)
    return out


def train(w: Weights, inputs: np.ndarray, targets: np.ndarray, steps: int = 0, batch: int = 96, rate: float = 0.01, seed: int = 0) -> Weights:
    """Fit the model to the windows with Adam, from weights `w` on, in `steps` steps or as many more as it takes to see each window."""
    if not len(inputs):
        return w
    w, steps = {name: x.copy() for name, x in w.items()}, max(steps, -(-len(inputs) // batch))
    random = np.random.default_rng(seed)
    speed, scale = ({name: np.zeros_like(x) for name, x in w.items()} for _ in range(2))
    order = np.concatenate([random.permutation(len(inputs)) for _ in range(-(-steps * batch // len(inputs)))])
    for step in range(1, steps + 1):
        rows = order[(step - 1) * batch : step * batch]
        _, slopes = _gradients(w, inputs[rows], targets[rows])
        now = rate * min(1, step / 50) * (1 - 0.95 * step / steps)
        for name, slope in slopes.items():
            speed[name] += 0.1 * (slope - speed[name])
            scale[name] += 0.01 * (slope**2 - scale[name])
            w[name] -= np.float32(now / (1 - 0.9**step)) * speed[name] / (np.sqrt(scale[name] / (1 - 0.99**step)) + np.float32(1e-8))
    return w
