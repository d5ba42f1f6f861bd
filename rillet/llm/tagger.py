"""A character-level bidirectional LSTM with a conditional random field on top, in numpy.

Both directions read one-hot characters, so their input weights are a table with a row per
character. Emissions are linear in the two hidden states; the field adds a score for each
pair of neighbouring tags. Training maximises the likelihood of whole tag sequences.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]
FORBIDDEN = -1e4


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def new_weights(characters: int, hidden: int, tags: int, seed: int = 5) -> Weights:
    draw = np.random.default_rng(seed)
    w: Weights = {}
    for side in ("ahead", "back"):
        w[f"{side}_in"] = draw.normal(0, 0.3, (characters, 4 * hidden)).astype(np.float32)
        w[f"{side}_in"][:, hidden:2 * hidden] += 1  # remember by default
        w[f"{side}_state"] = draw.normal(0, 0.2, (hidden, 4 * hidden)).astype(np.float32)
    w["emit"] = draw.normal(0, 0.2, (2 * hidden, tags)).astype(np.float32)
    w["tag"] = np.zeros(tags, np.float32)
    w["move"] = np.zeros((tags, tags), np.float32)
    return w


def run_lstm(ids: np.ndarray, table: np.ndarray, state: np.ndarray,
             keep: list | None = None) -> np.ndarray:
    """Hidden states (steps, batch, hidden) for ids (steps, batch); `keep` gets the gates."""
    h = np.zeros((ids.shape[1], len(state)), np.float32)
    c = np.zeros_like(h)
    out = np.empty((len(ids), *h.shape), np.float32)
    n = h.shape[1]
    for t, x in enumerate(ids):
        z = table[x] + h @ state
        gates = sigmoid(z[:, :3 * n])
        new = np.tanh(z[:, 3 * n:])
        before, c = c, gates[:, n:2 * n] * c + gates[:, :n] * new
        squashed = np.tanh(c)
        if keep is not None:
            keep.append((h, before, gates, new, squashed))
        h = out[t] = gates[:, 2 * n:] * squashed
    return out


def lstm_slopes(ids: np.ndarray, slopes: np.ndarray, state: np.ndarray, kept: list,
                characters: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input table and state weights from those of the hidden states."""
    n = len(state)
    by_table = np.zeros((characters, 4 * n), np.float32)
    by_state = np.zeros_like(state)
    dh = np.zeros(slopes.shape[1:], np.float32)
    dc = np.zeros_like(dh)
    one_hot = np.eye(characters, dtype=np.float32)
    for t in range(len(ids) - 1, -1, -1):
        h, before, gates, new, squashed = kept[t]
        i, f, o = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
        dh = dh + slopes[t]
        dc = dc + dh * o * (1 - squashed ** 2)
        dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f),
                             dh * squashed * o * (1 - o), dc * i * (1 - new ** 2)], 1)
        by_table += one_hot[ids[t]].T @ dz
        by_state += h.T @ dz
        dh, dc = dz @ state.T, dc * f
    return by_table, by_state


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def slopes_of(w: Weights, ids: np.ndarray, tags: np.ndarray, allowed: np.ndarray
              ) -> tuple[float, Weights]:
    """Mean loss of a batch and its gradients; ids and tags are (steps, batch)."""
    steps, batch = ids.shape
    ahead, back = [], []
    hidden = np.concatenate([run_lstm(ids, w["ahead_in"], w["ahead_state"], ahead),
                             run_lstm(ids[::-1], w["back_in"], w["back_state"], back)[::-1]], 2)
    emit = hidden @ w["emit"] + w["tag"]
    move = w["move"] + np.where(allowed, 0, FORBIDDEN).astype(np.float32)
    forward, backward = np.empty_like(emit), np.zeros_like(emit)
    forward[0] = emit[0]
    for t in range(1, steps):
        forward[t] = log_sum(forward[t - 1][:, :, None] + move, 1) + emit[t]
    for t in range(steps - 2, -1, -1):
        backward[t] = log_sum(move + (emit[t + 1] + backward[t + 1])[:, None, :], 2)
    total = log_sum(forward[-1], 1)
    each = np.exp(forward + backward - total[None, :, None])
    pairs = np.exp(forward[:-1, :, :, None] + move + (emit[1:] + backward[1:])[:, :, None, :]
                   - total[None, :, None, None]).sum((0, 1))
    gold = np.eye(emit.shape[2], dtype=np.float32)[tags]
    score = (emit * gold).sum() + move[tags[:-1], tags[1:]].sum()
    by_emit = (each - gold) / batch
    by_move = pairs / batch
    np.subtract.at(by_move, (tags[:-1], tags[1:]), 1 / batch)
    by_hidden = by_emit @ w["emit"].T
    n = len(w["ahead_state"])
    out = {"emit": np.einsum("tbh,tbk->hk", hidden, by_emit), "tag": by_emit.sum((0, 1)),
           "move": by_move * allowed}
    for side, x, slopes, kept in (("ahead", ids, by_hidden[:, :, :n], ahead),
                                  ("back", ids[::-1], by_hidden[::-1, :, n:], back)):
        out[f"{side}_in"], out[f"{side}_state"] = lstm_slopes(
            x, slopes, w[f"{side}_state"], kept, len(w[f"{side}_in"]))
    return float(total.sum() - score) / batch, out


def fit(ids: np.ndarray, tags: np.ndarray, characters: int, allowed: np.ndarray,
        hidden: int = 12, batch: int = 96, steps: int = 220, rate: float = 0.03) -> Weights:
    """Train on windows (count, length) of character ids and tags by Adam."""
    w = new_weights(characters, hidden, len(allowed))
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    draw = np.random.default_rng(11)
    for step in range(1, steps + 1):
        rows = draw.integers(len(ids), size=batch)
        _, slopes = slopes_of(w, ids[rows].T, tags[rows].T, allowed)
        size = np.sqrt(sum((g ** 2).sum() for g in slopes.values()))
        pace = rate * (1 - step / (steps + 1))
        for k, g in slopes.items():
            g = g * min(1, 5 / (size + 1e-9))
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            w[k] -= (pace * (mean[k] / (1 - 0.9 ** step))
                     / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return w


def best_tags(w: Weights, ids: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """The likeliest tag sequence of each window; ids are (count, length)."""
    ids = ids.T
    hidden = np.concatenate([run_lstm(ids, w["ahead_in"], w["ahead_state"]),
                             run_lstm(ids[::-1], w["back_in"], w["back_state"])[::-1]], 2)
    emit = hidden @ w["emit"] + w["tag"]
    move = w["move"] + np.where(allowed, 0, FORBIDDEN)
    score, before = emit[0], []
    for e in emit[1:]:
        options = score[:, :, None] + move
        before.append(options.argmax(1))
        score = options.max(1) + e
    tags = [score.argmax(1)]
    for back in reversed(before):
        tags.append(back[np.arange(len(back)), tags[-1]])
    return np.stack(tags[::-1], 1)
