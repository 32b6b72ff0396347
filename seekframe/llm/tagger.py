"""A character tagger in numpy: a bidirectional LSTM whose scores a CRF turns into tag sequences."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Weights by name; inputs are windows of symbols, shape (windows, length)."""

    def __init__(self, symbols: int, tags: int, hidden: int = 16, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        self.w = {"out": draw.normal(0, 0.2, (2 * hidden, tags)), "bias": np.zeros(tags), "next": np.zeros((tags, tags))}
        for way in ("ahead", "back"):
            self.w[f"{way}_in"] = draw.normal(0, 0.3, (symbols, 4 * hidden))
            self.w[f"{way}_in"][:, :hidden] += 1  # remember at first
            self.w[f"{way}_on"] = draw.normal(0, 0.2, (hidden, 4 * hidden))
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}

    def read(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """The LSTM's states (length, windows, hidden) and what its gradient needs."""
        h = self.hidden
        state = cell = np.zeros((x.shape[0], h), dtype=np.float32)
        states, steps = np.zeros((x.shape[1], x.shape[0], h), dtype=np.float32), []
        for t in range(x.shape[1]):
            gates = self.w[f"{way}_in"][x[:, t]] + state @ self.w[f"{way}_on"]
            keep, add, show = np.split(sigmoid(gates[:, : 3 * h]), 3, axis=1)
            new = np.tanh(gates[:, 3 * h :])
            before, earlier = cell, state
            cell = keep * cell + add * new
            shown = np.tanh(cell)
            state = states[t] = show * shown
            steps.append((keep, add, show, new, before, earlier, shown))
        return states, steps

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Tag scores (windows, length, tags)."""
        ahead, back = self.read(x, "ahead")[0], self.read(x[:, ::-1], "back")[0][::-1]
        return (np.concatenate([ahead, back], axis=2) @ self.w["out"] + self.w["bias"]).transpose(1, 0, 2)

    def learn(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of tags ``y``, and its gradient."""
        (ahead, a), (back, b) = self.read(x, "ahead"), self.read(x[:, ::-1], "back")
        both = np.concatenate([ahead, back[::-1]], axis=2)
        score = both @ self.w["out"] + self.w["bias"]
        y, step, (n, length) = y.T, self.w["next"], x.shape
        forth, aft = np.zeros_like(score), np.zeros_like(score)
        forth[0] = score[0]
        for t in range(1, length):
            forth[t] = log_sum(forth[t - 1][:, :, None] + step, 1) + score[t]
            aft[-1 - t] = log_sum(step + (score[length - t] + aft[length - t])[:, None, :], 2)
        total = log_sum(forth[-1], 1)
        loss = total.sum() - np.take_along_axis(score, y[:, :, None], 2).sum() - step[y[:-1], y[1:]].sum()
        to_score = np.exp(forth + aft - total[None, :, None])
        pairs = np.exp(forth[:-1, :, :, None] + step + (score + aft)[1:, :, None, :] - total[None, :, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (y[:-1], y[1:]), 1)
        np.put_along_axis(to_score, y[:, :, None], np.take_along_axis(to_score, y[:, :, None], 2) - 1, 2)
        grad = {"out": np.einsum("tbh,tbk->hk", both, to_score), "bias": to_score.sum(axis=(0, 1)), "next": pairs}
        to_both, h = to_score @ self.w["out"].T, self.hidden
        for way, steps, inputs, to_state in (("ahead", a, x, to_both[:, :, :h]), ("back", b, x[:, ::-1], to_both[::-1, :, h:])):
            grad[f"{way}_in"], grad[f"{way}_on"] = np.zeros_like(self.w[f"{way}_in"]), np.zeros_like(self.w[f"{way}_on"])
            late_state = late_cell = np.zeros((n, h), dtype=np.float32)
            for t in range(length - 1, -1, -1):
                keep, add, show, new, before, earlier, shown = steps[t]
                state = to_state[t] + late_state
                cell = late_cell + state * show * (1 - shown**2)
                gates = np.concatenate([cell * before * keep * (1 - keep), cell * new * add * (1 - add),
                                        state * shown * show * (1 - show), cell * add * (1 - new**2)], axis=1)
                np.add.at(grad[f"{way}_in"], inputs[:, t], gates)
                grad[f"{way}_on"] += earlier.T @ gates
                late_state, late_cell = gates @ self.w[f"{way}_on"].T, cell * keep
        return float(loss) / n, {k: v / n for k, v in grad.items()}

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = 300, batch: int = 64, rate: float = 0.02, seed: int = 0) -> float:
        """Adam over random batches; returns the last loss."""
        draw, loss = np.random.default_rng(seed), 0.0
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for i in range(1, steps + 1):
            rows = draw.integers(0, len(x), batch)
            loss, grad = self.learn(x[rows], y[rows])
            for k, g in grad.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                self.w[k] -= (rate * (1 - i / (steps + 1)) * mean[k] / (1 - 0.9**i) / (np.sqrt(square[k] / (1 - 0.99**i)) + 1e-6)).astype(np.float32)
        return loss

    def best(self, score: np.ndarray) -> np.ndarray:
        """The tags of one text, from its scores (length, tags), by Viterbi."""
        back = np.zeros(score.shape, dtype=np.int64)
        total = score[0]
        for t in range(1, len(score)):
            ways = total[:, None] + self.w["next"]
            back[t] = ways.argmax(axis=0)
            total = ways.max(axis=0) + score[t]
        tags = [int(total.argmax())]
        for t in range(len(score) - 1, 0, -1):
            tags.append(int(back[t][tags[-1]]))
        return np.array(tags[::-1])
