"""A small bidirectional LSTM over characters with a CRF on top, in numpy."""

from __future__ import annotations

import numpy as np

#: Character classes: padding, ASCII without upper case and with one digit, and everything else.
_CLASSES = np.array([ord("0") if chr(c).isdigit() else ord(chr(c).lower()) for c in range(128)] + [128], dtype=np.uint8)
_PADDING = 0
_FORBIDDEN = -1e4


def character_classes(text: str) -> np.ndarray:
    return _CLASSES[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4"), 128)]


class SequenceTagger:
    """Labels every character with one of ``tags`` tags, where tag 0 stands for none.

    Two tags other than 0 never touch: the transitions between them are fixed as
    impossible, which also keeps decoding cheap.
    """

    def __init__(self, tags: int, hidden: int = 8, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.tags, self.hidden = tags, hidden
        self.weights = {"out": rng.normal(0, 0.3, (tags, 2 * hidden)), "bias": np.zeros((tags, 1)), "moves": np.zeros((tags, tags))}
        for side in ("left", "right"):
            self.weights[f"{side}_in"] = rng.normal(0, 0.3, (len(_CLASSES), 4 * hidden))
            self.weights[f"{side}_in"][:, hidden : 2 * hidden] += 1.0  # start by remembering
            self.weights[f"{side}_state"] = rng.normal(0, 0.3, (4 * hidden, hidden))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        kinds = np.arange(1, tags)
        self.apart = np.zeros((tags, tags), np.float32)
        self.apart[1:, 1:] = _FORBIDDEN
        self.apart[kinds, kinds] = 0

    def _run(self, side: str, classes: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """Hidden states after each step, ``[steps + 1, hidden, windows]``; ``kept`` receives what learning needs."""
        h = self.hidden
        inputs, state = self.weights[f"{side}_in"], self.weights[f"{side}_state"]
        steps, windows = classes.shape
        out = np.zeros((steps + 1, h, windows), np.float32)
        cell = np.zeros((h, windows), np.float32)
        gates = np.empty((4 * h, windows), np.float32)
        for t in range(steps):
            np.matmul(state, out[t], out=gates)
            gates += inputs[classes[t]].T
            # The input, forget and output gates are logistic functions, written as a hyperbolic tangent.
            gates[: 3 * h] *= 0.5
            np.tanh(gates, out=gates)
            gates[: 3 * h] *= 0.5
            gates[: 3 * h] += 0.5
            if kept is not None:
                kept["gates"].append(gates.copy())
                kept["cells"].append(cell.copy())
            cell *= gates[h : 2 * h]
            cell += gates[:h] * gates[3 * h :]
            np.multiply(np.tanh(cell), gates[2 * h : 3 * h], out=out[t + 1])
        return out

    def _learn_side(self, side: str, classes: np.ndarray, out: np.ndarray, kept: dict, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one direction's weights, from those of its hidden states."""
        h = self.hidden
        state = self.weights[f"{side}_state"]
        d_state, d_cell = np.zeros_like(state), np.zeros_like(kept["cells"][0])
        d_hidden = np.zeros_like(d_cell)
        d_gates = np.empty((len(classes), 4 * h, classes.shape[1]), np.float32)
        for t in range(len(classes) - 1, -1, -1):
            gates, before = kept["gates"][t], kept["cells"][t]
            i, f, o, g = (gates[k * h : (k + 1) * h] for k in range(4))
            cell = np.tanh(before * f + i * g)
            d_out = wanted[t] + d_hidden
            d_cell = d_cell + d_out * o * (1 - cell**2)
            d = d_gates[t]
            d[:h] = d_cell * g * i * (1 - i)
            d[h : 2 * h] = d_cell * before * f * (1 - f)
            d[2 * h : 3 * h] = d_out * cell * o * (1 - o)
            d[3 * h :] = d_cell * i * (1 - g**2)
            d_state += d @ out[t].T
            d_hidden = state.T @ d
            d_cell = d_cell * f
        shown = np.eye(len(_CLASSES), dtype=np.float32)[classes.ravel()]
        return {f"{side}_state": d_state, f"{side}_in": shown.T @ d_gates.transpose(0, 2, 1).reshape(-1, 4 * h)}

    def _gradients(self, classes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the CRF's negative log likelihood for windows of equal length."""
        kept = {side: {"gates": [], "cells": []} for side in ("left", "right")}
        left = self._run("left", classes, kept["left"])
        right = self._run("right", classes[::-1], kept["right"])
        hidden = np.concatenate([left[1:], right[:0:-1]], axis=1)
        scores = self.weights["out"] @ hidden + self.weights["bias"]
        moves = (self.weights["moves"] + self.apart)[:, :, None]
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[0] = scores[0]
        for t in range(1, len(scores)):
            forward[t] = np.logaddexp.reduce(forward[t - 1][:, None] + moves, axis=0) + scores[t]
        for t in range(len(scores) - 2, -1, -1):
            backward[t] = np.logaddexp.reduce(moves + (scores[t + 1] + backward[t + 1])[None], axis=1)
        total = np.logaddexp.reduce(forward[-1], axis=0)
        true = np.eye(self.tags, dtype=np.float32)[tags].transpose(0, 2, 1)
        d_scores = (np.exp(forward + backward - total) - true) / tags.shape[1]
        both = np.exp(forward[:-1, :, None] + moves + (scores[1:] + backward[1:])[:, None] - total)
        d_moves = (both.sum(axis=(0, 3)) - np.einsum("tib,tjb->ij", true[:-1], true[1:])) / tags.shape[1]
        d_hidden = self.weights["out"].T @ d_scores
        h = self.hidden
        return {
            "out": np.einsum("tkb,thb->kh", d_scores, hidden),
            "bias": d_scores.sum(axis=(0, 2))[:, None],
            "moves": d_moves,
            **self._learn_side("left", classes, left, kept["left"], d_hidden[:, :h]),
            **self._learn_side("right", classes[::-1], right, kept["right"], d_hidden[::-1, h:]),
        }

    def fit(self, classes: np.ndarray, tags: np.ndarray, rounds: int = 6, batch: int = 64, rate: float = 0.02, seed: int = 0) -> None:
        """Learn from windows of equal length, ``[windows, steps]``, with Adam's rule."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step, last = 0, rounds * (len(classes) // batch)
        for _ in range(rounds):
            order = rng.permutation(len(classes))
            for at in range(0, len(order) - batch + 1, batch):
                own = order[at : at + batch]
                step += 1
                slower = rate * (1 - 0.9 * step / last)
                for k, g in self._gradients(classes[own].T, tags[own].T).items():
                    g = np.clip(g, -5, 5)
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g**2 - square[k])
                    self.weights[k] -= slower * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)

    def decode(self, windows: list[np.ndarray]) -> list[np.ndarray]:
        """The most probable tags of each window of character classes."""
        lengths = np.array([len(w) for w in windows])
        steps = int(lengths.max(initial=0))
        if not steps:
            return [np.empty(0, np.uint8) for _ in windows]
        places = np.arange(steps)[:, None]
        inside = places < lengths
        classes = np.full((len(windows), steps), _PADDING, np.uint8)
        classes[inside.T] = np.concatenate(windows)
        classes = np.ascontiguousarray(classes.T)
        # Each window is turned round by itself, so that padding comes last in both directions.
        turned = np.where(inside, lengths - 1 - places, places)
        h, out = self.hidden, self.weights["out"]
        scores = out[:, :h] @ self._run("left", classes)[1:] + self.weights["bias"]
        right = out[:, h:] @ self._run("right", np.take_along_axis(classes, turned, 0))[1:]
        scores += np.take_along_axis(right, turned[:, None], 0)
        scores[:, 1:][np.broadcast_to(~inside[:, None], scores[:, 1:].shape)] = _FORBIDDEN
        return self._best_paths(scores, lengths)

    def _best_paths(self, scores: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
        moves = self.weights["moves"]
        stay, enter, leave = np.diag(moves)[1:, None], moves[0, 1:, None], moves[:, :1]
        best = scores[0].copy()
        entered = np.zeros((len(scores), self.tags - 1, scores.shape[2]), bool)
        origin = np.zeros((len(scores), scores.shape[2]), np.uint8)
        for t in range(1, len(scores)):
            left = best + leave
            origin[t] = left.argmax(axis=0)
            fresh, same = best[0] + enter, best[1:] + stay
            np.greater(fresh, same, out=entered[t])
            np.maximum(fresh, same, out=best[1:])
            left.max(axis=0, out=best[0])
            best += scores[t]
        tags = np.empty((len(scores), scores.shape[2]), np.uint8)
        tags[-1] = best.argmax(axis=0)
        every = np.arange(scores.shape[2])
        for t in range(len(scores) - 1, 0, -1):
            now = tags[t]
            came_in = entered[t, np.maximum(now, 1) - 1, every]
            tags[t - 1] = np.where(now == 0, origin[t], np.where(came_in, 0, now))
        return [tags[:n, i] for i, n in enumerate(lengths)]
