"""A character tagger: bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

HIDDEN = 16
_SIGNS = " @.+-()_%:/,\n"
CHARACTERS = len(_SIGNS) + 4


def character_classes(text: str) -> np.ndarray:
    """Digits, small and capital ASCII letters, the signs that matter, and all others."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = np.full(len(codes), 3)
    for k, (low, high) in enumerate(("09", "az", "AZ")):
        classes[(codes >= ord(low)) & (codes <= ord(high))] = k
    for k, sign in enumerate(_SIGNS):
        classes[codes == ord(sign)] = 4 + k
    return classes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class SequenceTagger:
    """Tags windows of one width; works on arrays of (windows, characters)."""

    def __init__(self, tags: int, seed: int = 5):
        random = np.random.default_rng(seed)
        def small(*shape):
            return random.normal(0, 0.2, shape)
        self.weights = {"out": small(2 * HIDDEN, tags), "out_bias": np.zeros(tags), "step": small(tags, tags)}
        for way in "fb":
            self.weights |= {way + "in": small(CHARACTERS, 4 * HIDDEN), way + "again": small(HIDDEN, 4 * HIDDEN)}
            self.weights[way + "in"][:, HIDDEN:2 * HIDDEN] += 1  # begins by remembering

    def _run(self, way: str, classes: np.ndarray) -> list[tuple]:
        """States of one direction: gates, cell before, cell and output after each character."""
        inputs, again = self.weights[way + "in"], self.weights[way + "again"]
        out = cell = np.zeros((len(classes), HIDDEN))
        states = []
        for t in range(classes.shape[1]):
            sums = inputs[classes[:, t]] + out @ again
            gates = _sigmoid(sums)
            new = np.tanh(sums[:, 3 * HIDDEN:])
            before, last = cell, out
            cell = gates[:, HIDDEN:2 * HIDDEN] * cell + gates[:, :HIDDEN] * new
            out = gates[:, 2 * HIDDEN:3 * HIDDEN] * np.tanh(cell)
            states.append((gates, new, before, cell, last, out))
        return states

    def _both(self, classes: np.ndarray) -> tuple[list, list, np.ndarray]:
        ahead, back = self._run("f", classes), self._run("b", classes[:, ::-1])
        joined = np.concatenate((np.stack([s[5] for s in ahead], 1), np.stack([s[5] for s in back[::-1]], 1)), 2)
        return ahead, back, joined

    def decode(self, classes: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window (Viterbi)."""
        scores = self._both(classes)[2] @ self.weights["out"] + self.weights["out_bias"]
        total, pointers = scores[:, 0], []
        for t in range(1, classes.shape[1]):
            paths = total[:, :, None] + self.weights["step"]
            pointers.append(paths.argmax(axis=1))
            total = paths.max(axis=1) + scores[:, t]
        tags = [total.argmax(axis=1)]
        for pointer in reversed(pointers):
            tags.append(pointer[np.arange(len(pointer)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def gradients(self, classes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of the tag sequences."""
        count, width = classes.shape
        ahead, back, joined = self._both(classes)
        scores, step = joined @ self.weights["out"] + self.weights["out_bias"], self.weights["step"]
        alpha, beta = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
        for t in range(1, width):
            alpha.append(_log_sum(alpha[-1][:, :, None] + step, 1) + scores[:, t])
            beta.append(_log_sum(step + (scores[:, width - t] + beta[-1])[:, None, :], 2))
        beta = beta[::-1]
        whole = _log_sum(alpha[-1], 1)
        wrong = np.exp(np.stack(alpha, 1) + np.stack(beta, 1) - whole[:, None, None])
        np.put_along_axis(wrong, tags[:, :, None], np.take_along_axis(wrong, tags[:, :, None], 2) - 1, 2)
        steps = np.zeros_like(step)
        for t in range(1, width):
            steps += np.exp(alpha[t - 1][:, :, None] + step + (scores[:, t] + beta[t] - whole[:, None])[:, None, :]).sum(0)
        np.subtract.at(steps, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        found = {"out": np.einsum("nth,ntk->hk", joined, wrong), "out_bias": wrong.sum((0, 1)), "step": steps}
        hidden = wrong @ self.weights["out"].T
        found |= self._back("f", classes, ahead, hidden[:, :, :HIDDEN])
        found |= self._back("b", classes[:, ::-1], back, hidden[:, ::-1, HIDDEN:])
        return {name: value / count for name, value in found.items()}

    def _back(self, way: str, classes: np.ndarray, states: list[tuple], errors: np.ndarray) -> dict:
        again = self.weights[way + "again"]
        inputs, repeats = np.zeros_like(self.weights[way + "in"]), np.zeros_like(again)
        later = later_cell = np.zeros((len(classes), HIDDEN))
        present = np.eye(CHARACTERS)[classes]
        for t in range(classes.shape[1] - 1, -1, -1):
            gates, new, before, cell, last, _ = states[t]
            enter, keep, show = (gates[:, k * HIDDEN:(k + 1) * HIDDEN] for k in range(3))
            out, bent = errors[:, t] + later, np.tanh(cell)
            in_cell = later_cell + out * show * (1 - bent ** 2)
            sums = np.concatenate((in_cell * new * enter * (1 - enter), in_cell * before * keep * (1 - keep),
                                   out * bent * show * (1 - show), in_cell * enter * (1 - new ** 2)), 1)
            inputs += present[:, t].T @ sums
            repeats += last.T @ sums
            later, later_cell = sums @ again.T, in_cell * keep
        return {way + "in": inputs, way + "again": repeats}

    def fit(self, classes: np.ndarray, tags: np.ndarray, steps: int = 200, batch: int = 64) -> None:
        """Adam on random batches."""
        random = np.random.default_rng(11)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        spread = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = random.integers(0, len(classes), batch)
            rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
            for name, slope in self.gradients(classes[chosen], tags[chosen]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                spread[name] = 0.99 * spread[name] + 0.01 * slope ** 2
                self.weights[name] -= rate * (mean[name] / (1 - 0.9 ** step)) \
                    / (np.sqrt(spread[name] / (1 - 0.99 ** step)) + 1e-8)
