"""A gated recurrent network over word symbols, in numpy: trained on windows, scored over whole texts."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np

RATE = 0.05


class Network:
    """Predicts the next symbol of a text: first its class, then the symbol within the class.

    ``sizes`` gives the number of symbols per class; symbols are numbered class by class. All parameters
    lie in one vector, so that networks trained apart can be averaged.
    """

    def __init__(self, sizes: Sequence[int], hidden: int = 24, inputs: int = 16, parameters: np.ndarray | None = None):
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.class_of = np.repeat(np.arange(len(sizes)), sizes)
        self.hidden = hidden
        # Classes of one symbol need no second step, so only the others have output vectors of their own.
        self.shared = [c for c, size in enumerate(sizes) if size > 1]
        symbols, classes, spelled = int(self.starts[-1]), len(sizes), int(self.starts[self.shared[-1] + 1]) if self.shared else 0
        shapes = {
            "inputs": (symbols, inputs), "gates": (inputs, 3 * hidden), "state": (hidden, 3 * hidden), "gate_bias": (3 * hidden,),
            "classes": (hidden, classes), "class_bias": (classes,), "symbols": (spelled, hidden), "symbol_bias": (spelled,),
        }
        ends = np.cumsum([int(np.prod(shape)) for shape in shapes.values()])
        self.parameters = np.zeros(ends[-1], np.float32) if parameters is None else parameters
        parts = np.split(self.parameters, ends[:-1])
        self.views = {name: part.reshape(shape) for (name, shape), part in zip(shapes.items(), parts, strict=True)}
        self.shapes, self.ends = shapes, ends

    def start(self, counts: np.ndarray, seed: int = 1) -> None:
        """Small random weights, and biases that give every symbol its share of ``counts``."""
        rng = np.random.default_rng(seed)
        for name in ("inputs", "gates", "state", "classes"):
            view = self.views[name]
            view[:] = rng.normal(0, 0.3 if name == "inputs" else 0.5 / np.sqrt(len(view)), view.shape)
        totals = np.add.reduceat(counts, self.starts[:-1])
        self.views["class_bias"][:] = np.log(totals / totals.sum())
        self.views["symbol_bias"][:] = np.log(counts[: len(self.views["symbol_bias"])])

    def _window(self, given: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """States after each of the ``given`` symbols (steps by texts); symbol 0 starts a text afresh.

        All arrays hold one row per unit and one column per text, so that every gate is one stretch of memory.
        """
        h, v = self.hidden, self.views
        steps, width = given.shape
        table = v["inputs"] @ v["gates"] + v["gate_bias"]
        driven = table[given].transpose(0, 2, 1).copy()
        weights = np.ascontiguousarray(v["state"].T)
        before, after, new, held = (np.empty((steps, h, width), np.float32) for _ in range(4))
        gates = driven[:, : 2 * h]
        fresh = given == 0
        for t, starts in enumerate(fresh.any(axis=1).tolist()):
            before[t] = state
            if starts:
                before[t][:, fresh[t]] = 0
            recalled = weights @ before[t]
            gate, change = gates[t], new[t]
            # The logistic function as a hyperbolic tangent, which numpy computes faster.
            gate += recalled[: 2 * h]
            gate *= 0.5
            np.tanh(gate, out=gate)
            gate += 1
            gate *= 0.5
            held[t] = recalled[2 * h :]
            np.multiply(gate[h:], held[t], out=change)
            change += driven[t, 2 * h :]
            np.tanh(change, out=change)
            state = after[t]
            np.subtract(before[t], change, out=state)
            state *= gate[:h]
            state += change
        return after, before, gates, held, new

    def _outputs(self, states: np.ndarray, symbols: np.ndarray, weights: np.ndarray | None = None, slope: dict | None = None):
        """Natural log probability of each symbol after its state; with ``slope``, also the way to raise them."""
        v = self.views
        rows, own = np.arange(len(symbols)), self.class_of[symbols]
        scores, total, logs = self._choice(states @ v["classes"] + v["class_bias"], own, rows)
        wanted = None
        if slope is not None:
            scores *= (-weights / total)[:, None]
            scores[rows, own] += weights
            slope["classes"] += states.T @ scores
            slope["class_bias"] += scores.sum(axis=0)
            wanted = scores @ v["classes"].T
        order = np.argsort(own, kind="stable")
        edges = np.searchsorted(own[order], np.arange(len(self.starts)))
        for c in self.shared:
            picked = order[edges[c] : edges[c + 1]]
            if len(picked):
                part = slice(self.starts[c], self.starts[c + 1])
                vectors, near = v["symbols"][part], states[picked]
                target, rows = symbols[picked] - self.starts[c], np.arange(len(picked))
                scores, total, log = self._choice(near @ vectors.T + v["symbol_bias"][part], target, rows)
                logs[picked] += log
                if slope is not None:
                    scores *= (-weights[picked] / total)[:, None]
                    scores[rows, target] += weights[picked]
                    slope["symbols"][part] += scores.T @ near
                    slope["symbol_bias"][part] += scores.sum(axis=0)
                    wanted[picked] += scores @ vectors
        return logs, wanted

    @staticmethod
    def _choice(scores: np.ndarray, target: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The terms of a softmax (in place), their sum, and the log probability of each row's target."""
        scores -= scores.max(axis=1, keepdims=True)
        chosen = scores[rows, target]
        np.exp(scores, out=scores)
        total = scores @ np.ones(scores.shape[1], np.float32)
        return scores, total, chosen - np.log(total)

    def learn(self, texts: Sequence[np.ndarray], squares: np.ndarray, lanes: int = 512, steps: int = 16) -> None:
        """One pass over ``texts``, cut into equally long lanes, moving the parameters after every ``steps`` symbols of each.

        States are carried from window to window, slopes are not (truncated backpropagation through time). ``squares`` gathers the
        squared slopes, which make the steps of often moved parameters smaller.
        """
        h, v = self.hidden, self.views
        joined = np.concatenate([np.zeros(0, np.int32), *texts])
        sizes = np.diff(np.linspace(0, len(joined), lanes + 1).astype(np.int64))
        for _, given, symbols, inside, state in _windows(joined, np.sort(sizes)[::-1], steps, h):
            after, before, gates, held, new = self._window(given, state.T)
            state[:] = after[-1].T
            count, width = given.shape
            slopes = np.zeros_like(self.parameters)
            slope = {k: p.reshape(self.shapes[k]) for k, p in zip(self.shapes, np.split(slopes, self.ends[:-1]), strict=True)}
            weights = inside.ravel().astype(np.float32) / (lanes * steps)
            _, wanted = self._outputs(_rows(after), symbols.ravel(), weights, slope)
            wanted = wanted.reshape(count, width, h).transpose(0, 2, 1).copy()
            driven, recalled = np.empty((count, 3 * h, width), np.float32), np.empty((count, 3 * h, width), np.float32)
            later = np.zeros((h, width), np.float32)
            for t in range(count - 1, -1, -1):
                keep, recall = gates[t, :h], gates[t, h:]
                now = wanted[t] + later
                passed = now * keep
                inner = (now - passed) * (1 - new[t] * new[t])
                driven[t, :h] = passed * (before[t] - new[t]) * (1 - keep)
                driven[t, h : 2 * h] = inner * held[t] * recall * (1 - recall)
                driven[t, 2 * h :] = inner
                recalled[t] = driven[t]
                recalled[t, 2 * h :] *= recall
                later = v["state"] @ recalled[t]
                later += passed
                later[:, given[t] == 0] = 0
            slope["state"] += _rows(before).T @ _rows(recalled)
            # Symbols share the weights of the gates, so their slopes are added up per symbol first.
            flat = _rows(driven)
            order = np.argsort(given.ravel(), kind="stable")
            met = given.ravel()[order]
            first = np.flatnonzero(np.append(True, met[1:] != met[:-1]))
            per_symbol, met = np.add.reduceat(flat[order], first, axis=0), met[first]
            slope["gates"] += v["inputs"][met].T @ per_symbol
            slope["gate_bias"] += per_symbol.sum(axis=0)
            slope["inputs"][met] = per_symbol @ v["gates"].T
            squares += slopes * slopes
            self.parameters += RATE * slopes / (np.sqrt(squares) + 1e-6)

    def score(self, texts: Sequence[np.ndarray], lanes: int = 512, steps: int = 16) -> np.ndarray:
        """Natural log probability of each whole text, its state carried from the first window to the last."""
        lengths = np.array([len(text) for text in texts], np.int64)
        dealt = _deal(lengths, lanes)
        order = [i for lane in dealt for i in lane]
        joined = np.concatenate([np.zeros(0, np.int32), *[texts[i] for i in order]])
        logs = np.zeros(len(joined), np.float32)
        for at, given, symbols, inside, state in _windows(joined, np.array([lengths[lane].sum() for lane in dealt], np.int64), steps, self.hidden):
            after = self._window(given, state.T)[0]
            state[:] = after[-1].T
            logs[at[inside]] = self._outputs(_rows(after)[inside.ravel()], symbols[inside])[0]
        sums = np.zeros(len(texts))
        if len(texts):
            sums[order] = np.add.reduceat(logs, np.cumsum(lengths[order]) - lengths[order], dtype=np.float64)
        return sums


def _rows(units: np.ndarray) -> np.ndarray:
    """One row per step and text, from arrays of steps by units by texts."""
    return units.transpose(0, 2, 1).reshape(-1, units.shape[1])


def _deal(lengths: np.ndarray, lanes: int) -> list[list[int]]:
    """Deal whole texts to lanes, the longest first and always to the shortest lane; returns the fullest lane first."""
    loads = [(0, lane) for lane in range(min(lanes, len(lengths)))]
    dealt: list[list[int]] = [[] for _ in loads]
    for i in np.argsort(-lengths, kind="stable").tolist():
        load, lane = loads[0]
        heapq.heapreplace(loads, (load + int(lengths[i]), lane))
        dealt[lane].append(i)
    return sorted(dealt, key=lambda lane: -int(lengths[lane].sum()))


def _windows(symbols: np.ndarray, sizes: np.ndarray, steps: int, hidden: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Walk through successive lanes of ``symbols`` side by side, ``steps`` symbols at a time, the longest lane first.

    Yields the places in ``symbols``, the symbols before and at them, whether they lie inside their lane, and
    the state to carry on. A place outside its lane shows the lane's first symbol instead.
    """
    begins = np.cumsum(sizes) - sizes
    state = np.zeros((len(sizes), hidden), np.float32)
    for t in range(0, int(sizes.max(initial=0)), steps):
        width = int(np.count_nonzero(sizes > t))
        offset = t + np.arange(min(steps, int(sizes[0]) - t))[:, None]
        inside = offset < sizes[:width]
        at = np.where(inside, begins[:width] + offset, begins[:width])
        # Every text ends with symbol 0, so the symbol before the very first one is the last one.
        yield at, symbols[at - 1], symbols[at], inside, state[:width]
