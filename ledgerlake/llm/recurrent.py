"""A small gated recurrent network over word numbers, in numpy.

The output is factored: the network first gives the class of the next word and
then, for classes of frequent words, the word within its class. Classes of
other words have no words here; their members share the class by counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STATE = 24
WORDS = 32  # in a class of frequent words
STEPS = 16  # of a window: errors flow back this far
SIDE_BY_SIDE = 256  # texts whose chances are taken together
BLOCK = 512  # words whose scores are taken together, so that they stay in a core's cache
RATE = 0.1
NEVER = np.float32(-1e9)
LARGEST = np.float32(60)  # scores stay far below it


@dataclass
class Network:
    """Weights by name. The first numbers are frequent words, 32 to a class; each further number is a class of other words."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def fresh(frequent: np.ndarray, others: np.ndarray, seed: int = 1) -> Network:
        """A network that, until it has learned, expects frequent words and classes of other words as often as they have been counted."""
        draw = np.random.default_rng(seed)
        small = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
        classes = -(-len(frequent) // WORDS)
        counts = np.zeros((classes, WORDS))
        counts.flat[:len(frequent)] = frequent
        logs = lambda x: np.log(np.maximum(x, 0.5)).astype(np.float32)
        sums = np.concatenate([counts.sum(1), others])
        return Network({"input": small(classes * WORDS + len(others), 3 * STATE), "state": small(STATE, 3 * STATE),
                        "class": small(STATE, classes + len(others)), "class_bias": logs(sums / max(sums.sum(), 1)),
                        "word": small(classes, STATE, WORDS),
                        "word_bias": np.where(counts > 0, logs(counts) - logs(counts.sum(1, keepdims=True)), NEVER)})

    def parts(self, name: str) -> np.ndarray:
        """The weights that act on the reset gate, the keeping gate and the candidate, one matrix each."""
        return np.ascontiguousarray(self.weights[name].reshape(-1, 3, STATE).swapaxes(0, 1))

    def output(self, states: np.ndarray, targets: np.ndarray, gradients: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log of each target's chance, and the gradients of its negative sum if they are asked for."""
        w, frequent = self.weights, self.weights["word"].shape[0] * WORDS
        classes = np.where(targets < frequent, targets // WORDS, targets - frequent + frequent // WORDS)
        order = np.argsort(classes.astype(np.uint16), kind="stable")  # words of one class lie side by side
        classes, words = classes[order], targets[order] % WORDS
        ends = np.searchsorted(classes, np.arange(len(w["word"]) + 1)).tolist()
        inside = [(k, slice(start, end)) for k, (start, end) in enumerate(zip(ends, ends[1:])) if start < end]
        blocks = [slice(at, at + BLOCK) for at in range(0, len(order), BLOCK)]

        ones = np.ones((len(order), 1), states.dtype)  # what the biases are multiplied by
        states = np.concatenate([states.take(order, 0), ones], 1)
        by_class, by_word = np.vstack([w["class"], w["class_bias"]]), np.concatenate([w["word"], w["word_bias"][:, None]], 1)
        logs, scores = np.empty(len(order), states.dtype), np.empty((ends[-1], WORDS), states.dtype)
        back, to_class, to_word = np.empty_like(states[:, :STATE]), np.zeros_like(by_class), np.zeros_like(by_word)
        for at in blocks:
            logs[at], shares = log_softmax(states[at] @ by_class, classes[at], gradients is not None)
            if gradients is not None:
                to_class += states[at].T @ shares
                np.matmul(shares, w["class"].T, out=back[at])
        for k, at in inside:
            np.matmul(states[at], by_word[k], out=scores[at])
        more, shares = log_softmax(scores, words[:ends[-1]], gradients is not None)
        logs[:ends[-1]] += more
        if gradients is None:
            return unsorted(logs, order), None
        for k, at in inside:
            np.matmul(states[at].T, shares[at], out=to_word[k])
            back[at] += shares[at] @ w["word"][k].T
        gradients |= {"class": to_class[:STATE], "class_bias": to_class[STATE], "word": to_word[:, :STATE], "word_bias": to_word[:, STATE]}
        return unsorted(logs, order), unsorted(back, order)

    def learn(self, streams: np.ndarray, seen: dict[str, np.ndarray]) -> None:
        """Read streams of words and improve the weights after every window. The first word is given; -1 stands behind a stream's end."""
        state = np.zeros((len(streams), STATE), np.float32)
        for at in range(1, streams.shape[1], STEPS):
            live = streams[:, at] >= 0
            if not live.any():
                return
            streams, state = streams[live], state[live]
            window = streams[:, at - 1:at + STEPS]
            state = self.improve(window[:, :-1].T, window[:, 1:].T, state, seen)

    def improve(self, read: np.ndarray, targets: np.ndarray, state: np.ndarray, seen: dict[str, np.ndarray]) -> np.ndarray:
        inputs, weights, gradients = self.parts("input"), self.parts("state"), {}
        old, steps = [state], []
        for codes in read:  # behind the end of a stream anything may be read
            state, *inner = step(inputs.take(codes, 1), state, weights)
            old.append(state)
            steps.append(inner)
        wanted = np.flatnonzero(targets >= 0)
        _, back = self.output(np.concatenate(old[1:]).take(wanted, 0), targets.ravel()[wanted], gradients)
        errors = np.zeros((targets.size, STATE), back.dtype)
        errors[wanted] = back
        errors = errors.reshape(*targets.shape, STATE)
        error, turned = np.zeros_like(errors[0]), np.ascontiguousarray(self.weights["state"].T)
        through, to_candidates = np.empty((*targets.shape, 3 * STATE), errors.dtype), np.empty_like(errors)
        for t in range(len(read) - 1, -1, -1):
            (reset, keep), candidate, inner = steps[t]
            error += errors[t]
            drop = 1 - keep
            to_old = error * keep
            error *= drop
            to_candidate = np.multiply(error, 1 - candidate * candidate, out=to_candidates[t])
            to_inner = to_candidate * reset
            through[t, :, 2 * STATE:] = to_inner
            to_inner *= inner
            np.multiply(to_inner, 1 - reset, out=through[t, :, :STATE])
            error *= keep
            np.multiply(error, old[t] - candidate, out=through[t, :, STATE:2 * STATE])
            error = through[t] @ turned
            error += to_old
        gradients["state"] = np.concatenate(old[:-1]).T @ through.reshape(-1, 3 * STATE)
        through[:, :, 2 * STATE:] = to_candidates
        used, gradients["input"] = sums_by(read.ravel(), through.reshape(-1, 3 * STATE))
        for name, g in gradients.items():
            at = used if name == "input" else ...  # words that weren't read stay as they are
            g = g / len(read[0])
            squares = seen[name][at] + g * g
            seen[name][at] = squares
            squares += 1e-8
            g *= RATE
            g /= np.sqrt(squares, out=squares)
            self.weights[name][at] -= g
        return state

    def log_chances(self, texts: list[np.ndarray], start: int) -> np.ndarray:
        """Natural log of the chance of each whole text, a sequence of numbers. The state runs on from window to window."""
        total = np.zeros(len(texts))
        order = np.argsort([-len(t) for t in texts], kind="stable")
        inputs, weights = self.parts("input"), self.parts("state")
        for first in range(0, len(texts), SIDE_BY_SIDE):
            group = order[first:first + SIDE_BY_SIDE]
            lengths = np.array([len(texts[i]) for i in group])
            state, before = np.zeros((len(group), STATE), np.float32), np.full(len(group), start)
            at = 0
            while at < lengths[0]:
                live = int(np.searchsorted(-lengths, -at))  # texts longer than what has been read
                upto = min(at + STEPS * SIDE_BY_SIDE // live, lengths[0])  # further where fewer are left
                window = np.full((live, upto - at), -1)
                for row, i in zip(window, group[:live].tolist()):
                    part = texts[i][at:upto]
                    row[:len(part)] = part
                at = upto
                read = np.concatenate([before[:live, None], window[:, :-1]], 1).T
                state, before, states = state[:live], window[:, -1], []
                for codes in read:
                    state = step(inputs.take(codes, 1), state, weights)[0]
                    states.append(state)
                wanted = window.T >= 0
                logs = np.zeros(wanted.shape)
                logs[wanted] = self.output(np.stack(states)[wanted], window.T[wanted])[0]
                total[group[:live]] += logs.sum(0)
        return total


def step(given: np.ndarray, state: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """(new state, both gates, candidate, what the old state adds to the candidate) after reading a word each; ``given`` is what the words add."""
    before = state @ weights
    gates = before[:2] + given[:2]
    np.exp(np.negative(gates, out=gates), out=gates)
    gates += 1
    np.reciprocal(gates, out=gates)
    candidate = gates[0] * before[2]
    candidate += given[2]
    np.tanh(candidate, out=candidate)
    new = state - candidate
    new *= gates[1]
    new += candidate
    return new, gates, candidate, before[2]


def log_softmax(scores: np.ndarray, chosen: np.ndarray, slopes: bool) -> tuple[np.ndarray, np.ndarray]:
    """The log of the chosen one's share in each row, and what it loses with each score if ``slopes`` are asked for. Scores are overwritten."""
    rows = np.arange(len(chosen))
    own = scores[rows, chosen]
    shares = np.exp(np.minimum(scores, LARGEST, out=scores), out=scores)
    sums = shares @ np.ones(shares.shape[1], shares.dtype)
    if slopes:
        shares *= (1 / sums)[:, None]
        shares[rows, chosen] -= 1
    return own - np.log(sums), shares


def unsorted(rows: np.ndarray, order: np.ndarray) -> np.ndarray:
    back = np.empty_like(rows)
    back[order] = rows
    return back


def sums_by(codes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different codes, and the sum of the rows of each. Rows are of even length."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    starts = np.flatnonzero(np.diff(codes, prepend=codes[0] - 1))
    pairs = rows.take(order, 0).view(np.result_type(rows, np.complex64))  # two neighbours are added at once, as one complex number
    return codes[starts], np.add.reduceat(pairs, starts).view(rows.dtype)
