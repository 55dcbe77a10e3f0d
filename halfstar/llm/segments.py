"""Candidate segment generation and segment-level feature extraction for short passages."""

import re
from collections.abc import Collection, Sequence
from functools import lru_cache

import numpy as np
from xxhash import xxh3_64_intdigest

from halfstar.llm.words import GOLDEN_RATIO_64, lengths_to_bounds, mix64

MAX_TOKENS = 16
N_WEIGHTS = 1 << 17
TOKEN = re.compile(r"[^\W_]+|\S")
# A token containing any of these characters is an anchor. A tagger adds its own anchor words.
ANCHOR_CHARACTERS = r"0-9@\["
ANCHOR = re.compile(f"[{ANCHOR_CHARACTERS}]")
PUNCTUATION_CHARACTERS = "@.-_+():/,[]"
# Number of tokens before a segment that are used as context cues, e.g. "call me on".
CUE_TOKENS = 3
LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

COUNT_FEATURES = ("letters", "large", "at", "dot", "colon", "anchor")
TOKEN_FEATURES_DTYPE = np.dtype(
    [(name, np.uint64) for name in ("word", "shape", "outline")]
    + [(name, np.int64) for name in ("digits", "luhn", "shifted_luhn")]
    + [(name, bool) for name in (*COUNT_FEATURES, "opens", "closes")]
)


def luhn_sum(digits: str) -> int:
    """Compute the Luhn sum, which is a multiple of ten for a valid card number."""
    values = list(map(int, reversed(digits)))
    return sum(values[0::2]) + sum(LUHN_DOUBLED_DIGITS[value] for value in values[1::2])


@lru_cache(1 << 16)
def _extract_token_features(token: str) -> tuple:
    is_word = token.isalnum()
    is_number = token.isascii() and token.isdigit()
    if not is_word:
        shape = coarse_shape = token if token in PUNCTUATION_CHARACTERS else "#"
    elif is_number:
        shape, coarse_shape = f"0{min(len(token), 20)}", "0"
    elif token.isalpha():
        shape = coarse_shape = token.lower() if token.lower() in ("at", "dot") else "a"
    else:
        shape, coarse_shape = (
            "AA00" if re.match(r"[A-Z]{2}[0-9]{2}", token) else "a0"
        ), "a"
    digits = re.sub("[^0-9]", "", token)
    return (
        *(
            xxh3_64_intdigest(value.encode())
            for value in (token.lower(), shape, coarse_shape)
        ),
        *(len(digits), luhn_sum(digits), luhn_sum(digits + "0")),
        is_word and not is_number,
        is_number and (len(token) > 3 or int(token) > 255),
        *(token == "@", token == ".", token == ":", bool(ANCHOR.search(token))),
        *(is_word or token in ("+", "("), is_word),
    )


class Tokens:
    """A flat token sequence for a batch of passages, with padding tokens around each passage.

    A candidate segment must contain an anchor. `anchor_words` must be lowercase.
    """

    def __init__(self, passages: Sequence[str], anchor_words: Collection[str] = ()):
        rows, features = [], []
        for index, passage in enumerate([*passages, ""]):
            matches = list(TOKEN.finditer(passage))
            rows += [(-1, -1, -2)] * CUE_TOKENS + [
                (index, *match.span()) for match in matches
            ]
            features += [_extract_token_features("")] * CUE_TOKENS + [
                _extract_token_features(match[0]) for match in matches
            ]
        self.passages, self.starts, self.ends = np.array(rows).T
        self.traits = np.array(features, TOKEN_FEATURES_DTYPE)
        anchor_hashes = np.array(
            [_extract_token_features(word)[0] for word in anchor_words], np.uint64
        )
        self.traits["anchor"] |= np.isin(self.traits["word"], anchor_hashes)
        self.glued = self.starts == np.roll(self.ends, 1)
        counts = {name: self.traits[name] for name in ("digits", *COUNT_FEATURES)}
        counts |= {"spaces": ~self.glued, "padding": self.passages < 0}
        # Luhn doubles every second digit from the right, so keep prefix sums for both parities.
        is_odd = np.cumsum(self.traits["digits"]) % 2 == 1
        luhn_sums = self.traits["luhn"], self.traits["shifted_luhn"]
        counts |= {
            "luhn_odd": np.where(is_odd, *luhn_sums),
            "luhn_even": np.where(~is_odd, *luhn_sums),
        }
        self._before = {
            name: lengths_to_bounds(values) for name, values in counts.items()
        }

    def __len__(self) -> int:
        return len(self.starts)

    def _count(self, name: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._before[name][ends] - self._before[name][starts]

    def candidates(
        self, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token starts, ends and feature indices of candidates starting in [start, end)."""
        starts = start + np.flatnonzero(self.traits["opens"][start:end])
        shape_hashes = np.zeros((2, len(starts)), np.uint64)
        segments = []
        for length in range(1, MAX_TOKENS + 1):
            last_indices = np.minimum(starts + length, len(self)) - 1
            last = self.traits[last_indices]
            no_space_before = self.glued[last_indices] & (length > 1)
            shape_hashes = mix64(
                shape_hashes
                + np.stack([last["shape"], last["outline"]])
                + no_space_before
            )
            is_valid = last["closes"] & (
                self._count("padding", starts, last_indices + 1) == 0
            )
            is_valid &= self._count("anchor", starts, last_indices + 1) > 0
            segments.append(
                (
                    starts[is_valid],
                    last_indices[is_valid] + 1,
                    *shape_hashes[:, is_valid],
                )
            )
        segment_starts, ends, shapes, coarse_shapes = map(
            np.concatenate, zip(*segments)
        )
        return (
            segment_starts,
            ends,
            self._features(segment_starts, ends, shapes, coarse_shapes),
        )

    def _features(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        shapes: np.ndarray,
        coarse_shapes: np.ndarray,
    ) -> np.ndarray:
        def count(name: str, cap: int) -> np.ndarray:
            return np.minimum(self._count(name, starts, ends), cap)

        token_shapes = self.traits["outline"]
        no_space_before = self.glued
        digits = count("digits", 36)
        letters = count("letters", 1)
        at_signs = count("at", 2)
        spaces = np.minimum(self._count("spaces", starts + 1, ends), 6)
        luhn_sums = (
            self._count(name, starts, ends) for name in ("luhn_odd", "luhn_even")
        )
        passes_luhn = np.where(self._before["digits"][ends] % 2, *luhn_sums) % 10 == 0
        templates = [
            (),
            (shapes,),
            (coarse_shapes,),
            (digits, letters, passes_luhn),
            (at_signs, spaces, letters, token_shapes[starts], token_shapes[ends - 1]),
            (at_signs, spaces, token_shapes[ends - 2], token_shapes[ends - 1]),
            (ends - starts, count("dot", 4), count("large", 1), letters),
            (
                no_space_before[starts],
                token_shapes[starts - 1],
                no_space_before[starts] & no_space_before[starts - 1],
            ),
            (
                no_space_before[ends],
                token_shapes[ends],
                no_space_before[ends] & no_space_before[ends + 1],
            ),
        ]
        cues = [
            (self.traits["word"][starts - offset],)
            for offset in range(1, CUE_TOKENS + 1)
        ]
        columns = []
        for template_id, parts in [
            *enumerate(templates),
            *((len(templates), cue) for cue in cues),
        ]:
            hashes = mix64(np.full(len(starts), template_id + 1, np.uint64))
            for part in parts:
                hashes = mix64(hashes + part.astype(np.uint64) * GOLDEN_RATIO_64)
            columns.append(hashes.view(np.int64) & (N_WEIGHTS - 1))
        return np.stack(columns)
