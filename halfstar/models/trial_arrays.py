"""Executor-side sweep logic that evaluates all trials on bounded batches of ratings."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

# Target batch size: small enough for the CPU cache, large enough for genre lists to repeat.
ROWS_AT_ONCE = 1 << 16
SUMS = ("n_train", "n_test", "sse_mean", "train_e", "test_e", "sse_movie", "sse_user")
SCHEMA = """
    genres BIGINT, trial INT, lam DOUBLE, n_train BIGINT, n_test BIGINT, sse_mean DOUBLE,
    train_e DOUBLE, test_e DOUBLE, sse_movie DOUBLE, sse_user DOUBLE
"""


class FoldTrials(NamedTuple):
    """The trials, as (index, lam, lam_u), for the fold whose column names end in `suffix`."""

    suffix: int
    mu: float
    trials: Sequence[tuple[int, float, float]]
    known_only: bool


class UserEffects(NamedTuple):
    """User effects b_u and their `trained` mask, indexed by trial and position in sorted `users`.

    Users missing from `users` map to an extra last column.
    """

    users: np.ndarray
    values: np.ndarray
    trained: np.ndarray


class _Side(NamedTuple):
    """Column arrays for a training or test split, with users and genre lists encoded as indices."""

    users: np.ndarray
    lists: np.ndarray
    centred: np.ndarray
    excess: np.ndarray
    support: np.ndarray

    def where(self, kept: np.ndarray) -> "_Side":
        return self._make(column[kept] for column in self)

    def after_movie(self, lam: float) -> np.ndarray:
        return self.centred - self.excess / (self.support + lam)


def sum_errors(
    folds: Sequence[FoldTrials],
    given: Broadcast | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates of the `SUMS` columns per genre list and trial.

    Unless `given` supplies precomputed b_u, the input must be sorted by user and contain all rows
    for each of its users.
    """
    for table in _coalesce_batches(batches, whole_users=given is None):
        user_ids, user_indices = np.unique(
            table["user_id"].to_numpy(), return_inverse=True
        )
        genre_hashes, genre_indices = np.unique(
            table["genres"].to_numpy(), return_inverse=True
        )
        effects = given and given.value
        if effects:
            effect_indices = np.searchsorted(effects.users, user_ids)
            user_indices = np.where(
                np.isin(user_ids, effects.users), effect_indices, -1
            )[user_indices]
        for fold in folds:
            n, s, is_train, is_test = (
                table[f"{name}_{fold.suffix}"].to_numpy()
                for name in ("n", "s", "train", "test")
            )
            centred = table["rating"].to_numpy() - fold.mu
            # s - n * mu is 0 for unseen movies, so clamping n to 1 only avoids division by zero.
            arrays = _Side(
                user_indices,
                genre_indices,
                centred,
                s - n * fold.mu,
                np.maximum(n, 1.0),
            )
            yield from _score(
                fold,
                arrays.where(is_train),
                arrays.where(is_test),
                genre_hashes,
                effects,
            )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], whole_users: bool
) -> Iterator[pa.Table]:
    buffer, n_buffered = [], 0
    for batch in batches:
        user_ids = batch["user_id"].to_numpy()
        end = (
            int(np.searchsorted(user_ids, user_ids[-1]))
            if whole_users
            else len(user_ids)
        )
        if end and n_buffered + end >= ROWS_AT_ONCE:
            yield pa.Table.from_batches([*buffer, batch[:end]])
            buffer, n_buffered, batch = [], 0, batch[end:]
        buffer.append(batch)
        n_buffered += batch.num_rows
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def _score(
    fold: FoldTrials,
    train: _Side,
    test: _Side,
    genre_hashes: np.ndarray,
    given: UserEffects | None,
) -> Iterator[pa.RecordBatch]:
    if given:
        is_trained = given.trained[fold.trials[0][0]]
    else:
        n_u = np.bincount(train.users, minlength=test.users.max(initial=0) + 1)
        is_trained, n_u = n_u > 0, np.maximum(n_u, 1.0)
    if fold.known_only:
        test = test.where(is_trained[test.users])

    def sum_by_genres(split: _Side, values: np.ndarray) -> np.ndarray:
        return np.bincount(split.lists, values, len(genre_hashes)).astype(
            float, copy=False
        )

    counts = [
        np.bincount(split.lists, minlength=len(genre_hashes)) for split in (train, test)
    ]
    sse_mean = sum_by_genres(test, test.centred**2)
    for trial_index, lam, lam_u in fold.trials:
        train_residuals, test_residuals = train.after_movie(lam), test.after_movie(lam)
        if given:
            b_u = given.values[trial_index]
        else:
            b_u = np.bincount(train.users, train_residuals, len(n_u)) / (n_u + lam_u)
        e = test_residuals - b_u[test.users]
        trial_params = np.full(len(genre_hashes), trial_index, np.int32), np.full(
            len(genre_hashes), float(lam)
        )
        test_sums = [
            sum_by_genres(test, values) for values in (e, test_residuals**2, e**2)
        ]
        sums = [
            *counts,
            sse_mean,
            sum_by_genres(train, train_residuals - b_u[train.users]),
            *test_sums,
        ]
        yield pa.record_batch(
            [genre_hashes, *trial_params, *sums], ["genres", "trial", "lam", *SUMS]
        )
