"""Mixing a corpus to target weights when documents belong to domains only in part. Built-ins only.

A document with t tokens, posterior p and rate r gives domain d an expected r * t * p[d] tokens.
The rates minimise the squared gaps between those totals and the targets, each gap divided by the
tokens that its domain has, subject to 0 <= r <= max_rate.

The solver is projected gradient descent with spectral step lengths (Birgin, Martínez and Raydan,
2000), starting from equal rates. A document's gradient is its posterior times the gaps, so a step
sends one number per domain to the executors and gets a few sums back. Texts are never shuffled to
fit the rates, and no domain or source is ever a grouping key.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    floor,
    lit,
    struct,
    xxhash64,
)

from bibliolake.functions.text import struct_of
from bibliolake.llm.columns import column, unique_column_name, deterministic_uniform
from bibliolake.runtime.scratch import stage, stage_measured

# The rates are written out after this many steps, so that no plan replays more of them.
_STEPS_PER_STAGE = 8

# A step must improve on the worst of this many latest losses.
_LOSS_HISTORY_SIZE = 5

_MAX_STEP_SIZE = 1e6


class ConvergenceError(RuntimeError):
    """The rates were still moving when the allowed steps had been taken."""


@dataclass(frozen=True)
class Mixture:
    """The memberships with each document's ``rate``, and the tokens per domain that they give."""

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    n_steps: int

    def draws(self, seed: int = 0) -> DataFrame:
        """Add ``n_draws``: the rate rounded up or down by a hash, so that its mean is the rate.

        Repeated rows are drawn together, and a mixture without rows has no draws.
        """
        chance = deterministic_uniform(seed, col("doc_id"), col("text_hash"))
        return self.rates.withColumn("n_draws", floor(col("rate") + chance).cast("int"))

    def resample(
        self,
        docs: DataFrame,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Each row of the ``docs`` that were fitted, unchanged, as often as it is drawn.

        Null ids and texts are drawn like others, and all columns are kept, whatever their names.
        Rows that were not fitted are left out, and an empty table stays empty.
        """
        name = unique_column_name(docs, "drawn")
        drawn = self.draws(seed).select(
            struct("doc_id", "text_hash", "n_draws").alias(name)
        )
        is_same = column(id_col).eqNullSafe(col(name)["doc_id"]) & (
            xxhash64(column(text_col)) == col(name)["text_hash"]
        )
        return (
            docs.join(drawn.hint("shuffle_hash"), is_same)
            .withColumn(name, explode(array_repeat(lit(0), col(name)["n_draws"])))
            .drop(name)
        )


def fit_mixture(
    memberships: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    anchor: str | None = None,
    tolerance: float = 1e-4,
    max_steps: int = 1000,
) -> Mixture:
    """Fit a rate to each row of `DomainClassifier.memberships` in ``domains``.

    ``weights`` are relative, and a domain without one has the target 0. Weights of domains that
    have no tokens are shared out among the others; if no weighted domain has any, as in an empty
    table, all rates are equal. Documents with equal posteriors get equal rates, even empty ones.

    ``total_tokens`` defaults to the total in which the domain ``anchor`` is used exactly once, and
    without an anchor to the most that ``max_rate`` allows, but no more than the corpus has.

    Fitting ends when a step moves, or the targets are missed by, less than ``tolerance`` of the
    total. Targets that cannot be met are approached as closely as possible; compare
    ``expected_tokens`` with ``target_tokens``. If it has not ended after ``max_steps``, no rates
    are returned, and `NotConverged` tells the remaining gap.
    """
    if not 0 < max_rate < math.inf:
        raise ValueError("max_rate must be positive and finite")
    if min(weights.values(), default=0) < 0 or not sum(weights.values()):
        raise ValueError("some weight must be positive, and none negative")
    sums = {
        f"mass_{at}": f"sum(tokens * posterior[{at}])" for at in range(len(domains))
    }
    rows, measured = stage_measured(
        memberships.withColumn("tokens", expr("double(n_tokens) * n_rows")),
        tokens="coalesce(sum(tokens), 0)",
        **sums,
    )
    available = [measured[name] or 0.0 for name in sums]
    wanted = [
        weights.get(domain, 0) * (mass > 0) for domain, mass in zip(domains, available)
    ]
    if total_tokens is None:
        one_use = {
            d: mass * sum(wanted) / w
            for d, mass, w in zip(domains, available, wanted)
            if w
        }
        most = min(
            [measured["tokens"], *(max_rate * total for total in one_use.values())]
        )
        total_tokens = one_use.get(anchor, most)
    even_rate = min(
        total_tokens / measured["tokens"] if measured["tokens"] else 1.0, max_rate
    )
    expected = [even_rate * mass for mass in available]
    targets = (
        [total_tokens * w / sum(wanted) for w in wanted] if any(wanted) else expected
    )

    start = rows.withColumn("rate", lit(float(even_rate)))
    descent = _GradientDescent(start, available, targets, expected)
    n_steps, progress = 0, math.inf
    while min(progress, descent.shortfall()) > tolerance * total_tokens:
        if n_steps >= max_steps:
            raise ConvergenceError(
                f"after {n_steps} steps the targets are missed by {descent.shortfall():,.0f}"
                f" of {total_tokens:,.0f} tokens; raise max_steps or the tolerance"
            )
        progress = descent.step(max_rate)
        n_steps += 1
        if n_steps % _STEPS_PER_STAGE == 0:
            descent.rows = stage(descent.rows)
    return Mixture(
        descent.rows.drop("tokens"),
        dict(zip(domains, targets)),
        dict(zip(domains, descent.expected)),
        n_steps,
    )


class _GradientDescent:
    """The current rates, in ``rows``, and the ``expected`` tokens of each domain under them.

    Distances between rates are weighted by tokens. In that measure a step of length 1 never
    overshoots, and it is exact if every document is in just one domain.
    """

    def __init__(
        self,
        rows: DataFrame,
        available: list[float],
        targets: list[float],
        expected: list[float],
    ):
        self.rows = rows
        self.expected = expected
        self._scales = [1 / mass if mass else 0.0 for mass in available]
        self._targets = targets
        self._losses = [self._distance(expected, targets)]
        self._length = 1.0

    def shortfall(self) -> float:
        return sum(
            abs(got - wanted) for got, wanted in zip(self.expected, self._targets)
        )

    def step(self, max_rate: float) -> float:
        """Try a few lengths in one pass, take the longest good one, and return the tokens moved."""
        gaps = zip(self.expected, self._targets, self._scales)
        gradient = " + ".join(
            f"posterior[{at}] * {(got - wanted) * scale}D"
            for at, (got, wanted, scale) in enumerate(gaps)
        )
        lengths = sorted(
            {self._length**power for power in (0, 0.5, 0.8, 1)}, reverse=True
        )
        trials = [
            f"least(greatest(rate - {n}D * ({gradient}), 0), {max_rate}D)"
            for n in lengths
        ]
        outcomes = self.rows.selectExpr(*map(self._outcome, trials)).first()
        bar = max(self._losses[-_LOSS_HISTORY_SIZE:])
        losses = [
            self._distance(outcome.expected, self._targets) for outcome in outcomes
        ]
        chosen = next((at for at, loss in enumerate(losses) if loss < bar), -1)

        reached, squared_move = outcomes[chosen]
        curvature = self._distance(reached, self.expected)
        moved = sum(abs(new - old) for new, old in zip(reached, self.expected))
        self._length = (
            min(max(squared_move / curvature, 1.0), _MAX_STEP_SIZE)
            if curvature
            else 1.0
        )
        self._losses.append(losses[chosen])
        self.rows, self.expected = (
            self.rows.withColumn("rate", expr(trials[chosen])),
            reached,
        )
        return moved

    def _outcome(self, rate: str) -> str:
        sums = (
            f"sum({rate} * tokens * posterior[{at}])"
            for at in range(len(self._targets))
        )
        move = f"sum(tokens * pow({rate} - rate, 2))"
        return struct_of(
            {"expected": f"array({', '.join(sums)})", "squared_move": move}
        )

    def _distance(self, first: Sequence[float], second: Sequence[float]) -> float:
        return sum(
            (a - b) ** 2 * scale for a, b, scale in zip(first, second, self._scales)
        )
