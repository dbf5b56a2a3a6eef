"""Resample a corpus to target domain and source weights using soft domain assignments.

Each document has a posterior probability per domain and exactly one source. It is assigned a
sampling *rate*, its expected number of copies in the mixture. The rates minimise the squared error
between the expected and target token counts of all domains and sources, subject to
0 <= rate <= ``max_rate``.

Rates are fitted by projected gradient descent. A document's gradient is the dot product of its
memberships and the residuals, so its rate is recomputed from the step history rather than stored.
Domain residuals fit in a small vector; the number of sources is unbounded, so their residuals are
kept in a table and joined to the rows. Each iteration scans a narrow table once and evaluates
several step sizes together. The largest pushes every rate to a bound and serves as a feasibility
check: if it still falls short along the gradient, the targets are infeasible.

Rates are converted to integer copy counts by seeded stochastic rounding, with a per-domain cutoff
chosen so that the sampled token count matches the expected one.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reqsift.llm.domains import DomainModel, with_posteriors
from reqsift.llm.frames import salted_join, materialise, deterministic_uniform
from reqsift.operators.ranking import with_running_totals

logger = logging.getLogger(__name__)

MET = "met"
OUT_OF_REACH = "out_of_reach"
UNCONVERGED = "unconverged"

# The smallest step size always reduces the loss, because a document's memberships sum to two.
_STEP_SIZES = np.append(2.0 ** np.arange(-1, 7, 0.5), 1e15)
_MIN_GAIN = 1e-9
_ROUNDING_BUCKETS = 1 << 14
# Broadcast threshold for the sources table. Larger tables use a salted join.
BROADCAST_BYTES = 8 << 20


@dataclass(frozen=True)
class MixtureTargets:
    """Target weights, token budget and stopping criteria for a mixture.

    ``domain_weights`` and ``source_weights`` are relative; unlisted names get zero weight. If None,
    each weight defaults to the current token count raised to the power ``smoothing``, and null is
    treated as a separate source. ``budget`` is the mixture size as a fraction of the corpus's
    tokens. The targets are met when the total absolute error is at most ``tolerance`` times the
    token budget. The number of iterations is unlimited unless ``max_steps`` is set.
    """

    domain_weights: Mapping[str, float] | None = None
    source_weights: Mapping[str, float] | None = None
    smoothing: float = 0.5
    budget: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 0.002
    max_steps: int | None = None


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, represented as a history of gradient steps.

    ``wanted``, ``expected`` and each entry of ``steps`` are indexed by domain. ``sources`` has the
    same fields per ``source_key`` value, plus its row count (``rows``) and current token count
    (``present``). ``wanted`` and ``expected`` are the target and expected token counts, and
    ``outcome`` explains any difference. ``source_bytes`` is the estimated size of the
    ``source_count``-row sources table before the first step.
    """

    sources: DataFrame
    source_key: Column
    source_count: int
    source_bytes: int
    first_rate: float
    max_rate: float
    steps: tuple[np.ndarray, ...]
    wanted: np.ndarray
    expected: np.ndarray
    outcome: str = UNCONVERGED

    @property
    def has_few_sources(self) -> bool:
        """Whether the sources table is small enough to broadcast."""
        return (
            self.source_bytes + 8 * len(self.steps) * self.source_count
            <= BROADCAST_BYTES
        )

    def rated(self, memberships: DataFrame, *source_cols: Column) -> DataFrame:
        """Add ``source_cols`` and a ``rate`` computed from ``posteriors`` and ``source``."""
        keyed = memberships.withColumn("_source", self.source_key)
        internal_cols = F.col("rows").alias("_rows"), F.col("steps").alias("_steps")
        sources = self.sources.select("_source", *internal_cols, *source_cols)
        if self.has_few_sources:
            joined = keyed.join(F.broadcast(sources), "_source", "left")
        else:
            salt_cols = [
                name
                for name in ("draw", "tokens", "posteriors")
                if name in keyed.columns
            ]
            joined = salted_join(
                keyed, sources, "_source", "_rows", F.struct(*salt_cols), "left"
            )
        deltas = F.zip_with(
            _vectors(self.steps), F.coalesce("_steps", F.array()), _rate_adjustment
        )
        rate = F.aggregate(
            deltas, F.lit(self.first_rate), lambda acc, delta: self.project(acc + delta)
        )
        return joined.withColumn("rate", rate).drop("_source", "_rows", "_steps")

    def project(self, rate: Column) -> Column:
        """Clip ``rate`` to the range [0, ``max_rate``]."""
        return F.greatest(F.lit(0.0), F.least(rate, F.lit(self.max_rate)))


def _vectors(vectors: Sequence[np.ndarray]) -> Column:
    """Build a nested array from one JSON literal, which is much faster than a literal per value."""
    vectors_json = json.dumps([vector.tolist() for vector in vectors])
    return F.from_json(F.lit(vectors_json), "array<array<double>>")


def _rate_adjustment(domain_step: Column, source_step: Column) -> Column:
    """Return the change in a row's rate: the dot product of its memberships and the step."""
    terms = F.transform(
        "posteriors", lambda posterior, domain: posterior * domain_step[domain]
    )
    return F.aggregate(
        terms, F.coalesce(source_step, F.lit(0.0)), lambda acc, term: acc + term
    )


def _source_key(weights: Mapping[str, float] | None) -> Column:
    """Build a non-null join key. Sources not in ``weights`` all have zero weight and share a key."""
    source = F.col("source").cast("string")
    has_target = source.isNotNull() if weights is None else source.isin(list(weights))
    return F.when(has_target, F.concat(F.lit("+"), source)).otherwise("")


def _target_shares(
    weights: Mapping[str, float] | None,
    names: Sequence,
    token_counts: np.ndarray,
    smoothing: float,
) -> np.ndarray:
    if weights is not None:
        return _normalise_weights(weights, names)
    smoothed = np.where(token_counts > 0, token_counts**smoothing, 0)
    return smoothed / (smoothed.sum() or 1)


def _normalise_weights(weights: Mapping[str, float], names: Sequence) -> np.ndarray:
    if (
        weights.keys() - set(names)
        or min(weights.values(), default=0) < 0
        or not any(weights.values())
    ):
        raise ValueError(
            f"Weights must be non-negative, not all 0, and name some of {names}"
        )
    values = np.array([weights.get(name, 0.0) for name in names])
    return values / values.sum()


def _with_source_weights(source_stats: DataFrame, targets: MixtureTargets) -> DataFrame:
    """Add each source's ``weight``. Explicit weights sum to 1, including sources with no rows."""
    if (weights := targets.source_weights) is None:
        weight = F.when(F.col("present") > 0, F.col("present") ** targets.smoothing)
        return source_stats.withColumn("weight", weight.otherwise(0.0))
    shares = list(
        zip(weights, _normalise_weights(weights, list(weights)).tolist(), strict=True)
    )
    shares_df = source_stats.sparkSession.createDataFrame(
        shares, "source string, weight double"
    )
    weight_lookup = shares_df.select(_source_key(None).alias("_source"), "weight")
    return source_stats.join(weight_lookup, "_source", "left").fillna({"weight": 0.0})


def _weighted_array_sum(
    array_col: Column | str, length: int, weight: Column | int = 1
) -> Column:
    """Sum an array column element-wise, scaling each row by ``weight``."""
    sums = [
        F.coalesce(F.sum(weight * F.get(array_col, i)), F.lit(0.0))
        for i in range(length)
    ]
    return F.array(*sums).alias("by_domain")


def _initial_mixture(
    memberships: DataFrame, domains: Sequence[str], targets: MixtureTargets
) -> tuple[Mixture, np.ndarray]:
    """Return a mixture with a uniform sampling rate, and the current token count per domain."""
    key = _source_key(targets.source_weights)
    source_stats = memberships.groupBy(key.alias("_source")).agg(
        F.count("*").alias("rows"),
        F.sum("tokens").alias("present"),
        _weighted_array_sum("posteriors", len(domains), F.col("tokens")),
    )
    source_stats = materialise(_with_source_weights(source_stats, targets))
    row_bytes = F.octet_length("_source") + 64
    aggs = (
        F.sum("present"),
        F.sum("weight"),
        F.sum(row_bytes),
        _weighted_array_sum("by_domain", len(domains)),
    )
    source_count, total_tokens, total_weight, source_bytes, domain_tokens = (
        source_stats.agg(F.count("*"), *aggs).first()
    )
    domain_tokens = np.array(domain_tokens)
    budget = targets.budget * (total_tokens or 0)
    normaliser = (
        total_weight if total_weight and targets.source_weights is None else 1.0
    )

    rate = float(min(targets.budget, targets.max_rate))
    sources = source_stats.select(
        "_source",
        "rows",
        "present",
        (budget * F.col("weight") / normaliser).alias("wanted"),
        (rate * F.col("present")).alias("expected"),
        F.array().cast("array<double>").alias("steps"),
    )
    target_tokens = budget * _target_shares(
        targets.domain_weights, domains, domain_tokens, targets.smoothing
    )
    source_fields = sources, key, source_count, source_bytes or 0
    return (
        Mixture(
            *source_fields,
            rate,
            targets.max_rate,
            (),
            target_tokens,
            rate * domain_tokens,
        ),
        domain_tokens,
    )


def _evaluate_step_sizes(
    memberships: DataFrame, mixture: Mixture, direction: np.ndarray
) -> DataFrame:
    """Return the updated sources and their ``by_domain`` tokens for each step size (``trial``)."""
    residual = F.try_divide(F.col("wanted") - F.col("expected"), "present")
    source_direction = F.coalesce(residual, F.lit(0.0))
    rated = mixture.rated(memberships, source_direction.alias("_direction"))
    delta = _rate_adjustment(_vectors([direction])[0], F.col("_direction")).alias(
        "pull"
    )
    with_deltas = rated.select(
        mixture.source_key.alias("_source"), "tokens", "posteriors", "rate", delta
    )

    trials = F.posexplode(_vectors([_STEP_SIZES])[0]).alias("trial", "size")
    expected_tokens = F.col("tokens") * mixture.project(
        F.col("rate") + F.col("size") * F.col("pull")
    )
    aggs = F.sum(expected_tokens).alias("drawn"), _weighted_array_sum(
        "posteriors", len(direction), expected_tokens
    )
    trial_totals = (
        with_deltas.select("*", trials).groupBy("_source", "trial", "size").agg(*aggs)
    )
    if mixture.has_few_sources:
        joined = trial_totals.join(F.broadcast(mixture.sources), "_source").repartition(
            1
        )
    else:
        joined = trial_totals.join(mixture.sources, "_source")
    updates = {
        "steps": F.array_append("steps", F.col("size") * source_direction),
        "expected": F.col("drawn"),
    }
    return materialise(joined.withColumns(updates | {"direction": source_direction}))


def fit(
    memberships: DataFrame,
    domains: Sequence[str],
    targets: MixtureTargets = MixtureTargets(),
) -> Mixture:
    """Fit sampling rates to a materialised table of ``source``, ``tokens`` and ``posteriors``.

    The outcome is ``MET`` on success, ``OUT_OF_REACH`` if the targets are provably infeasible and
    the fit is as close as it can get, or ``UNCONVERGED`` if iteration stops before either. The last
    two also log a warning.
    """
    mixture, domain_tokens = _initial_mixture(memberships, domains, targets)
    target_tokens = mixture.wanted
    budget = targets.budget * domain_tokens.sum()
    residual = F.col("wanted") - F.col("expected")
    max_error = targets.tolerance * budget
    source_loss = F.sum(residual * residual / F.greatest("present", F.lit(1))).alias(
        "loss"
    )
    # Source error is the budget minus this gain, so targets of missing sources count as error.
    source_gain = F.sum(F.col("wanted") - F.abs(residual)).alias("gain")
    source_shortfall = F.sum(F.col("direction") * residual).alias("shortfall")

    def compute_metrics(
        expected: np.ndarray, source_totals: Row
    ) -> tuple[float, float]:
        """Return the loss and the total absolute error in tokens."""
        loss = ((target_tokens - expected) ** 2 / np.maximum(domain_tokens, 1))[
            domain_tokens >= 1
        ].sum()
        return (
            loss + source_totals.loss,
            np.abs(target_tokens - expected).sum() + budget - source_totals.gain,
        )

    nonempty_source_target = F.sum(F.when(F.col("present") > 0, F.col("wanted"))).alias(
        "in_stock"
    )
    initial_totals = (
        mixture.sources.agg(source_loss, source_gain, nonempty_source_target)
        .fillna(0.0)
        .first()
    )
    unavailable_tokens = (
        target_tokens[domain_tokens < 1].sum() + budget - initial_totals.in_stock
    )
    (loss, error), outcome = (
        compute_metrics(mixture.expected, initial_totals),
        UNCONVERGED,
    )
    while error > max_error and len(mixture.steps) != targets.max_steps:
        direction = np.where(
            domain_tokens >= 1,
            (target_tokens - mixture.expected) / np.maximum(domain_tokens, 1),
            0,
        )
        trial_sources = _evaluate_step_sizes(memberships, mixture, direction)
        aggs = (
            source_loss,
            source_gain,
            source_shortfall,
            _weighted_array_sum("by_domain", len(domains)),
        )
        *trials, boundary_trial = sorted(
            trial_sources.groupBy("trial").agg(*aggs).collect()
        )
        metrics = np.array(
            [compute_metrics(np.array(trial.by_domain), trial) for trial in trials]
        )
        best_idx = int(metrics[:, 0].argmin())
        gain = loss - metrics[best_idx, 0]
        shortfall = (
            direction @ (target_tokens - boundary_trial.by_domain)
            + boundary_trial.shortfall
        )
        is_infeasible = unavailable_tokens > max_error or shortfall > 0
        if is_infeasible and (
            gain <= targets.tolerance * loss or error <= unavailable_tokens + max_error
        ):
            outcome = OUT_OF_REACH
        if outcome == OUT_OF_REACH or gain <= _MIN_GAIN * loss:
            break
        loss, error = metrics[best_idx]
        mixture = replace(
            mixture,
            sources=trial_sources.filter(F.col("trial") == best_idx).select(
                mixture.sources.columns
            ),
            steps=(*mixture.steps, _STEP_SIZES[best_idx] * direction),
            expected=np.array(trials[best_idx].by_domain),
        )
    if error <= max_error:
        return replace(mixture, outcome=MET)
    error_pct = 100 * error / budget
    logger.warning(
        "The mixture misses its targets by %.1f%% of the budget: %s", error_pct, outcome
    )
    return replace(mixture, outcome=outcome)


def _top_domain_index() -> Column:
    """Return the index of a row's most likely domain. Ties go to the lowest index."""
    return (F.array_position("posteriors", F.array_max("posteriors")) - 1).cast("int")


def _rounding_bucket() -> Column:
    """Assign a rounding bucket that is in the lower half with probability ``rate % 1``."""
    draw, fraction = F.col("draw"), F.col("rate") % 1
    down_weight = draw * (1 - fraction)
    up_weight = fraction * (1 - draw)
    return F.coalesce(
        F.floor(_ROUNDING_BUCKETS * F.try_divide(down_weight, down_weight + up_weight)),
        F.lit(_ROUNDING_BUCKETS),
    )


def _copy_count(rated: DataFrame, num_domains: int) -> Column:
    """Round a row's rate up if its bucket is at or below its top domain's cutoff, else down.

    Cutoffs are computed from ``rated`` to keep each domain's sampled token count as close as
    possible to its expected count.
    """
    fractional_tokens = F.sum(F.col("tokens") * (F.col("rate") % 1)).alias("owed")
    keys = _top_domain_index().alias("domain"), _rounding_bucket().alias("lot")
    buckets = rated.groupBy(*keys).agg(
        F.sum("tokens").alias("tokens"), fractional_tokens
    )
    running_totals = with_running_totals(buckets, ["domain"], "lot", ["tokens", "owed"])
    rounded_up = running_totals.filter(
        f"tokens_below + tokens / 2 < owed_total AND lot < {_ROUNDING_BUCKETS}"
    )
    cutoffs = dict(rounded_up.groupBy("domain").max("lot").collect())
    cutoff = _vectors([np.array([cutoffs.get(i, -1) for i in range(num_domains)])])[0][
        _top_domain_index()
    ]
    return (
        (F.floor("rate") + (_rounding_bucket() <= cutoff).cast("int"))
        .cast("int")
        .alias("copies")
    )


def _random_draw(seed: int) -> Column:
    return deterministic_uniform(seed, "doc_id", "source", "text").alias("draw")


def _compute_memberships(
    docs: DataFrame, model: DomainModel, tokenizer_file: str | None, seed: int
) -> DataFrame:
    rows = docs.select("doc_id", "source", "text", _random_draw(seed))
    return materialise(with_posteriors(rows, model, tokenizer_file).drop("text"))


def plan(
    docs: DataFrame,
    model: DomainModel,
    targets: MixtureTargets = MixtureTargets(),
    tokenizer_file: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan with one row per input row.

    The columns are ``doc_id``, ``source``, ``tokens``, ``posteriors``, ``rate``, ``copies``, the
    most likely ``domain`` (ties go to the first by name), the target and expected token counts for
    that domain and for the source, and the ``outcome`` of the fit.

    Tokens are counted over the full text; see ``with_posteriors``. Null text is treated as empty
    and has uniform posteriors. A null source is treated as a separate source. Duplicate rows are
    each counted and get the same copy count. Other columns are ignored, and empty input produces an
    empty plan.
    """
    memberships = _compute_memberships(docs, model, tokenizer_file, seed)
    mixture = fit(memberships, model.domains, targets)
    source_cols = {f"source_{name}": F.col(name) for name in ("wanted", "expected")}
    rated = mixture.rated(
        memberships, *(column.alias(name) for name, column in source_cols.items())
    )
    domain_totals = _vectors([mixture.wanted, mixture.expected])
    return rated.select(
        *("doc_id", "source", "tokens", "posteriors", "rate"),
        _copy_count(rated, len(model.domains)),
        F.lit(list(model.domains))[_top_domain_index()].alias("domain"),
        domain_totals[0][_top_domain_index()].alias("domain_wanted"),
        domain_totals[1][_top_domain_index()].alias("domain_expected"),
        *source_cols,
        F.lit(mixture.outcome).alias("outcome"),
    )


def resample_to_mixture(
    docs: DataFrame,
    model: DomainModel,
    targets: MixtureTargets = MixtureTargets(),
    tokenizer_file: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row according to its copy count in ``plan``, preserving all columns.

    Texts are classified a second time, which is cheaper than shuffling them to join with the plan.
    """
    memberships = _compute_memberships(docs, model, tokenizer_file, seed)
    mixture = fit(memberships, model.domains, targets)
    copies = _copy_count(mixture.rated(memberships), len(model.domains))
    rows = docs.select(F.struct("*").alias("row"), "source", "text", _random_draw(seed))
    with_copies = mixture.rated(with_posteriors(rows, model)).select("row", copies)
    return with_copies.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")
