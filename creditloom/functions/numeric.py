"""SQL expressions for numeric transformations and deterministic random values."""

from __future__ import annotations

from creditloom.functions.sqltext import NULL_DOUBLE, literal

# Probabilities are clipped away from 0 and 1 so that their logarithms stay finite.
MIN_PROBABILITY = 2.0**-23
MAX_PROBABILITY = 1 - 2.0**-24


def nan_to_null(expr: str) -> str:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return f"nanvl({expr}, {NULL_DOUBLE})"


def clamp(expr: str, low: float, high: float) -> str:
    """Clamp a value to [low, high]. Unlike `least` and `greatest`, this preserves nulls."""
    lower_bound = literal(low)
    upper_bound = literal(high)
    return (
        f"CASE WHEN {expr} < {lower_bound} THEN {lower_bound} "
        f"WHEN {expr} > {upper_bound} THEN {upper_bound} ELSE {expr} END"
    )


def positive_flag(expr: str) -> str:
    """Map positive values to 1, leaving zero, negative values and null unchanged."""
    return f"IF({expr} > 0, 1, {expr})"


def predicted_label(score: str) -> str:
    """Return 1 if the probability of default is strictly above 0.5, otherwise 0."""
    return f"cast({score} > 0.5D AS int)"


def log_loss(score: str, label: str) -> str:
    """Return the negative log-likelihood of a binary label given the probability of default."""
    probability = clamp(score, MIN_PROBABILITY, MAX_PROBABILITY)
    return f"-ln(IF({label} = 1, {probability}, 1 - {probability}))"


def keyed_hash(seed: int, *keys: str) -> str:
    """Return a 63-bit hash that depends only on the seed and keys.

    Unlike `rand`, the result is stable across row order, partitioning and task retries.
    """
    return f"shiftrightunsigned(xxhash64({literal(seed)}, {', '.join(keys)}), 1)"


def keyed_uniform(seed: int, *keys: str) -> str:
    """Return a uniform value in [0, 1) that depends only on the seed and keys."""
    return f"(shiftright({keyed_hash(seed, *keys)}, 10) * {literal(2.0**-53)})"
