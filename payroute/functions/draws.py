"""SQL expressions for seeded pseudo-random numbers.

Values are hashes of the seed and key columns. Unlike ``rand``, they do not depend on row order or
partitioning, so they are deterministic across reruns and task retries.
"""

from __future__ import annotations

RANDOM_BITS = 63


def session_random_int(seed: int, salt: str, *columns: str) -> str:
    """Return a random integer in ``[0, 2 ** RANDOM_BITS)``, keyed by session and ``columns``."""
    key_columns = ", ".join(["transaction_key", "first_ts", *columns])
    return f"shiftrightunsigned(xxhash64('{seed}|{salt}', {key_columns}), 1)"


def replay_random_uniform(seed: int, step: str) -> str:
    """Return a uniform value in [0, 1) per purchase and step. Uses 52 bits of MD5 so any tool can reproduce it."""
    digest = f"md5(concat('{seed}|replay|', purchase_group, '|', string({step})))"
    return f"bigint(conv(left({digest}, 13), 16, 10)) / {2**52}D"
