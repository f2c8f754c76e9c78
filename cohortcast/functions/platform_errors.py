"""Error classification and retry backoff for the ad platform."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Platform error codes for transient failures and throttling, and for an expired or revoked token.
RETRYABLE_CODES = (1, 2, 4, 17, 341, 368)
INVALID_TOKEN_CODE = 190
# Backoff delay before each retry. The number of entries is the retry limit.
RETRY_DELAYS_MS = (10, 20, 40, 80, 160)


def error_class(code: Column) -> Column:
    """Classify an error code as ``retryable``, ``invalid_token`` or ``final`` (any other code, or null)."""
    retryable = F.when(code.isin(*RETRYABLE_CODES), "retryable")
    return retryable.when(code == INVALID_TOKEN_CODE, "invalid_token").otherwise(
        "final"
    )


def next_delay_ms(code: Column, retry_count: Column) -> Column:
    """Return the next backoff delay, or null if the error is not retryable or retries are exhausted."""
    delay = F.get(F.lit(list(RETRY_DELAYS_MS)), retry_count.cast("int"))
    return F.when(code.isin(*RETRYABLE_CODES), delay).cast("bigint")
