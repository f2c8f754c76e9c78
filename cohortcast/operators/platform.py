"""Call the ad platform from Spark tasks, one request per row."""

import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.platform_errors import (
    RETRY_DELAYS_MS,
    RETRYABLE_CODES,
    error_class,
)

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (path, encrypted token, form) -> (whether the request was accepted, response body)
Transport = Callable[[str, bytes, dict[str, str]], tuple[bool, str]]

# Parameters the platform requires for an audience whose members are uploaded by a data partner.
_AUDIENCE_TYPE_PARAMS = {
    "subtype": "CUSTOM",
    "customer_file_source": "PARTNER_PROVIDED_ONLY",
}

_RESPONSE_TYPE = pa.struct(
    {
        "accepted": pa.bool_(),
        "body": pa.string(),
        "attempts": pa.int64(),
        "error_code": pa.int64(),
    }
)
_RESPONSE_DDL = (
    "struct<accepted: boolean, body: string, attempts: bigint, error_code: bigint>"
)


@dataclass(frozen=True)
class HttpTransport:
    """Posts forms to the platform's API at ``base_url``.

    ``decrypt`` turns a stored token into an access token. It runs in the task, so that no plaintext token
    is ever part of a DataFrame.
    """

    base_url: str
    decrypt: Callable[[bytes], str]
    timeout_seconds: float = 20

    def __call__(
        self, path: str, token: bytes, form: dict[str, str]
    ) -> tuple[bool, str]:
        request = urllib.request.Request(
            f"{self.base_url}/{path}",
            data=urllib.parse.urlencode(form).encode(),
            headers={"Authorization": f"Bearer {self.decrypt(token)}"},
        )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return True, response.read().decode(errors="replace")
        except urllib.error.HTTPError as http_error:
            return False, http_error.read().decode(errors="replace")
        except OSError as error:
            return False, str(error)


def _parse_error_code(body: str) -> int | None:
    try:
        code = int(str(json.loads(body)["error"]["code"]))
    except (ValueError, KeyError, TypeError):
        return None
    return code if code.bit_length() < 64 else None


def _send_with_retries(
    transport: Transport, path: str, token: bytes, form: dict[str, str]
) -> tuple[bool, str, int, int | None]:
    for attempt, delay_ms in enumerate((0, *RETRY_DELAYS_MS), 1):
        time.sleep(delay_ms / 1000)
        try:
            accepted, body = transport(path, token, form)
        except Exception as error:
            # Keep only the exception type: the message might contain a token.
            return False, type(error).__name__, attempt, None
        code = None if accepted else _parse_error_code(body)
        if code not in RETRYABLE_CODES:
            break
    return accepted, body, attempt, code


def _send_requests(
    df: DataFrame,
    passthrough_columns: list[str],
    group_key: str,
    path: Column,
    form: Column,
    transport: Transport,
) -> DataFrame:
    """Send one request per row with its ``token_encrypted``, retrying transient errors.

    Returns ``passthrough_columns``, ``response``, ``attempts``, ``error_code`` and, if the request ultimately
    failed, the error class as ``refusal``. After a failure, the task skips later rows with the same ``group_key``
    value and gives them the same response with zero attempts. Requests are resent whenever the result is
    evaluated again or Spark retries a task.
    """

    def send_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        failures_by_group = {}
        for batch in batches:
            responses = []
            for group_id, request in zip(
                batch[group_key].to_pylist(), batch["request"]
            ):
                responses.append(
                    failures_by_group.get(group_id)
                    or _send_with_retries(transport, **request.as_py())
                )
                accepted, body, _, code = responses[-1]
                if not accepted:
                    failures_by_group[group_id] = (False, body, 0, code)
            yield batch.select(passthrough_columns).append_column(
                "answer", pa.array(responses, _RESPONSE_TYPE)
            )

    request = F.struct(
        path.alias("path"), F.col("token_encrypted").alias("token"), form.alias("form")
    )
    schema = f"{df.select(*passthrough_columns).schema.toDDL()}, answer {_RESPONSE_DDL}"
    with_responses = df.select(
        *passthrough_columns, request.alias("request")
    ).mapInArrow(send_partition, schema)
    return with_responses.select(
        *passthrough_columns,
        F.col("answer.body").alias("response"),
        "answer.attempts",
        "answer.error_code",
        F.when(
            ~F.col("answer.accepted"), error_class(F.col("answer.error_code"))
        ).alias("refusal"),
    )


def post_batches(payloads: DataFrame, transport: Transport) -> DataFrame:
    """Post every payload to its audience. Idempotent: the platform ignores existing members."""
    passthrough_columns = [
        name for name in payloads.columns if name not in ("payload", "token_encrypted")
    ]
    path = F.concat(F.url_encode("audience_id"), F.lit("/users"))
    return _send_requests(
        payloads, passthrough_columns, "job_id", path, F.struct("payload"), transport
    )


def create_audiences(plan: DataFrame, transport: Transport) -> DataFrame:
    """Create every planned audience and add its ``audience_id``. A rerun leaves an unused, empty audience behind."""
    type_params = (
        F.lit(value).alias(name) for name, value in _AUDIENCE_TYPE_PARAMS.items()
    )
    form = F.struct(F.col("audience_name").alias("name"), "description", *type_params)
    path = F.concat(F.url_encode("ad_account_id"), F.lit("/customaudiences"))
    responses = _send_requests(
        plan,
        ["settings_id", "ad_account_id", "audience_name"],
        "settings_id",
        path,
        form,
        transport,
    )
    return responses.withColumn(
        "audience_id",
        F.when(F.col("refusal").isNull(), F.get_json_object("response", "$.id")),
    )
