"""Response validation and deduplication shared by the three feeds.

Each body is parsed once, in the task that reads it unless oversized partitions force a repartition. Retries and
duplicate deliveries are deduplicated on the parsed records, before they are exploded into rows.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id, when

from skerry.operators.key_filters import might_contain_key
from skerry.operators.manifest import filter_by_keys
from skerry.operators.versions import get_latest_rows
from skerry.session import cached, materialize, meanwhile
from skerry.sources.incremental import AppendTables
from skerry.sources.sinks import report

BODY_BYTES_PER_TASK = 2**26


def is_http_ok() -> Column:
    """Return whether the HTTP status is 200; false if it is null, as after a timeout."""
    return col("http_status").eqNullSafe(200)


def body_if_http_ok() -> Column:
    """Return the body if the HTTP status is 200, otherwise null."""
    return when(is_http_ok(), col("body"))


def failure_reason() -> Column:
    """Classify a response that is not ``usable`` as ``http_error`` or ``malformed``."""
    return when(~is_http_ok(), "http_error").when(~col("usable"), "malformed")


def get_latest_usable_responses(parsed: DataFrame, request: Sequence[str]) -> DataFrame:
    """Return the latest usable response for each request key, without its body."""
    return get_latest_rows(parsed.filter("usable").drop("body"), request, "payload_id")


def deduplicate_responses(parsed: DataFrame) -> DataFrame:
    """Deduplicate by ``payload_id``, retaining the body only for unusable responses so they can be quarantined."""
    return get_latest_rows(
        parsed.withColumn("body", when(~col("usable"), col("body"))),
        ["payload_id"],
        "fetched_at",
    )


def _repartition_by_body_size(payloads: DataFrame) -> DataFrame:
    """Repartition the responses if the bodies in any partition exceed twice ``BODY_BYTES_PER_TASK``.

    Bodies compress so well that a single input split can hold gigabytes of them.
    """
    partition_id = spark_partition_id()
    partition_sizes = payloads.groupBy(partition_id).agg(
        F.sum(octet_length("body")).alias("bytes")
    )
    total_bytes, max_bytes = partition_sizes.agg(F.sum("bytes"), F.max("bytes")).first()
    if (max_bytes or 0) <= 2 * BODY_BYTES_PER_TASK:
        return payloads
    return payloads.repartition(
        ceil(total_bytes / BODY_BYTES_PER_TASK), "payload_id", partition_id
    )


@contextmanager
def _resolve_latest_responses(
    parsed: DataFrame, request: Sequence[str]
) -> Iterator[DataFrame]:
    dedup_key = [*request, when(~col("usable"), col("payload_id"))]
    with cached(parsed.drop("body")) as responses:
        maybe_duplicate = might_contain_key(
            responses.groupBy(*dedup_key)
            .count()
            .filter(col("count") > 1)
            .select(*request)
        )
        with cached(
            get_latest_rows(responses.filter(maybe_duplicate), dedup_key, "payload_id")
        ) as latest_df:
            # Coalesce because a cached result keeps every shuffle partition. Each would become a tiny file, skewing
            # later scans so that all the large files end up in one task.
            yield responses.filter(~maybe_duplicate).unionByName(
                latest_df.coalesce(max(responses.rdd.getNumPartitions(), 1))
            )


def _select_failed_responses(responses: DataFrame, request: Sequence[str]) -> DataFrame:
    return responses.filter(~col("usable")).select(
        "payload_id", *request, "http_status", failure_reason().alias("status")
    )


@contextmanager
def settled_responses(
    parsed: DataFrame, request: Sequence[str], out_dir: str, name: str
) -> Iterator[DataFrame]:
    """Yield the latest usable response for each request, plus one copy of each failed response.

    Failures are also reported as ``<name>_failed_responses``, without a second parse. Most requests have a single
    response, so a key-only pass finds those with duplicates and only their documents are shuffled.
    """
    with _resolve_latest_responses(parsed, request) as responses:
        failed_df = _select_failed_responses(responses, request)
        with meanwhile(
            parsed.sparkSession,
            lambda: report(failed_df, out_dir, f"{name}_failed_responses"),
        ):
            yield responses


def _find_unanswered_requests(
    requested: DataFrame, answered: DataFrame, request: Sequence[str]
) -> DataFrame:
    is_covered = col("up_to").isNull() | (col("up_to") >= col("payload_id"))
    return requested.join(
        answered,
        [*(requested[key] == answered[key] for key in request), is_covered],
        "left_anti",
    )


@contextmanager
def open_responses(
    payloads: DataFrame,
    answered: DataFrame | None,
    parse: Callable[[DataFrame], DataFrame],
    request: Sequence[str],
    out_dir: str,
    name: str,
) -> Iterator[DataFrame]:
    """Yield the latest usable response for each open request, skipping responses processed by earlier runs.

    ``answered`` lists the requests loaded so far. Each is closed permanently, or only ``up_to`` the payload id of an
    empty response. Failures are persisted, and reported from that record for as long as their request stays open.
    """
    spark = payloads.sparkSession
    requested = payloads.select("payload_id", *request, "http_status").distinct()
    schemas = {"failed": f"{requested.schema.toDDL()}, status STRING"}
    store = AppendTables(spark, f"{out_dir}/{name}_responses", "failed", schemas)
    pending = (
        requested
        if answered is None
        else _find_unanswered_requests(requested, answered, request)
    )
    known_failures = store.read("failed")
    if store.loads():
        open_requests = materialize(
            pending.join(
                known_failures.select("payload_id", "status"), "payload_id", "left"
            )
        )
        pending = open_requests.filter("status IS NULL")
        known_failures = open_requests.filter("status IS NOT NULL")
    new_payloads = (
        payloads
        if pending is requested
        else filter_by_keys(payloads, pending.select("payload_id"))
    )
    with _resolve_latest_responses(
        parse(_repartition_by_body_size(new_payloads)), request
    ) as responses:
        failed_df = _select_failed_responses(responses, request)
        report_failures = partial(
            report,
            known_failures.unionByName(failed_df),
            out_dir,
            f"{name}_failed_responses",
        )
        with meanwhile(
            spark,
            report_failures,
            partial(store.append, {"failed": failed_df.hint("rebalance")}),
        ):
            yield responses.filter("usable")


def merge_new_responses(
    payloads: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame | None],
    request: Sequence[str],
    out_dir: str,
    name: str,
    rejected_schema: str = "payload_id BIGINT",
) -> DataFrame:
    """Parse unprocessed responses and pass each one that is now the latest usable for its request to ``merge``.

    ``merge`` may return rejected rows. The rejected rows of all runs are returned, and all failed responses are
    reported. A response is marked as processed only after its merge, so ``merge`` must be idempotent.
    """
    spark = payloads.sparkSession
    key_cols = ["payload_id", *request, "http_status"]
    schemas = {
        "seen": f"{payloads.select(*key_cols).schema.toDDL()}, status STRING",
        "leftovers": rejected_schema,
    }
    store = AppendTables(spark, f"{out_dir}/{name}_responses", "seen", schemas)
    new_payloads = store.pending(payloads, ["payload_id"])
    new_keys = materialize(new_payloads.select(*key_cols).distinct())
    stored_keys = store.read("seen").filter("status IS NULL")
    if not new_keys.isEmpty():
        is_superseded = [
            *(new_keys[key] == stored_keys[key] for key in request),
            new_keys.payload_id < stored_keys.payload_id,
        ]
        current_ids = new_keys.join(stored_keys, is_superseded, "left_anti").select(
            "payload_id"
        )
        with _resolve_latest_responses(
            parse(_repartition_by_body_size(new_payloads)), request
        ) as responses:
            rejected_df = merge(filter_by_keys(responses.filter("usable"), current_ids))
            processed_df = new_keys.join(
                _select_failed_responses(responses, request).select(
                    "payload_id", "status"
                ),
                "payload_id",
                "left",
            )
            store.append(
                {
                    "seen": processed_df,
                    "leftovers": (
                        new_keys.limit(0) if rejected_df is None else rejected_df
                    ),
                }
            )
    report(
        store.read("seen").filter("status IS NOT NULL"),
        out_dir,
        f"{name}_failed_responses",
    )
    return store.read("leftovers")
