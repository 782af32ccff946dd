"""HTTP lookups run inside Spark tasks, with their answers stored as rows.

Requests are a DataFrame of URLs. Duplicate URLs are removed first (one request per distinct
URL), fresh good answers of earlier runs are taken with a join, and only the rest are fetched: the
DataFrame is repartitioned to ``partitions`` tasks, which caps how many requests run at once, and each
task calls the transport with a timeout, bounded retries and its share of the allowed request rate.
Answers come back as (url, status, body, error, requested_at) rows — a transport failure is
a row with a null status, not a failed job — and are written once, because a plan that
calls out would call again on every action or task retry.

The transport is any picklable callable ``(url, timeout) -> (status, body)``, with the answer's
``Retry-After`` header as a third value if it has one; credentials can be
added inside it (for example as a header), so they never appear in a URL, a row or a plan.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from email.utils import parsedate_to_datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RESPONSE_SCHEMA = ("url string, status bigint, body string, error string, "
                   "requested_at timestamp_ntz")


@dataclass(frozen=True)
class UrllibTransport:
    """GET with the standard library; ``headers`` (such as an API key) are sent, not stored."""

    headers: dict[str, str] = field(default_factory=dict, repr=False)

    def __call__(self, url: str, timeout: float) -> tuple[int, str, str | None]:
        request = urllib.request.Request(url, headers=dict(self.headers))
        try:
            with urllib.request.urlopen(request, timeout=timeout) as answer:
                return answer.status, answer.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace"), err.headers.get("Retry-After")


# Gives status and body of a URL, and the answer's Retry-After header if it has one.
Transport = Callable[[str, float], tuple]


@dataclass(frozen=True)
class FetchPolicy:
    """How a URL is asked for: ``per_second`` limits all tasks together, retries included.

    Between attempts a task waits for ``backoff`` seconds, doubled each time, or as long as the
    answer's ``Retry-After`` header says, but never longer than ``longest_wait``.
    """

    timeout: float = 10.0
    retries: int = 2
    backoff: float = 0.5
    retry_statuses: tuple[int, ...] = (429, 500, 502, 503, 504)
    per_second: float | None = None
    longest_wait: float = 300.0

    def tasks(self, wanted: int) -> int:
        """Tasks that may ask at once: each keeps its own time, so a slow rate allows fewer."""
        return wanted if self.per_second is None else max(1, min(wanted, int(self.per_second)))


def _seconds(retry_after: str | None) -> float:
    """Seconds that a Retry-After header asks for: a number, or a date to wait for."""
    if not retry_after:
        return 0.0
    try:
        return float(retry_after)
    except ValueError:
        pass
    try:
        return parsedate_to_datetime(retry_after).timestamp() - time.time()
    except ValueError:
        return 0.0


class Fetcher:
    """Asks for URLs one after another within one task, at its share of the allowed rate."""

    def __init__(self, transport: Transport, policy: FetchPolicy, tasks: int):
        self.transport, self.policy = transport, policy
        self.gap = tasks / policy.per_second if policy.per_second else 0.0
        self.next = 0.0

    def ask(self, url: str) -> tuple:
        """The last answer to ``url`` as a row of ``RESPONSE_SCHEMA``."""
        for attempt in range(self.policy.retries + 1):
            time.sleep(max(0.0, self.next - time.monotonic()))
            self.next = time.monotonic() + self.gap
            status, body, error, wait = None, None, None, 0.0
            try:
                status, body, *header = self.transport(url, self.policy.timeout)
                if status not in self.policy.retry_statuses:
                    break
                wait = _seconds(header[0]) if header else 0.0
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
            if attempt < self.policy.retries:
                time.sleep(min(max(wait, self.policy.backoff * 2 ** attempt), self.policy.longest_wait))
        return url, status, body, error, datetime.now(timezone.utc).replace(tzinfo=None)


def fetcher(transport: Transport, policy: FetchPolicy, tasks: int = 1):
    """mapInPandas function: one answer row per URL row."""
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Fetcher(transport, policy, tasks)
        for batch in batches:
            yield pd.DataFrame([own.ask(url) for url in batch["url"]],
                               columns=["url", "status", "body", "error", "requested_at"])
    return fetch


def read_answers(spark: SparkSession, urls: list[str], transport: Transport = UrllibTransport(),
                 policy: FetchPolicy = FetchPolicy()) -> DataFrame:
    """The answers to a list of URLs such as the pages of a feed, each asked for by a task of its own.

    Each use of the result asks again, so write it before using it twice. For URLs that are rows of a
    table, or more than the driver should list, use ``live_service``.
    """
    if policy.per_second is not None:
        raise ValueError("a request rate needs live_service, whose tasks ask for many URLs each")

    class Answers(DataSourceReader):
        def partitions(self):
            return [InputPartition(url) for url in dict.fromkeys(urls)]

        def read(self, partition: InputPartition):
            yield Fetcher(transport, policy, 1).ask(partition.value)

    class WebAnswers(DataSource):
        @classmethod
        def name(cls) -> str:
            return "web_answers"

        def schema(self) -> str:
            return RESPONSE_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return Answers()

    spark.dataSource.register(WebAnswers)
    return spark.read.format("web_answers").load()


# A service answers a table of distinct URLs (column ``url``) with one RESPONSE_SCHEMA row each.
Service = Callable[[DataFrame], DataFrame]


def live_service(transport: Transport = UrllibTransport(), partitions: int = 4,
                 policy: FetchPolicy = FetchPolicy()) -> Service:
    """The service behind ``transport``, asked by at most ``partitions`` tasks at once."""
    tasks = policy.tasks(partitions)

    def ask(urls: DataFrame) -> DataFrame:
        return urls.repartition(tasks).mapInPandas(fetcher(transport, policy, tasks), RESPONSE_SCHEMA)
    return ask


def fetch_urls(requests: DataFrame, service: Service, earlier: DataFrame | None = None,
               max_age_hours: float = 24.0) -> DataFrame:
    """Answers for the distinct URLs of ``requests``, one request each.

    ``earlier`` holds answers of former runs. Per URL the latest one with status 200 is used again
    while it is younger than ``max_age_hours``; failed and older ones are requested anew. The
    result must be written before it is used twice.
    """
    urls = requests.select("url").where(F.col("url").isNotNull()).distinct()
    if earlier is None:
        return service(urls)
    age = F.unix_micros(F.current_timestamp()) - F.unix_micros(
        F.convert_timezone(F.lit("UTC"), F.current_timezone(), "requested_at").cast("timestamp"))
    answer = ["status", "body", "error", "requested_at"]
    fresh = (earlier.where((F.col("status") == 200) & (age < max_age_hours * 3_600_000_000))
             .groupBy("url").agg(F.max_by(F.struct(*answer), "requested_at").alias("r"))
             .select("url", "r.*"))
    missing = urls.join(fresh, "url", "left_anti")
    return urls.join(fresh, "url").unionByName(service(missing))
