"""Fetching pages over HTTP as a Spark job.

Each task fetches its share of the frontier (``kind, url, extraction_date``) with the ``pt-BR`` locale
header and a timeout, and returns one capture row per attempt. A failure (timeout, reset, HTTP error) is a
row with the error text and, when nothing was received, NULL ``html`` and ``status``: the run goes on. A URL
is requested again only when nothing was received.

Fetching is a side effect and Spark may re-run a task, so store the result
(:func:`mirante.plans.live_crawl.crawl_days` does) before anything reads it twice.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ..schemas import PAGES

HEADERS = {"Accept-Language": "pt-BR"}
TIMEOUT_SECONDS = 20.0
# A task hands fetched pages on once they hold this many characters, so its memory follows this and not the frontier.
FLUSH_CHARS = 4_000_000

#: A capture and which request for its URL it answers, from 1.
ATTEMPTS = StructType(PAGES.fields + [StructField("attempt", IntegerType(), True)])

# A transport takes a request (url, attempt and the frontier row's other fields) and returns
# (status or None, body or None, error text or None).
Transport = Callable[[dict], tuple]


def http_transport(request: dict, timeout: float = TIMEOUT_SECONDS) -> tuple:
    req = urllib.request.Request(request["url"], headers=HEADERS)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else None
        return err.code, body or None, f"HTTPError: {err.code} {err.reason}"
    except Exception as err:  # timeouts, resets and DNS failures become rows
        return None, None, f"{type(err).__name__}: {err}"


def _fetcher(transport: Transport, attempts: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def frame(rows: list[dict]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=ATTEMPTS.fieldNames())
        out["status"] = out["status"].astype("Int32")
        return out

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, held = [], 0
            for values in batch.itertuples(index=False, name=None):
                request = dict(zip(batch.columns, values))
                for attempt in range(1, attempts + 1):
                    status, body, error = transport(request | {"attempt": attempt})
                    rows.append({
                        "capture_id": request["capture_ids"][attempt - 1], "kind": request["kind"],
                        "url": request["url"], "html": body, "status": status, "error": error,
                        "extraction_date": request["extraction_date"],
                        "fetched_at": pd.Timestamp(dt.datetime.now(dt.timezone.utc)), "attempt": attempt,
                    })
                    held += len(body or "")
                    if held >= FLUSH_CHARS:
                        yield frame(rows)
                        rows, held = [], 0
                    if body is not None:
                        break
            if rows:
                yield frame(rows)
    return fetch


def fetch_attempts(frontier: DataFrame, transport: Transport = http_transport, attempts: int = 3,
                   partitions: int | None = None, run: str = "") -> DataFrame:
    """One row per request (:data:`ATTEMPTS`): each frontier row is requested until a body arrives, at most
    ``attempts`` times.

    The frontier holds ``kind, url, extraction_date`` plus any columns the transport needs. ``partitions`` is the
    number of tasks and so bounds the requests made at once; by default it is ``spark.sql.shuffle.partitions``.
    ``capture_id`` follows from ``run``, URL, day, kind and attempt: a re-run task gives the same ids, another
    ``run`` gives new ones.
    """
    partitions = partitions or int(frontier.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = F.transform(F.sequence(F.lit(1), F.lit(attempts)), lambda n: F.shiftrightunsigned(
        F.xxhash64("kind", "url", "extraction_date", F.lit(run), n), 1))
    requests = frontier.repartition(partitions).withColumn("capture_ids", ids)
    return requests.mapInPandas(_fetcher(transport, attempts), ATTEMPTS)


def fetch_pages(frontier: DataFrame, transport: Transport = http_transport, partitions: int | None = None,
                run: str = "") -> DataFrame:
    """One capture row per frontier row, requested once; see :func:`fetch_attempts`."""
    return fetch_attempts(frontier, transport, 1, partitions, run).select(*PAGES.fieldNames())
