"""Fetching answers of the address search service for pending keywords.

The service is outside Spark.  The requests table (distinct keywords with
their form-encoded text, see ``operators.address.lookup_requests``) is spread
over the executors and each task sends its keywords with a caller-supplied
``fetch`` function, in Arrow batches via ``mapInPandas``; the answers come back
as rows shaped like the ``lookup_response`` table, ready to append.

``fetch(encoded_keywords) -> list[str | None]`` receives a list of encoded
keywords and returns one body per keyword (None when no answer came back).
It owns the HTTP client, the service key and any rate limiting, so no key is
ever stored here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_DDL = "keyword string, body string, fetched_at timestamp_ntz"


def fetch_responses(requests: DataFrame, fetch: Callable[[Sequence[str]], list[str | None]],
                    parallelism: int | None = None) -> DataFrame:
    """Send every keyword of ``requests`` to ``fetch`` and return the answers.

    ``parallelism`` bounds the number of concurrent tasks (and so of open
    connections to the service).
    """
    src = requests.select("keyword", "encoded")
    if parallelism:
        src = src.repartition(parallelism)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            bodies = list(fetch(list(pdf["encoded"])))
            if len(bodies) != len(pdf):
                raise ValueError("fetch must return one body per keyword")
            yield pd.DataFrame({"keyword": pdf["keyword"], "body": bodies,
                                "fetched_at": pd.Timestamp.now(tz=None).floor("us")})

    return src.mapInPandas(run, schema=RESPONSE_DDL).withColumn(
        "fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
