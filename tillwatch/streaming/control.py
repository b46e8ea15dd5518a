"""Stop a warehouse's streams from another process, using markers in a shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from tillwatch.sources.folders import Folder
from tillwatch.sources.warehouse import Warehouse

POLL_SECONDS = 2


def run(
    start_query: Callable[..., StreamingQuery], warehouse: Warehouse, *args, **kwargs
) -> None:
    """Start a stream and block until it finishes, fails, or is stopped by `request_stop`."""
    requests_folder = _get_stop_requests_folder(warehouse)
    existing_requests = set(requests_folder.names())
    query = start_query(warehouse, *args, **kwargs)
    try:
        while not query.awaitTermination(POLL_SECONDS):
            if not existing_requests.issuperset(requests_folder.names()):
                break
    finally:
        query.stop()


def request_stop(warehouse: Warehouse) -> None:
    """Signal all streams started by `run` to stop. Streams started later ignore the request.

    An interrupted batch is completed when its stream resumes.
    """
    (_get_stop_requests_folder(warehouse) / uuid.uuid4().hex).create()


def _get_stop_requests_folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, warehouse.root) / "stop-requests"
