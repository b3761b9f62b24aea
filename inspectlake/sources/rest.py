"""Paged reads from the open-data API as a Spark data source.

``spark.read.format("inspection_api")`` plans one input partition per page
of ``page_size`` records over everything the source holds, in its stable
order; ``limit`` stops earlier, with a warning that says what is left out. So executors fetch pages in parallel and no record passes through the
driver. A page that fails is fetched again up to ``retries`` times (three by
default); a further failure fails the task, and with it the read. Where the source
answers with fewer records than asked for, the page goes on from the last one. Each row is
one record's position and its JSON text, ready for
``inspectlake.sources.records``.

Transports: ``url`` fetches ``<url>?$limit=&$offset=&$order=`` over HTTP(S)
with an optional app token and an optional ``username`` and ``password``; ``path`` reads page files named
``page-<offset>.jsonl`` (one JSON object per line) from a folder, or the
folders ``offset=<offset>/`` that ``DataFrame.write.partitionBy("offset").text``
produces, on a local or mounted file system, which is how fetched pages are
replayed and tested. With ``gaps`` set to true, positions between two pages may be missing:
each page is read as it is, and none is planned where there is no file.

``inspections_by_date`` is the same source with each record's inspection_date beside
it. A condition such as ``where(inspection_date > d)`` is sent along with every
request, so the API returns no other records; positions then count the matching ones.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import os
import sys
import time
import urllib.parse
import urllib.request
import warnings
from collections.abc import Callable, Iterator
from typing import TypeVar

from pyspark.sql.datasource import DataSource, DataSourceReader, GreaterThan, GreaterThanOrEqual, InputPartition

DEFAULT_PAGE_SIZE = 50_000
DEFAULT_RETRIES = 3
T = TypeVar("T")


def with_retries(fetch: Callable[[], T], retries: int = DEFAULT_RETRIES, backoff: float = 1.0) -> T:
    """Call ``fetch``; on failure call it again, at most ``retries`` more times."""
    for attempt in range(retries + 1):
        try:
            return fetch()
        except Exception:
            if attempt == retries:
                raise
            time.sleep(backoff * (2**attempt))
    raise AssertionError("unreachable")


def page_file(folder: str, offset: int) -> str:
    return os.path.join(folder, f"page-{offset:012d}.jsonl")


class PagePartition(InputPartition):
    def __init__(self, offset: int, size: int):
        super().__init__((offset, size))
        self.offset = offset
        self.size = size


class InspectionApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = options
        self.limit = int(options["limit"]) if "limit" in options else None
        self.page_size = int(options.get("page_size", DEFAULT_PAGE_SIZE))
        self.retries = int(options.get("retries", DEFAULT_RETRIES))
        self.backoff = float(options.get("backoff_seconds", 1.0))
        self.gaps = "url" not in options and options.get("gaps", "false").lower() == "true"

    def partitions(self) -> list[PagePartition]:
        if self.gaps:
            offsets = sorted(with_retries(self._offsets, self.retries, self.backoff))
            ends = [*offsets[1:], sys.maxsize]
            if self.limit is not None:  # of positions
                ends = [min(end, self.limit) for end in ends]
            kept = [PagePartition(offset, end - offset) for offset, end in zip(offsets, ends, strict=False) if offset < end]
            return kept or [PagePartition(0, 0)]
        count = self._count_http if "url" in self.options else self._count_files
        end = total = with_retries(count, self.retries, self.backoff)
        if self.limit is not None and self.limit < total:
            warnings.warn(f"limit {self.limit} leaves out {total - self.limit} of {total} records", stacklevel=2)
            end = self.limit
        pages = [PagePartition(offset, min(self.page_size, end - offset)) for offset in range(0, end, self.page_size)]
        return pages or [PagePartition(0, 0)]

    def _get(self, query: dict[str, object]) -> list[dict]:
        request = urllib.request.Request(f"{self.options['url']}?{urllib.parse.urlencode(query)}")
        if "app_token" in self.options:
            request.add_header("X-App-Token", self.options["app_token"])
        if "username" in self.options:
            login = f"{self.options['username']}:{self.options.get('password', '')}"
            request.add_header("Authorization", f"Basic {base64.b64encode(login.encode()).decode()}")
        with urllib.request.urlopen(request, timeout=float(self.options.get("timeout_seconds", 60))) as response:
            return json.load(response)

    def _count_http(self) -> int:
        return int(self._get({"$select": "count(*) AS n"})[0]["n"])

    def _offsets(self) -> list[int]:
        names = os.listdir(self._folder())
        offsets = [int(n[7:]) for n in names if n.startswith("offset=")]
        return offsets + [int(n[5:-6]) for n in names if n.startswith("page-") and n.endswith(".jsonl")]

    def _count_files(self) -> int:
        offsets = self._offsets()
        return max(offsets) + len(self._fetch_file(max(offsets), sys.maxsize)) if offsets else 0

    def _fetch_http(self, offset: int, size: int) -> list[str]:
        query = {"$limit": size, "$offset": offset, "$order": self.options.get("order", ":id")}
        return [json.dumps(r, ensure_ascii=False) for r in self._get(query)]

    def _folder(self) -> str:
        folder = self.options["path"]
        return urllib.parse.urlparse(folder).path if folder.startswith("file:") else folder

    def _fetch_file(self, offset: int, size: int) -> list[str]:
        folder = self._folder()
        written = os.path.join(folder, f"offset={offset}")
        if os.path.isdir(written):
            lines: list[str] = []
            for name in sorted(n for n in os.listdir(written) if not n.startswith((".", "_"))):
                with open(os.path.join(written, name), encoding="utf-8") as handle:
                    lines.extend(line.rstrip("\n") for line in handle if line.strip())
            return lines[:size]
        path = page_file(folder, offset)
        if not os.path.exists(path):
            later = [n for n in os.listdir(folder) if n.startswith("page-") and n > os.path.basename(path)]
            later += [n for n in os.listdir(folder) if n.startswith("offset=") and int(n[7:]) > offset]
            if not later:
                return []  # past the last page: the source has no more records
        with open(path, encoding="utf-8") as handle:
            return [line.rstrip("\n") for line in handle if line.strip()][:size]

    def read(self, partition: PagePartition) -> Iterator[tuple[int, str]]:
        if not partition.size:
            return
        fetch = self._fetch_http if "url" in self.options else self._fetch_file
        at, end = partition.offset, partition.offset + partition.size
        if self.gaps:
            yield from enumerate(with_retries(lambda: fetch(at, end - at), self.retries, self.backoff), at)
            return
        while at < end:  # a source may answer with fewer records than asked for
            records = with_retries(lambda: fetch(at, end - at), self.retries, self.backoff)[: end - at]
            if not records:
                raise RuntimeError(f"the source has no record at position {at}, but announced {end} or more")
            for record in records:
                yield at, record
                at += 1


class InspectionApiSource(DataSource):
    """Options: url or path, gaps, limit, page_size, retries, order, app_token, username, password, backoff_seconds."""

    @classmethod
    def name(cls) -> str:
        return "inspection_api"

    def schema(self) -> str:
        return "record_position bigint, record string"

    def reader(self, schema) -> InspectionApiReader:
        return InspectionApiReader(dict(self.options))


def inspection_date(record: str) -> dt.datetime | None:
    """The date that a record's JSON text gives, if it can be read."""
    try:
        return dt.datetime.fromisoformat(json.loads(record)["inspection_date"])
    except (ValueError, KeyError, TypeError):
        return None


class InspectionsByDateReader(InspectionApiReader):
    def __init__(self, options: dict[str, str]):
        super().__init__(options)
        self.after: list[tuple[str, dt.datetime]] = []

    def pushFilters(self, filters):
        """Send lower bounds of the date along; Spark still checks every row."""
        signs = {GreaterThan: ">", GreaterThanOrEqual: ">="}
        for condition in filters:
            if type(condition) in signs and condition.attribute == ("inspection_date",):
                self.after.append((signs[type(condition)], condition.value.replace(tzinfo=None)))
            yield condition

    def _get(self, query: dict[str, object]) -> list[dict]:
        bounds = [f"inspection_date {sign} '{day.isoformat(timespec='milliseconds')}'" for sign, day in self.after]
        return super()._get({**query, "$where": " AND ".join(bounds)} if bounds else query)

    def _matches(self, day: dt.datetime | None) -> bool:
        return all(day is not None and (day > least or (sign == ">=" and day == least)) for sign, least in self.after)

    def read(self, partition: PagePartition) -> Iterator[tuple[int, dt.datetime | None, str]]:
        for place, record in super().read(partition):
            day = inspection_date(record)
            if self._matches(day):  # page files hold all records
                yield place, day, record


class InspectionsByDateSource(InspectionApiSource):
    """Options as for ``inspection_api``."""

    @classmethod
    def name(cls) -> str:
        return "inspections_by_date"

    def schema(self) -> str:
        return "record_position bigint, inspection_date timestamp_ntz, record string"

    def reader(self, schema) -> InspectionsByDateReader:
        return InspectionsByDateReader(dict(self.options))


def register(spark) -> None:
    """Make ``format("inspection_api")`` and ``format("inspections_by_date")`` available in this session.

    The reader's classes are pickled by value, so Python workers need not
    have this package installed to run it.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(InspectionApiSource)
    spark.dataSource.register(InspectionsByDateSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
