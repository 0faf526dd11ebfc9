"""Registry of report jobs, keyed by name. Each takes an archive and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from bibliolake.analytics import (
    citation_network,
    collaboration,
    duplicates,
    estimates,
    hierarchies,
    impact,
    output,
)
from bibliolake.learning import (
    affiliations,
    citations,
    fields,
    identities,
    peers,
    venues,
)
from bibliolake.plans import abstracts, lookups, replay, sampling, table_rows
from bibliolake.quality import (
    consistency,
    csv_files,
    drift,
    integrity,
    keys,
    lines,
    records,
)
from bibliolake.updates import authors, works

_REPORT_MODULES = (
    *(table_rows, abstracts, lookups, sampling, replay),
    *(lines, records, integrity, consistency, csv_files, keys, drift),
    *(works, authors),
    *(
        output,
        collaboration,
        impact,
        citation_network,
        hierarchies,
        duplicates,
        estimates,
    ),
    *(fields, citations, affiliations, peers, venues, identities),
)


def _discover_reports(module: ModuleType) -> Iterator[Callable[..., DataFrame]]:
    for _, function in inspect.getmembers(module, inspect.isfunction):
        parameters = list(inspect.signature(function).parameters)
        return_type = function.__annotations__.get("return")
        if parameters[:2] == ["spark", "archive_dir"] and return_type == "DataFrame":
            yield function


REPORTS = {
    report.__name__: report
    for module in _REPORT_MODULES
    for report in _discover_reports(module)
}
