"""Detect unprocessed landed pages by page ID.

A timestamp watermark misses pages that land after their run was loaded, and a page count also misses them once older
pages have been purged. Each job therefore records processed page IDs in a ledger and diffs the landed pages against it.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Set
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.dates import from_micros
from tidebook.functions.logic import any_of
from tidebook.operators.rows import collect_bounded
from tidebook.sources.store import Table

logger = logging.getLogger(__name__)

LEDGER_TABLE = "loaded-pages"
PAGE_KEY = ["resource", "run_at", "page_id"]

# (resource name, run start time)
RunKey = tuple[str, datetime]


def in_runs(runs: Collection[RunKey]) -> Column:
    """Return a predicate that matches pages belonging to any of `runs`."""
    times_by_resource = defaultdict(list)
    for resource, run_at in sorted(runs):
        times_by_resource[resource].append(run_at)
    return any_of(
        (F.col("resource") == name) & F.col("run_at").isin(times)
        for name, times in times_by_resource.items()
    )


def get_run_resources(runs: Collection[RunKey]) -> set[str]:
    """Return the distinct resource names in `runs`."""
    return {resource for resource, _ in runs}


class PageLedgerDiff:
    """Diff between the landed `pages` and those recorded in `ledger` at construction time. Page bodies are not read.

    Runs are first compared by page count and a hash of their page IDs, which avoids shuffling the IDs. The IDs are
    joined only for known runs whose checksums differ.
    """

    def __init__(self, pages: DataFrame, ledger: Table):
        self._pages, self._ledger = pages, ledger
        self._noted = ledger.read() if ledger.exists else None
        ledger_checksums, landed_checksums = (
            (_compute_run_checksums(self._noted), _compute_run_checksums(pages))
            if ledger.exists
            else ({}, {})
        )
        changed_runs = {
            run
            for run in landed_checksums.keys() & ledger_checksums
            if landed_checksums[run] != ledger_checksums[run]
        }
        self.known = set(ledger_checksums)
        self._new = landed_checksums.keys() - ledger_checksums
        self._reopened = _find_runs_with_extra_pages(pages, self._noted, changed_runs)
        self.purged = (
            ledger_checksums.keys() - landed_checksums
        ) | _find_runs_with_extra_pages(self._noted, pages, changed_runs)

    @property
    def version(self) -> int:
        """The ledger version, which increases whenever pages are recorded."""
        return self._ledger.version

    def unseen(self) -> DataFrame:
        """Return the landed pages that were not in the ledger."""
        if self._noted is None:
            return self._pages
        new_df = self._pages.filter(in_runs(self._new))
        return (
            new_df.unionByName(
                _find_missing_pages(self._pages, self._noted, self._reopened)
            )
            if self._reopened
            else new_df
        )

    def late(self, get_watermark: Callable[[str], datetime | None]) -> set[RunKey]:
        """Return the runs that have unseen pages and started at or before their resource's watermark."""
        pending_runs = self._new | self._reopened
        watermarks = {
            name: get_watermark(name) for name in get_run_resources(pending_runs)
        }
        return {
            (name, run_at)
            for name, run_at in pending_runs
            if watermarks[name] and run_at <= watermarks[name]
        }

    def newest_known(self, resource: str) -> datetime | None:
        """Return the start time of the resource's latest run in the ledger, if any."""
        return max(
            (run_at for name, run_at in self.known if name == resource), default=None
        )

    def note(
        self, only: Set[RunKey] | None = None, but: Set[RunKey] = frozenset()
    ) -> None:
        """Record unseen pages in the ledger, optionally limited to the runs in `only` or excluding those in `but`."""
        pages = self.unseen()
        if self._noted is not None:
            if not (
                runs := (self._new | self._reopened if only is None else only) - but
            ):
                return
            pages = pages.filter(in_runs(runs))
        self._ledger.append(pages.select(PAGE_KEY).hint("rebalance"))
        self._ledger.fold()

    def replay_if_late(
        self,
        table: Table,
        watermark: datetime | None,
        reset: Callable[[], None],
        required_run_times: Collection[datetime] = (),
        apply_late_pages: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Record pages for a table that loads complete runs in order, calling `reset` first if any page is late.

        A replay needs every page the table has processed, and a run for each of `required_run_times`. If any is
        missing, replaying would lose rows, so the late runs are passed to `apply_late_pages` instead: all pages for
        runs with no purged pages, otherwise only the unseen pages. Without that callback, the late runs are logged as
        an error and left unrecorded, so the next call reports them again.
        """
        late_runs = self.late(lambda _: watermark)
        if not late_runs:
            self.note()
        elif not self.purged and set(required_run_times) <= {
            run_at for _, run_at in self.known
        }:
            reset()
            self.note()
        elif apply_late_pages:
            complete_runs_df = self._pages.filter(in_runs(late_runs - self.purged))
            apply_late_pages(
                complete_runs_df.unionByName(
                    self.unseen().filter(in_runs(late_runs & self.purged))
                )
            )
            self.note()
        else:
            late_run_times = ", ".join(
                sorted(run_at.isoformat() for _, run_at in late_runs)
            )
            logger.error(
                "%s can't be rebuilt, and lacks the late pages of %s",
                table.path,
                late_run_times,
            )
            self.note(but=late_runs)


def _compute_run_checksums(pages: DataFrame) -> dict[RunKey, tuple[int, int]]:
    checksums_df = pages.groupBy("resource", F.unix_micros("run_at")).agg(
        F.count("*"), F.bit_xor(F.xxhash64("page_id"))
    )
    return {
        (row[0], from_micros(row[1])): row[2:]
        for row in collect_bounded(checksums_df, "runs of all resources")
    }


def _find_missing_pages(
    pages: DataFrame, other_pages: DataFrame, runs: Set[RunKey]
) -> DataFrame:
    return pages.filter(in_runs(runs)).join(
        other_pages.filter(in_runs(runs)).select(PAGE_KEY), PAGE_KEY, "left_anti"
    )


def _find_runs_with_extra_pages(
    pages: DataFrame, other_pages: DataFrame, runs: Set[RunKey]
) -> set[RunKey]:
    return (
        set(_compute_run_checksums(_find_missing_pages(pages, other_pages, runs)))
        if runs
        else set()
    )
