"""Test SCD Type 2 history, comparing full rebuilds, incremental loads and a brute-force reference."""

import random
from itertools import groupby

from tests.helpers import (
    at,
    collect_by_key,
    make_df,
    make_page,
    make_pages_df,
    rows,
    run_time,
    stopping_before_commit,
    make_warehouse,
)
from tidebook.jobs.snapshots import (
    HistoryTable,
    snapshot_landed_runs,
    snapshot_raw_tables,
    snapshot_report,
)
from tidebook.models.history import (
    COMPANY,
    DEAL,
    SUBSCRIPTION,
    compute_churn_warnings,
    find_watched_transitions,
)
from tidebook.operators.versions import (
    build_history_from_snapshots,
    get_versions_as_of,
    join_version_as_of,
)

COLUMNS = ("company_id", "valid_from", "valid_to", "lifecyclestage")
ABSENT = "absent"


def make_company_pages(snapshots):
    return [
        make_page(
            "crm",
            "companies",
            [
                {"id": company_id, "properties": {"lifecyclestage": stage, "name": run}}
                for company_id, stage in snapshot.items()
            ],
            run,
        )
        for run, snapshot in enumerate(snapshots, 1)
    ]


def build_history(spark, pages, entity=COMPANY):
    return build_history_from_snapshots(
        entity.landed_snapshots(make_pages_df(spark, pages)),
        entity.key,
        list(entity.tracked),
    )


def versions_by_brute_force(snapshots):
    versions = []
    for key in sorted(set().union(*snapshots)):
        start_run = 1
        for stage, group in groupby(
            snapshot.get(key, ABSENT) for snapshot in snapshots
        ):
            end_run = start_run + len(list(group))
            if stage != ABSENT:
                versions.append(
                    (
                        key,
                        run_time(start_run),
                        run_time(end_run) if end_run <= len(snapshots) else None,
                        stage,
                    )
                )
            start_run = end_run
    return versions


def test_incremental_load_matches_full_rebuild_and_brute_force_after_restart(
    spark, store
):
    rng = random.Random(3)
    snapshots = [
        {
            f"c{n}": rng.choice(["a", "a", "b", None])
            for n in range(60)
            if rng.random() < 0.8
        }
        for _ in range(5)
    ]
    snapshots[2] = {}
    pages = make_company_pages(snapshots)
    with stopping_before_commit("crm_companies", after=2):
        snapshot_landed_runs(make_pages_df(spark, pages), store, [COMPANY])
    assert HistoryTable(store, COMPANY).snapshot_times == [run_time(1), run_time(2)]
    for _ in range(2):
        snapshot_landed_runs(make_pages_df(spark, pages), store, [COMPANY])

    history_df = HistoryTable(store, COMPANY).read()
    assert rows(history_df, *COLUMNS) == versions_by_brute_force(snapshots)
    assert rows(history_df) == rows(build_history(spark, pages))
    open_version_counts = rows(snapshot_report(store), "run_at", "open_versions")
    assert open_version_counts == [
        (run_time(run), len(snapshot)) for run, snapshot in enumerate(snapshots, 1)
    ]


def test_late_page_fills_history_gap(spark, store):
    pages = make_company_pages([{"c": "a", "d": "a"}, {"c": "b"}])
    snapshot_landed_runs(make_pages_df(spark, pages), store, [COMPANY])
    assert rows(
        HistoryTable(store, COMPANY).read().filter("company_id = 'd'"), "valid_to"
    ) == [(run_time(2),)]

    landed_df = make_pages_df(spark, [*pages, make_company_pages([{}, {"d": "a"}])[1]])
    snapshot_landed_runs(landed_df, store, [COMPANY])
    assert rows(HistoryTable(store, COMPANY).read(), *COLUMNS) == [
        ("c", run_time(1), run_time(2), "a"),
        ("c", run_time(2), None, "b"),
        ("d", run_time(1), None, "a"),
    ]
    table_version = store.table(COMPANY.raw_table).version
    snapshot_landed_runs(landed_df, store, [COMPANY])
    assert store.table(COMPANY.raw_table).version == table_version


def test_late_page_is_backdated_after_earlier_pages_are_purged(spark, store):
    first, second = make_company_pages([{"c": "a"}, {"c": "b"}])
    snapshot_landed_runs(
        make_pages_df(spark, [first, second], first_id=1), store, [COMPANY]
    )
    # The late page has the lowest id, so the retained page from the same run takes precedence for `c`.
    late_df = make_pages_df(
        spark, [make_company_pages([{}, {"c": "stale", "d": "a"}])[1]]
    )
    snapshot_landed_runs(
        late_df.union(make_pages_df(spark, [second], first_id=2)), store, [COMPANY]
    )
    assert rows(
        HistoryTable(store, COMPANY).read(), *COLUMNS
    ) == versions_by_brute_force([{"c": "a"}, {"c": "b", "d": "a"}])


def test_late_pages_and_runs_match_brute_force_after_purge_and_restart(spark, store):
    rng = random.Random(5)
    snapshots = [
        {
            f"c{n}": rng.choice(["a", "a", "a", "b", None])
            for n in range(200)
            if rng.random() < 0.85
        }
        for _ in range(6)
    ]
    late_records = [
        {key: stage for key, stage in snapshot.items() if rng.random() < 0.3}
        for snapshot in snapshots
    ]
    on_time_records = [
        {
            key: "stale" if key in late else stage
            for key, stage in snapshot.items()
            if key not in late or key < "c13"
        }
        for snapshot, late in zip(snapshots, late_records, strict=True)
    ]
    # The first and third runs arrive entirely late, and the sixth is a new run.
    partial_runs = (1, 3, 4)
    snapshot_landed_runs(
        make_pages_df(
            spark, [make_company_pages(on_time_records)[run] for run in partial_runs]
        ),
        store,
        [COMPANY],
    )
    remaining_pages = make_company_pages(
        [
            late_records[run] if run in partial_runs else snapshot
            for run, snapshot in enumerate(snapshots)
        ]
    )
    landed_df = make_pages_df(spark, remaining_pages, first_id=10)
    with stopping_before_commit("crm_companies", after=3):
        snapshot_landed_runs(landed_df, store, [COMPANY])
    snapshot_landed_runs(landed_df, store, [COMPANY])

    history = HistoryTable(store, COMPANY)
    table_version = store.table(COMPANY.raw_table).version
    assert rows(history.read(), *COLUMNS) == versions_by_brute_force(snapshots)
    assert rows(history.read()) == rows(
        build_history(spark, make_company_pages(snapshots))
    )
    assert history.snapshot_times == [run_time(run) for run in range(1, 7)]
    snapshot_landed_runs(landed_df, store, [COMPANY])
    assert store.table(COMPANY.raw_table).version == table_version


def test_late_empty_run_creates_gap_but_malformed_run_does_not(spark, store):
    first, empty, third, _, fifth = make_company_pages(
        [{"c": "a"}, {}, {"c": "a"}, {}, {"c": "a"}]
    )
    snapshot_landed_runs(make_pages_df(spark, [first, third, fifth]), store, [COMPANY])
    # The malformed page is synthetic test data.
    late_df = make_pages_df(
        spark, [empty, make_page("crm", "companies", "<html>", 4)], first_id=10
    )
    snapshot_landed_runs(late_df, store, [COMPANY])
    intervals = rows(HistoryTable(store, COMPANY).read(), "valid_from", "valid_to")
    assert intervals == [(run_time(1), run_time(2)), (run_time(3), None)]


def test_run_with_only_malformed_or_archived_pages_is_skipped(spark):
    first, _, third = make_company_pages([{"c": "a"}, {}, {"c": "a"}])
    skipped_pages = [
        make_page("crm", "companies", "<html>", 2),
        make_page("crm", "companies", [{"id": "gone"}], 2, archived=True),
    ]
    assert rows(build_history(spark, [first, *skipped_pages, third]), *COLUMNS) == [
        ("c", run_time(1), None, "a")
    ]


def test_validity_interval_includes_start_and_excludes_end(spark):
    history_df = build_history(
        spark, make_company_pages([{"c": "a"}, {"c": "b"}, {}, {"c": "b"}])
    )
    assert rows(get_versions_as_of(history_df), "valid_from") == [(run_time(4),)]
    assert rows(get_versions_as_of(history_df, run_time(2)), "lifecyclestage") == [
        ("b",)
    ]
    timestamps = [at("2025-04-30T00:00"), *map(run_time, (1, 2, 3, 9))]
    facts_df = make_df(
        spark,
        "company_id string, seen_at timestamp",
        ({"company_id": "c", "seen_at": t} for t in timestamps),
    )
    joined_rows = rows(
        join_version_as_of(facts_df, history_df, "company_id", "seen_at"),
        "seen_at",
        "lifecyclestage",
    )
    assert [stage for _, stage in joined_rows] == [None, "a", "b", None, "b"]


def test_flags_deal_stage_regressions(spark):
    stages = [
        "contractsent",
        "qualifiedtobuy",
        "closedwon",
        "closedlost",
        "custom",
        "qualifiedtobuy",
        None,
    ]
    pages = [
        make_page("crm", "deals", [{"id": 1, "properties": {"dealstage": s}}], run)
        for run, s in enumerate(stages, 1)
    ]
    transitions = rows(
        find_watched_transitions(build_history(spark, pages, DEAL), DEAL),
        "changed_at",
        "is_regression",
    )
    assert [is_regression for _, is_regression in transitions] == [
        True,
        False,
        True,
        False,
        False,
        False,
    ]


def test_amounts_are_compared_as_numbers(spark):
    amounts = ["50", "50.00", 50, "n/a", None]
    pages = [
        make_page("crm", "deals", [{"id": 1, "properties": {"amount": a}}], run)
        for run, a in enumerate(amounts, 1)
    ]
    assert rows(build_history(spark, pages, DEAL), "valid_from", "amount") == [
        (run_time(1), 50),
        (run_time(4), None),
    ]


def test_builds_history_from_raw_table_snapshots(spark, store):
    for run, (cancel_flag, currency) in enumerate(
        [("false", "usd"), ("false", "eur"), ("YES", "eur"), ("true", "eur")], 1
    ):
        records = [
            {"id": "s", "cancel_at_period_end": cancel_flag, "currency": currency}
        ]
        snapshot_raw_tables(
            make_warehouse(spark, billing_subscriptions=records).raw,
            store,
            run_time(run),
        )
    versions = rows(
        HistoryTable(store, SUBSCRIPTION).read(),
        "valid_from",
        "valid_to",
        "cancel_at_period_end",
    )
    assert versions == [(run_time(1), run_time(3), False), (run_time(3), None, True)]


def test_churn_warning_requires_signal_before_cancellation(spark):
    states_by_subscription = {
        "warned": [("past_due", False), ("active", True), ("canceled", True)],
        "sudden": [("active", False), ("canceled", True), ("past_due", None)],
        "flagged": [("PAST_DUE", None), (None, True), (None, True)],
        "vanished": [("past_due", False)],
    }
    pages = [
        make_page(
            "billing",
            "Subscription",
            [
                {
                    "id": subscription_id,
                    "status": status,
                    "cancel_at_period_end": cancel_flag,
                }
            ],
            run,
        )
        for subscription_id, states in states_by_subscription.items()
        for run, (status, cancel_flag) in enumerate(states, 1)
    ]
    warnings_df = compute_churn_warnings(build_history(spark, pages, SUBSCRIPTION))
    assert collect_by_key(
        warnings_df,
        "subscription_id",
        "warned_at",
        "notice_days",
        "current_status",
        "is_warning_now",
    ) == {
        "warned": (run_time(1), 2, "canceled", False),
        "sudden": (None, None, "past_due", True),
        "flagged": (run_time(2), None, None, True),
        "vanished": (run_time(1), None, None, False),
    }
