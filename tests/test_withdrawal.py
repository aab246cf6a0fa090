"""Test withdrawal of imported history against hand-calculated results."""

from meterspark.cli import main
from meterspark.functions.times import HOUR
from meterspark.plans.backfill.imports import backfill_short_term_stats
from meterspark.plans.backfill.withdrawal import withdraw_sites
from meterspark.schemas import GRAIN_TABLES
from meterspark.sources.tables import read_tables
from meterspark.sources.targets import Target
from tests.support.tables import sort_rows, collect_sorted, write_fleet

STAMPED, LATER = 0, 3610


def collect_statistics_tables(spark, folder):
    return [
        collect_sorted(df) for df in read_tables(spark, folder, *GRAIN_TABLES.values())
    ]


def test_deletes_only_leading_imported_rows_and_subtracts_their_last_sum(
    spark, tmp_path
):
    # One (write delay, sum) pair per hour for each site.
    hours_by_site = {
        1: [
            (STAMPED, 0.1),
            (STAMPED, 0.3),
            (STAMPED, None),
            (LATER, 1.0000005),
            (STAMPED, 2),
            (LATER, None),
        ],
        2: [(None, 5), (STAMPED, 6)],
        3: [(STAMPED, 4), (LATER, 5)],
        4: [(STAMPED, None), (LATER, 5)],
        5: [(STAMPED, 4), (LATER, 5)],
        6: [(STAMPED, 3), (STAMPED, 4)],
        7: [(STAMPED, 4), (LATER, 5)],
    }
    short_term_sums = {
        1: {4: 7, 5: None},
        2: {1: 7},
        3: {0: 7, 1: None},
        4: {1: 7},
        5: {1: 7},
        6: {1: 7},
        7: {9: 7},
    }

    def make_row(site, hour, delay, total):
        return (
            10 * site + hour,
            site,
            6,
            hour * HOUR,
            None if delay is None else hour * HOUR + delay,
            1,
            total,
            None,
        )

    def make_short_term_rows(sums_by_site):
        return [
            make_row(site, hour, 310, total)
            for site, site_sums in sums_by_site.items()
            for hour, total in site_sums.items()
        ]

    hourly = [
        make_row(site, hour, *entry)
        for site, entries in hours_by_site.items()
        for hour, entry in enumerate(entries)
    ]
    sensors = [
        (site, "gas", 6, float(site != 5), 25.0, 1000.0) for site in hours_by_site
    ]
    fleet = write_fleet(
        tmp_path,
        hourly_stats=hourly,
        short_term_stats=make_short_term_rows(short_term_sums),
        sensors=sensors,
    )
    report_df = withdraw_sites(spark, fleet, list(hours_by_site), fleet).select(
        "site_id", "deleted_rows", "hourly_carry"
    )
    assert collect_sorted(report_df) == [
        (1, 3, 0.3),
        (3, 1, 4),
        (4, 1, None),
        (6, 2, 4),
        (7, 1, 4),
    ]
    expected = [
        [
            *(
                make_row(1, 3, LATER, 0.700001),
                make_row(1, 4, STAMPED, 1.7),
                make_row(1, 5, LATER, None),
            ),
            *(
                make_row(2, 0, None, 5),
                make_row(2, 1, STAMPED, 6),
                make_row(3, 1, LATER, 1),
                make_row(4, 1, LATER, 5),
            ),
            *(
                make_row(5, 0, STAMPED, 4),
                make_row(5, 1, LATER, 5),
                make_row(7, 1, LATER, 1),
            ),
        ],
        make_short_term_rows(short_term_sums | {1: {4: 6.7, 5: None}, 6: {1: 3}}),
    ]
    assert collect_statistics_tables(spark, fleet) == expected
    assert collect_sorted(
        Target(spark, fleet).release(1).read("hourly_stats")
    ) == sort_rows(hourly)
    assert (
        withdraw_sites(spark, fleet, list(hours_by_site), fleet).isEmpty()
        and collect_statistics_tables(spark, fleet) == expected
    )


def test_withdrawal_reverts_import_for_selected_sites_only(spark, tmp_path, crowded):
    fleet = write_fleet(
        tmp_path,
        readings=[
            (site * 999 + n, site, "gas", "high", n * HOUR, n / 8, 1)
            for site in (1, 2)
            for n in range(200)
        ],
        sensors=[(site, "gas", 6, 1.0, 25.0, 1000.0) for site in (1, 2)],
        hourly_stats=[
            (site, site, 6, 200 * HOUR, 201 * HOUR, 26, 0.5, None) for site in (1, 2)
        ],
        short_term_stats=[
            (site, site, 6, 200 * HOUR, 201 * HOUR, 26, 0.5, None) for site in (1, 2)
        ],
    )
    original = collect_statistics_tables(spark, fleet)
    backfill_short_term_stats(spark, fleet, fleet)
    imported = collect_statistics_tables(spark, fleet)
    main(["withdraw_sites", "--data", fleet, "--target", fleet, "--sites", "1"])
    assert imported != original and collect_statistics_tables(spark, fleet) == [
        [row for row in before if row[1] == 1] + [row for row in after if row[1] == 2]
        for before, after in zip(original, imported, strict=True)
    ]
