"""Test feed realignment on synthetic deliveries with dropped rows and known ground-truth pairs."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from starflow.plans.realignment import feed_realign, feed_slips
from tests.comparing import run_sql, collect_tuples
from tests.samples import feed_row, write_data

# Per delivery: (ticket count, tickets missing a flight row, tickets missing a booking row).
LOSSES = [
    (150, [], [40]),
    (150, [70, 71, 72], []),
    (150, range(140, 150), [25]),
    (300, [], [40, 200]),
    (300, [200], [40]),
    (300, range(290, 300), [40, 41]),
    # Shifts far outside a chunk's search range that cannot be detected from the row counts.
    (
        6000,
        range(3900, 6000),
        [*range(100, 800), *range(1100, 1800), *range(2300, 3000)],
    ),
    (150, [], range(130, 150)),
    *[(3000, [], [])] * 8,
]

# (delivery index, tickets whose fares are inconsistent with their flights).
SCRAMBLED = (len(LOSSES) - 1, range(500, 600))

LONG_LOSSES = [
    (20_000, [], {*range(1000, 4000), *range(10_000, 13_000)}),
    # Row counts match, and the search must widen several times from either neighbour's shift.
    (15_000, range(500, 7000), range(8000, 14_500)),
    *[(3000, [], [])] * 12,
]


def delivery_day(delivery: int) -> date:
    return date(2024, 1, 1) + timedelta(weeks=delivery)


def write_deliveries(data_dir, loss_specs, fare_outliers=(None, ())):
    rng = random.Random(5)
    flights, bookings, true_pairs = [], [], set()
    for delivery, (ticket_count, missing_flights, missing_bookings) in enumerate(
        loss_specs
    ):
        # Step positions by three, since gaps between them must not affect the result.
        positions = [
            iter(range(delivery * 10**9, (delivery + 1) * 10**9, 3)) for _ in range(2)
        ]
        for ticket in range(ticket_count):
            cabin, rate = rng.choice([("ECONOMY", 1), ("economy", 1), ("FIRST", 5)])
            minutes = round(40 * 15 ** rng.random())
            if delivery == fare_outliers[0] and ticket in fare_outliers[1]:
                rate *= 4
            fare = f"{minutes * rate * rng.lognormvariate(0, 0.15):.2f}"
            flight_pos = None if ticket in missing_flights else next(positions[0])
            booking_pos = None if ticket in missing_bookings else next(positions[1])
            true_pairs.add((flight_pos, booking_pos))
            day = delivery_day(delivery)
            if flight_pos is not None:
                flights.append(
                    feed_row(
                        flight_pos, day, cabin_class=cabin, duration_min=str(minutes)
                    )
                )
            if booking_pos is not None:
                estimate = rng.choices([fare, None, "0", "-5"], weights=[30, 1, 1, 1])[
                    0
                ]
                bookings.append(
                    feed_row(booking_pos, day, ticket_price_usd_est=estimate)
                )
    return write_data(data_dir, flight_feed=flights, booking_feed=bookings), true_pairs


@pytest.fixture(scope="module")
def damaged(tmp_path_factory):
    return write_deliveries(tmp_path_factory.mktemp("damaged"), LOSSES, SCRAMBLED)


@pytest.fixture(scope="module")
def gutted(tmp_path_factory):
    return write_deliveries(tmp_path_factory.mktemp("gutted"), LONG_LOSSES)


def test_detects_misalignments_and_ignores_truncated_feed(spark, damaged):
    *slips, unexplained_range = sorted(feed_slips(spark, damaged[0]).collect())
    expected_shifts = [(0, 1), (1, -3), (2, 1), (3, 1), (3, 2), (4, 1), (4, 0), (5, 2)]
    expected_shifts += [(6, 700), (6, 1400), (6, 2100)]
    assert [(slip.delivered_on, slip.shift) for slip in slips] == [
        (delivery_day(delivery), shift) for delivery, shift in expected_shifts
    ]
    expected_indices = [40, 70, 25, 40, 200, 40, 200, 40, 100, 1100, 2300]
    assert [slip.slip_pos % 10**9 / 3 for slip in slips] == pytest.approx(
        expected_indices, abs=3
    )
    assert (unexplained_range.delivered_on, unexplained_range.shift) == (
        delivery_day(SCRAMBLED[0]),
        None,
    )
    assert unexplained_range.unexplained_tickets == pytest.approx(
        len(SCRAMBLED[1]), abs=5
    )


def test_restores_nearly_all_true_pairs(spark, damaged):
    data_dir, true_pairs = damaged
    restored = set(
        collect_tuples(
            feed_realign(spark, data_dir).select("flight_pos", "booking_pos")
        )
    )
    assert sum(None not in pair and pair[0] != pair[1] for pair in true_pairs) > 2500
    missed = Counter(
        (flight_pos or booking_pos) // 10**9
        for flight_pos, booking_pos in true_pairs - restored
    )
    assert all(
        missed[delivery] <= min(10, 0.05 * size)
        for delivery, (size, *_) in enumerate(LOSSES)
    ), missed
    assert missed[0] + missed[1] + missed[2] <= 10 and max(missed) < 7


def test_detects_each_long_gap_as_separate_misalignment(spark, gutted):
    slips = sorted(feed_slips(spark, gutted[0]).collect())
    expected = [(0, 3000, 3000), (0, 6000, 3000), (1, -6500, -6500), (1, 0, 6500)]
    assert [(slip.delivered_on, slip.shift, slip.lost_lines) for slip in slips] == [
        (delivery_day(delivery), *change) for delivery, *change in expected
    ]
    expected_indices = [1000, 10_000, 500, 1500]
    assert [slip.slip_pos % 10**9 / 3 for slip in slips] == pytest.approx(
        expected_indices, abs=10
    )


def test_restores_pairs_between_long_gaps(spark, gutted):
    data_dir, true_pairs = gutted
    restored = collect_tuples(
        feed_realign(spark, data_dir).select("flight_pos", "booking_pos")
    )
    complete_pairs = {pair for pair in true_pairs if None not in pair}
    missed = Counter(
        flight_pos // 10**9 for flight_pos, _ in complete_pairs - set(restored)
    )
    assert missed <= Counter({0: 20, 1: 20}), missed
    for side in (0, 1):
        pos_counts = Counter(pair[side] for pair in restored if pair[side] is not None)
        assert pos_counts == Counter(
            pair[side] for pair in true_pairs if pair[side] is not None
        )


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_every_row_of_both_feeds_appears_once(spark, request, data):
    data_dir = request.getfixturevalue(data)
    tickets = feed_realign(spark, data_dir).collect()
    for side in ("flight", "booking"):
        _, expected = run_sql(data_dir, f"SELECT row_pos FROM {side}_feed ORDER BY 1")
        actual = [
            (ticket[f"{side}_pos"],)
            for ticket in tickets
            if ticket[f"{side}_pos"] is not None
        ]
        assert sorted(actual) == expected
    misaligned_dates = {ticket.delivered_on for ticket in tickets if ticket.shift}
    assert len(misaligned_dates) == (1 if data == "medium_data" else 0)
