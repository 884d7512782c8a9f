"""Detect and correct misalignment between the two feeds caused by missing lines.

The feeds have no join key, but correctly paired rows are correlated: the fare depends on cabin
class and flight duration, and the booking precedes the departure. This relationship is fitted on
the feeds themselves, since most pairs are correct. Each delivery is split into chunks, and each
chunk is searched for runs of rows in which a single shift fits the pairs better than chance.
Flights in a gap between two runs are then compared with every booking in the same gap.

A *shift* is the cumulative number of missing booking lines minus missing flight lines. A *slip* is
a change point in the shift. Rows without evidence inherit the preceding shift, so a feed that was
only truncated is unchanged. A range that contradicts its shift and fits no other is only flagged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starflow.operators.grouping import aggregate
from starflow.operators.joins import broadcast_if_small, lookup_join
from starflow.operators.ordering import Order, with_preceding_max, number_rows
from starflow.plans.pair_evidence import (
    RUN_TRIMS_SCHEMA,
    CHUNK_SLOTS,
    RUNS_SCHEMA,
    SHIFTS_SCHEMA,
    PairScorer,
)
from starflow.sources.datasets import read_feeds
from starflow.sources.scratch import materialize
from starflow.sources.shipping import ship_package
from starflow.warehouse.tickets import get_all_tickets

_MIN_PAIRS_PER_CABIN = 10
_MIN_VARIANCE = 1e-4
_SEARCH_GROWTH_FACTOR = 4

_CHUNK = ["delivered_on", "chunk"]
_BLOCK = ["delivered_on", "block"]


def feed_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's slips and the ticket ranges that no shift explains.

    A slip row has the ``shift`` that applies from ``slip_pos`` on, and its change in
    ``lost_lines``: positive for missing booking lines, negative for missing flight lines. For an
    unexplained range both are null, and ``unexplained_tickets`` holds its length.
    """
    slots = _assign_slots(spark, data_dir)
    runs = _find_runs(slots)
    slips = _find_shift_changes(runs).selectExpr("*", "2 * slot - 1 AS turn")
    unexplained_ranges = runs.filter("shift IS NULL").selectExpr(
        "*",
        "first_slot AS slot",
        "last_slot - first_slot + 1 AS unexplained_tickets",
        "(first_slot + last_slot) DIV 2 * 2 AS turn",
    )
    # Chunks are scored independently, so drop boundary ranges explained by a slip in another chunk.
    combined = materialize(
        slips.unionByName(unexplained_ranges, allowMissingColumns=True)
    )
    order = Order.of_position("turn").for_summary(combined)
    combined = with_preceding_max(
        combined, "lost_until", "slot + lost_lines", order, ["delivered_on"]
    )
    findings = materialize(
        combined.filter("shift IS NOT NULL OR turn > 2 * coalesce(lost_until, 0)")
    )
    return slots.join(
        broadcast_if_small(findings), ["delivered_on", "slot"]
    ).selectExpr(
        "delivered_on",
        "row_pos AS slip_pos",
        "shift",
        "lost_lines",
        "unexplained_tickets",
        "evidence",
    )


def feed_realign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected pairing: one row per ticket, with ``flight_pos`` and ``booking_pos``.

    Every row of both feeds appears once; a position is null if that line is missing. ``shift`` is
    the correction applied to the ticket's flight: 0 if it has no flight or was already aligned.
    """
    slots = _assign_slots(spark, data_dir)
    slips = materialize(_find_shift_changes(_find_runs(slots)))
    misaligned_days = slips.select("delivered_on").distinct()
    aligned = lookup_join(
        slots, misaligned_days, "delivered_on", "row_pos", "anti"
    ).selectExpr(
        "delivered_on",
        "if(has_flight, row_pos, NULL) AS flight_pos",
        "if(has_booking, row_pos, NULL) AS booking_pos",
        "0L AS shift",
    )

    # Sort each slip just before the first flight it applies to, then forward-fill it.
    misaligned = lookup_join(slots, misaligned_days, "delivered_on", "row_pos", "semi")
    flight_rows = misaligned.filter("has_flight").selectExpr(
        "delivered_on", "2 * slot AS turn", "slot", "row_pos"
    )
    slip_markers = slips.selectExpr(
        "delivered_on", "2 * slot - 1 AS turn", "struct(slot, shift, used) AS slip"
    )
    combined = flight_rows.unionByName(slip_markers, allowMissingColumns=True)
    filled = with_preceding_max(
        combined, "latest", "slip", Order.of_position("turn"), ["delivered_on"]
    )
    flights = filled.filter("slip IS NULL").selectExpr(
        "delivered_on",
        "row_pos AS flight_pos",
        "coalesce(latest.shift, 0) AS shift",
        "if(slot - shift > coalesce(latest.used, 0), slot - shift, -slot) AS partner",
    )
    bookings = misaligned.filter("has_booking").selectExpr(
        "delivered_on", "slot AS partner", "row_pos AS booking_pos"
    )
    realigned = flights.join(bookings, ["delivered_on", "partner"], "full").fillna(
        {"shift": 0}
    )
    return aligned.unionByName(realigned.drop("partner"))


def _assign_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's row number in its delivery (``slot``) and its matching features."""
    flight_fields = ["cabin_class", "duration_min", "departure_datetime"]
    booking_fields = ["ticket_price_usd_est", "booking_datetime"]
    tickets = get_all_tickets(
        *read_feeds(spark, data_dir), [*flight_fields, *booking_fields]
    ).selectExpr(
        "* EXCEPT (cabin_class, duration_min, ticket_price_usd_est)",
        "upper(cabin_class) AS cabin",
        "ln(duration_min) AS log_duration",
        "ln(ticket_price_usd_est) AS log_fare",
    )
    order = Order.of_position("row_pos")
    return materialize(
        number_rows(materialize(tickets), "slot", order, within=["delivered_on"])
    )


def _find_runs(slots: DataFrame) -> DataFrame:
    """Find the runs in all chunks, with no limit on shift size.

    Each iteration searches the gaps between runs within a growing radius of the neighbouring
    shifts, and rescores any chunk with a new candidate. The loop ends only when every feasible
    shift has been tried for each gap and no chunk has a new candidate.
    """
    ship_package(slots.sparkSession)
    fare_stat_exprs = (
        "coalesce(avg(log_fare), 0)",
        f"greatest(var_pop(log_fare), {_MIN_VARIANCE})",
    )
    scorer = PairScorer(*slots.selectExpr(*fare_stat_exprs).first())
    deliveries = _get_delivery_bounds(slots)
    flights, bookings = _partition_feeds(slots, deliveries)
    chunks = deliveries.selectExpr(
        "delivered_on",
        f"explode(sequence(0L, last_flight DIV {CHUNK_SLOTS})) AS chunk",
        "array(0L, surplus) AS candidates",
    )
    runs = materialize(_find_chunk_runs(flights, bookings, chunks, scorer))
    scored_shifts = chunks.selectExpr(*_CHUNK, "explode(candidates) AS shift")
    radius, searched_tiles = CHUNK_SLOTS, None
    while True:
        retained_runs = _drop_dominated_runs(runs)
        gaps = materialize(_find_gaps(retained_runs, deliveries))
        max_width = gaps.selectExpr("coalesce(max(width), 0)").first()[0]
        tiles = _build_search_tiles(gaps, radius)
        new_tiles = materialize(
            tiles if searched_tiles is None else tiles.subtract(searched_tiles)
        )
        neighbour_shifts = gaps.selectExpr(*_CHUNK, "explode(neighbours) AS shift")
        candidate_shifts = _find_candidate_shifts(
            flights, bookings, new_tiles, scorer
        ).union(neighbour_shifts)
        scored_shifts = scored_shifts.union(
            runs.filter("shift IS NOT NULL").select(*_CHUNK, "shift")
        )
        new_shifts = materialize(candidate_shifts.subtract(scored_shifts))
        if not new_shifts.isEmpty():
            scored_shifts = materialize(scored_shifts.union(new_shifts).distinct())
            affected = scored_shifts.join(new_shifts, _CHUNK, "semi")
            chunks = materialize(
                aggregate(affected, _CHUNK, "collect_set(shift) AS candidates")
            )
            rescored_runs = _find_chunk_runs(flights, bookings, chunks, scorer)
            runs = materialize(
                runs.join(chunks, _CHUNK, "anti").unionByName(rescored_runs)
            )
        elif radius >= max_width:
            return _trim_overlapping_runs(
                flights, bookings, materialize(retained_runs.drop("chunk")), scorer
            )
        radius = radius * _SEARCH_GROWTH_FACTOR if radius < max_width else radius
        searched_tiles = tiles


def _get_delivery_bounds(slots: DataFrame) -> DataFrame:
    """Return each feed's last slot and the row count difference for deliveries with both feeds."""
    bounds = aggregate(
        slots,
        ["delivered_on"],
        "count_if(has_flight) - count_if(has_booking) AS surplus",
        "max(if(has_flight, slot, NULL)) AS last_flight",
        "max(if(has_booking, slot, NULL)) AS last_booking",
    )
    return materialize(bounds.dropna())


def _partition_feeds(
    slots: DataFrame, deliveries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign each flight to a ``chunk`` and each booking to a ``block`` of the same size."""

    def to_epoch_minutes(column: str) -> str:
        return f"double(timestampdiff(MINUTE, TIMESTAMP_NTZ '1970-01-01', {column}))"

    flights = lookup_join(
        slots.filter("has_flight"), _fit_fare_regressions(slots), "cabin", "row_pos"
    )
    flights = lookup_join(
        flights, deliveries, "delivered_on", "row_pos", "inner"
    ).selectExpr(
        "delivered_on",
        f"slot DIV {CHUNK_SLOTS} AS chunk",
        "slot",
        "surplus",
        "intercept + slope * log_duration AS expected",
        "variance",
        f"{to_epoch_minutes('departure_datetime')} AS departs",
    )
    return flights, slots.filter("has_booking").selectExpr(
        "delivered_on",
        f"slot DIV {CHUNK_SLOTS} AS block",
        "slot AS partner",
        "log_fare",
        f"{to_epoch_minutes('booking_datetime')} AS booked",
    )


def _find_chunk_runs(
    flights: DataFrame, bookings: DataFrame, chunks: DataFrame, scorer: PairScorer
) -> DataFrame:
    """Find runs by scoring each chunk against the booking blocks around its ``candidates``."""
    centre_block = f"chunk - bigint(round(shift / {CHUNK_SLOTS}))"
    blocks_expr = f"flatten(transform(candidates, shift -> sequence({centre_block} - 1, {centre_block} + 1)))"
    required_blocks = chunks.selectExpr(
        *_CHUNK, f"explode(array_distinct({blocks_expr})) AS block"
    )
    flights = flights.join(broadcast_if_small(chunks), _CHUNK)
    cogrouped = _cogroup(
        flights, bookings.join(broadcast_if_small(required_blocks), _BLOCK), _CHUNK
    )
    runs = cogrouped.applyInArrow(
        lambda left, right: scorer.runs(left, right), RUNS_SCHEMA
    )
    return runs.selectExpr("*", f"first_slot DIV {CHUNK_SLOTS} AS chunk")


def _find_candidate_shifts(
    flights: DataFrame, bookings: DataFrame, tiles: DataFrame, scorer: PairScorer
) -> DataFrame:
    """Find the shifts that explain a run in any tile. Each UDF call loads only one tile."""
    tiles = broadcast_if_small(tiles)
    flights = flights.join(tiles, _CHUNK).filter(
        "slot BETWEEN first_slot AND last_slot"
    )
    bookings = bookings.join(tiles, _BLOCK).filter(
        "partner BETWEEN first_partner AND last_partner"
    )
    cogrouped = _cogroup(flights, bookings, [*_BLOCK, "first_slot"])
    return cogrouped.applyInArrow(
        lambda left, right: scorer.candidates(left, right), SHIFTS_SCHEMA
    )


def _trim_overlapping_runs(
    flights: DataFrame, bookings: DataFrame, runs: DataFrame, scorer: PairScorer
) -> DataFrame:
    """Where runs from different chunks share bookings, trim the earlier at the best split point."""
    overlaps = _with_previous_run(runs.filter("shift IS NOT NULL")).filter(
        "previous.first_slot - previous.shift < first_slot - shift"
        " AND previous.last_slot - previous.shift BETWEEN first_slot - shift AND last_slot - shift"
    )
    booking_slots_expr = (
        "sequence(first_slot - shift, previous.last_slot - previous.shift)"
    )
    shared_bookings = materialize(
        overlaps.selectExpr(
            "delivered_on",
            "previous.last_slot",
            "array(previous.shift, shift) AS shifts",
            f"explode({booking_slots_expr}) AS partner",
        )
    )
    if shared_bookings.isEmpty():
        return runs
    candidate_pairs = shared_bookings.selectExpr(
        "*", "explode(shifts) AS shift"
    ).selectExpr("*", "partner + shift AS slot", "shift = shifts[0] AS is_earlier")
    run_keys = ["delivered_on", "last_slot"]
    flights = flights.join(
        broadcast_if_small(candidate_pairs), ["delivered_on", "slot"]
    )
    bookings = bookings.join(
        broadcast_if_small(shared_bookings), ["delivered_on", "partner"]
    )
    cogrouped = _cogroup(flights, bookings, run_keys)
    trims = cogrouped.applyInArrow(
        lambda left, right: scorer.ceded(left, right), RUN_TRIMS_SCHEMA
    )
    trimmed_end = expr("last_slot - coalesce(ceded, 0)")
    return materialize(
        runs.join(trims, run_keys, "left")
        .withColumn("last_slot", trimmed_end)
        .drop("ceded")
    )


def _cogroup(flights: DataFrame, bookings: DataFrame, keys: list[str]):
    """Cogroup flights and bookings by ``keys``, using a fixed number of partitions.

    Groups are small but expensive to process, so AQE must not coalesce their partitions by size.
    """
    num_partitions = int(flights.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both sides derive from the same table; re-alias to avoid ambiguous column references.
    bookings = bookings.selectExpr(*(f"{name} AS {name}" for name in bookings.columns))
    left, right = (
        df.repartition(num_partitions, *keys).groupBy(*keys)
        for df in (flights, bookings)
    )
    return left.cogroup(right)


def _with_previous_run(runs: DataFrame) -> DataFrame:
    order = Order.of_position("first_slot")
    run_expr = "struct(last_slot, shift, first_slot)"
    return with_preceding_max(
        runs, "previous", run_expr, order.for_summary(runs), ["delivered_on"]
    )


def _drop_dominated_runs(runs: DataFrame) -> DataFrame:
    """Drop runs whose booking range is contained in that of a higher-scoring run.

    Among thousands of flights without bookings a few can fit by chance, and would misplace a slip.
    """
    first_block, last_block = (
        f"({bound}_slot - shift) DIV {CHUNK_SLOTS}" for bound in ("first", "last")
    )
    booking_ranges = runs.filter("shift IS NOT NULL").selectExpr(
        "delivered_on AS day",
        f"explode(sequence({first_block}, {last_block})) AS block",
        "first_slot - shift AS first_partner",
        "last_slot - shift AS last_partner",
        "evidence AS strength",
    )
    is_dominated = (
        f"day = delivered_on AND block = {first_block} AND strength > evidence"
        " AND first_partner <= first_slot - shift AND last_slot - shift <= last_partner"
    )
    return runs.join(booking_ranges, expr(is_dominated), "anti")


def _find_gaps(runs: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find the unmatched flight and booking ranges between runs, one row per gap and chunk.

    ``neighbours`` holds the shifts of the two adjacent runs. Any shift that pairs rows in the gap
    is within ``width`` of one of them.
    """
    end_sentinels = deliveries.selectExpr(
        "delivered_on",
        "last_flight + 1 AS first_slot",
        "last_flight - last_booking AS shift",
    )
    bounds = runs.filter("shift IS NOT NULL").unionByName(
        end_sentinels, allowMissingColumns=True
    )
    gaps = _with_previous_run(bounds).selectExpr(
        "delivered_on",
        "array(coalesce(previous.shift, 0), shift) AS neighbours",
        "coalesce(previous.last_slot, 0) + 1 AS first_flight",
        "first_slot - 1 AS last_flight",
        "first_flight - neighbours[0] AS first_booking",
        "last_flight - neighbours[1] AS last_booking",
    )
    width_expr = "greatest(last_flight - first_flight, last_booking - first_booking)"
    chunks_expr = (
        f"sequence(first_flight DIV {CHUNK_SLOTS}, last_flight DIV {CHUNK_SLOTS})"
    )
    return gaps.filter("first_flight <= last_flight").selectExpr(
        "*",
        f"if(first_booking <= last_booking, {width_expr}, 0) AS width",
        f"explode({chunks_expr}) AS chunk",
    )


def _build_search_tiles(gaps: DataFrame, radius: int) -> DataFrame:
    """Split gaps into (flight chunk, booking block) tiles within ``radius`` of adjacent shifts."""
    lower_bound = f"greatest(first_booking, first_slot - shift - {radius})"
    upper_bound = f"least(last_booking, last_slot - shift + {radius})"
    blocks_expr = (
        f"transform(filter(neighbours, shift -> {lower_bound} <= {upper_bound}),"
        f" shift -> sequence({lower_bound} DIV {CHUNK_SLOTS}, {upper_bound} DIV {CHUNK_SLOTS}))"
    )
    clipped = gaps.selectExpr(
        "*",
        f"greatest(first_flight, chunk * {CHUNK_SLOTS}) AS first_slot",
        f"least(last_flight, (chunk + 1) * {CHUNK_SLOTS} - 1) AS last_slot",
    )
    tiles = clipped.selectExpr(
        "*", f"explode(array_distinct(flatten({blocks_expr}))) AS block"
    )
    return tiles.selectExpr(
        *_CHUNK,
        "block",
        "first_slot",
        "last_slot",
        f"greatest(first_booking, block * {CHUNK_SLOTS}) AS first_partner",
        f"least(last_booking, (block + 1) * {CHUNK_SLOTS} - 1) AS last_partner",
    )


def _find_shift_changes(runs: DataFrame) -> DataFrame:
    """Return each shift change's flight ``slot`` and the last booking slot ``used`` before it."""
    order = Order.of_position("first_slot").for_summary(runs)
    partition_keys = ["delivered_on"]
    matched_runs = runs.filter("shift IS NOT NULL")
    with_previous = with_preceding_max(
        matched_runs, "previous", "struct(last_slot, shift)", order, partition_keys
    )
    changes = with_previous.selectExpr(
        "*",
        "shift - coalesce(previous.shift, 0) AS lost_lines",
        "greatest(first_slot - greatest(lost_lines, 0), previous.last_slot + 1, 1) AS slot",
        "slot - 1 - coalesce(previous.shift, 0) AS reached",
    ).filter("lost_lines <> 0")
    last_used_expr = "greatest(reached, earlier, 0) AS used"
    return with_preceding_max(
        changes, "earlier", "reached", order, partition_keys
    ).selectExpr(
        "delivered_on", "slot", "shift", "lost_lines", "evidence", last_used_expr
    )


def _fit_fare_regressions(slots: DataFrame) -> DataFrame:
    """Regress log fare on log duration per cabin; return coefficients and residual variance."""
    regr_args = "log_fare, log_duration"
    residual_ss = f"regr_syy({regr_args}) * (1 - regr_r2({regr_args}))"
    regressions = aggregate(
        slots,
        ["cabin"],
        f"regr_count({regr_args}) AS pairs",
        f"regr_intercept({regr_args}) AS intercept",
        f"regr_slope({regr_args}) AS slope",
        f"greatest(try_divide({residual_ss}, regr_count({regr_args})), {_MIN_VARIANCE}) AS variance",
    )
    return materialize(
        regressions.filter(f"pairs >= {_MIN_PAIRS_PER_CABIN}").drop("pairs")
    )
