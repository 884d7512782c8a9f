"""End-to-end load of eight synthetic tickets from CSV to reports, with hand-computed results."""

import json
from types import SimpleNamespace

import pytest

from starflow.cli import main
from starflow.model.star import DIMENSIONS, FACT, STATUS
from starflow.plans import reports
from starflow.plans.profiling import feed_pairing_audit
from starflow.warehouse.store import Warehouse
from tests.comparing import collect_tuples

FLIGHT_ROWS = """\
record_id,airline_code,airline_name,flight_number,origin_airport,destination_airport,\
departure_datetime,arrival_datetime,duration_min,status,delay_min,aircraft_type,cabin_class,seat
1,N1, North Air ,N1100,jfk,MAD,15/01/2024 08:00,15/01/2024 15:00,420,ON_TIME,0,A320,ECONOMY,12A
2,N1,NORTH AIRWAYS,N1101,JFK, mad ,03-05-2024 02:30 PM,03-05-2024 10:00 PM,420,DELAYED,30,B737,\
BUSINESS,2C
3,S2,South Jet,S2200,GUA,MEX,03-25-2024 12:05 AM,,,CANCELLED,,B737,ECONOMY,
4,S2,south jet,S2201,mex,GUA,31/12/2024 23:00,01/01/2025 01:45,120,DELAYED,45,A320,ECONOMY,20F
5,N2,North Air,N2300,MAD,JFK,29/02/2024 10:00,29/02/2024 18:05,480,DIVERTED,5,B737,FIRST,1A
6,S2,SOUTH JET,S2202,GUA,,31/02/2024 10:00,,abc,on_time,-3,A320,ECONOMY,7B
7,N1,North Air,N1100,JFK,MAD,15/01/2024 20:00,,,CANCELLED,,A320,PREMIUM_ECONOMY,
8,S2,South Jet,S2203,GUA,BOG,04-04-2024 12:30 PM,04-04-2024 03:30 PM,180,ON_TIME,0,B737,ECONOMY,9D
"""
BOOKING_ROWS = """\
passenger_id;passenger_gender;passenger_age;passenger_nationality;booking_datetime;sales_channel;\
payment_method;ticket_price;currency;ticket_price_usd_est;bags_total;bags_checked
P1;Masculino;34;GT;02/01/2024 09:00;WEB;TARJETA;77,60;USD;77.60;1;1
P2; f ;;;02-20-2024 11:00 AM;APP;PAYPAL;900.00;EUR;990.00;2;1
P3;NoBinario;28.9;MX;20/02/2024 18:00;;EFECTIVO;780,00;GTQ;100.00;0;0
P2;F;41;ES;01/12/2024 10:00;web;TARJETA;122.40;USD;122.40;2;2
P4;;55;NA;02/01/2024 12:00;AGENCIA;TARJETA;1.234,56;EUR;1358.00;3;2
P5;u;x;US;;APP;PAYPAL;50;USD;50.00;;
P1;m;35;GT;02/01/2024 09:05;WEB;TARJETA;3400;MXN;200.00;1;0
P6;Femenino;19;GT;25/03/2024 07:00;APP;EFECTIVO;390,00;GTQ;50.00;1;0
P7;otro;30;GT;;KIOSK;;;;;;
"""

MEMBERS = {
    "airline": "N1 NORTH AIR; S2 SOUTH JET; N2 NORTH AIR",
    "airport": "JFK; GUA; MEX; MAD; BOG",
    "passenger": "P1 M 34 GT; P2 F None None; P3 X 28 MX; P4 None 55 None; P5 U None US; "
    "P6 F 19 GT",
    "date": "2024-01-15; 2024-03-05; 2024-03-25; 2024-12-31; 2024-02-29; 2024-04-04; 2025-01-01; "
    "2024-01-02; 2024-02-20; 2024-12-01",
    "channel": "WEB; APP; AGENCIA",
    "payment": "TARJETA; PAYPAL; EFECTIVO",
    "status": "ON_TIME; DELAYED; CANCELLED; DIVERTED",
    "aircraft": "A320; B737",
    "cabin": "ECONOMY; BUSINESS; FIRST; PREMIUM_ECONOMY",
    "currency": "USD; EUR; GTQ; MXN",
}
REPORT_ROWS = {
    reports.flights_by_airline: "NORTH AIR 4; SOUTH JET 4",
    reports.top_destinations: "MAD 3; BOG 1; GUA 1; JFK 1; MEX 1",
    reports.passengers_by_gender: "F 3; M 2; U 1; X 1; None 1",
    reports.flights_by_status: "ON_TIME 3; CANCELLED 2; DELAYED 2; DIVERTED 1",
    reports.avg_delay_by_airline: "SOUTH JET 45.0; NORTH AIR 17.5",
    reports.revenue_by_currency: "MXN 3400.0 1; GTQ 1170.0 2; EUR 900.0 2; USD 250.0 3",
    reports.payment_method_usage: "TARJETA 4; EFECTIVO 2; PAYPAL 2",
    reports.top_routes: "JFK MAD 3; GUA BOG 1; GUA MEX 1; MAD JFK 1; MEX GUA 1",
    reports.flights_by_month: "2024 1 2; 2024 2 1; 2024 3 2; 2024 4 1; 2024 12 1",
    reports.bookings_by_channel: "APP 3; WEB 3; AGENCIA 1",
    reports.avg_price_by_cabin: "FIRST 1358.0; BUSINESS 990.0; PREMIUM_ECONOMY 200.0; ECONOMY 80.0",
    reports.passengers_by_nationality: "GT 3; MX 1; US 1",
    reports.avg_bags_by_channel: "AGENCIA 3.0; APP 1.5; WEB 1.33",
    reports.cancellations_by_airline: "NORTH AIR 1; SOUTH JET 1",
    reports.flights_by_aircraft: "A320 4; B737 4",
}


def format_rows(df) -> str:
    return "; ".join(" ".join(map(str, row)) for row in collect_tuples(df))


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("golden")
    (base_dir / "flights.csv").write_text(FLIGHT_ROWS)
    (base_dir / "bookings.csv").write_text(BOOKING_ROWS)
    inputs = [str(base_dir / "flights.csv"), str(base_dir / "bookings.csv")]
    location = str(base_dir / "warehouse")
    assert main(["load", *inputs, location, "--load-id", "golden"], spark) == 0
    return SimpleNamespace(
        inputs=inputs, location=location, warehouse=Warehouse(spark, location)
    )


@pytest.mark.parametrize("dimension", DIMENSIONS, ids=lambda dimension: dimension.name)
def test_members_in_key_order(golden, dimension):
    source_columns = [
        column.name for column in dimension.columns[1:] if not column.formula
    ]
    members_df = golden.warehouse.read(dimension.table).orderBy(dimension.key)
    assert format_rows(members_df.select(source_columns)) == MEMBERS[dimension.name]


@pytest.mark.parametrize("report", reports.REPORTS, ids=lambda report: report.__name__)
def test_reports(spark, golden, report):
    assert format_rows(report(spark, golden.location)) == REPORT_ROWS[report]


def test_unmatched_booking_is_quarantined(golden):
    (ticket,) = golden.warehouse.quarantine.read().collect()
    assert (ticket.row_pos, ticket.raw["sales_channel"]) == (8, "KIOSK")
    assert ticket.faults == [
        ("record_id", "required", None),
        ("passenger_gender", "length", "otro"),
    ]


def test_load_log_records_inserted_row_counts(golden):
    logged_counts = {
        row.table_name: row.added for row in golden.warehouse.load_log().collect()
    }
    member_counts = {
        f"dim_{name}": rows.count(";") + 1 for name, rows in MEMBERS.items()
    }
    assert logged_counts == member_counts | {"fact_flight": 8, "quarantine": 1}


def test_retry_with_same_load_id_is_idempotent(spark, golden):
    main(["load", *golden.inputs, golden.location, "--load-id", "golden"], spark)
    assert golden.warehouse.facts().count() == 8


def test_sql_run_and_check_commands(spark, golden, capsys):
    main(["sql", golden.location, "SELECT sum(price_usd) FROM fact_flight"], spark)
    assert "2948.0" in capsys.readouterr().out
    main(["run", "plans.reports.top_routes", golden.location], spark)
    assert "JFK" in capsys.readouterr().out
    assert main(["check", golden.location], spark) == 0


def test_strict_load_writes_nothing_on_invalid_ticket(spark, golden, tmp_path):
    with pytest.raises(ValueError, match="'record_id', 'required', 1"):
        main(["load", *golden.inputs, str(tmp_path), "--strict"], spark)
    assert not list(tmp_path.rglob("*.parquet"))


def test_unmatched_row_does_not_misalign_next_delivery(spark, golden, tmp_path):
    for day in ("2025-01-06", "2025-01-13"):
        main(["land", *golden.inputs, str(tmp_path), day], spark)
    audit_df = feed_pairing_audit(spark, str(tmp_path)).orderBy("delivered_on")
    assert (
        format_rows(audit_df.select(audit_df.columns[:4]))
        == "2025-01-06 8 0 1; 2025-01-13 8 0 1"
    )


def test_day_first_parsing_and_check_of_corrupted_warehouse(
    spark, golden, tmp_path, capsys
):
    location = str(tmp_path)
    main(["load", *golden.inputs, location, "--day-first", "--guess-times"], spark)
    expected_months = "2024 1 2; 2024 2 1; 2024 3 1; 2024 4 1; 2024 5 1; 2024 12 1"
    assert format_rows(reports.flights_by_month(spark, location)) == expected_months

    warehouse = Warehouse(spark, location)
    warehouse.table(FACT.table).append(warehouse.facts().filter("fact_key = 1"))
    warehouse.table(STATUS.table).replace(
        warehouse.read(STATUS.table).filter("member_key > 1")
    )
    assert main(["check", location], spark) == 1
    stdout = capsys.readouterr().out
    for check_result in (
        "primary keys: broken",
        "foreign keys: broken",
        "widths: sound",
    ):
        assert check_result in stdout
