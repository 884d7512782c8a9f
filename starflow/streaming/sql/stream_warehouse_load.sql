-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
-- with: no_members as stored_members, sightings, members, new_facts as fact_flight
-- with: new_airlines as dim_airline, new_airports as dim_airport, new_dates as dim_date
-- with: new_passengers as dim_passenger, new_lookups as dim_lookup, labelled_facts
SELECT
    fact_key, record_id, airline_name, origin, destination, departure_date, passenger_key,
    passenger_id, gender, status, price_usd
FROM labelled_facts
